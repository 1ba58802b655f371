"""quarry: warehouse, payments, commerce, trade, Data Vault, service-metric, feature and text
jobs written as Spark DataFrame programs.

Modules: ``session`` (settings and the shared folder), ``sources`` (scans, sinks, stores),
``functions`` (column expressions), ``operators`` (reusable distributed steps), ``plans``
(the jobs) and ``streaming`` (topics, windows, streaming upserts).
"""

__version__ = "0.1.0"
