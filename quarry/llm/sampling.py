"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, about: int) -> list[Row]:
    """About ``about`` rows, chosen by the hash of ``key``; never more than twice as many.

    The share is set from the number of rows, so every partition sends only its part of the
    sample. A table with fewer rows is taken whole.
    """
    total = rows.count()
    if total > about:
        rows = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(about / total * (1 << 30)))
    return sorted(rows.limit(2 * about).collect(), key=str)


def hashed_sample_each(rows: DataFrame, value: str, key: str, about: int, least: int = 200) -> list[Row]:
    """About ``about`` rows in all, the same number for every ``value``, but not fewer than ``least`` of each.

    A value with fewer rows is taken whole, so rare values are never missed.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(value).count().collect()}
    each = max(least, about // max(1, len(counts)))
    share = F.when(F.lit(False), 0)
    for found, total in counts.items():
        if total > each:
            share = share.when(F.col(value).eqNullSafe(F.lit(found)), int(each / total * (1 << 30)))
    chosen = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share.otherwise(1 << 30))
    return sorted(chosen.limit(2 * each * len(counts)).collect(), key=str)
