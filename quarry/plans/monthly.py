"""The document warehouse, caught up month by month.

Each run takes the documents that one month exported and merges them into the tables that the run
before left, so a run costs what its month costs. The tables stay at one place and remember the
months they hold. A run that was stopped anywhere, also between two tables, is completed by the
next one.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import warehouse
from quarry.session import run_folder
from quarry.sources.keyed import KeyedTable
from quarry.sources.tables import read_table

# Collection, key and columns of each table.
TABLES = {
    "sessions": ("user_sessions", "session_id", warehouse.SESSION_COLUMNS),
    "tickets": ("support_tickets", "ticket_id", warehouse.TICKET_COLUMNS),
    "price_history": ("price_history", "product_id", warehouse.PRICE_COLUMNS),
}
# Source table, key and function of each mart.
MARTS = {
    "user_activity_mart": ("sessions", "user_id", warehouse.user_activity_mart),
    "support_efficiency_mart": ("tickets", "issue_type", warehouse.support_efficiency_mart),
    "product_price_mart": ("price_history", "currency", warehouse.product_price_mart),
}
_SOURCE = "months"


def _month(column: str = "exported_at"):
    """The month of a time as a number like 202402."""
    return (F.year(column) * 100 + F.month(column)).cast("bigint")


def load_by_month(collections: dict[str, DataFrame], root: str, now: dt.datetime | None = None, buckets: int = 16) -> DataFrame:
    """Apply every month of the collections that the warehouse at ``root`` doesn't hold yet, oldest first.

    ``collections`` maps user_sessions, support_tickets and price_history to their documents. Per key the
    document with the greatest exported_at wins, then the greatest doc_id, whole; documents without
    exported_at belong to no month and are left out. After each month the marts are replaced. Returns, per
    month of the input and table, its documents, the keys inserted and updated, and the table's rows after it.
    """
    spark = next(iter(collections.values())).sparkSession
    documents = reduce(DataFrame.unionByName, [
        collections[source].where("exported_at is not null").groupBy(_month().alias("number")).agg(F.count("*").alias("documents"))
        .select(F.lit(name).alias("table_name"), "*") for name, (source, _, _) in TABLES.items()])
    counts = {(r["table_name"], r["number"]): r["documents"] for r in documents.collect()}  # one row per table and month
    months = sorted({number for _, number in counts})
    tables = {name: KeyedTable(spark, f"{root}/{name}", key, buckets) for name, (_, key, _) in TABLES.items()}
    marts = {name: KeyedTable(spark, f"{root}/{name}", key, 1) for name, (_, key, _) in MARTS.items()}

    def load(name: str, number: int) -> None:
        source, _, columns = TABLES[name]
        start = dt.datetime(number // 100, number % 100, 1)
        end = (start + dt.timedelta(days=32)).replace(day=1)
        exported = F.col("exported_at")
        rows = collections[source].where((exported >= F.lit(start).cast("timestamp_ntz")) & (exported < F.lit(end).cast("timestamp_ntz")))
        tables[name].upsert(rows.select(*columns, "exported_at", "doc_id"), ["exported_at", "doc_id"], _SOURCE, number)

    def rebuild(name: str, number: int) -> None:
        source, _, mart = MARTS[name]
        if number > marts[name].done.get(_SOURCE, -1):
            marts[name].replace(mart(tables[source].read(), now), _SOURCE, number)

    with ThreadPoolExecutor(len(TABLES)) as pool:  # tables don't depend on each other, nor do marts
        for number in months:
            list(pool.map(load, TABLES, [number] * len(TABLES)))
            list(pool.map(rebuild, MARTS, [number] * len(MARTS)))
    wanted = spark.createDataFrame([(name, number, counts.get((name, number), 0)) for name in TABLES for number in months],
                                   "table_name string, number bigint, documents bigint")
    if not months:
        return wanted.selectExpr("CAST(NULL AS DATE) AS run_month", "table_name", "documents", "documents AS inserted",
                                 "documents AS updated", "documents AS row_count")
    history = reduce(DataFrame.unionByName, [t.history().select(F.lit(name).alias("table_name"), "*") for name, t in tables.items()])
    return (wanted.join(history.where(F.col("source") == _SOURCE), ["table_name", "number"])
            .select(F.make_date(F.floor(F.col("number") / 100).cast("int"), (F.col("number") % 100).cast("int"), F.lit(1)).alias("run_month"),
                    "table_name", "documents", "inserted", "updated", "row_count"))


LOAD_WAREHOUSE_BY_MONTH_SQL = """
WITH d AS (SELECT 'sessions' AS t, session_id AS k, date_trunc('month', exported_at)::DATE AS m FROM user_sessions
           UNION ALL SELECT 'tickets', ticket_id, date_trunc('month', exported_at)::DATE FROM support_tickets
           UNION ALL SELECT 'price_history', CAST(product_id AS VARCHAR), date_trunc('month', exported_at)::DATE FROM price_history),
f AS (SELECT t, k, m, count(*) AS n, min(m) OVER (PARTITION BY t, k) AS first FROM d GROUP BY t, k, m),
c AS (SELECT t, m, sum(n) AS documents, count_if(m = first) AS inserted, count_if(m > first) AS updated FROM f GROUP BY t, m)
SELECT months.m AS run_month, tables.t AS table_name, CAST(coalesce(documents, 0) AS BIGINT) AS documents,
       coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       CAST(coalesce(sum(inserted) OVER (PARTITION BY tables.t ORDER BY months.m), 0) AS BIGINT) AS row_count
FROM (SELECT DISTINCT m FROM d) months CROSS JOIN (SELECT DISTINCT t FROM d) tables
LEFT JOIN c ON c.t = tables.t AND c.m = months.m
"""


def run_load_warehouse_by_month(spark: SparkSession, src: str) -> DataFrame:
    """Catch up a new warehouse over all months of the collections in ``src``."""
    collections = {source: read_table(spark, src, source) for source, _, _ in TABLES.values()}
    return load_by_month(collections, f"{run_folder(spark, 'warehouse_by_month')}/warehouse")
