"""Emptying a table for a full reload, together with every table that refers to it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sources.tables import read_table

# Table → the table it refers to.
REFERENCES = {
    "user_sessions": "app_users", "support_tickets": "app_users", "shop_orders": "app_users", "card_transactions": "app_users",
    "order_items": "shop_orders", "transaction_logs": "card_transactions", "trade_deals": "bills_of_lading",
}


def emptied_with(table: str, references: Mapping[str, str] = REFERENCES) -> list[str]:
    """``table`` and all tables that refer to it, directly or through another of them."""
    reached = [table]
    for parent in reached:  # grows while children are found
        reached += [child for child, to in references.items() if to == parent and child not in reached]
    return reached


def truncate_cascade(tables: Mapping[str, DataFrame], truncated: list[str], target: str,
                     references: Mapping[str, str] = REFERENCES) -> DataFrame:
    """Write the emptied tables of each truncation to ``target/<truncated>/<table>`` and report the rows removed.

    Emptied tables keep their schema; the given tables are only read, each counted once.
    """
    pairs = [(parent, name) for parent in truncated for name in emptied_with(parent, references)]
    for parent, name in pairs:
        tables[name].where(F.lit(False)).write.mode("overwrite").parquet(f"{target}/{parent}/{name}")
    counts = reduce(DataFrame.union, (
        tables[name].agg(F.count(F.lit(1)).alias("rows_removed")).select(F.lit(name).alias("emptied_table"), "rows_removed")
        for name in sorted({name for _, name in pairs})))
    spark = counts.sparkSession
    return (spark.createDataFrame(pairs, "truncated_table string, emptied_table string").join(counts, "emptied_table")
                 .select("truncated_table", "emptied_table", "rows_removed"))


TRUNCATE_CASCADE_SQL = """
WITH RECURSIVE refs(child, parent) AS (VALUES
  ('user_sessions', 'app_users'), ('support_tickets', 'app_users'), ('shop_orders', 'app_users'), ('card_transactions', 'app_users'),
  ('order_items', 'shop_orders'), ('transaction_logs', 'card_transactions'), ('trade_deals', 'bills_of_lading')),
reached(truncated_table, emptied_table) AS (
  SELECT t, t FROM (VALUES ('app_users'), ('shop_orders'), ('card_transactions'), ('bills_of_lading')) v(t)
  UNION SELECT truncated_table, child FROM reached JOIN refs ON parent = emptied_table),
counts(emptied_table, rows_removed) AS (
  SELECT 'app_users', count(*) FROM app_users UNION ALL SELECT 'user_sessions', count(*) FROM user_sessions
  UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
  UNION ALL SELECT 'order_items', count(*) FROM order_items UNION ALL SELECT 'card_transactions', count(*) FROM card_transactions
  UNION ALL SELECT 'transaction_logs', count(*) FROM transaction_logs
  UNION ALL SELECT 'bills_of_lading', count(*) FROM bills_of_lading UNION ALL SELECT 'trade_deals', count(*) FROM trade_deals)
SELECT truncated_table, emptied_table, rows_removed FROM reached JOIN counts USING (emptied_table)
"""


def run_truncate_cascade(spark: SparkSession, src: str) -> DataFrame:
    """Truncate every parent table, each time starting from the full tables."""
    parents = sorted(set(REFERENCES.values()))
    tables = {name: read_table(spark, src, name) for name in {*REFERENCES, *parents}}
    return truncate_cascade(tables, parents, run_folder(spark, "truncate_cascade"))
