"""Declared constraints of the warehouse tables, run as data-quality reports.

Each report covers several tables; every table is checked with one
aggregation or one anti join and the per-table results are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import (ColumnRule, check_columns, domain_violations,
                                      duplicate_keys, orphan_counts, with_problems)
from quarry.sources.tables import read_table

# NOT NULL and range constraints the export ledger declares for a deal.
EXPORT_LEDGER_SPEC = [
    ColumnRule("contract_num", "not_null"),
    ColumnRule("agreement_num", "not_null"),
    ColumnRule("deal_date", "not_null"),
    ColumnRule("bl_num", "not_null"),
    ColumnRule("invoice", "not_null"),
    ColumnRule("product", "not_null"),
    ColumnRule("package_kg", "not_null"),
    ColumnRule("places", "not_null"),
    ColumnRule("places", "in_range", "int"),
    ColumnRule("price", "not_null"),
    ColumnRule("price", "in_range", "decimal(19,2)"),
]

# Keys that must be unique: (table, key column).
UNIQUE_KEYS = [
    ("card_transactions", "transaction_id"),
    ("service_requests", "request_id"),
    ("user_sessions", "session_id"),
    ("support_tickets", "ticket_id"),
    ("price_history", "product_id"),
    ("bills_of_lading", "conosament"),
]

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("transaction_logs", "transaction_id", "card_transactions", "transaction_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "user_id", "app_users", "user_id"),
    ("user_sessions", "user_id", "app_users", "user_id"),
    ("support_tickets", "user_id", "app_users", "user_id"),
    ("card_transactions", "user_id", "app_users", "user_id"),
    ("trade_deals", "bl_num", "bills_of_lading", "conosament"),
]

# Allowed values of enumerated columns: (table, column expression, column name, values).
DOMAINS = [
    ("user_sessions", "device.type", "device.type", ["mobile", "desktop", "tablet"]),
    ("support_tickets", "status", "status", ["open", "in_progress", "resolved", "closed"]),
    ("support_tickets", "issue_type", "issue_type", ["billing", "technical", "account", "product"]),
    ("shop_orders", "payment_status", "payment_status", ["paid", "pending", "cancelled"]),
    ("price_history", "currency", "currency", ["RUB", "USD", "EUR"]),
    ("card_transactions", "currency", "currency", ["USD", "EUR", "RUB", "GBP"]),
]

def sales_rules() -> list:
    """Sales-metric business rules of the staged retail lines, as failure conditions."""
    return [
        ("sales_non_negative", F.col("sales") < 0),
        ("quantity_positive", F.col("quantity") <= 0),
        ("discount_range", (F.col("discount") < 0) | (F.col("discount") > 1)),
    ]


def check_unique_keys(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    parts = [duplicate_keys(tables[t], [k]).select(
        F.lit(t).alias("table_name"), F.lit(k).alias("key_column"),
        F.col(k).cast("string").alias("key_value"), "occurrences") for t, k in keys]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame], relations=FOREIGN_KEYS) -> DataFrame:
    parts = []
    for child, ccol, parent, pcol in relations:
        counts = orphan_counts(tables[child].select(ccol), tables[parent], ccol, pcol)
        parts.append(counts.select(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
            "child_rows", "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, parts)


def check_rules(rows: DataFrame, rules=None) -> DataFrame:
    flagged = with_problems(rows, rules or sales_rules(), "failed_rules")
    return flagged.where(F.size("failed_rules") > 0).select("row_id", "failed_rules")


def check_domains(tables: dict[str, DataFrame], domains=DOMAINS) -> DataFrame:
    parts = [domain_violations(tables[t], F.col(expr), allowed).select(
        F.lit(t).alias("table_name"), F.lit(name).alias("column_name"), "bad_value", "rows")
        for t, expr, name, allowed in domains]
    return reduce(DataFrame.unionByName, parts)


CHECK_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'not_null' AS rule, count_if({c} IS NULL) AS violations "
     f"FROM trade_deals" for c in ["contract_num", "agreement_num", "deal_date", "bl_num",
                                   "invoice", "product", "package_kg", "places", "price"]]
    + ["SELECT 'places', 'in_range', count_if(places IS NOT NULL AND "
       "TRY_CAST(places AS INTEGER) IS NULL) FROM trade_deals",
       "SELECT 'price', 'in_range', count_if(price IS NOT NULL AND "
       "TRY_CAST(price AS DECIMAL(19,2)) IS NULL) FROM trade_deals"])

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, "
    f"count(*) AS occurrences FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in UNIQUE_KEYS)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, (SELECT count(*) FROM {c}) AS child_rows, "
    f"count(*) AS orphan_rows, count(DISTINCT {cc}) AS orphan_keys FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in FOREIGN_KEYS)

CHECK_RULES_SQL = """
SELECT row_id, list_filter([
    CASE WHEN sales < 0 THEN 'sales_non_negative' END,
    CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
    CASE WHEN discount < 0 OR discount > 1 THEN 'discount_range' END],
  lambda x: x IS NOT NULL) AS failed_rules
FROM superstore_rows
WHERE sales < 0 OR quantity <= 0 OR discount < 0 OR discount > 1
"""

CHECK_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{name}' AS column_name, {expr} AS bad_value, count(*) AS rows "
    f"FROM {t} WHERE {expr} IS NOT NULL AND {expr} NOT IN "
    f"({', '.join(repr(v) for v in allowed)}) GROUP BY {expr}"
    for t, expr, name, allowed in DOMAINS)


def _tables(spark: SparkSession, src: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, src, n) for n in set(names)}


def run_check_columns(spark: SparkSession, src: str) -> DataFrame:
    return check_columns(read_table(spark, src, "trade_deals"), EXPORT_LEDGER_SPEC)


def run_check_unique_keys(spark: SparkSession, src: str) -> DataFrame:
    return check_unique_keys(_tables(spark, src, [t for t, _ in UNIQUE_KEYS]))


def run_check_foreign_keys(spark: SparkSession, src: str) -> DataFrame:
    names = [r[0] for r in FOREIGN_KEYS] + [r[2] for r in FOREIGN_KEYS]
    return check_foreign_keys(_tables(spark, src, names))


def run_check_rules(spark: SparkSession, src: str) -> DataFrame:
    return check_rules(read_table(spark, src, "superstore_rows"))


def run_check_domains(spark: SparkSession, src: str) -> DataFrame:
    return check_domains(_tables(spark, src, [d[0] for d in DOMAINS]))
