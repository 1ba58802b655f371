"""Card transactions and their logs: loading, cleaning and analytics.

Raw card transactions arrive in arrival order with repeats, re-sends of an id
with a changed amount, late rows, dirty currencies and one user holding about
a tenth of all rows. Loading keeps one row per ``transaction_id`` (latest
``received_at``, then greater amount) and flags rule breaks; every report
reads that deduplicated table. All aggregations combine map-side, so the hot
user is reduced on every executor before the shuffle.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import count_if, exact_mean, norm_lower, norm_upper
from quarry.operators.dedup import latest_per_key
from quarry.operators.quality import split_clean, with_problems
from quarry.operators.quantiles import trim_quantiles
from quarry.operators.sequence import with_position
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table


# Currencies a card transaction may carry, and those the currency report totals.
VALID_CURRENCIES = ["USD", "EUR", "RUB", "GBP"]
REPORTED_CURRENCIES = ["USD", "EUR", "RUB"]

TX_COLUMNS = ["transaction_id", "user_id", "amount", "currency", "transaction_date", "is_fraud",
              "received_at"]


# Order that picks the surviving copy of a transaction id: latest arrival, then
# greater amount; copies that still tie are split by the remaining columns so
# the choice never depends on file order.
TX_SURVIVOR_ORDER = ["received_at", "amount", "transaction_date", "user_id", "currency", "is_fraud"]


def dedup_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction_id: latest received_at wins, then the greater amount (NULL lowest)."""
    return latest_per_key(raw.select(*TX_COLUMNS), ["transaction_id"], TX_SURVIVOR_ORDER)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Deduplicated transactions with normalised currency and the names of broken rules."""
    tx = dedup_transactions(raw).withColumn("currency", norm_upper("currency"))
    rules = [
        ("null_user", F.col("user_id").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("bad_currency", F.col("currency").isNull() | ~F.col("currency").isin(VALID_CURRENCIES)),
        ("null_date", F.col("transaction_date").isNull()),
        ("bad_fraud_flag", F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0, 1)),
    ]
    return with_problems(tx, rules)


DEDUP_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, amount, currency, transaction_date, is_fraud, received_at
FROM card_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY received_at DESC, amount DESC NULLS LAST,
                                    transaction_date DESC NULLS LAST, user_id DESC NULLS LAST,
                                    currency DESC NULLS LAST, is_fraud DESC NULLS LAST) = 1
"""

LOAD_TRANSACTIONS_SQL = """
WITH t AS (SELECT transaction_id, user_id, amount, upper(trim(currency)) AS currency,
                  transaction_date, is_fraud, received_at
           FROM (""" + DEDUP_TRANSACTIONS_SQL + """) d)
SELECT *, list_filter([
    CASE WHEN user_id IS NULL THEN 'null_user' END,
    CASE WHEN amount IS NULL THEN 'null_amount' END,
    CASE WHEN currency IS NULL OR currency NOT IN ('USD', 'EUR', 'RUB', 'GBP') THEN 'bad_currency' END,
    CASE WHEN transaction_date IS NULL THEN 'null_date' END,
    CASE WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'bad_fraud_flag' END
  ], lambda x: x IS NOT NULL) AS problems
FROM t
"""


def load_transactions(raw: DataFrame, out: str) -> DataFrame:
    """Write the clean and quarantined transaction tables and a load report under ``out``.

    Returns every deduplicated row with its problems, read back from storage.
    """
    # Rows are counted while they are written, so no table is read again for the report.
    read, kept = Observation("rows read"), Observation("rows kept")
    counted = clean_transactions(raw.observe(read, F.count(F.lit(1)).alias("n"))).observe(
        kept, F.count(F.lit(1)).alias("n"), count_if(F.size("problems") == 0).alias("clean"))
    loaded = persist(counted, f"{out}/loaded")
    clean, quarantine = split_clean(loaded)
    clean.write.mode("overwrite").parquet(f"{out}/transactions")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    rows, good = kept.get["n"], kept.get["clean"]
    report = raw.sparkSession.createDataFrame(
        [(read.get["n"], rows, good, rows - good, read.get["n"] - rows)],
        "rows_read bigint, rows_kept bigint, clean_rows bigint, quarantined_rows bigint, repeats_dropped bigint")
    report.write.mode("overwrite").parquet(f"{out}/load_report")
    return loaded


def currency_totals(tx: DataFrame) -> DataFrame:
    """Sum of amounts for each of USD, EUR and RUB present (normalised currency)."""
    return (tx.withColumn("currency", norm_upper("currency"))
              .where(F.col("currency").isin(REPORTED_CURRENCIES))
              .groupBy("currency").agg(F.sum("amount").alias("total_amount")))


def fraud_summary(tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per is_fraud value (NULL its own row)."""
    return tx.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        exact_mean("amount").alias("avg_amount"))


def daily_transactions(tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per calendar day of transaction_date."""
    return (tx.withColumn("transaction_date", F.to_date("transaction_date"))
              .groupBy("transaction_date").agg(
                  F.count(F.lit(1)).alias("transaction_count"),
                  F.sum("amount").alias("total_amount"),
                  exact_mean("amount").alias("avg_amount")))


def transaction_log_summary(tx: DataFrame, logs: DataFrame,
                            most_frequent: bool = False) -> DataFrame:
    """Per transaction: number of logs and the greatest category (code-point order).

    With ``most_frequent`` the category is the most frequent one instead
    (ties to the smallest, so the answer is repeatable). Logs are aggregated
    per transaction first, so the join is one-to-one.
    """
    category = (F.mode("category", deterministic=True) if most_frequent
                else F.max("category"))
    per_tx = (logs.where(F.col("transaction_id").isNotNull())
                  .groupBy("transaction_id")
                  .agg(F.count("log_id").alias("total_log_count"),
                       category.alias("frequent_category")))
    return (tx.select("transaction_id").join(per_tx, "transaction_id", "left")
              .select("transaction_id",
                      F.coalesce("total_log_count", F.lit(0)).alias("total_log_count"),
                      "frequent_category"))


def fraud_by_log_category(tx: DataFrame, logs: DataFrame) -> DataFrame:
    """Share of fraudulent transactions among those logged under each category."""
    pairs = (logs.select(norm_lower("category").alias("category"), "transaction_id")
                 .where(F.col("category").isNotNull() & F.col("transaction_id").isNotNull())
                 .distinct())
    return (pairs.join(tx.select("transaction_id", "is_fraud"), "transaction_id")
                 .groupBy("category")
                 .agg(F.count(F.lit(1)).alias("transactions"),
                      count_if(F.col("is_fraud") == 1).alias("fraud_transactions"))
                 .withColumn("fraud_rate",
                             F.col("fraud_transactions").cast("double") / F.col("transactions")))


def hot_user_daily_spend(tx: DataFrame) -> DataFrame:
    """Per user and day: transactions, positive spend, refunds and distinct currencies."""
    amount = F.col("amount")
    return (tx.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
              .withColumn("activity_date", F.to_date("transaction_date"))
              .groupBy("user_id", "activity_date")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0))
                   .cast("decimal(20,2)").alias("spend"),
                   F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0))
                   .cast("decimal(20,2)").alias("refunds"),
                   F.count_distinct(norm_upper("currency")).alias("currencies")))


def approx_trim_amounts(tx: DataFrame, lo_q: float = 0.05, hi_q: float = 0.95,
                        accuracy: int = 10_000) -> DataFrame:
    """Transactions whose amount lies strictly between approximate quantiles of all amounts.

    The cut points come from one ``percentile_approx`` pass (a mergeable
    sketch) and the filter compares with them as constants.
    """
    amounts = tx.where(F.col("amount").isNotNull()).select("transaction_id", "amount")
    kept, lo, hi = trim_quantiles(amounts, "amount", lo_q, hi_q, approx=True, accuracy=accuracy)
    return kept.select("transaction_id", "amount", lo.cast("decimal(10,2)").alias("lo"),
                       hi.cast("decimal(10,2)").alias("hi"))


def approx_daily_active_payers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: approximate distinct paying users (HyperLogLog++) and exact row count."""
    return (raw.where(F.col("transaction_date").isNotNull())
               .withColumn("activity_date", F.to_date("transaction_date"))
               .groupBy("activity_date")
               .agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"),
                    F.count(F.lit(1)).alias("transactions")))


def profile_table(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per column: type, position, row count, NULL count and distinct non-NULL values.

    All counts come from one aggregation over the table. Exact distinct counts
    make Spark expand the rows once per column before the shuffle; with
    ``exact=False`` they are HyperLogLog estimates merged map-side instead.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        distinct = (F.count_distinct(F.col(f.name)) if exact
                    else F.approx_count_distinct(F.col(f.name), rsd))
        aggs.append(distinct.alias(f"_d{i}"))
    stats = df.agg(*aggs)
    parts = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', {i + 1}, _n{i}, _d{i}"
                      for i, f in enumerate(fields))
    return stats.selectExpr(
        "_rows", f"stack({len(fields)}, {parts}) AS (column_name, data_type, position, "
                 "null_count, distinct_count)").select(
        "column_name", "data_type", F.col("position").cast("int").alias("position"),
        F.col("_rows").alias("row_count"), "null_count", "distinct_count")


def load_transaction_logs(logs: DataFrame, tx: DataFrame) -> DataFrame:
    """Logs with trimmed category and an orphan flag for unknown transactions."""
    known = tx.select("transaction_id").distinct().withColumn("_known", F.lit(True))
    return (logs.withColumn("category", F.trim("category"))
                .join(known, "transaction_id", "left")
                .withColumn("orphan", F.col("transaction_id").isNotNull()
                            & F.col("_known").isNull())
                .select("log_id", "transaction_id", "category", "comment", "log_timestamp",
                        "orphan"))


def assign_sequence(logs: DataFrame, high_water: int) -> DataFrame:
    """Consecutive numbers after ``high_water`` in (log_timestamp, log_id) order."""
    numbered = with_position(logs.select("log_id", "log_timestamp"), ["log_timestamp", "log_id"],
                             "seq")
    top = high_water + numbered.count()
    return numbered.select("log_id", (F.col("seq") + F.lit(high_water)).alias("seq"),
                           F.lit(top).cast("bigint").alias("new_high_water"))


CURRENCY_TOTALS_SQL = """
SELECT upper(trim(currency)) AS currency, sum(amount) AS total_amount
FROM (""" + DEDUP_TRANSACTIONS_SQL + """) t
WHERE upper(trim(currency)) IN ('USD', 'EUR', 'RUB')
GROUP BY 1
"""

FRAUD_SUMMARY_SQL = """
SELECT is_fraud, count(*) AS transaction_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount
FROM (""" + DEDUP_TRANSACTIONS_SQL + """) t GROUP BY is_fraud
"""

DAILY_TRANSACTIONS_SQL = """
SELECT CAST(transaction_date AS DATE) AS transaction_date, count(*) AS transaction_count,
       sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM (""" + DEDUP_TRANSACTIONS_SQL + """) t GROUP BY 1
"""

TRANSACTION_LOG_SUMMARY_SQL = """
SELECT t.transaction_id, count(l.log_id) AS total_log_count, max(l.category) AS frequent_category
FROM (""" + DEDUP_TRANSACTIONS_SQL + """) t
LEFT JOIN transaction_logs l ON l.transaction_id = t.transaction_id
GROUP BY t.transaction_id
"""

FRAUD_BY_LOG_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT lower(trim(category)) AS category, transaction_id
           FROM transaction_logs WHERE category IS NOT NULL AND transaction_id IS NOT NULL)
SELECT p.category, count(*) AS transactions, count_if(t.is_fraud = 1) AS fraud_transactions,
       count_if(t.is_fraud = 1) / count(*) AS fraud_rate
FROM p JOIN (""" + DEDUP_TRANSACTIONS_SQL + """) t ON t.transaction_id = p.transaction_id
GROUP BY p.category
"""

HOT_USER_DAILY_SPEND_SQL = """
SELECT user_id, CAST(transaction_date AS DATE) AS activity_date, count(*) AS transactions,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(20,2)) AS spend,
       CAST(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(20,2)) AS refunds,
       count(DISTINCT upper(trim(currency))) AS currencies
FROM (""" + DEDUP_TRANSACTIONS_SQL + """) t
WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""

PROFILE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, {i + 1} AS position, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count "
    f"FROM card_transactions"
    for i, (c, t) in enumerate([
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("amount", "decimal(10,2)"),
        ("currency", "string"), ("transaction_date", "timestamp_ntz"), ("is_fraud", "int"),
        ("received_at", "timestamp_ntz")]))

LOAD_TRANSACTION_LOGS_SQL = """
SELECT log_id, transaction_id, trim(category) AS category, comment, log_timestamp,
       (transaction_id IS NOT NULL AND transaction_id NOT IN
          (SELECT transaction_id FROM card_transactions WHERE transaction_id IS NOT NULL)) AS orphan
FROM transaction_logs
"""

ASSIGN_SEQUENCE_SQL = """
SELECT log_id, 1000000 + row_number() OVER (ORDER BY log_timestamp, log_id) AS seq,
       1000000 + count(*) OVER () AS new_high_water
FROM transaction_logs
"""


# ---------------------------------------------------------------- jobs

def _raw(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "card_transactions")


def _tx(spark: SparkSession, src: str) -> DataFrame:
    return dedup_transactions(_raw(spark, src))


def run_load_transactions(spark: SparkSession, src: str) -> DataFrame:
    """Typed, deduplicated load with clean table, quarantine and load report."""
    return load_transactions(_raw(spark, src), run_folder(spark, "load_transactions"))


def run_currency_totals(spark: SparkSession, src: str) -> DataFrame:
    return currency_totals(_tx(spark, src))


def run_fraud_summary(spark: SparkSession, src: str) -> DataFrame:
    return fraud_summary(_tx(spark, src))


def run_daily_transactions(spark: SparkSession, src: str) -> DataFrame:
    return daily_transactions(_tx(spark, src))


def run_transaction_log_summary(spark: SparkSession, src: str) -> DataFrame:
    return transaction_log_summary(_tx(spark, src), read_table(spark, src, "transaction_logs"))


def run_fraud_by_log_category(spark: SparkSession, src: str) -> DataFrame:
    return fraud_by_log_category(_tx(spark, src), read_table(spark, src, "transaction_logs"))


def run_hot_user_daily_spend(spark: SparkSession, src: str) -> DataFrame:
    return hot_user_daily_spend(_tx(spark, src))


def run_approx_trim_amounts(spark: SparkSession, src: str) -> DataFrame:
    return approx_trim_amounts(_tx(spark, src))


def run_approx_daily_active_payers(spark: SparkSession, src: str) -> DataFrame:
    return approx_daily_active_payers(_raw(spark, src))


def run_profile_load(spark: SparkSession, src: str) -> DataFrame:
    """Profile the raw card transactions and print a small sample for the operator."""
    raw = _raw(spark, src)
    raw.show(5)
    return profile_table(raw)


def run_load_transaction_logs(spark: SparkSession, src: str) -> DataFrame:
    """Load the logs, write the table and record the number of orphan logs."""
    out = run_folder(spark, "load_transaction_logs")
    loaded = persist(load_transaction_logs(read_table(spark, src, "transaction_logs"),
                                           _raw(spark, src)), f"{out}/transaction_logs")
    (loaded.agg(count_if(F.col("orphan")).alias("orphan_logs"))
           .write.mode("overwrite").parquet(f"{out}/orphan_report"))
    return loaded


def run_assign_sequence(spark: SparkSession, src: str, high_water: int = 1_000_000) -> DataFrame:
    """Number the logs after the stored high-water mark and store the new mark."""
    out = run_folder(spark, "assign_sequence")
    numbered = persist(assign_sequence(read_table(spark, src, "transaction_logs"), high_water),
                       f"{out}/sequence")
    numbered.select("new_high_water").limit(1).write.mode("overwrite").parquet(f"{out}/high_water")
    return numbered
