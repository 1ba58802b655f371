import pytest
from pyspark.sql import functions as F

from quarry.plans import payments as P
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (P.run_load_transactions, P.LOAD_TRANSACTIONS_SQL),
    (P.run_currency_totals, P.CURRENCY_TOTALS_SQL),
    (P.run_fraud_summary, P.FRAUD_SUMMARY_SQL),
    (P.run_daily_transactions, P.DAILY_TRANSACTIONS_SQL),
    (P.run_transaction_log_summary, P.TRANSACTION_LOG_SUMMARY_SQL),
    (P.run_fraud_by_log_category, P.FRAUD_BY_LOG_CATEGORY_SQL),
    (P.run_hot_user_daily_spend, P.HOT_USER_DAILY_SPEND_SQL),
    (P.run_profile_load, P.PROFILE_LOAD_SQL),
    (P.run_load_transaction_logs, P.LOAD_TRANSACTION_LOGS_SQL),
    (P.run_assign_sequence, P.ASSIGN_SEQUENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_approx_trim_amounts_rank_bounds(spark):
    folder = data_dir("sf0.01")
    out = P.run_approx_trim_amounts(spark, folder)
    tx = P.dedup_transactions(spark.read.parquet(f"{folder}/card_transactions.parquet"))
    amounts = sorted(float(r.amount) for r in tx.where("amount IS NOT NULL").collect())
    n = len(amounts)
    lo, hi = (float(x) for x in out.select("lo", "hi").first())
    rank_lo = sum(a < lo for a in amounts)
    rank_hi = sum(a < hi for a in amounts)
    assert abs(rank_lo - 0.05 * n) <= 0.005 * n + 1
    assert abs(rank_hi - 0.95 * n) <= 0.005 * n + 1
    kept = {r.transaction_id for r in out.collect()}
    expected = {r.transaction_id for r in tx.where("amount IS NOT NULL").collect()
                if lo < float(r.amount) < hi}
    assert kept == expected


def test_approx_daily_active_payers_within_error(spark):
    folder = data_dir("sf0.01")
    out = {r.activity_date: r for r in P.run_approx_daily_active_payers(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/card_transactions.parquet").where("transaction_date IS NOT NULL")
    exact = (raw.groupBy(F.to_date("transaction_date").alias("d"))
                .agg(F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect())
    assert len(exact) == len(out)
    for r in exact:
        got = out[r.d]
        assert got.transactions == r.n
        assert abs(got.users_approx - r.u) <= 0.05 * r.u
        assert r.u == 0 or got.users_approx > 0


def test_dedup_prefers_latest_then_greater_amount(spark):
    import datetime as dt
    import decimal
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, 1, decimal.Decimal("5.00"), "usd", t1, 0, t1),
            (1, 1, decimal.Decimal("7.00"), "usd", t1, 0, t2),
            (1, 1, None, "usd", t1, 0, t2),
            (2, None, decimal.Decimal("1.00"), " eur", None, 3, t1)]
    df = spark.createDataFrame(rows, "transaction_id bigint, user_id bigint, amount decimal(10,2), "
                               "currency string, transaction_date timestamp_ntz, is_fraud int, "
                               "received_at timestamp_ntz")
    out = {r.transaction_id: r for r in P.clean_transactions(df).collect()}
    assert out[1].amount == decimal.Decimal("7.00") and out[1].currency == "USD"
    assert out[1].problems == []
    assert out[2].problems == ["null_user", "null_date", "bad_fraud_flag"]


def test_log_summary_most_frequent_option(spark):
    tx = spark.createDataFrame([(1,)], "transaction_id bigint")
    logs = spark.createDataFrame([(1, 1, "b"), (2, 1, "a"), (3, 1, "a"), (4, 1, "c")],
                                 "log_id bigint, transaction_id bigint, category string")
    assert P.transaction_log_summary(tx, logs).first().frequent_category == "c"
    assert P.transaction_log_summary(tx, logs, most_frequent=True).first().frequent_category == "a"


def test_profile_estimates_close_to_exact(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/card_transactions.parquet")
    exact = {r.column_name: r for r in P.profile_table(raw).collect()}
    approx = {r.column_name: r for r in P.profile_table(raw, exact=False).collect()}
    for name, r in exact.items():
        assert approx[name].null_count == r.null_count
        assert abs(approx[name].distinct_count - r.distinct_count) <= 0.05 * r.distinct_count + 1
