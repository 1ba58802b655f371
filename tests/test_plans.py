"""Plan checks: filters and projections reach the scan, no unpartitioned window runs over
fact rows, and no Python runs outside the few steps that need it."""

import re

import pytest

from quarry.operators.dedup import latest_per_key
from quarry.plans import activity, commerce, payments, service, trade, warehouse
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FACT_JOBS = [
    payments.run_currency_totals, payments.run_hot_user_daily_spend,
    payments.run_transaction_log_summary, payments.run_fraud_by_log_category,
    activity.run_customer_activity_profile, activity.run_daily_activity_report,
    commerce.run_monthly_product_revenue, commerce.run_order_item_totals,
    trade.run_stock_balance, service.run_daily_service_report, service.run_score_requests,
    warehouse.run_user_activity_totals,
]


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_unpartitioned_window_and_no_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan, line
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(commerce.run_monthly_product_revenue(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "order_items" in line and "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(quantity)" in scan or "GreaterThan(quantity,0)" in scan
    report = _plan(service.run_daily_service_report(spark, data_dir("sf0.001")))
    scan = [line for line in report.splitlines() if "FileScan" in line][0]
    assert "payload" not in re.sub(r"Location: .*", "", scan)


def test_top_k_is_a_distributed_top_k(spark):
    plan = _plan(commerce.run_top_users_by_orders(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_latest_per_key_prefers_non_null_order(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (2, None, "c")], "k int, o int, v string")
    out = {r.k: r.v for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert out == {1: "b", 2: "c"}
