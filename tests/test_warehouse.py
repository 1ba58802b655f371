import datetime as dt

import pytest
from pyspark.sql import Row

from quarry.plans import warehouse as W
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (W.run_migrate_sessions, W.MIGRATE_SESSIONS_SQL, ()),
    (W.run_migrate_tickets, W.MIGRATE_TICKETS_SQL, ()),
    (W.run_migrate_price_history, W.MIGRATE_PRICE_HISTORY_SQL, ()),
    (W.run_user_activity_mart, W.USER_ACTIVITY_MART_SQL, ("last_updated",)),
    (W.run_support_efficiency_mart, W.SUPPORT_EFFICIENCY_MART_SQL, ("last_updated",)),
    (W.run_product_price_mart, W.PRODUCT_PRICE_MART_SQL, ("last_updated",)),
    (W.run_user_activity_totals, W.USER_ACTIVITY_TOTALS_SQL, ()),
    (W.run_device_totals, W.DEVICE_TOTALS_SQL, ()),
    (W.run_top_active_users, W.TOP_ACTIVE_USERS_SQL, ()),
    (W.run_query_user_activity, W.QUERY_USER_ACTIVITY_SQL, ()),
    (W.run_support_totals, W.SUPPORT_TOTALS_SQL, ()),
    (W.run_support_issue_report, W.SUPPORT_ISSUE_REPORT_SQL, ()),
    (W.run_query_product_prices, W.QUERY_PRODUCT_PRICES_SQL, ()),
    (W.run_session_action_funnel, W.SESSION_ACTION_FUNNEL_SQL, ()),
    (W.run_ticket_message_stats, W.TICKET_MESSAGE_STATS_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, drop):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql, drop=drop)


def test_support_bands_edges(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [Row(ticket_id=str(i), user_id=1, status=s, issue_type="billing", messages=None,
                created_at=t0, updated_at=(t0 + dt.timedelta(hours=h)) if h is not None else None)
            for i, (s, h) in enumerate([("open", 23.5), ("closed", 24), ("resolved", 48),
                                        ("on_hold", 48.01), ("open", None)])]
    df = spark.createDataFrame(rows, "ticket_id string, user_id bigint, status string, "
                               "issue_type string, messages array<struct<sender:string,"
                               "text:string,timestamp:timestamp_ntz>>, created_at timestamp_ntz, "
                               "updated_at timestamp_ntz")
    r = W.support_efficiency_mart(df).collect()[0]
    assert r.total_tickets == 5
    assert (r.open_tickets, r.closed_tickets) == (2, 2)
    bands = r.response_time_distribution
    assert (bands.under_24h, bands.h_24_to_48, bands.over_48h) == (1, 2, 1)


def test_build_warehouse_reports_tables(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = W.run_build_warehouse(spark, folder).collect()
    names = {r.table_name for r in out}
    assert names == {"sessions", "tickets", "price_history", "users", "user_activity_mart",
                     "support_efficiency_mart", "product_price_mart"}
    assert all(r.row_count > 0 for r in out)
