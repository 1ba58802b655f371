import datetime as dt
import decimal

import pytest

from quarry.operators.quality import QualityError
from quarry.plans import vault as V
from quarry.sources.catalog import BucketedTables
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (V.run_load_hubs, V.LOAD_HUBS_SQL),
    (V.run_load_sales_link, V.LOAD_SALES_LINK_SQL),
    (V.run_load_satellites, V.LOAD_SATELLITES_SQL),
    (V.run_satellite_as_of, V.SATELLITE_AS_OF_SQL),
    (V.run_vault_sales_view, V.VAULT_SALES_VIEW_SQL),
    (V.run_vault_sales_as_of, V.VAULT_SALES_AS_OF_SQL),
    (V.run_build_sales_vault, V.BUILD_SALES_VAULT_SQL),
    (V.run_vault_sales_by_segment_region, V.VAULT_SALES_BY_SEGMENT_REGION_SQL),
    (V.run_vault_sales_history, V.VAULT_SALES_HISTORY_SQL),
    (V.run_vault_link_churn, V.VAULT_LINK_CHURN_SQL),
    (V.run_order_shipping_changes, V.ORDER_SHIPPING_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


SCHEMA = ("row_id bigint, load_ts timestamp_ntz, record_source string, order_id string, "
          "ship_mode string, segment string, country string, city string, state string, "
          "postal_code string, region string, category string, sub_category string, "
          "sales decimal(15,4), quantity int, discount decimal(5,3), profit decimal(15,3)")


def _row(i, load, mode, postal):
    d = decimal.Decimal
    return (i, load, "src", " so-1 ", mode, "Consumer", "US", "Town", "State", postal, "West",
            "Furniture", "Chairs", d("10"), 1, d("0"), d("1"))


def test_satellite_a_b_a_keeps_three_versions(spark, scratch_dir):
    loads = [dt.datetime(2024, m, 1) for m in (2, 4, 6)]
    rows = [_row(1, loads[0], "A", None), _row(2, loads[1], "B", None), _row(3, loads[2], "A", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    vault = V.build_vault(df, scratch_dir + "/v", per_load=True)
    ship = vault["satellites"].where("satellite = 's_order_shipping'").orderBy("load_date_ts")
    assert [r.ship_mode for r in ship.collect()] == ["A", "B", "A"]
    geo = vault["satellites"].where("satellite = 's_geography'").collect()
    assert len(geo) == 1  # NULL postal code equals NULL in every load
    hubs = vault["hubs"].where("hub = 'order'").collect()
    assert [(h.business_key, h.load_date_ts) for h in hubs] == [("SO-1", loads[0])]


def test_reapplying_a_load_adds_nothing(spark, scratch_dir):
    rows = [_row(1, dt.datetime(2024, 2, 1), "A", "1"), _row(2, dt.datetime(2024, 2, 1), "A", "1")]
    staged = V.stage(spark.createDataFrame(rows, SCHEMA))
    hubs = V.load_hubs(staged)
    sats = V.load_satellites(staged)
    assert V.load_hubs(staged, hubs).count() == 0
    assert V.load_satellites(staged, sats).count() == 0


def test_per_load_equals_one_pass(spark, scratch_dir):
    rows = spark.read.parquet(f"{data_dir('odd')}/superstore_rows.parquet")
    a = V.build_vault(rows, scratch_dir + "/a")
    b = V.build_vault(rows, scratch_dir + "/b", per_load=True)
    for k in ("hubs", "link", "satellites"):
        assert sorted(a[k].collect()) == sorted(b[k].collect())


def _report(df):
    return {(r.table_name, r.load_date_ts.month): (r.rows_added, r.total_rows) for r in df.collect()}


def test_vault_continues_where_it_was_left(spark, scratch_dir):
    rows = [_row(1, dt.datetime(2024, 2, 1), "A", "1"), _row(2, dt.datetime(2024, 4, 1), "B", "1"),
            (*_row(3, dt.datetime(2024, 4, 1), "B", "1")[:13], decimal.Decimal("-1"), 1, decimal.Decimal("0"), decimal.Decimal("1"))]
    lines = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(QualityError):
        V.build_sales_vault(lines, f"{scratch_dir}/strict", strict=True)
    first = _report(V.build_sales_vault(lines.where("row_id = 1"), f"{scratch_dir}/v"))
    assert first["s_order_shipping", 2] == first["l_sales", 2] == (1, 1) and first["quarantine", 2] == (0, 0)
    for table in ("h_order", "s_order_shipping"):  # a later session only has the files
        spark.sql(f"DROP TABLE {BucketedTables(spark, f'{scratch_dir}/v', 4, 'load_date').prefix}_{table}")
    second = _report(V.build_sales_vault(lines, f"{scratch_dir}/v"))
    assert second["s_order_shipping", 4] == (1, 2) and second["h_order", 4] == (0, 1) and second["quarantine", 4] == (1, 1)
    assert {added for added, _ in _report(V.build_sales_vault(lines, f"{scratch_dir}/v")).values()} == {0}


def test_joins_on_the_stored_key_move_no_rows(spark, scratch_dir):
    vault = V.build_vault(spark.createDataFrame([_row(1, dt.datetime(2024, 2, 1), "A", "1")], SCHEMA), f"{scratch_dir}/v")
    metrics = vault["satellites"].where("satellite = 's_sales_metrics'").groupBy("hash_key").agg({"sales": "max"})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = vault["link"].join(metrics, vault["link"].link_hash == metrics.hash_key)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_sales_report_moves_no_links_to_their_places(spark, scratch_dir):
    load = dt.datetime(2024, 2, 1)
    town, unknown = _row(1, load, "A", "1"), _row(2, load, "A", None)
    rows = [town, town, (*unknown[:6], None, None, None, None, None, *unknown[11:]), (*_row(3, load, "A", "1")[:3], None, *town[4:])]
    report = V.sales_by_segment_region(V.vault_sales_view(*V.build_vault(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/v").values()))
    assert "hashpartitioning(hk_geography" not in report._jdf.queryExecution().executedPlan().toString()
    assert {(r.region, int(r.sales), r.links, r.orders) for r in report.collect()} == {("West", 30, 2, 2), (None, 10, 1, 1)}


def test_missing_parent_is_found(spark, scratch_dir):
    lines = spark.createDataFrame([_row(1, dt.datetime(2024, 2, 1), "A", "1")], SCHEMA)
    V.build_vault(lines, f"{scratch_dir}/v")
    tables = BucketedTables(spark, f"{scratch_dir}/v", V.BUCKETS, "load_date")
    tables.append("s_geography", tables.read("s_geography").withColumn("hash_key", V.F.lit("unknown")), "hash_key")
    assert {(r.child, r.missing) for r in V.missing_parents(tables).collect() if r.missing} == {("s_geography.hash_key", 1)}
