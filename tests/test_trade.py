import pytest

from quarry.plans import trade as T
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (T.run_load_bills_of_lading, T.LOAD_BILLS_OF_LADING_SQL),
    (T.run_route_by_operation, T.ROUTE_BY_OPERATION_SQL),
    (T.run_total_products, T.TOTAL_PRODUCTS_SQL),
    (T.run_output_by_vessel, T.OUTPUT_BY_VESSEL_SQL),
    (T.run_top_export_clients, T.TOP_EXPORT_CLIENTS_SQL),
    (T.run_top_domestic_buyer, T.TOP_DOMESTIC_BUYER_SQL),
    (T.run_samples_by_package, T.SAMPLES_BY_PACKAGE_SQL),
    (T.run_counterparty_summary, T.COUNTERPARTY_SUMMARY_SQL),
    (T.run_stock_balance, T.STOCK_BALANCE_SQL),
    (T.run_vessel_comparison, T.VESSEL_COMPARISON_SQL),
    (T.run_bill_number_parts, T.BILL_NUMBER_PARTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_bill_number_parts_malformed(spark):
    df = spark.createDataFrame([(1, "SVRD-12C"), (2, "svrd-1C"), (3, None), (4, "SVRD-C"),
                                (5, "SVRD-1CC")], "bill_id bigint, conosament string")
    out = {r.bill_id: r for r in T.bill_number_parts(df).collect()}
    assert out[1].valid and out[1].invoice_number == 12 and out[1].company_letter == "C"
    assert [out[i].valid for i in (2, 3, 4, 5)] == [False] * 4
    assert out[2].vessel_code is None


def test_route_is_order_independent(spark):
    bills = spark.read.parquet(f"{data_dir('sf0.001')}/bills_of_lading.parquet")
    a = sorted(T.route_by_operation(bills).collect())
    b = sorted(T.route_by_operation(bills.unionByName(bills).orderBy("bill_id", ascending=False)).collect())
    assert a == b


def test_total_products_sql_function(spark):
    bills = spark.read.parquet(f"{data_dir('odd')}/bills_of_lading.parquet")
    T.register_total_products_function(spark, bills)
    via_sql = sorted(spark.sql("SELECT * FROM total_products()").collect())
    assert via_sql == sorted(T.total_products(bills).collect())


def test_route_stream_adds_each_triple_once(spark, scratch_dir):
    from quarry.sources.tables import SCHEMAS
    bills = spark.read.parquet(f"{data_dir('sf0.001')}/bills_of_lading.parquet")
    bills.write.parquet(f"{scratch_dir}/in/1")
    bills.limit(50).write.parquet(f"{scratch_dir}/in/2")
    stream = (spark.readStream.schema(SCHEMAS["bills_of_lading"]).option("maxFilesPerTrigger", 1)
                   .parquet(f"{scratch_dir}/in/*"))
    T.route_stream(stream, f"{scratch_dir}/holders", f"{scratch_dir}/ck")
    held = spark.read.parquet(f"{scratch_dir}/holders").drop("batch")
    assert sorted(held.collect()) == sorted(T.route_by_operation(bills).collect())
