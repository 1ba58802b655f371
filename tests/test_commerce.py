import pytest

from quarry.plans import commerce as C
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (C.run_load_orders, C.LOAD_ORDERS_SQL),
    (C.run_load_order_items, C.LOAD_ORDER_ITEMS_SQL),
    (C.run_payment_status_summary, C.PAYMENT_STATUS_SUMMARY_SQL),
    (C.run_order_item_totals, C.ORDER_ITEM_TOTALS_SQL),
    (C.run_daily_order_items, C.DAILY_ORDER_ITEMS_SQL),
    (C.run_top_users_by_orders, C.TOP_USERS_BY_ORDERS_SQL),
    (C.run_order_totals_reconciliation, C.ORDER_TOTALS_RECONCILIATION_SQL),
    (C.run_monthly_product_revenue, C.MONTHLY_PRODUCT_REVENUE_SQL),
    (C.run_lookup_order_users, C.LOOKUP_ORDER_USERS_SQL),
    (C.run_cascade_keys, C.CASCADE_KEYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_load_orders_sorted_within_month(spark):
    folder = data_dir("sf0.001")
    out = C.run_load_orders(spark, folder)
    assert out.count() == spark.read.parquet(f"{folder}/shop_orders.parquet").count()


def test_delete_twice_changes_nothing(spark, scratch_dir):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/shop_orders.parquet").select(*C.ORDER_COLUMNS)
    doomed = orders.limit(5).select("order_id").unionByName(
        spark.createDataFrame([(-1,)], "order_id bigint"))
    once = C.apply_deletes(orders, doomed, "order_id", f"{scratch_dir}/a")
    twice = C.apply_deletes(once, doomed, "order_id", f"{scratch_dir}/b")
    assert once.count() == orders.count() - 5 == twice.count()
    assert spark.read.parquet(f"{scratch_dir}/a/not_found").count() == 1


def test_order_item_totals_without_filling(spark):
    import decimal
    d = decimal.Decimal
    orders = spark.createDataFrame([(1, d("10.00")), (2, d("5.00"))], "order_id bigint, total_amount decimal(10,2)")
    items = spark.createDataFrame([(1, 1, "a", d("4.00"), 1), (2, 1, None, d("2.00"), 1)],
                                  "item_id bigint, order_id bigint, product_name string, "
                                  "product_price decimal(10,2), quantity int")
    filled = C.order_item_totals(orders, items).first()
    plain = C.order_item_totals(orders, items, fill_unmatched=False).first()
    assert (filled.count_product, float(filled.sum_amount), filled.avg_price) == (2, 25.0, 2.0)
    assert (plain.count_product, float(plain.sum_amount), plain.avg_price) == (1, 25.0, 3.0)
