from decimal import Decimal

import pytest

from quarry.plans import deals as D
from quarry.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (D.run_build_bill_numbers, D.BUILD_BILL_NUMBERS_SQL),
    (D.run_repair_deal_bills, D.REPAIR_DEAL_BILLS_SQL),
    (D.run_load_trade_deals, D.LOAD_TRADE_DEALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_repair_by_invoice_product_and_package(spark):
    bills = spark.createDataFrame(
        [("SVRD-007A", "cod"), ("KORD-8B", "cod"), ("MLRD-8B", "cod"), ("bad-9", "cod")],
        "conosament string, production string").selectExpr("*", "cast(20 as decimal(8,2)) as package_kg")
    deals = spark.createDataFrame(
        [(1, "KORD-8B", "INV7"), (2, None, "INV7"), (3, "lost", "INV8"), (4, "lost", "INV9"), (5, None, "INV7 ")],
        "deal_id bigint, bl_num string, invoice string").selectExpr("*", "'cod' as product", "cast(20 as decimal(8,2)) as package_kg")
    found = {r.deal_id: (r.new_bl_num, r.status) for r in D.with_repaired_bills(deals, bills).collect()}
    assert found == {1: ("KORD-8B", "known"), 2: ("SVRD-007A", "repaired"), 3: ("lost", "ambiguous"),
                     4: ("lost", "unmatched"), 5: (None, "unmatched")}


def test_failing_instead_of_quarantine_writes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    checked = D.check_deals(read_table(spark, folder, "trade_deals"), read_table(spark, folder, "bills_of_lading"))
    with pytest.raises(ValueError, match="constraints"):
        D.write_deals(checked, f"{tmp_path}/deals", on_problem="fail")
    assert not (tmp_path / "deals").exists()


def test_ledger_holds_every_deal_once_and_is_replaced(spark, tmp_path):
    folder = data_dir("sf0.001")
    bills, deals = read_table(spark, folder, "bills_of_lading"), read_table(spark, folder, "trade_deals")
    first = {r.table_name: r for r in D.build_trade_ledger(bills, deals, str(tmp_path)).collect()}
    again = {r.table_name: r for r in D.build_trade_ledger(bills, deals, str(tmp_path)).collect()}
    assert first == again and len(first) == 8
    assert sum(first[t].row_count for t in ("export", "inner_market", "storage", "quarantine")) == deals.count()
    assert first["conosaments"].row_count == bills.count() and first["export_holder"].net_weight_kg is None


def test_ledger_without_deals_reports_empty_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    bills, deals = read_table(spark, folder, "bills_of_lading"), read_table(spark, folder, "trade_deals")
    report = {r.table_name: r for r in D.build_trade_ledger(bills, deals.limit(0), str(tmp_path)).collect()}
    assert (report["quarantine"].row_count, report["export"].net_weight_kg, report["export"].amount) == (0, Decimal(0), Decimal(0))
