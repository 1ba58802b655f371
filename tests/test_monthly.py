"""The warehouse caught up month by month: figures by SQL, final tables, and runs that were stopped."""

import pytest

from quarry.plans import monthly, warehouse
from quarry.sources.keyed import KeyedTable
from quarry.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same


def _collections(spark, folder):
    return {source: read_table(spark, folder, source) for source, _, _ in monthly.TABLES.values()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(monthly.run_load_warehouse_by_month(spark, folder), folder, monthly.LOAD_WAREHOUSE_BY_MONTH_SQL)


def test_stopped_run_is_completed(spark, scratch_dir, monkeypatch):
    folder = data_dir("sf0.001")
    docs = _collections(spark, folder)
    early = {name: rows.where("exported_at < '2024-03-01'") for name, rows in docs.items()}
    monthly.load_by_month(early, scratch_dir)
    upsert = KeyedTable.upsert

    def stop(table, rows, order, source, number):
        if table.key == "ticket_id" and number == 202403:
            raise RuntimeError("stopped")
        upsert(table, rows, order, source, number)

    monkeypatch.setattr(KeyedTable, "upsert", stop)
    with pytest.raises(RuntimeError):
        monthly.load_by_month(docs, scratch_dir)
    monkeypatch.undo()
    assert_same(monthly.load_by_month(docs, scratch_dir), folder, monthly.LOAD_WAREHOUSE_BY_MONTH_SQL)
    versions = {name: KeyedTable(spark, f"{scratch_dir}/{name}", "x").version for name in (*monthly.TABLES, *monthly.MARTS)}
    monthly.load_by_month(docs, scratch_dir)
    for name, sql in (("sessions", warehouse.MIGRATE_SESSIONS_SQL), ("tickets", warehouse.MIGRATE_TICKETS_SQL),
                      ("price_history", warehouse.MIGRATE_PRICE_HISTORY_SQL)):
        assert_same(KeyedTable(spark, f"{scratch_dir}/{name}", "x").read(), folder, sql, drop=("exported_at", "doc_id"))
    for name, sql in (("user_activity_mart", warehouse.USER_ACTIVITY_MART_SQL), ("product_price_mart", warehouse.PRODUCT_PRICE_MART_SQL)):
        assert_same(KeyedTable(spark, f"{scratch_dir}/{name}", "x").read(), folder, sql, drop=("last_updated",))
    assert versions == {name: KeyedTable(spark, f"{scratch_dir}/{name}", "x").version for name in versions}


def test_no_documents(spark, scratch_dir):
    empty = {name: rows.limit(0) for name, rows in _collections(spark, data_dir("sf0.001")).items()}
    assert monthly.load_by_month(empty, scratch_dir).count() == 0
