import datetime as dt

from quarry.operators import merge

SCHEMA = "id bigint, name string, value double, updated_at timestamp_ntz"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_source_wins_with_nulls_and_is_idempotent(spark):
    t = _rows(spark, [(1, "a", 1.0, None), (2, "b", 2.0, None)])
    s = _rows(spark, [(2, None, None, None), (3, "c", 3.0, None)])
    once = merge.upsert(t, s, ["id"])
    twice = merge.upsert(once, s, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.name for r in once.collect()} == {1: "a", 2: None, 3: "c"}


def test_insert_ignore_keeps_stored_and_first_new(spark):
    t = _rows(spark, [(1, "a", 1.0, None)])
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    s = _rows(spark, [(1, "x", 9.0, d1), (2, "late", 2.0, d2), (2, "early", 2.0, d1)])
    once = merge.insert_ignore(t, s, ["id"], ["updated_at"])
    assert {r.id: r.name for r in once.collect()} == {1: "a", 2: "early"}
    assert merge.new_keys(once, s, ["id"], ["updated_at"]).count() == 0


def test_update_by_key_rejects_unknown(spark):
    t = _rows(spark, [(1, "a", 1.0, None)])
    s = _rows(spark, [(1, "b", None, None), (7, "z", 0.0, None)])
    nxt, rejected = merge.update_by_key(t, s, ["id"])
    assert [(r.id, r.name, r.value) for r in nxt.collect()] == [(1, "b", None)]
    assert [r.id for r in rejected.collect()] == [7]


def test_incremental_load_window_and_repeat(spark):
    run = "2024-01-30 00:00:00"
    edge = dt.datetime(2024, 1, 27)
    t = _rows(spark, [(1, "a", 1.0, edge), (1, "a", 1.0, edge), (2, "b", 2.0, edge), (2, "b", 2.0, edge)])
    s = _rows(spark, [(1, "new", 5.0, edge), (1, "newer", 6.0, edge), (2, "old", 0.0, edge - dt.timedelta(seconds=1)),
                      (9, "ins", 9.0, dt.datetime(2024, 2, 5))])
    nxt, report = merge.incremental_load(t, s, run, 3, order=["updated_at", "value", "name"])
    got = sorted((r.id, r.name) for r in nxt.collect())
    assert got == [(1, "newer"), (2, "b"), (2, "b"), (9, "ins")]
    assert report.first().asDict() == {"inserted": 1, "updated": 1}
    again, _ = merge.incremental_load(nxt, s, run, 3, order=["updated_at", "value", "name"])
    assert sorted(again.collect()) == sorted(nxt.collect())


def test_incremental_only_newer(spark):
    new, old = dt.datetime(2024, 1, 29), dt.datetime(2024, 1, 28)
    t = _rows(spark, [(1, "stored", 1.0, new)])
    s = _rows(spark, [(1, "older", 2.0, old), (2, "fresh", 3.0, old)])
    nxt, report = merge.incremental_load(t, s, "2024-01-30 00:00:00", 3, only_newer=True)
    assert sorted((r.id, r.name) for r in nxt.collect()) == [(1, "stored"), (2, "fresh")]
    assert report.first().asDict() == {"inserted": 1, "updated": 0}
