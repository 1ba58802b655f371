"""Keyed tables: batches merge by key, repeated and interrupted ones change nothing, streams keep no state."""

import os
import random

from quarry.sources.keyed import KeyedTable
from quarry.streaming.upserts import upsert_stream

SCHEMA = "id bigint, at bigint, note string"


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_batches_merge_like_a_dictionary(spark, scratch_dir):
    rng, expected = random.Random(2), {}
    for number in range(4):
        batch = [(rng.randrange(12), rng.randrange(20), f"{number}-{i}") for i in range(8)]
        batch = list({(i, at): (i, at, note) for i, at, note in batch}.values()) + [(None, number, "no key")]
        before = dict(expected)
        for row in batch:
            if row[0] not in expected or expected[row[0]][1] < row[1]:
                expected[row[0]] = row
        table = KeyedTable(spark, f"{scratch_dir}/t", "id", buckets=4 + number)  # opened again; keeps its buckets
        for _ in range(2):  # the second time is a replay
            table.upsert(spark.createDataFrame(batch, SCHEMA), ["at"], "feed", number)
        assert {tuple(r) for r in table.read().collect()} == set(expected.values())
        last = table.history().where(f"number = {number}").collect()
        assert [(r.inserted, r.updated, r.row_count) for r in last] == [(
            len(expected) - len(before), sum(before[k] != expected[k] for k in before), len(expected))]


def test_only_touched_buckets_are_written_again(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", "id", buckets=8)
    assert table.read() is None
    table.upsert(spark.range(200).selectExpr("id", "0L AS at", "'a' AS note"), ["at"], "feed", 0)
    before = dict(table.held)
    table.upsert(spark.createDataFrame([(7, 1, "b")], SCHEMA), ["at"], "feed", 1)
    assert sum(before[b] != table.held[b] for b in before) == 1
    table.upsert(spark.createDataFrame([], SCHEMA), ["at"], "feed", 2)
    assert table.row_count() == table.read().count() == 200
    table.replace(spark.createDataFrame([(1, 1, "c")], SCHEMA), "load", 0)
    assert _rows(KeyedTable(spark, f"{scratch_dir}/t", "id")) == [(1, 1, "c")]


def test_stream_without_state(spark, scratch_dir):
    def land(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
        upsert_stream(stream, KeyedTable(spark, f"{scratch_dir}/t", "id"), f"{scratch_dir}/checkpoint", ["at"])

    land([(1, 5, "new"), (2, 1, "x")])
    land([(1, 4, "late")])
    run()
    land([(2, 2, "y"), (3, 0, "z")])
    run()
    assert _rows(KeyedTable(spark, f"{scratch_dir}/t", "id")) == [(1, 5, "new"), (2, 2, "y"), (3, 0, "z")]
    assert not os.path.exists(f"{scratch_dir}/checkpoint/state")
