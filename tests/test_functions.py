import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.functions import scalars as S
from quarry.operators.joins import filter_values, lookup_keys


def test_scalars(spark):
    df = spark.createDataFrame([("05-03-2024 10:15", 2, dt.datetime(2024, 3, 5, 1, 2, 3, 45))],
                               "t string, n int, ts timestamp_ntz")
    r = df.select(S.parse_date("t").alias("d"), S.band("n", 3, 6).alias("b"),
                  S.date_parts("ts").alias("p"), S.shift_time("ts", -3).alias("s"),
                  S.json_object(["n", "ts"]).alias("j"),
                  S.cast_numeric(F.lit(2.5), "int", 0, half_even=True).alias("e"),
                  S.cast_numeric(F.lit(2.5), "int", 0).alias("u"),
                  S.random_columns("n", 7).alias("r")).first()
    assert r.d == dt.date(2024, 3, 5) and r.b == "low" and r.p.yyyymm == 202403
    assert r.s == dt.datetime(2024, 3, 2, 1, 2, 3, 45)
    assert json.loads(r.j) == {"n": 2, "ts": "2024-03-05T01:02:03.000045"}
    assert (r.e, r.u) == (2, 3)
    assert len(r.r.uuid) == 36 and 0 <= r.r.uniform < 1
    with pytest.raises(Exception):
        df.select(S.parse_date(F.lit("bad"))).collect()
    assert df.select(S.parse_date(F.lit("bad"), lenient=True)).first()[0] is None


def test_nested_times_and_defaults(spark):
    df = spark.createDataFrame([([(dt.datetime(2024, 1, 1), "x")],)],
                               "a array<struct<timestamp:timestamp_ntz,type:string>>")
    out = df.select(S.iso_nested_times("a", "timestamp").alias("a")).first().a
    assert out[0].timestamp == "2024-01-01T00:00:00.000000"
    filled = S.with_defaults(df.withColumn("x", F.lit(None)), {"x": F.lit(1), "y": F.lit(2)})
    r = filled.first()
    assert r.x is None and r.y == 2


def test_lookup_and_filter(spark):
    keys = spark.createDataFrame([(1,), (5,)], "k int")
    table = spark.createDataFrame([(1, "a")], "k int, v string")
    out = {r.k: (r.found, r.v) for r in lookup_keys(keys, table, "k").collect()}
    assert out == {1: (True, "a"), 5: (False, None)}
    assert filter_values(table, "v", ["b"]).count() == 0 and filter_values(table, "v").count() == 1


def test_documents_as_json(spark):
    df = spark.createDataFrame([(["/a"], (dt.datetime(2024, 1, 1, 0, 0, 0, 5), "x")), (None, None)],
                               "pages array<string>, dev struct<ts:timestamp_ntz,type:string>")
    rows = S.documents_as_json(df, ["pages", "dev"]).collect()
    assert json.loads(rows[0].pages) == ["/a"]
    assert json.loads(rows[0].dev) == {"ts": "2024-01-01T00:00:00.000005", "type": "x"}
    assert rows[1].pages is None and rows[1].dev is None
