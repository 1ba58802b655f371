"""Cases in which a slightly wrong rule gives another result. All payloads are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.functions.columns import is_one_object, mean_of_cents
from quarry.plans import service, text
from quarry.session import read_stored


@pytest.mark.parametrize("prices,mean", [
    ([("123.44", 1_000_001), ("123.45", 999_999)], "123.44"), ([("0.01", 1), ("0.02", 1)], "0.02"),
    ([("-0.01", 1), ("-0.02", 1)], "-0.02"), ([("-1.00", 2), ("1.00", 1)], "-0.33"), ([(None, 3)], None)])
def test_mean_rounds_once(spark, prices, mean):
    rows = spark.createDataFrame([(price and Decimal(price), n) for price, n in prices], "p decimal(10,2), n long")
    many = rows.select("p", F.explode(F.sequence(F.lit(1), F.col("n"))))
    assert many.agg(mean_of_cents("p")).first()[0] == (mean and Decimal(mean))


def test_one_object(spark):
    texts = {'{"a":1}': True, ' {"a":[{}]}\n': True, '{"a":1}],[{"b":2}': False, '{"a":1},0],[{"b":2}': False, '{"a":1},{"b":2}': False,
             '{"a":1} x': False, '[{"a":1}]': False, "{}": True, "": False, '1,{"a":1}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.coalesce(is_one_object("t"), F.lit(False)))
    assert {r[0]: r[1] for r in rows.collect()} == texts


def test_repeated_key_is_valid(spark):
    rows = spark.createDataFrame([(1, '{"features":[1],"features":[2,3]}')], "request_id long, payload string")
    assert service.with_decoded(rows).select("decode_status", "features").first() == ("ok", [2.0, 3.0])


def test_tokens_given_as_array_are_not_split_again(spark):
    pairs = spark.createDataFrame([(1, "İstanbul", ["i̇stanbul", "x"])], "doc_id long, text string, summary array<string>")
    vocab = spark.createDataFrame([("i̇stanbul", 4)], "token string, token_id int")
    got = text.encode_text_pairs(pairs, vocab, 4, 5).first()
    assert (got.input_ids, got.labels) == ([2, 4, 3, 0], [2, 4, 1, 3, 0])


def test_only_a_missing_log_counts_as_none(spark, scratch_dir):
    assert read_stored(spark, f"{scratch_dir}/none") is None
    with open(f"{scratch_dir}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception) as raised:
        service.append_predictions(spark.createDataFrame([], "request_id long"), f"{scratch_dir}/broken.parquet", dt.datetime(2024, 1, 1))
    assert not isinstance(raised.value, AnalysisException) or raised.value.getCondition() != "PATH_NOT_FOUND"
