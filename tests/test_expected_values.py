"""Results written out by hand for cases where rounding, white space or odd messages matter."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import norm_lower, norm_upper
from quarry.operators.quality import QualityError, raise_on_violations
from quarry.plans import  payments, service, text, trade, warehouse
from quarry.streaming.topic import decode_rows


def test_mean_keeps_double_precision(spark):
    tx = spark.createDataFrame([(1, Decimal("1.00")), (1, Decimal("1.00")), (1, Decimal("2.00")), (0, None)], "is_fraud int, amount decimal(10,2)")
    found = {r.is_fraud: r.avg_amount for r in payments.fraud_summary(tx).collect()}
    assert found == {1: 4 / 3, 0: None}


def test_mean_price_is_rounded_once(spark):
    # 10,001 prices with a mean just under 10.005.
    prices = spark.range(10_001).select(
        F.when(F.col("id") < 5_000, "10.01").otherwise("10.00").cast("decimal(10,2)").alias("current_price"),
        F.lit("EUR").alias("currency"), F.array(F.lit(1)).alias("price_changes"))
    assert warehouse.product_price_mart(prices).first().avg_price == Decimal("10.00")


def test_white_space_of_any_kind_is_stripped(spark):
    row = spark.range(1).select(norm_lower(F.lit("\t USD \n")).alias("a"), norm_upper(F.lit(" e u ")).alias("b")).first()
    assert tuple(row) == ("usd", "E U")


def test_tokens_are_split_before_lower_casing(spark):
    row = spark.range(1).select(text.tokens(F.lit("İstanbul x² Ⅳ A1")).alias("t")).first()
    assert row.t == ["i̇stanbul", "x", "a1"]


def test_bill_number_ends_at_the_letter(spark):
    bills = spark.createDataFrame([("ABCD-12X",), ("ABCD-12X\n",)], "conosament string")
    valid = bills.select(F.col("conosament").rlike(trade.BILL_NUMBER_PATTERN).alias("v")).collect()
    assert [r.v for r in valid] == [True, False]


def test_text_after_a_json_object_is_malformed(spark):
    # Made-up payloads.
    rows = ['{"features":[1]}', '{"features":[1]} x', '{"features":[1]}{"features":[2]}', '{"features":[1]},{}', '{"features":[1]} \n']
    found = service.with_decoded(spark.createDataFrame([(r,) for r in rows], "payload string")).select("decode_status").collect()
    assert [r[0] for r in found] == ["ok", "malformed", "malformed", "malformed", "ok"]


def test_wrongly_typed_messages_are_set_aside(spark):
    # Made-up messages.
    landed = spark.createDataFrame([('{"id":1,"n":"a"}',), ('{"id":"abc"}',), ('{"id":null}',), ('{"id":2} x',)], "value string")
    good, bad = decode_rows(landed, "id long, n string")
    assert sorted(r.id or 0 for r in good.collect()) == [0, 1]
    assert sorted(r.value for r in bad.collect()) == ['{"id":"abc"}', '{"id":2} x']


def test_orthogonal_vectors_score_zero(spark):
    rows = [(1, "pred", [1.0, 0.0]), (1, "ref", [0.0, 1.0]), (2, "pred", [1.0, 0.0]), (2, "ref", [1.0, 0.0])]
    found = text.embedding_match_score(spark.createDataFrame(rows, "group_id int, side string, vec array<double>")).first()
    assert (found.groups, found.f1) == (2, 0.5)


def test_every_failing_check_is_counted(spark):
    report = spark.range(30).select(F.col("id").alias("violations"))
    with pytest.raises(QualityError, match="^29 failing checks"):
        raise_on_violations(report)
