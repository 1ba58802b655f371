import pytest
from pyspark.sql import functions as F

from quarry.plans import service as S
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (S.run_decode_messages, S.DECODE_MESSAGES_SQL, ()),
    (S.run_score_requests, S.SCORE_REQUESTS_SQL, ()),
    (S.run_request_totals, S.REQUEST_TOTALS_SQL, ()),
    (S.run_latency_histogram, S.LATENCY_HISTOGRAM_SQL, ()),
    (S.run_daily_service_report, S.DAILY_SERVICE_REPORT_SQL, ()),
    (S.run_prediction_log, S.PREDICTION_LOG_SQL, ("created_at",)),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, drop):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql, drop=drop)


def test_decode_statuses(spark):
    # Payloads below are made up for the test.
    rows = [(1, '{"features": [1, 2, 3, 4]}'), (2, '{"features": [1]}'), (3, '{"features": []}'),
            (4, '{"values": [1]}'), (5, '{"features": [1, "2"]}'), (6, '{"features": [1,'),
            (7, None), (8, '{"features": [1], "extra": true}'), (9, '{"features": [null]}'),
            (10, '{"features": [1, null]}'), (11, '{"features": [1, true]}'),
            (12, '{"features": [1, 2.5, 3e2]}'), (13, '{"features": {"a": 1}}')]
    df = spark.createDataFrame(rows, "request_id bigint, payload string")
    out = {r.request_id: r for r in S.decode_messages(df).collect()}
    assert [out[i].decode_status for i in range(1, 14)] == [
        "ok", "ok", "ok", "bad_shape", "bad_shape", "malformed", "null_payload", "ok",
        "bad_shape", "bad_shape", "bad_shape", "ok", "bad_shape"]
    assert out[12].features == [1.0, 2.5, 300.0] and out[3].features == []
    assert out[8].extra_keys == ["extra"] and out[1].features == [1.0, 2.0, 3.0, 4.0]
    scored = df.withColumn("endpoint", F.lit("/predict")).withColumn("model_ver", F.lit("v1"))
    score = {r.request_id: r for r in S.score_requests(scored).collect()}
    assert score[1].score == pytest.approx(1.1) and score[2].score == pytest.approx(0.3)
    assert score[3].status == "empty_features" and score[4].status == "invalid_payload"


def test_prediction_log_appends_once(spark, scratch_dir):
    requests = spark.read.parquet(f"{data_dir('sf0.001')}/service_requests.parquet")
    path = f"{scratch_dir}/log"
    first = S.append_predictions(requests, path).count()
    again = S.append_predictions(requests, path).count()
    assert first > 0 and again == 0
    log = spark.read.parquet(path)
    assert log.count() == first == log.select("request_id").distinct().count()


def test_approx_latency_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    out = S.run_approx_latency_quantiles(spark, folder).collect()
    ok = S.successful(S.prediction_requests(spark.read.parquet(f"{folder}/service_requests.parquet")))
    groups = {}
    for r in ok.select("model_ver", F.to_date("event_time").alias("d"), "latency_s").collect():
        groups.setdefault((r.model_ver, r.d), []).append(r.latency_s)
    assert len(out) == len(groups)
    for r in out:
        lat = sorted(groups[(r.model_ver, r.day)])
        n = len(lat)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in lat
            lo = sum(x < v for x in lat)
            hi = sum(x <= v for x in lat)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol
