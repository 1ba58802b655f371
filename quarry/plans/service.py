"""Request log of the scoring service: decoding, scoring, metrics and reports.

Payloads are raw JSON text. They are parsed on the JVM into Spark's VARIANT
type, so malformed text, wrong shapes and non-numeric features are told
apart with built-in expressions and no Python runs per row. Redelivered rows
are identical copies of one request and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import allow_repeated_keys, count_if, is_one_object
from quarry.operators.sequence import with_position
from quarry.session import persist, read_stored, run_folder
from quarry.sources.tables import read_table
from quarry.streaming.schemas import message_schema, path_report, with_paths
from quarry.streaming.topic import JSON_OPTIONS

PREDICT_ENDPOINTS = ["/predict", "/predict/"]
# Latency histogram bucket bounds of the service, in seconds (the last is +Inf).
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]
# Weights of the service's linear model over the first four features.
MODEL_WEIGHTS = [0.3, 0.5, -0.2, 0.1]
SLOW_SECONDS = 10

# Variant schema of an array whose elements are all JSON numbers.
_NUMBER_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))>$"


def one_per_request(requests: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in request_id are identical."""
    return requests.dropDuplicates(["request_id"])


def prediction_requests(requests: DataFrame) -> DataFrame:
    """Prediction calls (trailing slash or not), once per request."""
    return one_per_request(requests.where(F.col("endpoint").isin(PREDICT_ENDPOINTS)))


def successful(requests: DataFrame) -> DataFrame:
    """Successful calls with a measured latency."""
    return requests.where((F.col("status_code") == 200) & F.col("latency_s").isNotNull())


def with_decoded(df: DataFrame, payload: str = "payload") -> DataFrame:
    """``df`` plus decode_status, features (array<double>) and extra_keys of its JSON payload.

    Each step is its own projection so the parsed value, the feature list and
    its schema are computed once per row and then reused.
    """
    allow_repeated_keys(df.sparkSession)
    text = F.col(payload)
    parsed = df.withColumn("_v", F.when(is_one_object(text), F.try_parse_json(text)))
    parsed = parsed.withColumns({
        "_obj": F.try_variant_get("_v", "$", "map<string,variant>"),
        "_items": F.try_variant_get("_v", "$.features", "variant")})
    # One schema for the whole list: numbers of any kind merge into one numeric
    # element type, anything else (text, booleans, objects) does not. A NULL
    # element still merges, so the converted list is checked for NULLs too.
    parsed = parsed.withColumns({
        "_kind": F.schema_of_variant("_items"),
        "_numbers": F.try_variant_get("_items", "$", "array<double>")})
    numbers = F.col("_numbers")
    kind = F.col("_kind")
    numeric = ((kind.rlike(_NUMBER_ARRAY) | ((kind == "ARRAY<VOID>") & (F.size(numbers) == 0)))
               & F.forall(numbers, lambda x: x.isNotNull()))
    status = (F.when(text.isNull(), "null_payload")
               .when(F.col("_obj").isNull(), "malformed")
               .when(F.col("_items").isNull() | ~F.coalesce(numeric, F.lit(False)), "bad_shape")
               .otherwise("ok"))
    decoded = parsed.withColumn("decode_status", status)
    return decoded.withColumns({
        "features": F.when(F.col("decode_status") == "ok", numbers),
        "extra_keys": F.when(F.col("_obj").isNotNull(), F.array_sort(
            F.filter(F.map_keys("_obj"), lambda k: k != "features")))}
    ).drop("_v", "_obj", "_items", "_kind", "_numbers")


def decode_messages(requests: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per request with its decode status, features and extra keys."""
    extra = ["payload"] if keep_payload else []
    return (with_decoded(one_per_request(requests).select("request_id", "payload"))
            .select("request_id", "decode_status", "features", "extra_keys", *extra))


def linear_score(features: Column, weights: list[float] = MODEL_WEIGHTS) -> Column:
    """Dot product of the first ``len(weights)`` features with the weights, zero-padded."""
    terms = [F.lit(w) * F.coalesce(F.try_element_at(features, F.lit(i + 1)), F.lit(0.0))
             for i, w in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def score_requests(requests: DataFrame) -> DataFrame:
    """Score prediction requests; empty or undecodable payloads get a status and no score."""
    decoded = with_decoded(prediction_requests(requests).select("request_id", "model_ver",
                                                                "payload"))
    ok = F.col("decode_status") == "ok"
    has = F.size("features") > 0
    status = (F.when(ok & has, "ok").when(ok, "empty_features").otherwise("invalid_payload"))
    return decoded.select("request_id", "model_ver", status.alias("status"),
                          F.when(ok & has, linear_score(F.col("features"))).alias("score"))


def request_totals(requests: DataFrame) -> DataFrame:
    """Prediction requests, failed ones and the failure percentage."""
    p = prediction_requests(requests)
    return p.agg(F.count(F.lit(1)).alias("total_requests"),
                 count_if(F.col("status_code") != 200).alias("error_requests")).withColumn(
        "error_pct", F.try_divide(F.col("error_requests") * 100.0, F.col("total_requests")))


def latency_histogram(requests: DataFrame, bounds: list[float] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative ``le`` bucket counts with total latency and count, from one aggregation."""
    ok = successful(prediction_requests(requests))
    lat = F.col("latency_s")
    aggs = [count_if(lat <= b).alias(f"_c{i}") for i, b in enumerate(bounds)]
    stats = ok.agg(*aggs, F.count(F.lit(1)).alias("_all"),
                   F.sum(lat).alias("latency_sum"), F.count(lat).alias("latency_count"))
    labels = [str(float(b)) for b in bounds] + ["+Inf"]
    counts = [f"_c{i}" for i in range(len(bounds))] + ["_all"]
    stacked = ", ".join(f"'{label}', {c}" for label, c in zip(labels, counts))
    return stats.selectExpr(
        f"stack({len(labels)}, {stacked}) AS (le, cumulative_count)",
        "coalesce(latency_sum, 0D) AS latency_sum", "latency_count")


def approx_latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model version and day: exact count and approximate p50, p95 and p99 latency."""
    ok = successful(prediction_requests(requests))
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    return (ok.groupBy("model_ver", F.to_date("event_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
              .select("model_ver", "day", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def daily_service_report(requests: DataFrame) -> DataFrame:
    """Per day and model version: requests, errors, error %, and latency of successful calls."""
    p = prediction_requests(requests)
    good = (F.col("status_code") == 200) & F.col("latency_s").isNotNull()
    lat = F.when(good, F.col("latency_s"))
    return (p.groupBy(F.to_date("event_time").alias("day"), "model_ver")
             .agg(F.count(F.lit(1)).alias("requests"),
                  count_if(F.col("status_code") != 200).alias("errors"),
                  F.avg(lat).alias("mean_latency_s"), F.max(lat).alias("max_latency_s"),
                  count_if(good & (F.col("latency_s") > SLOW_SECONDS)).alias("slow_requests"))
             .withColumn("error_pct", F.col("errors") * 100.0 / F.col("requests"))
             .select("day", "model_ver", "requests", "errors", "error_pct", "mean_latency_s",
                     "max_latency_s", "slow_requests"))


def prediction_log(requests: DataFrame, high_water: int = 0, now: dt.datetime | None = None,
                   logged: DataFrame | None = None) -> DataFrame:
    """Log rows for successful scored requests not yet in ``logged``, numbered after ``high_water``."""
    p = with_decoded(successful(prediction_requests(requests)).select(
        "request_id", "received_at", "latency_s", "model_ver", "payload"))
    p = p.where((F.col("decode_status") == "ok") & (F.size("features") > 0))
    if logged is not None:
        p = p.join(logged.select("request_id"), "request_id", "left_anti")
    moment = now or dt.datetime.now(dt.timezone.utc)
    rows = p.select("request_id", "received_at",
                    F.struct(F.col("features").alias("features")).alias("input_data"),
                    linear_score(F.col("features")).alias("prediction"),
                    (F.col("latency_s") * 1000).alias("latency_ms"), "model_ver")
    numbered = with_position(rows, ["received_at", "request_id"], "id")
    return numbered.select((F.col("id") + high_water).alias("id"), "request_id", "input_data",
                           "prediction", "latency_ms", "model_ver",
                           F.lit(moment).cast("timestamp").alias("created_at"))


_PRED = """(SELECT * FROM service_requests WHERE endpoint IN ('/predict', '/predict/')
            QUALIFY row_number() OVER (PARTITION BY request_id) = 1)"""

_DECODE = """
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
       WHEN coalesce(json_type(payload, '$.features'), 'NULL') <> 'ARRAY'
         OR NOT list_bool_and(list_transform(json_extract(payload, '$.features[*]'),
                lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) || [true])
         THEN 'bad_shape'
       ELSE 'ok' END"""

DECODE_MESSAGES_SQL = f"""
WITH r AS (SELECT * FROM service_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
d AS (SELECT request_id, payload, {_DECODE} AS decode_status FROM r)
SELECT request_id, decode_status,
       CASE WHEN decode_status = 'ok' THEN
            list_transform(json_extract(payload, '$.features[*]'), lambda e: CAST(e AS DOUBLE)) END
         AS features,
       CASE WHEN decode_status IN ('ok', 'bad_shape') THEN
            list_sort(list_filter(json_keys(payload), lambda k: k <> 'features')) END AS extra_keys
FROM d
"""

SCORE_REQUESTS_SQL = f"""
WITH d AS (SELECT request_id, model_ver, payload, {_DECODE} AS st FROM {_PRED} p),
f AS (SELECT *, CASE WHEN st = 'ok' THEN list_transform(json_extract(payload, '$.features[*]'),
                 lambda e: CAST(e AS DOUBLE)) END AS x FROM d)
SELECT request_id, model_ver,
       CASE WHEN st = 'ok' AND len(x) > 0 THEN 'ok' WHEN st = 'ok' THEN 'empty_features'
            ELSE 'invalid_payload' END AS status,
       CASE WHEN st = 'ok' AND len(x) > 0 THEN
            0.3 * coalesce(x[1], 0) + 0.5 * coalesce(x[2], 0) + -0.2 * coalesce(x[3], 0)
            + 0.1 * coalesce(x[4], 0) END AS score
FROM f
"""

PREDICTION_LOG_SQL = f"""
WITH d AS (SELECT request_id, received_at, latency_s, model_ver, payload, {_DECODE} AS st
           FROM {_PRED} p WHERE status_code = 200 AND latency_s IS NOT NULL),
f AS (SELECT *, list_transform(json_extract(payload, '$.features[*]'),
                               lambda e: CAST(e AS DOUBLE)) AS x FROM d WHERE st = 'ok')
SELECT row_number() OVER (ORDER BY received_at, request_id) AS id, request_id,
       struct_pack(features := x) AS input_data,
       0.3 * coalesce(x[1], 0) + 0.5 * coalesce(x[2], 0) + -0.2 * coalesce(x[3], 0)
         + 0.1 * coalesce(x[4], 0) AS prediction,
       latency_s * 1000 AS latency_ms, model_ver
FROM f WHERE len(x) > 0
"""

REQUEST_TOTALS_SQL = f"""
SELECT count(*) AS total_requests, count_if(status_code <> 200) AS error_requests,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(status_code <> 200) / count(*) END AS error_pct
FROM {_PRED} p
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH ok AS (SELECT latency_s FROM {_PRED} p WHERE status_code = 200 AND latency_s IS NOT NULL),
b(le, bound, pos) AS (VALUES {", ".join(f"('{float(b)}', {b}, {i})" for i, b in enumerate(LATENCY_BOUNDS))},
                       ('+Inf', 'Infinity'::DOUBLE, {len(LATENCY_BOUNDS)}))
SELECT le, (SELECT count(*) FROM ok WHERE latency_s <= bound) AS cumulative_count,
       (SELECT coalesce(sum(latency_s), 0) FROM ok) AS latency_sum,
       (SELECT count(*) FROM ok) AS latency_count
FROM b ORDER BY pos
"""

DAILY_SERVICE_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, model_ver, count(*) AS requests,
       count_if(status_code <> 200) AS errors,
       100.0 * count_if(status_code <> 200) / count(*) AS error_pct,
       avg(CASE WHEN status_code = 200 THEN latency_s END) AS mean_latency_s,
       max(CASE WHEN status_code = 200 THEN latency_s END) AS max_latency_s,
       count_if(status_code = 200 AND latency_s > 10) AS slow_requests
FROM {_PRED} p GROUP BY 1, 2
"""


# ---------------------------------------------------------------- jobs

def _requests(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "service_requests")


def run_decode_messages(spark: SparkSession, src: str) -> DataFrame:
    """Decode payloads; non-ok payloads are written to a quarantine with their status."""
    out = run_folder(spark, "decode_messages")
    decoded = persist(decode_messages(_requests(spark, src), keep_payload=True), f"{out}/decoded")
    decoded.where(F.col("decode_status") != "ok").write.mode("overwrite").parquet(
        f"{out}/quarantine")
    return decoded.drop("payload")


def run_infer_message_schema(spark: SparkSession, src: str) -> DataFrame:
    """Report the fields of all payloads; write the valid ones by their common schema and set the others aside."""
    out = run_folder(spark, "infer_message_schema")
    payloads = one_per_request(_requests(spark, src).select("request_id", "payload"))
    messages = persist(with_paths(payloads, "payload"), f"{out}/paths")
    message = F.from_json("payload", message_schema(messages), JSON_OPTIONS).alias("message")
    messages.where("_paths is not null").select("request_id", message).write.parquet(f"{out}/decoded")
    messages.where("_paths is null").drop("_paths").write.parquet(f"{out}/invalid")
    return path_report(messages)


def run_score_requests(spark: SparkSession, src: str) -> DataFrame:
    return score_requests(_requests(spark, src))


def run_request_totals(spark: SparkSession, src: str) -> DataFrame:
    return request_totals(_requests(spark, src))


def run_latency_histogram(spark: SparkSession, src: str) -> DataFrame:
    return latency_histogram(_requests(spark, src))


def run_approx_latency_quantiles(spark: SparkSession, src: str) -> DataFrame:
    return approx_latency_quantiles(_requests(spark, src))


def run_daily_service_report(spark: SparkSession, src: str) -> DataFrame:
    return daily_service_report(_requests(spark, src))


def append_predictions(requests: DataFrame, log_path: str,
                       now: dt.datetime | None = None) -> DataFrame:
    """Append successful predictions not yet logged to the log at ``log_path``.

    Ids continue after the largest stored id, so running the job again on the
    same requests appends nothing. Returns the rows appended.
    """
    spark = requests.sparkSession
    logged = read_stored(spark, log_path)
    top = 0 if logged is None else logged.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = persist(prediction_log(requests, high_water=top, now=now, logged=logged),
                  f"{log_path}_staging/{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}")
    new.write.mode("append").parquet(log_path)
    return new


def run_prediction_log(spark: SparkSession, src: str) -> DataFrame:
    """Append this run's successful predictions to a fresh prediction log."""
    path = f"{run_folder(spark, 'prediction_log')}/predictions"
    append_predictions(_requests(spark, src), path)
    return spark.read.parquet(path)


def run_publish_topic(spark: SparkSession, src: str) -> DataFrame:
    """Publish every request as a JSON message keyed by request id.

    Without broker settings the topic is a folder of files with the same
    (key, value) records; with them, ``write_topic(..., 'kafka', options)``
    sends the same DataFrame to Kafka.
    """
    from quarry.streaming.topic import encode_messages, write_topic

    path = f"{run_folder(spark, 'publish_topic')}/topic"
    write_topic(encode_messages(_requests(spark, src), "request_id"), fmt="parquet", path=path)
    return spark.read.parquet(path)
