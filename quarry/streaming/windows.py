"""Event-time windows over the scoring service's request stream.

The stream carries a 3-hour watermark on event time, applied before any
filter so every request moves event time forward. Redelivered copies are
dropped within the watermark, windows are aggregated in Spark's state store
and each window is emitted once, when the watermark has passed its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.plans.service import LATENCY_BOUNDS, PREDICT_ENDPOINTS

LATENESS = "3 hours"


def _prepared(stream: DataFrame, lateness: str) -> DataFrame:
    timed = stream.withColumn("_et", F.col("event_time").cast("timestamp")).withWatermark(
        "_et", lateness)
    # Copies are dropped before the endpoint filter: a filter placed directly on
    # the watermark would be pushed below it, and then requests to other
    # endpoints would no longer move event time forward.
    if stream.isStreaming:
        once = timed.dropDuplicatesWithinWatermark(["request_id"])
    else:
        once = timed.dropDuplicates(["request_id"])
    return once.where(F.col("endpoint").isin(PREDICT_ENDPOINTS))


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(text: str) -> int:
    """Seconds in a window duration such as '60 seconds' or '5 minutes'."""
    amount, unit = text.split()
    return int(amount) * _UNIT_SECONDS[unit.rstrip("s")]


def request_rate(stream: DataFrame, size: str = "60 seconds", slide: str = "10 seconds",
                 lateness: str = LATENESS) -> DataFrame:
    """Requests and requests per second by outcome in sliding windows."""
    seconds = duration_seconds(size)
    outcome = F.when(F.col("status_code") == 200, "ok").otherwise("error")
    counts = (_prepared(stream, lateness)
              .groupBy(F.window("_et", size, slide).alias("w"), outcome.alias("outcome"))
              .agg(F.count(F.lit(1)).alias("requests")))
    return counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("w.end").cast("timestamp_ntz").alias("window_end"), "outcome",
                         "requests", (F.col("requests") / float(seconds)).alias("rate_per_s"))


def bucket_quantile(cum: Column, n: Column, q: float, bounds=LATENCY_BOUNDS,
                    overflow: float | None = None) -> Column:
    """Quantile from cumulative bucket counts, interpolated linearly inside the bucket.

    ``cum`` holds the cumulative count at each finite bound followed by the
    total; a rank landing in the +Inf bucket gives the largest finite bound.
    """
    top = overflow if overflow is not None else bounds[-1]
    rank = F.lit(q) * n
    idx = F.array_position(F.transform(cum, lambda c: c >= rank), True).cast("int")
    uppers = F.array(*[F.lit(float(b)) for b in bounds])
    lowers = F.array(*[F.lit(0.0)] + [F.lit(float(b)) for b in bounds])
    below = F.when(idx == 1, F.lit(0)).otherwise(F.element_at(cum, F.greatest(idx - 1, F.lit(1))))
    inside = F.element_at(cum, idx) - below
    lower = F.element_at(lowers, idx)
    upper = F.element_at(uppers, F.least(idx, F.lit(len(bounds))))
    value = lower + (upper - lower) * (rank - below) / inside
    return F.when(idx > len(bounds), F.lit(float(top))).otherwise(value)


def latency_quantiles(stream: DataFrame, size: str = "5 minutes", lateness: str = LATENESS,
                      qs: tuple[float, ...] = (0.5, 0.95)) -> DataFrame:
    """Per tumbling window: successful requests and bucket-interpolated latency quantiles."""
    ok = _prepared(stream, lateness).where(
        (F.col("status_code") == 200) & F.col("latency_s").isNotNull())
    lat = F.col("latency_s")
    aggs = [F.count(F.when(lat <= b, 1)).alias(f"_c{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    windows = ok.groupBy(F.window("_et", size).alias("w")).agg(
        *aggs, F.count(F.lit(1)).alias("n"))
    cum = F.array(*[F.col(f"_c{i}") for i in range(len(LATENCY_BOUNDS))], F.col("n"))
    names = {0.5: "p50", 0.95: "p95", 0.99: "p99"}
    return windows.where(F.col("n") > 0).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), "n",
        *[bucket_quantile(cum, F.col("n"), q).alias(names.get(q, f"q{q}")) for q in qs])


def run_to_table(result: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process what the stream holds in append mode into Parquet at ``out``, then stop."""
    query = (result.writeStream.outputMode("append").format("parquet")
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True)
                   .start(out))
    query.awaitTermination()
    return result.sparkSession.read.schema(result.schema).parquet(out)
