"""Message topics: publishing rows as JSON, draining a topic once, decoding and merging with files.

The topic is Kafka in production (``format='kafka'`` with the broker and
authentication options). Any source with Kafka's columns (key, value, topic,
partition, offset, timestamp) works the same way, which is how a topic kept
as Parquet files is drained.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.columns import allow_repeated_keys, is_one_object
from quarry.sources.files import TIMESTAMP_FORMAT, write_or_mark_empty
from quarry.streaming.schemas import message_schema, with_paths

# Columns of a Kafka record as Spark's Kafka source presents them.
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")

JSON_OPTIONS = {"timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
                "ignoreNullFields": "false"}


def encode_messages(df: DataFrame, key: str) -> DataFrame:
    """One message per row: key as text, value a JSON object of every column (NULLs kept)."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
                     .alias("value"))


def kafka_options(servers: str, topic: str, user: str | None = None,
                  password: str | None = None) -> dict[str, str]:
    """Producer/consumer options over SASL_SSL with SCRAM-SHA-512 when credentials are given."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    if user is not None:
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-512",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.scram.ScramLoginModule required "
                f'username="{user}" password="{password}";'),
        })
    return opts


def write_topic(messages: DataFrame, fmt: str = "kafka", options: Mapping[str, str] | None = None,
                path: str | None = None) -> None:
    """Publish (key, value) messages: to Kafka, or appended to a topic folder of files."""
    if fmt == "kafka":
        messages.write.format("kafka").options(**dict(options or {})).save()
    else:
        messages.write.mode("append").format(fmt).save(path)


def read_topic(spark: SparkSession, fmt: str = "kafka", options: Mapping[str, str] | None = None,
               path: str | None = None) -> DataFrame:
    """Stream a topic from its earliest offset."""
    if fmt == "kafka":
        opts = {k: v for k, v in dict(options or {}).items() if k != "topic"}
        opts.setdefault("subscribe", dict(options or {}).get("topic", ""))
        return (spark.readStream.format("kafka").options(**opts)
                     .option("startingOffsets", "earliest").load())
    return spark.readStream.format(fmt).schema(TOPIC_SCHEMA).load(path)


def drain_topic(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Land every message text with its partition and offset, then stop.

    The checkpoint records what was landed and the file sink commits each
    batch once, so a rerun adds only messages that arrived since.
    """
    landed = (stream.where(F.col("value").isNotNull())
                    .select("partition", "offset", F.col("value").cast("string").alias("value")))
    query = (landed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start(out))
    query.awaitTermination()
    return stream.sparkSession.read.schema("partition int, offset bigint, value string").parquet(out)


def decode_rows(landed: DataFrame, schema: StructType | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse JSON message texts into ``schema``; returns (rows, undecodable messages).

    A message with a field that is present but does not convert is undecodable as a whole. Without a
    schema, the one that fits all valid messages is found first.
    """
    if schema is None:
        schema = message_schema(with_paths(landed.select("value"), "value"))
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    allow_repeated_keys(landed.sparkSession)
    parsed = landed.withColumn("_fields", F.when(is_one_object(F.col("value")), F.try_variant_get(
        F.try_parse_json("value"), "$", "map<string,variant>")))
    parsed = parsed.withColumn("_row", F.from_json("value", schema, JSON_OPTIONS))
    lost = [F.col("_row").getField(f.name).isNull()
            & F.col("_fields")[f.name].isNotNull() & ~F.is_variant_null(F.col("_fields")[f.name]) for f in schema]
    parsed = parsed.withColumn("_ok", F.col("_fields").isNotNull() & ~reduce(or_, lost, F.lit(False))).drop("_fields")
    good = parsed.where("_ok").select("_row.*")
    bad = parsed.where(~F.col("_ok")).drop("_ok", "_row")
    return good, bad


def tag_source(df: DataFrame, name: str, now: dt.datetime | None = None) -> DataFrame:
    """Add ``source`` and one clock reading as ``processing_timestamp``."""
    moment = now or dt.datetime.now(dt.timezone.utc)
    return df.withColumns({"source": F.lit(name),
                           "processing_timestamp": F.lit(moment).cast("timestamp")})


def union_common(left: DataFrame | None, right: DataFrame | None) -> DataFrame:
    """UNION ALL over the columns both sides have, in the left side's order."""
    if left is None or right is None:
        side = left if left is not None else right
        if side is None:
            raise ValueError("both sides are missing")
        return side
    common = [c for c in left.columns if c in right.columns]
    return left.select(*common).unionByName(right.select(*common))


def merge_stream_with_files(files: DataFrame, stream: DataFrame, schema: StructType | str,
                            out: str, fmt: str, work: str) -> DataFrame:
    """The whole job: drain the topic, decode, tag both sides, union on shared columns, write.

    Undecodable messages go to ``work/quarantine``; with no rows on either
    side only an empty marker is written. Returns the union (read from the
    landed messages, not recomputed from the stream).
    """
    landed = drain_topic(stream, f"{work}/landed", f"{work}/checkpoint")
    rows, bad = decode_rows(landed, schema)
    bad.write.mode("overwrite").parquet(f"{work}/quarantine")
    merged = union_common(tag_source(files, "file"), tag_source(rows, "topic"))
    write_or_mark_empty(merged, out, fmt)
    return merged
