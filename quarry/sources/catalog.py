"""Catalog tables and parameterised SQL over named DataFrames."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import read_stored


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Columns of ``schema`` in its order, each cast to its declared type (ANSI casts raise)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(df: DataFrame, name: str, schema: StructType | str | None = None,
               mode: str = "overwrite", partition_by: Sequence[str] | None = None) -> DataFrame:
    """Create the table's database if needed and load ``df`` as a typed catalog table."""
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    data = conform(df, schema) if schema is not None else df
    writer = data.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


class BucketedTables:
    """Tables below one folder, each distributed over buckets by the hash of a key and partitioned by a column.

    Joins and aggregations on the key read matching buckets side by side, without a shuffle. Size
    ``buckets`` so that one bucket of the largest table fits a task. A table keeps the number it was
    created with. The session's catalog only points to the files, so later sessions find the same tables.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int, partition_by: str):
        self.spark, self.root, self.buckets, self.partition_by = spark, root.rstrip("/"), buckets, partition_by
        self.prefix = f"t{hashlib.md5(self.root.encode()).hexdigest()}"

    def _attach(self, name: str, schema: StructType, key: str, buckets: int) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = f"{self.root}/{name}".replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.prefix}_{name} ({columns}) USING parquet PARTITIONED BY (`{self.partition_by}`) "
                       f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
        self.spark.sql(f"MSCK REPAIR TABLE {self.prefix}_{name}")  # find the partitions that other sessions wrote

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None before its first rows."""
        if not self.spark.catalog.tableExists(f"{self.prefix}_{name}"):
            settings = read_stored(self.spark, f"{self.root}/settings/{name}")
            if settings is None:
                return None
            found = settings.first()
            self._attach(name, StructType.fromJson(json.loads(found["schema"])), found["key"], found["buckets"])
        return self.spark.table(f"{self.prefix}_{name}")

    def append(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Add ``rows`` to the table, which is created with their columns if need be, and return it."""
        if self.read(name) is None:
            self.spark.createDataFrame([], rows.schema).write.mode("append").partitionBy(self.partition_by).parquet(f"{self.root}/{name}")
            settings = [(rows.schema.json(), key, self.buckets)]
            self.spark.createDataFrame(settings, "schema string, key string, buckets int").coalesce(1).write.parquet(f"{self.root}/settings/{name}")
        buckets = read_stored(self.spark, f"{self.root}/settings/{name}").first()["buckets"]
        columns = self.read(name).columns
        # Rows are dealt by the hash that also picks the bucket, so each task writes one file per partition.
        write_bucketed(rows.select(*columns).repartition(buckets, key), f"{self.prefix}_{name}", key, buckets, [self.partition_by])
        return self.spark.table(f"{self.prefix}_{name}")


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int,
                   partition_by: Sequence[str] = (), mode: str = "append") -> None:
    """Catalog table bucketed (and sorted) by ``key``, so joins on it need no shuffle."""
    writer = df.write.mode(mode).format("parquet").bucketBy(buckets, key).sortBy(key)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def run_sql(spark: SparkSession, query: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``query`` with each DataFrame of ``tables`` visible under its name.

    Parameters are bound by Spark (``:name`` markers), never pasted into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A literal dimension table."""
    return spark.createDataFrame(list(rows), schema)
