"""Table stores: a database over JDBC, or a folder of Parquet tables.

Both offer the same three calls (read a table, replace a table, count a
table), so copy and export jobs are written once. JDBC reads are split into
parallel ranges of a numeric key between its bounds, so a large table is
pulled by many tasks at once instead of one connection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class FileStore:
    """Tables kept as ``<root>/<table>.parquet`` folders."""
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, table: str, split_key: str | None = None, partitions: int | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(table))
        if split_key and partitions:
            df = df.repartitionByRange(partitions, split_key)
        return df

    def replace(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))


@dataclass
class JdbcStore:
    """Tables of a database reached over JDBC (the driver jar must be on the classpath)."""
    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def read(self, table: str, split_key: str | None = None, partitions: int | None = None) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if split_key and partitions:
            bounds = (reader.option("dbtable", f"(SELECT min({split_key}) AS lo, max({split_key}) "
                                               f"AS hi FROM {table}) b").load().first())
            if bounds is not None and bounds[0] is not None:
                reader = (reader.option("partitionColumn", split_key)
                                .option("lowerBound", str(bounds[0]))
                                .option("upperBound", str(bounds[1]))
                                .option("numPartitions", str(partitions)))
        return reader.load()

    def replace(self, df: DataFrame, table: str) -> None:
        writer = df.write.format("jdbc").mode("overwrite").option("url", self.url) \
            .option("dbtable", table).option("truncate", "true")
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.save()


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def replicate_tables(source, target, tables: list[str], keys: dict[str, str] | None = None,
                     rows_per_range: int = 1_000_000) -> DataFrame:
    """Copy each table whole from ``source`` to ``target`` and count both sides.

    Each table is read in parallel ranges of its key (from ``keys``) of about
    ``rows_per_range`` rows, replaces the target table, and the target is read back to count.
    """
    spark = source.spark
    rows = []
    for table in tables:
        src_n = source.read(table).agg(F.count(F.lit(1))).first()[0]
        data = source.read(table, (keys or {}).get(table), max(1, -(-src_n // rows_per_range)))
        target.replace(data, table)
        dst_n = target.read(table).agg(F.count(F.lit(1))).first()[0]
        rows.append((table, src_n, dst_n))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, target_rows bigint")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with ``df``."""
    JdbcStore(df.sparkSession, url, properties or {}).replace(df, table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              split_key: str | None = None, partitions: int | None = None) -> DataFrame:
    """Read a whole database table, optionally in parallel key ranges."""
    return JdbcStore(spark, url, properties or {}).read(table, split_key, partitions)
