"""A keyed table at one place that is kept current by batches, whatever its size.

Rows are dealt to buckets by the hash of their key. A batch reads and rewrites only the buckets
that it touches, into new files. A manifest then names the files of every bucket, so readers see
all of a batch or nothing of it, and a batch that was interrupted is simply applied again. The
manifest also remembers the last batch of every source, so a repeated batch changes nothing.

One writer works on a table at a time. Files that no manifest names any more may be deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import read_stored, run_folder

MANIFEST = ("bucket int, folder string, rows bigint, inserted bigint, updated bigint, "
            "source string, number bigint, columns string")


class KeyedTable:
    """The table at ``root`` with one row per value of ``key``.

    Size ``buckets`` so that a bucket fits a task; a table keeps the number it was created with.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 16):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self.version, self.held, self.done, self.schema = -1, {}, {}, None
        manifests = read_stored(spark, f"{self.root}/manifests")
        if manifests is not None:
            self.version = manifests.agg(F.max("version")).first()[0]
            for row in manifests.where(F.col("version") == self.version).collect():  # one row per bucket
                self.held[row["bucket"]] = (row["folder"], row["rows"])
                self.schema = StructType.fromJson(json.loads(row["columns"]))
            self.buckets = len(self.held)
            self.done = {r["source"]: r["last"] for r in manifests.groupBy("source").agg(F.max("number").alias("last")).collect()}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame | None:
        """The table as of the last whole batch, or None before the first one."""
        if self.schema is None:
            return None
        paths = [f"{folder}/bucket={bucket}" for bucket, (folder, rows) in self.held.items() if rows]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def row_count(self) -> int:
        return sum(rows for _, rows in self.held.values())

    def upsert(self, rows: DataFrame, order: Sequence[str], source: str, number: int) -> None:
        """Merge batch ``number`` of ``source``: per key, the row with the greatest ``order`` stays, NULL lowest.

        Of equal rows the stored one stays. Batches of a source are numbered upwards; one that was already
        applied is skipped.
        """
        if number <= self.done.get(source, -1):
            return
        folder = f"{run_folder(self.spark, 'keyed-batch')}/rows"
        rows.withColumn("bucket", self._bucket()).write.parquet(folder)  # read twice below
        batch = self.spark.read.parquet(folder)
        touched = [r[0] for r in batch.select("bucket").distinct().collect()]
        merged = batch.withColumn("_new", F.lit(True))
        paths = [f"{self.held[b][0]}/bucket={b}" for b in touched if self.held.get(b, ("", 0))[1]]
        if paths:
            stored = self.spark.read.schema(rows.schema).parquet(*paths)
            merged = merged.unionByName(stored.withColumns({"bucket": self._bucket(), "_new": F.lit(False)}))
        rest = [c for c in rows.columns if c != self.key]
        # Dealt by bucket, the rows are merged and written by the same task, one file per bucket.
        kept = (merged.repartition("bucket").groupBy("bucket", self.key)
                .agg(F.max_by(F.struct(*rest, "_new"), F.struct(*order, ~F.col("_new"))).alias("_row"), F.min("_new").alias("_inserted"))
                .select(self.key, *[F.col(f"_row.{c}").alias(c) for c in rest], "bucket", "_inserted",
                        (F.col("_row._new") & ~F.col("_inserted")).alias("_updated")))
        self._commit(kept, rows.schema, source, number, touched)

    def replace(self, rows: DataFrame, source: str, number: int) -> None:
        """Put ``rows`` in the place of all rows, under the same rules for repeated batches."""
        if number > self.done.get(source, -1):
            marked = rows.withColumns({"bucket": self._bucket(), "_inserted": F.lit(True), "_updated": F.lit(False)})
            self._commit(marked.repartition("bucket"), rows.schema, source, number, range(self.buckets))

    def _commit(self, rows: DataFrame, schema: StructType, source: str, number: int, touched: Sequence[int]) -> None:
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.write.partitionBy("bucket").parquet(folder)
        changes = {b: (0, 0, 0) for b in range(self.buckets)}
        if touched:
            written = self.spark.read.schema("bucket int, _inserted boolean, _updated boolean").parquet(folder)
            changes |= {r[0]: tuple(r)[1:] for r in written.groupBy("bucket").agg(
                F.count("*"), F.count_if("_inserted"), F.count_if("_updated")).collect()}
        held = {b: self.held.get(b, (folder, 0)) for b in range(self.buckets)} | {b: (folder, changes[b][0]) for b in touched}
        manifest = [(b, *held[b], *changes[b][1:], source, number, schema.json()) for b in held]
        (self.spark.createDataFrame(manifest, MANIFEST).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/manifests/version={self.version + 1}"))
        self.version, self.held, self.schema = self.version + 1, held, schema
        self.done[source] = number

    def history(self) -> DataFrame:
        """Per applied batch: source, number, keys inserted and updated, and the table's rows after it."""
        return (self.spark.read.parquet(f"{self.root}/manifests").groupBy("version", "source", "number")
                .agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"), F.sum("rows").alias("row_count")))
