"""Approximate nearest vectors by collision counting over single-projection sorted arrays.

A block of vectors is projected on random directions and sorted along each. Around a
query's own projections, windows widen step by step, which re-hashes the same arrays to
larger buckets without storing any. A vector found in enough windows is verified by its
true inner product. A last coordinate that levels all lengths turns the largest inner
product into the smallest distance, which the projections preserve.

Blocks hold a bounded number of vectors; queries stream through every block and only their
best matches per block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

DIRECTIONS = 72
COLLISIONS = 35        # windows a vector must be found in to be verified
FIRST_WIDTH = 0.9      # half width of the first windows, in standard deviations of a projection
WIDENING = 1.15
VERIFIED_SHARE = 0.12  # windows widen until this share of a block is verified,
VERIFIED_LEAST = 400   # but at least so many vectors
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 256


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        squares = (self.vectors ** 2).sum(axis=1)
        self.radius = np.sqrt(squares.max())
        levelled = np.column_stack([self.vectors, np.sqrt(np.maximum(self.radius ** 2 - squares, 0))])
        self.directions = np.random.default_rng(5).standard_normal((levelled.shape[1], DIRECTIONS))
        placed = levelled @ self.directions
        self.width = FIRST_WIDTH * placed.std(axis=0).max() or 1.0
        order = np.argsort(placed, axis=0)
        self.sorted = np.take_along_axis(placed, order, axis=0).T.copy()
        # Each vector's place in the sorted arrays; small integers, as every query compares all of them.
        self.places = np.argsort(order, axis=0).T.astype(np.min_scalar_type(len(ids)), order="C")
        self.verified = np.empty_like(self.vectors)  # filled anew by each query; clean memory for every one costs more than the copy

    def candidates(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Number of each query and the rows found in at least ``COLLISIONS`` of its windows, once enough of them are."""
        count = len(self.ids)
        wanted = min(count, max(VERIFIED_LEAST, int(VERIFIED_SHARE * count)))
        if wanted == count:
            yield from ((number, np.arange(count)) for number in range(len(queries)))
            return
        centres = np.array([np.append(q * (self.radius / np.sqrt((q ** 2).sum())), 0) @ self.directions for q in queries])
        left, width = list(range(len(queries))), self.width
        while left:
            starts, ends = (np.array([s.searchsorted(c) for s, c in zip(self.sorted, (centres[left] + side).T)], self.places.dtype)
                            for side in (-width, width))
            short = []
            for number, start, end in zip(left, starts.T, ends.T):
                inside = (self.places >= start[:, None]) & (self.places < end[:, None])
                hits = np.flatnonzero(inside.sum(axis=0, dtype=np.uint8) >= COLLISIONS)
                if len(hits) >= wanted:
                    yield number, hits
                else:
                    short.append(number)
            left, width = short, width * WIDENING

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's id with the ids and inner products of its best ``k`` verified vectors, ties to the smaller id."""
        for number, rows in self.candidates(queries):
            rows = rows[self.ids[rows] != query_ids[number]]
            scores = self.vectors.take(rows, axis=0, out=self.verified[:len(rows)], mode="clip") @ queries[number]
            if len(rows) > k:
                least = np.partition(scores, len(rows) - k)[len(rows) - k]
                rows, scores = rows[scores >= least], scores[scores >= least]
            best = np.lexsort((self.ids[rows], -scores))[:k]
            yield query_ids[number], self.ids[rows[best]], scores[best]


def _searcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, index = None, [], [], None
        for batch in batches:
            keys, queries = batch.column("block").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            numbers = batch.column("vec_id").to_numpy()
            if not len(keys):
                continue
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (queries[1:] != queries[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                part = batch.column("vector").slice(a, b - a).flatten().to_numpy().reshape(b - a, -1).astype(float)
                if keys[a] != block:
                    block, ids, vectors, index = keys[a], [], [], None
                if not queries[a]:
                    ids.append(numbers[a:b])
                    vectors.append(part)
                    continue
                if index is None:
                    if not ids:
                        continue
                    index = CollisionIndex(np.concatenate(ids), np.concatenate(vectors))
                for first in range(0, b - a, QUERIES_AT_ONCE):
                    some = slice(first, first + QUERIES_AT_ONCE)
                    query_ids, found, scores = zip(*index.search(numbers[a:b][some], part[some], k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(query_ids, [len(f) for f in found])), pa.array(np.concatenate(found)),
                         pa.array(np.concatenate(scores))], ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    ``vectors`` needs vec_id and embedding; ``is_query`` is a column condition on vec_id.
    Returns query_id, rank (from 1), vec_id and score. Vectors that are NULL, empty, zero or
    hold a NULL or non-finite component take no part; of rows that repeat a vec_id the
    smallest vector counts. Only vectors of equal dimension are compared.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"  # tasks widen floats themselves
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    blocks = max(1, -(-vectors.count() // block_rows))
    # Every row goes to its own block; a query goes to all blocks as well.
    part = F.struct(F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long")).alias("part"), F.lit(False).alias("is_query"))
    asked = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")),
                        lambda block: F.struct(block.alias("part"), F.lit(True).alias("is_query")))
    both = (rows.select(F.inline(F.when(is_query, F.concat(F.array(part), asked)).otherwise(F.array(part))), "vec_id", "vector")
            .select((F.col("part") * 65536 + F.size("vector")).alias("block"), "is_query", "vec_id", "vector"))
    found = (both.repartition(max(blocks, 1), "block").sortWithinPartitions("block", "is_query")
             .mapInArrow(_searcher(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
