"""Chat transcripts from a log that stores a conversation again after each turn.

A rolling hash over (place, role, text) gives every turn the fingerprint of the
conversation up to it. A logged conversation whose last fingerprint appears inside a
longer one is a snapshot of it and is dropped by an anti-join; equal conversations leave
the one with the smallest id. The rest are rendered as role-tagged text. Only window,
join and aggregate operations are used, so snapshots are never brought together in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

TURN_END = "\n<|end|>\n"


def with_prefix_hash(turns: DataFrame) -> DataFrame:
    """Add place (from 1), the two-part hash of the conversation up to each turn, and its length.

    Turns are ordered by turn, then role and text, with NULLs first. A turn that is logged
    twice under one conv_id counts once.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return (turns.select("conv_id", "turn", "role", "text").distinct()
            .withColumn("place", F.row_number().over(by_turn))
            .withColumn("hash_a", F.bit_xor(F.xxhash64("place", role, text)).over(so_far))
            .withColumn("hash_b", F.bit_xor(F.xxhash64(text, F.lit("/"), role, "place")).over(so_far)))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_logged (equal logs) and the rendered text.

    ``turns`` needs conv_id, turn, role and text. A missing role or text counts as empty;
    turns without a conv_id form one conversation. An empty table gives an empty result.
    """
    hashed = with_prefix_hash(turns)
    key = ["place", "hash_a", "hash_b"]
    last = Window.partitionBy("conv_id")
    marked = hashed.withColumn("n_turns", F.max("place").over(last))
    ends = marked.where("place = n_turns").select("conv_id", *key)
    inner = marked.where("place < n_turns").select(*key).distinct()
    maximal = (ends.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
               .join(inner, key, "left_anti").select(F.col("conv_id").alias("kept_id"), "n_logged"))
    tag = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit(TURN_END))
    return (marked.join(maximal, F.col("conv_id").eqNullSafe(F.col("kept_id")))
            .groupBy("conv_id").agg(
                F.max("n_turns").cast("long").alias("n_turns"), F.max("n_logged").alias("n_logged"),
                F.array_sort(F.collect_list(F.struct("place", tag.alias("tag")))).alias("tags"))
            .select("conv_id", "n_turns", "n_logged", F.array_join("tags.tag", "").alias("text")))


def run_longest_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training transcripts of all logged conversations without their earlier snapshots."""
    return longest_conversations(read_table(spark, source_dir, "conversations"))
