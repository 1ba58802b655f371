"""Connected components of an edge table by alternating large-star and small-star steps.

Each step points a node's neighbours at the smallest node it knows, so every component
ends as a star around its smallest member after about log(n) rounds. Minima are combined
before the shuffle, and each round is stored in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import persist, run_folder


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Edges (node, near) after one step; rows keep node > near."""
    both = edges if smaller_only else edges.union(edges.select(F.col("near"), F.col("node")))
    both = both.toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    if smaller_only:
        moved = (both.join(least, "node").where("near <> least").select(F.col("near").alias("node"), "least")
                 .union(least.select("node", "least")))
    else:
        moved = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "least")
    return moved.where("node <> least").toDF("node", "near").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge; component is the smallest node reachable.

    Self-loops and rows with a NULL end are ignored; an empty table gives an empty result.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    current = persist(edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("near")).distinct(), f"{folder}/0")
    step, before = 0, None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        step, before = step + 1, state
        current = persist(_star(_star(current, False), True), f"{folder}/{step}")
    centres = current.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return current.toDF("node", "component").union(centres)
