"""Nearest vectors of whole tables against a search of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.nearest_vectors import nearest_vectors, run_nearest_vectors
from quarry.sources.tables import read_table
from tests.conftest import data_dir


def recall(found, table):
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect() if r["embedding"] and None not in r["embedding"]]
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    usable = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    ids, vectors = ids[usable], vectors[usable]
    nearest: dict[int, set[int]] = {}
    for row in found.collect():
        nearest.setdefault(row["query_id"], set()).add(row["vec_id"])
    shares = []
    for i in np.flatnonzero(ids % 20 == 0):
        order = np.lexsort((ids, -(vectors @ vectors[i])))
        best = [int(k) for k in ids[order] if k != ids[i]][:20]
        shares.append(len(nearest[int(ids[i])].intersection(best)) / len(best))
    return np.mean(shares)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_of_the_whole_table(spark, scale):
    assert recall(run_nearest_vectors(spark, data_dir(scale)), read_table(spark, data_dir(scale), "embeddings")) >= 0.95


def test_recall_over_several_blocks(spark):
    table = read_table(spark, data_dir("sf0.1"), "embeddings")
    assert recall(nearest_vectors(table, F.col("vec_id") % 20 == 0, block_rows=700), table) >= 0.95
