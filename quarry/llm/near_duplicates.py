"""Near-duplicate documents by a chosen-path set similarity join on word shingles.

Documents are sets of five-word shingles. Several independent trees branch them by the
shingle that is smallest under a random order: the first such token picks the child at
the first level, the next token the child below it, until a node is small. Documents
with Jaccard similarity s stay together through d levels of a tree with probability
s**d, so a dozen trees lose practically no link. Small nodes compare all their members
on the full sets; a node that stays large at the last level is compared block by block.

Equal sets collapse into one representative first, and token signatures drop documents
without a likely partner before any full set is moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import long_lists, row_chunks, sorted_groups, text_slices, texts_of
from quarry.llm.components import connected_components
from quarry.llm.hashing import RangeHasher, mix
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

WORDS = 5
TREES = 12
LEVELS = 4
NODE_SIZE = 500

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(7)
_PLACE = _RANDOM.integers(1, 1 << 62, WORDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _orders(count: int) -> np.ndarray:
    """Odd multipliers; the order of the products is a random order of the shingles."""
    return np.random.default_rng(11).integers(1, 1 << 62, count).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text: A-Z lower-cased, split at ASCII white space.

    A text of one to four words is a single shingle; one without words has none.
    """
    for first, last in row_chunks(map(len, texts)):
        data = np.frombuffer(b"\n".join(texts[first:last]).lower() + b"\n", np.uint8)
        space = _SPACE[data]
        edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        words = RangeHasher(data)(starts, ends)
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for place in range(WORDS):
            runs += words[place:place + len(runs)] * _PLACE[place]
        runs = mix(runs)
        stops = np.cumsum([len(t) + 1 for t in texts[first:last]])
        bounds = np.concatenate([[0], np.searchsorted(starts, stops)])
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= WORDS:
                yield np.unique(runs[a:b - WORDS + 1])
            else:
                short = (words[a:b] * _PLACE[:b - a]).sum(keepdims=True, dtype=np.uint64)
                yield mix(short + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64)


def _tokens(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest shingle under each order, as its product."""
    least = np.full(len(orders), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096, None] * orders).min(axis=0), out=least)
    return least


def _sketcher(count: int):
    orders = _orders(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, sums, folds, tokens = [], [], [], []
            for shingles in shingle_sets(texts_of(batch.column("text"))):
                sizes.append(len(shingles))
                sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                folds.append(int(mix(shingles * _PLACE[0]).sum(dtype=np.uint64).view(np.int64)))
                tokens.append(_tokens(shingles, orders) if len(shingles) else np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(folds, pa.int64()), long_lists(tokens)],
                ["doc_id", "n_shingles", "set_sum", "set_fold", "tokens"])
    return run


def _tree_leaves(reps: DataFrame, folder: str, trees: int, levels: int, node_size: int) -> DataFrame:
    """(doc_id, tree, leaf, n) of every node that is not split further and has two members or more."""
    rows = reps.select("doc_id", F.posexplode(F.expr(
        f"transform(sequence(0, {trees - 1}), t -> slice(tokens, t * {levels} + 1, {levels}))")).alias("tree", "path"))
    leaves = None
    for level in range(1, levels + 1):
        rows = rows.withColumn("leaf", F.xxhash64("tree", F.slice("path", 1, level)))
        sizes = rows.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
        nodes = persist(rows.join(sizes, "leaf"), f"{folder}/level{level}")
        last = level == levels
        done = nodes.where(F.lit(last) | (F.col("n") <= node_size)).select("doc_id", "tree", "leaf", "n")
        leaves = done if leaves is None else leaves.union(done)
        rows = nodes.where(F.col("n") > node_size).select("doc_id", "tree", "path")
        if last or rows.isEmpty():
            return leaves


def _likely(cut: float):
    """Members with a partner whose tokens agree often enough and who first meets them in this tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "node"):
            n = group.num_rows
            if n < 2:
                continue
            tree = group.column("tree")[0].as_py()
            tokens = np.stack(group.column("tokens").to_numpy())
            homes = np.stack(group.column("leaves").to_numpy())
            alike = np.zeros((n, n), np.int16)
            for k in range(tokens.shape[1]):
                alike += tokens[:, k, None] == tokens[None, :, k]
            likely = alike >= cut * tokens.shape[1]
            for t in range(tree):
                likely &= (homes[:, t, None] != homes[None, :, t]) | (homes[:, t, None] == 0)
            np.fill_diagonal(likely, False)
            kept = np.flatnonzero(likely.any(axis=1))
            if len(kept):
                yield from group.select(["doc_id", "node"]).take(kept).combine_chunks().to_batches()
    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node a document belongs to, with its full set."""
    for batch in text_slices(batches):
        nodes = batch.column("nodes").to_pylist()
        ids = batch.column("doc_id").to_pylist()
        texts = texts_of(batch.column("text"))
        for first, last in row_chunks([len(t) * len(n) for t, n in zip(texts, nodes)], 1 << 24):
            out = [(i, node, s) for i, own, s in zip(ids[first:last], nodes[first:last], shingle_sets(texts[first:last]))
                   for node in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()),
                 long_lists([x[2] for x in out])], ["doc_id", "node", "shingles"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sorted distinct sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    held = np.diff(np.append(first, len(values)))
    total = np.zeros((len(sets), len(sets)), np.float32)
    first, held = first[held > 1], held[held > 1]
    width = max(1, (1 << 22) // len(sets))
    for at in range(0, len(first), width):
        counts = held[at:at + width]
        column = np.repeat(np.arange(len(counts)), counts)
        rows = np.repeat(first[at:at + width] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        has = np.zeros((len(sets), len(counts)), np.float32)
        has[owner[rows], column] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _linker(percent: int):
    """Links each member to the smallest id it reaches inside the node, by exact similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "node"):
            if group.num_rows < 2:
                continue
            ids = group.column("doc_id").to_numpy()
            sets = [np.asarray(s).view(np.uint64) for s in group.column("shingles").to_numpy()]
            sizes = np.array([len(s) for s in sets])
            both = shared_counts(sets)
            linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
            np.fill_diagonal(linked, True)
            label, before = ids.copy(), None
            while before is None or (label != before).any():
                before = label
                label = np.where(linked, before[None, :], np.iinfo(np.int64).max).min(axis=1)
            moved = label != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(label[moved])], ["a", "b"])
    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 80, trees: int = TREES, levels: int = LEVELS,
                          node_size: int = NODE_SIZE) -> DataFrame:
    """Group documents linked by a shingle-set similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable) and kept
    (doc_id = component_id), one row per input row. A NULL or blank text has an empty
    set and links with nothing; a row with a NULL doc_id stands alone with a NULL
    component and is kept. Rows that repeat a doc_id share its component. Other columns
    are ignored.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = persist(texts.mapInArrow(_sketcher(trees * levels), "doc_id long, n_shingles long, set_sum long, "
                                        "set_fold long, tokens array<long>"), f"{folder}/sketches")
    numbered = sketches.where("doc_id is not null and n_shingles > 0")
    same_set = ["n_shingles", "set_sum", "set_fold"]
    classes = persist(numbered.groupBy(*same_set).agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens")),
                      f"{folder}/classes")
    leaves = persist(_tree_leaves(classes, folder, trees, levels, node_size), f"{folder}/leaves")

    # A node that is still large is dealt into blocks, and each pair of blocks is one node to compare.
    blocks = F.ceil(F.col("n") / node_size)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    homes = leaves.groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("tree", "leaf"))).alias("by_tree"))
    homes = homes.select("doc_id", F.expr(
        f"transform(sequence(0, {trees - 1}), t -> coalesce(by_tree[t], 0L))").alias("leaves"))
    nodes = (leaves.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long"))))
             .withColumn("node", F.when(F.col("n") <= node_size, F.col("leaf")).otherwise(
                 F.xxhash64("leaf", F.least("own", "other"), F.greatest("own", "other"))))
             .select("doc_id", "tree", "node"))
    likely = (nodes.join(classes.select("doc_id", "tokens").join(homes, "doc_id"), "doc_id")
              .repartition("node").sortWithinPartitions("node")
              .mapInArrow(_likely(percent / 100 - 0.25), "doc_id long, node long"))
    wanted = likely.groupBy("doc_id").agg(F.collect_set("node").alias("nodes"))
    links = (texts.join(wanted, "doc_id").mapInArrow(_full_sets, "doc_id long, node long, shingles array<long>")
             .repartition("node").sortWithinPartitions("node").mapInArrow(_linker(percent), "a long, b long"))

    same = numbered.join(classes.select(*same_set, F.col("doc_id").alias("b")), same_set).select(F.col("doc_id").alias("a"), "b")
    found = connected_components(links.union(same), "a", "b")
    return (sketches.select("doc_id", "n_shingles")
            .join(found.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents left when one of each near-duplicate group stays; repeated rows stay once."""
    groups = near_duplicate_groups(docs, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    repeat = Window.partitionBy("doc_id", "_text").orderBy("_text")
    kept = (docs.join(groups, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
            .withColumn("_copy", F.row_number().over(repeat)).where("_copy = 1").drop("_text", "_copy"))
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), 85)
