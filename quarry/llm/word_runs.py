"""Runs of periodically repeated words, such as a phrase that a page or a model says over and over.

A run is a stretch of words that repeats with some period at least twice and cannot be
extended to either side. All runs of a text are found at once: its suffixes are sorted, and
classes of suffixes with a common beginning are united from the longest common beginning
(LCP) to the shortest. Each class keeps its positions in order. When two positions become
neighbours in a class and lie no further apart than their LCP, the words between them repeat,
and that distance is the smallest period of a run.

Only positions whose next few words occur again in the same text can start a run, so most
texts need a single sort of hashes. Texts are handled in chunks inside Arrow batches.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import row_chunks, texts_of
from quarry.llm.hashing import mix

LEAST_WORDS = 12  # shorter runs are ordinary emphasis
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _repeats_within(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Texts in which some ``width`` words in a row occur twice (rarely also one in which they don't)."""
    count = len(words) - width + 1
    if count < 2:
        return np.zeros(0, np.int64)
    hashed = np.zeros(count, np.uint64)
    for k in range(width):
        hashed = mix(hashed * np.uint64(31) + words[k:k + count].astype(np.uint64) + np.uint64(k + 1))
    # The text's number in the high bits keeps equal words of different texts apart.
    keys = np.sort((hashed >> np.uint64(20)) | (text[:count].astype(np.uint64) << np.uint64(44)))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)).astype(np.int64)


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order and the LCP of each with the next one, by doubling the compared length.

    ``words`` are numbers with a separator after each text that occurs nowhere else.
    """
    count = len(words)
    levels = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while True:
        rank, step = levels[-1].astype(np.int64), 1 << (len(levels) - 1)
        after = np.zeros(count, np.int64)
        after[:max(0, count - step)] = rank[step:] + 1
        keys = rank * (count + 1) + after
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        if new[-1] == count - 1:
            break
        level = np.empty(count, np.int32)
        level[order] = new
        levels.append(level)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(count - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) < count)
        same = inside[levels[k][left[inside]] == levels[k][right[inside]]]
        for places in (shared, left, right):
            places[same] += 1 << k
    return order, shared


def _runs_of(words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in texts that are joined with unique separators."""
    order, shared = _sorted_suffixes(words)
    edges = np.flatnonzero(shared >= -(-least // 2))
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    taken = np.unique(np.concatenate([edges, edges + 1]))
    place = np.zeros(len(order), np.int64)
    place[taken] = np.arange(len(taken))
    positions = [[p] for p in order[taken].tolist()]  # of each class, in order
    parent = list(range(len(taken)))
    word, runs = words.tolist(), []

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    def neighbours(start: int, other: int, lcp: int) -> None:
        period = other - start
        if period <= lcp and lcp + period >= least and word[start - 1] != word[other - 1]:
            runs.append((start, lcp + period, period))

    for a, b, lcp in zip(place[edges].tolist(), place[edges + 1].tolist(), shared[edges].tolist()):
        a, b = root(a), root(b)
        if len(positions[a]) < len(positions[b]):
            a, b = b, a
        parent[b] = a
        large, small = positions[a], positions[b]
        positions[b] = None
        added = -1
        for i, position in enumerate(small):
            at = bisect(large, position)
            if at and large[at - 1] != added:
                neighbours(large[at - 1], position, lcp)
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                neighbours(position, large[at], lcp)
            large.insert(at, position)
            added = position
    return runs


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each list of words, by start, then period."""
    numbers: dict[bytes, int] = {}
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    flat = [numbers.setdefault(w, len(numbers)) for words in texts for w in (*words, b" ")]
    words, sizes = np.array(flat, np.int64), np.array([len(t) + 1 for t in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    words[ends - 1] = len(numbers) + np.arange(len(texts))
    chosen = _repeats_within(words, text, max(1, -(-least // 2)))
    if not len(chosen):
        return found
    wanted = np.zeros(len(texts), bool)
    wanted[chosen] = True
    kept = wanted[text]
    # Words of different texts get different numbers, so suffixes only match within a text.
    joined = (words + text * (len(numbers) + len(texts)))[kept]
    starts = np.concatenate([[0], np.cumsum(sizes[wanted])])
    for start, length, period in _runs_of(joined, least):
        at = int(np.searchsorted(starts, start, "right")) - 1
        found[chosen[at]].append((start - int(starts[at]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def without_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stay when every run keeps only its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs`` (start, length, period in words) and ``collapsed``, the text with each run said once.

    Words are separated by ASCII white space and numbered from 0; a run has at least ``least``
    words. ``collapsed`` joins the words that stay by one space. A NULL or empty text has no runs
    and collapses to ''. Repeated rows are kept; ``text`` is not carried on, all other columns
    are, except that columns called ``runs`` or ``collapsed`` are replaced.
    """
    others = [f for f in docs.schema if f.name not in ("text", "runs", "collapsed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            texts = texts_of(batch.column("text"))
            for first, last in row_chunks(map(len, texts)):
                words = [text.split() for text in texts[first:last]]
                found = runs_of_texts(words, least)
                offsets = np.cumsum([0, *map(len, found)])
                fields = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3).T
                runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(struct)))
                collapsed = pa.array([b" ".join(without_runs(w, r)) for w, r in zip(words, found)], pa.binary())
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in others), runs, collapsed.cast(pa.string())],
                                                 [*(f.name for f in others), "runs", "collapsed"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), f"runs {RUNS}", "collapsed string"])
    return docs.select(*(f"`{f.name}`" for f in others), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs that tie for the longest the first counts, then the one of smaller period. Digests are
    lowercase hex SHA-256; that of the runs covers a line ``start,length,period`` for each.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.shorter")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
