"""Removal of passages that repeat anywhere in a corpus, by bytes or by words.

Every window of ``length`` bytes is filed under its anchor: the leftmost of the smallest
hashed 16-byte strings near its start. Equal windows have equal anchors, at the same
distance, so texts can be laid side by side with their anchors aligned. All windows of an
anchor share one core; an anchor whose core occurs once holds no repeat and is dropped.

Where the surroundings of a core differ, the aligned strings go through a column-wise
multi-document suffix construction. Each round inserts one symbol per string, from the
last column to the first, which re-sorts the column of the collection's Burrows-Wheeler
transform stably and updates the common prefixes of neighbours. A window repeats exactly
where a neighbour shares a prefix as long as the window. The strings reach their task as a
sorted stream of shuffle files, and each task holds one bounded set of groups.

Passages of a number of words are found the same way, with one hash per word as symbol in
place of a byte, so that white space between words does not matter.

Cores with more variants than ``CROWD`` are not brought together: their windows are
hashed one by one and counted instead, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import row_chunks, sorted_groups, text_slices, texts_of
from quarry.llm.hashing import RangeHasher, mix
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

CROWD = 20_000
GROUP_ROWS = 20_000
_PAD = 0xFF  # never occurs in UTF-8
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word."""
    edge = np.flatnonzero(np.diff(_SPACE[np.frombuffer(text, np.uint8)], prepend=True, append=True))
    return edge[::2], edge[1::2]


def word_hashes(texts: list[bytes]) -> list[bytes]:
    """The words of each text as 8-byte hashes, one after another."""
    found = []
    for a, b in row_chunks(map(len, texts)):
        joined = b" ".join(texts[a:b])
        start, end = word_places(joined)
        hashes = RangeHasher(np.frombuffer(joined, np.uint8))(start, end)
        cuts = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts[a:b]]))
        found += [hashes[i:j].tobytes() for i, j in zip([0, *cuts], cuts)]
    return found


class Symbols(NamedTuple):
    """What passages are measured in."""

    kind: type     # of one symbol
    anchor: int    # symbols that are hashed to choose an anchor
    read: Callable[[list[bytes]], list[bytes]]

    @property
    def size(self) -> int:
        return np.dtype(self.kind).itemsize


BYTES = Symbols(np.uint8, 16, lambda texts: texts)
WORDS = Symbols(np.uint64, 3, word_hashes)


def _ids(texts: DataFrame) -> str:
    return f"doc_id {dict(texts.dtypes)['doc_id']}, text_key long"


def _span(length: int) -> int:
    """Window starts that can share one anchor."""
    return length // 2


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _anchors(length: int, symbols: Symbols):
    """One row per anchor: its place, its first and last window start, hashes of core and surroundings."""
    span = _span(length)
    low = np.uint64((1 << 32) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = symbols.read(texts_of(batch.column("text")))
            rows = np.flatnonzero(np.array([len(t) for t in texts]) >= length * symbols.size)
            for a, b in row_chunks([len(texts[r]) for r in rows]):
                own = rows[a:b]
                pad = bytes([_PAD]) * length * symbols.size
                data = np.frombuffer(pad + pad.join(texts[r] for r in own) + pad, symbols.kind)
                sizes = np.array([len(texts[r]) for r in own]) // symbols.size
                begins = length + np.concatenate([[0], np.cumsum(sizes + length)[:-1]])
                hashes = RangeHasher(data)
                places = hashes.sliding(symbols.anchor)
                places = (places & ~low) | np.arange(len(places), dtype=np.uint64)
                nearest = (_sliding_min(places, span) & low).astype(np.int64)
                counts = sizes - length + 1
                doc = np.repeat(np.arange(len(own)), counts)
                starts = np.arange(counts.sum()) + np.repeat(begins - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
                anchor = nearest[starts]
                first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
                last = np.append(first[1:], len(anchor)) - 1
                place, doc = anchor[first], doc[first]
                core = hashes(place, place + length - span + 1)
                around = hashes(place - span + 1, place + length)
                base = begins[doc]
                picked = pa.array(own[doc])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(picked), batch.column("text_key").take(picked),
                     pa.array((place - base).astype(np.int32)), pa.array((starts[first] - base).astype(np.int32)),
                     pa.array((starts[last] - base).astype(np.int32)), pa.array(core.view(np.int64)),
                     pa.array(around.view(np.int64))],
                    ["doc_id", "text_key", "place", "first", "last", "core", "around"])
    return run


def _aligned(kinds: list[tuple[int, Symbols]]):
    """The symbols before and after the core of each wanted anchor, as one string; ``by_word`` tells the kind of passage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            plain = texts_of(batch.column("text"))
            for length, symbols in kinds:
                span, size, by_word = _span(length), symbols.size, symbols is WORDS
                pad, texts = bytes([_PAD]) * length * size, symbols.read(plain)
                for row, anchors in enumerate(batch.column("wanted")):
                    anchors = [x for x in anchors.as_py() if x["by_word"] == by_word]
                    if not anchors:
                        continue
                    text = pad + texts[row] + pad
                    at = [x["place"] + length for x in anchors]
                    n = len(anchors)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([row] * n)), batch.column("text_key").take(pa.array([row] * n)),
                         *(pa.array([x[k] for x in anchors], t) for k, t in (("by_word", pa.bool_()), ("place", pa.int32()), ("first", pa.int32()),
                                                                             ("last", pa.int32()), ("core", pa.int64()), ("crowded", pa.bool_()))),
                         pa.array([text[(p - span + 1) * size:p * size] + text[(p + length - span + 1) * size:(p + length) * size] for p in at], pa.binary())],
                        ["doc_id", "text_key", "by_word", "place", "first", "last", "core", "crowded", "sides"])
    return run


def repeated_columns(strings: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Which windows of ``width`` symbols occur in another string of the same group at the same column.

    ``strings`` holds one row of symbols per string, rows of a group together. Columns are
    inserted from last to first; ``order`` keeps the strings sorted by what is inserted so
    far and ``shared`` the common prefix of each with the one before it.
    """
    count, columns = strings.shape
    order, shared = np.arange(count), np.zeros(count, np.int64)
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    shared[~new_group] = 0
    found = np.zeros((count, columns - width + 1), bool)
    if strings.dtype != np.uint8:
        strings = np.unique(strings, return_inverse=True)[1].reshape(strings.shape)
    offsets = np.cumsum(new_group).astype(np.int64) * max(256, strings.size)
    for column in range(columns - 1, -1, -1):
        keys = offsets + strings[order, column]
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = np.concatenate([[False], keys[1:] == keys[:-1]])
        least = shared[moved]
        apart = np.flatnonzero(same & (np.concatenate([[0], moved[1:] - moved[:-1]]) > 1))
        if len(apart):
            bounds = np.stack([moved[apart - 1] + 1, moved[apart] + 1], axis=1).ravel()
            least[apart] = np.minimum.reduceat(np.append(shared, 0), bounds)[::2]
        shared = np.where(same, least + 1, 0)
        order = order[moved]
        if column <= columns - width:
            long = shared >= width
            found[order[long | np.append(long[1:], False)], column] = True
    return found


def _repeats(length: int, symbols: Symbols):
    """Window starts of each string that occur in another string with the same core."""
    span = _span(length)

    def solve(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables).combine_chunks()
        strings = np.frombuffer(b"".join(table.column("sides").to_pylist()), symbols.kind).reshape(-1, 2 * (span - 1))
        found = repeated_columns(strings, table.column("core").to_numpy(), span - 1)
        start = table.column("place").to_numpy()[:, None] - span + 1 + np.arange(found.shape[1], dtype=np.int32)
        found &= (start >= table.column("first").to_numpy()[:, None]) & (start <= table.column("last").to_numpy()[:, None])
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1] - 1
        picked, base = pa.array(row), table.column("place").to_numpy()[row] - span + 1
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id").take(picked).combine_chunks(), table.column("text_key").take(picked).combine_chunks(),
             pa.array((base + begin).astype(np.int32)), pa.array((base + end).astype(np.int32))],
            ["doc_id", "text_key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for group in sorted_groups(batches, "core"):
            if group.num_rows < 2:
                continue
            held.append(group)
            rows += group.num_rows
            if rows >= GROUP_ROWS:
                yield solve(held)
                held, rows = [], 0
        if held:
            yield solve(held)
    return run


def _window_hashes(length: int, symbols: Symbols):
    """One row per window of each string, hashed with its core."""
    span = _span(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                part = batch.slice(a, 1000)
                sides = RangeHasher(np.frombuffer(b"".join(part.column("sides").to_pylist()), symbols.kind))
                place, first, last = (part.column(c).to_numpy() for c in ("place", "first", "last"))
                count = last - first + 1
                row = np.repeat(np.arange(part.num_rows), count)
                start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[row]
                column = start - place[row] + span - 1
                at = row * 2 * (span - 1) + column
                keys = mix(sides(at, at + span - 1) ^ mix(part.column("core").to_numpy()[row].view(np.uint64) + column.astype(np.uint64)))
                picked = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(picked), part.column("text_key").take(picked),
                     pa.array(start.astype(np.int32)), pa.array(keys.view(np.int64))], ["doc_id", "text_key", "first", "window"])
    return run


def _without(text: bytes, covered: list[tuple[int, int]], whole_characters: bool) -> tuple[bytes, list[dict]]:
    """What is left of ``text`` and the spans removed from it."""
    own, parts, at = [], [], 0
    for first, end in sorted(covered):
        if own and first <= own[-1][1]:
            own[-1][1] = max(own[-1][1], end)
        else:
            own.append([first, end])
    for start, end in own:
        if whole_characters:
            while start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
        parts.append(text[at:start])
        at = end
    return b"".join(parts) + text[at:], [{"start": s, "end": e} for s, e in own]


def _cut(length: int, words: int | None, whole_characters: bool, apart: bool):
    """Joins each text's repeated windows to spans and removes them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, kept, spans, clean = texts_of(batch.column("text")), [], [], []
            for text, runs in zip(texts, batch.column("runs")):
                runs = runs.as_py() or []
                by_bytes = [(x["first"], x["last"] + length) for x in runs if not x["by_word"]]
                by_words = [(x["first"], x["last"] + words - 1) for x in runs if x["by_word"]]
                if by_words:
                    start, end = word_places(text)
                    by_words = [(int(start[a]), int(end[b])) for a, b in by_words]
                left, own = _without(text, by_bytes if apart else by_bytes + by_words, whole_characters)
                kept.append(left)
                spans.append(own)
                if apart:
                    clean.append(_without(text, by_bytes + by_words, True)[0])
            names = [n for n in batch.schema.names if n not in ("text", "text_key", "runs")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array([len(t) for t in texts], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 *([pa.array(clean, pa.binary()).cast(pa.string())] if apart else [])],
                [*names, "n_bytes", "kept", "spans", *(["clean_text"] if apart else [])])
    return run


def _repeated_anchors(texts: DataFrame, length: int, symbols: Symbols, folder: str) -> tuple[DataFrame, DataFrame]:
    """Runs of the windows whose whole surroundings repeat, and one anchor of each variant of a core that has several."""
    anchors = texts.mapInArrow(_anchors(length, symbols), f"{_ids(texts)}, place int, first int, last int, core long, around long")
    cores = anchors.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    shared = persist(anchors.join(cores, "core"), f"{folder}/anchors")

    variants = shared.groupBy("core", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "place", "first", "last")).alias("one"))
    per_core = variants.groupBy("core").agg(F.count("*").alias("variants"))
    variants = persist(variants.join(per_core, "core"), f"{folder}/variants")
    whole = shared.join(variants.where("copies > 1").select("core", "around"), ["core", "around"]).select(
        "doc_id", "text_key", "first", "last")
    return whole, variants.where("variants > 1").select(
        "one.*", "core", (F.col("variants") > CROWD).alias("crowded"), F.lit(symbols is WORDS).alias("by_word"))


def _repeated_windows(texts: DataFrame, kinds: list[tuple[int, Symbols]], folder: str) -> DataFrame:
    """Runs (first to last start) of the windows of each length and kind that also start elsewhere."""
    ids = _ids(texts)
    wholes, varied = zip(*[_repeated_anchors(texts, *kind, f"{folder}/{number}") for number, kind in enumerate(kinds)])
    # One join for all kinds, as it shuffles whole texts.
    wanted = (reduce(DataFrame.union, varied).groupBy("doc_id", "text_key")
              .agg(F.collect_list(F.struct("by_word", "place", "first", "last", "core", "crowded")).alias("wanted")))
    aligned = persist(texts.join(wanted, ["doc_id", "text_key"]).mapInArrow(
        _aligned(kinds), f"{ids}, by_word boolean, place int, first int, last int, core long, crowded boolean, sides binary"), f"{folder}/sides")
    found = []
    for number, ((length, symbols), whole) in enumerate(zip(kinds, wholes)):
        sides = aligned.where(F.col("by_word") == F.lit(symbols is WORDS)).drop("by_word")
        # No join by core before this: its shuffle would stand in for the repartition, and a join
        # that turns into a broadcast while running then parts the strings of a core.
        partly = (sides.where("not crowded").repartition("core").sortWithinPartitions("core")
                  .mapInArrow(_repeats(length, symbols), f"{ids}, first int, last int"))
        windows = sides.where("crowded").mapInArrow(_window_hashes(length, symbols), f"{ids}, first int, window long")
        counted = windows.join(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1"), "window").select(
            "doc_id", "text_key", "first", F.col("first").alias("last"))
        # Stored, so that the shuffles of anchors are over before whole texts are shuffled.
        found.append(persist(whole.union(partly).union(counted), f"{folder}/{number}/found").withColumn("by_word", F.lit(symbols is WORDS)))
    return reduce(DataFrame.union, found)


def cut_repeats(docs: DataFrame, length: int = 400, whole_characters: bool = False, words: int | None = None,
                apart: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    With ``words``, passages of that many words that also occur elsewhere go too, however
    few bytes they have. With ``apart`` they go only from a further column, ``clean_text``,
    which lacks both kinds and keeps characters whole; kept and spans are by bytes alone.

    ``docs`` needs doc_id and text. The result has the other columns of ``docs`` with
    n_bytes (before), kept (the remaining UTF-8 bytes) and spans (removed start and end).
    With ``whole_characters`` a character that is only partly covered stays. Strings are
    compared on the input, overlaps count, and matches never cross documents. A NULL text
    is empty; rows that repeat a document are documents of their own, so both lose their
    long passages.
    """
    folder = run_folder(docs.sparkSession, "repeated_passages")
    # A missing id counts as an empty or zero one: only rows of equal text meet, and those repeat each other anyway.
    # So the keys are never NULL, and a join by them can use the shuffle of the aggregation before it.
    kind = dict(docs.dtypes)["doc_id"]
    keys = [F.coalesce("doc_id", F.lit("0").cast(kind)).alias("_id"), F.xxhash64("text").alias("text_key")]
    texts = docs.select(*keys, "text").withColumnRenamed("_id", "doc_id")
    found = _repeated_windows(texts, [(length, BYTES), *([(words, WORDS)] if words else [])], folder)
    runs = (found.groupBy(F.col("doc_id").alias("_id"), "text_key")
            .agg(F.collect_set(F.struct("first", "last", "by_word")).alias("runs")))
    joined = docs.select("*", *keys).join(runs, ["_id", "text_key"], "left").drop("_id")
    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return joined.mapInArrow(_cut(length, words, whole_characters, apart),
                             f"{others}, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
                             + ", clean_text string" * apart)


def without_repeats(docs: DataFrame, length: int = 400, words: int = 50) -> DataFrame:
    """``docs`` without repeated passages of ``words`` words or ``length`` bytes, n_chars brought up to date.

    The bytes count for text with few or no spaces.
    """
    cut = cut_repeats(docs, length, whole_characters=True, words=words)
    cut = cut.withColumn("text", F.col("kept").cast("string"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return cut.select(docs.columns)


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once 400-byte repeats are removed: sizes, a digest and the text.

    Where a removed passage began or ended inside a character, ``text`` has U+FFFD for the rest of it.
    ``clean_text`` also lacks repeated passages of 50 words, which often have fewer than 400 bytes.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, words=50, apart=True).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"), "clean_text")
