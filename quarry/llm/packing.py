"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; what is left is bin packing with whole-number
sizes. Only the number of pieces of each size matters for it, a table with at most one row
per possible size. On that table the Martello-Toth reduction first fixes small sets that
dominate every other choice for their largest piece, and best fit packs the rest. The
result is a short list of filling patterns with multiplicities, which deals all pieces of a
size out by their rank, so no task ever holds the pieces themselves.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import text_slices, texts_of
from quarry.llm.token_automaton import WORD_PATTERN, PieceCache, read_vocabulary, tokenizer_text
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

END_OF_TEXT = 2
SEQUENCE = 1024
ROWS_PER_DEAL = 200_000

Pattern = tuple[int, tuple[int, ...]]  # multiplicity and piece sizes


class _Sizes:
    """Piece counts by size, with the sizes in use kept in order."""

    def __init__(self, counts: dict[int, int]):
        self.left = {size: n for size, n in counts.items() if n > 0}
        self.order = sorted(self.left)

    def take(self, size: int, n: int) -> None:
        self.left[size] -= n
        if not self.left[size]:
            del self.left[size]
            self.order.pop(bisect_left(self.order, size))

    def largest_up_to(self, size: int) -> int | None:
        at = bisect_right(self.order, size)
        return self.order[at - 1] if at else None

    def fits(self, pieces: tuple[int, ...]) -> int:
        """How often the pieces can be taken together."""
        return min(self.left.get(size, 0) // pieces.count(size) for size in set(pieces))


def reduce_by_dominance(sizes: _Sizes, capacity: int) -> list[Pattern]:
    """Fix sequences that dominate all others holding the same largest piece.

    For a largest piece with room r beside it: no piece fits in r, so it stays alone; a piece
    of exactly r fills it; or no two pieces fit in r together, so the largest single one that
    fits is best. Pieces for which none holds are left for best fit.
    """
    fixed: list[Pattern] = []
    for largest in reversed(sizes.order.copy()):
        while sizes.left.get(largest):
            room = capacity - largest
            partner = sizes.largest_up_to(room)
            if partner is None or partner == largest == sizes.order[0] and sizes.left[largest] == 1:
                pieces = (largest,)
            else:
                smallest = sizes.order[0]
                second = smallest if sizes.left[smallest] > 1 else (sizes.order[1] if len(sizes.order) > 1 else capacity)
                if partner != room and smallest + second <= room:
                    break
                pieces = (largest, partner)
            times = sizes.fits(pieces)
            if not times:
                break
            fixed.append((times, pieces))
            for size in pieces:
                sizes.take(size, times)
    return fixed


def best_fit(sizes: _Sizes, capacity: int) -> list[Pattern]:
    """Pack the remaining pieces, largest first, each into the fullest open sequence it fits.

    Sequences with equal contents are one pattern, so the work depends on the number of
    different sizes and not on the number of pieces.
    """
    rooms: list[int] = []
    open_bins: dict[int, list[list]] = {}

    def put(room: int, times: int, pieces: tuple[int, ...]) -> None:
        if room not in open_bins:
            insort(rooms, room)
            open_bins[room] = []
        open_bins[room].append([times, pieces])

    while sizes.order:
        size = sizes.order[-1]
        count = sizes.left[size]
        at = bisect_left(rooms, size)
        if at == len(rooms):
            each = min(capacity // size, count)
            put(capacity - each * size, count // each, (size,) * each)
            sizes.take(size, count // each * each)
            continue
        room = rooms[at]
        times, pieces = open_bins[room].pop()
        each = min(room // size, count)
        used = min(times, count // each)
        if used < times:
            open_bins[room].append([times - used, pieces])
        if not open_bins[room]:
            del open_bins[room]
            rooms.pop(at)
        put(room - each * size, used, pieces + (size,) * each)
        sizes.take(size, used * each)
    return [(times, pieces) for same in open_bins.values() for times, pieces in same]


def packing_plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Filling patterns for pieces given as counts by size; sizes must be 1 to ``capacity``."""
    sizes = _Sizes(counts)
    return reduce_by_dominance(sizes, capacity) + best_fit(sizes, capacity)


def _places(plan: list[Pattern]) -> dict[int, np.ndarray]:
    """For each size, rows (first rank, first sequence, sequences, offset) in order of rank."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, pieces in plan:
        offset = 0
        for size in pieces:
            places.setdefault(size, []).append((used.get(size, 0), sequence, times, offset))
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in places.items()}


class _Tokens(PieceCache):
    """The same vocabulary in a compiled encoder."""

    def __init__(self, definition: str):
        ids, special = read_vocabulary(definition)
        super().__init__(special)
        self.encoder = tiktoken.Encoding("packing", pat_str=WORD_PATTERN, mergeable_ranks=ids, special_tokens={})

    def encode_piece(self, piece: str) -> bytes:
        return array("I", self.encoder.encode_ordinary(piece)).tobytes()


@lru_cache(1)
def _tokens(definition: str) -> _Tokens:
    return _Tokens(definition)


def _pieces(definition: Broadcast, capacity: int, end: int):
    """Cut each document's ids, closed by the end token; only the first piece may be short."""
    close = np.uint32(end).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(definition.value)
        for batch in text_slices(batches):
            rows, cuts = [], []
            for row, text in enumerate(texts_of(batch.column("text"))):
                ids = tokens.encode(text.decode()) + close
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    cuts.append((piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            picked = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(picked), pa.array([c[0] for c in cuts], pa.int32()),
                 *(pa.array([c[k] for c in cuts], pa.int64()) for k in (1, 2, 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE, end: int = END_OF_TEXT,
                   tokenizer: str | None = None) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, ids_crc32, sequence_id and offset. A NULL or empty text is just the end
    token. Rows that repeat a document are packed as often as they occur.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    pieces = persist(texts.mapInArrow(_pieces(definition, capacity, end), f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"),
                     f"{folder}/pieces")

    # Pieces of one size are ranked within hashed deals, so a common size is no single group.
    deals = max(1, pieces.count() // ROWS_PER_DEAL)
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(deals)))
    sums = dealt.groupBy("length", "deal").agg(F.count("*").alias("n"))
    starts = sums.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("deal")) - F.col("n"))
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(packing_plan(counts, capacity)))
    order = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(order)).join(starts.drop("n"), ["length", "deal"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank") - 1).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for size in np.unique(length):
                own, table = np.flatnonzero(length == size), places.value[int(size)]
                found = table[np.searchsorted(table[:, 0], rank[own], side="right") - 1]
                sequence[own] = found[:, 1] + rank[own] - found[:, 0]
                offset[own] = found[:, 3]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def run_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens packed from all documents."""
    return pack_documents(read_table(spark, source_dir, "documents"))
