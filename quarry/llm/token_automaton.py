"""Byte-level BPE as an automaton: encoding by table-driven transitions, decoding by arc labels.

The merges are compiled one after another. A merge (a, b) adds a gadget: an arc for the
joined token that is entered like ``a`` and left like ``b``, while the plain arcs a, b in a
row are closed from that rank on. What a gadget inherits is kept as two short lists per
token: the tokens at its left and right edge, each with the rank up to which it is still
open. Two arcs may follow each other exactly if no merge joins their open edges.

Exactly one arc sequence spells a pre-split word, so each place in it is left by one arc at
most: the longest that the tables allow is taken, and a place without a way on is closed
for good. The arcs' labels spell the text back.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import texts_of
from quarry.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
PIECES_KEPT = 1 << 19  # encoded pieces of text in each of the two generations a task remembers
LONG_PIECE = 256       # longer pieces are encoded but not remembered

# The split into words that byte-level BPE vocabularies of this kind are made for.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WIDE_SPACE = regex.compile(r" (?=\s|$)")
_WORD_START = regex.compile(r" (?=\S)")
_OPEN = 1 << 60


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the vocabulary file: printable Latin-1 for itself, the rest from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_vocabulary(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids by token bytes, and ids by text of the special tokens, from a tokenizer file's JSON text."""
    parsed, letters = json.loads(definition), _byte_letters()
    ids = {bytes(letters[c] for c in token): number for token, number in parsed["model"]["vocab"].items()}
    return ids, {token["content"]: token["id"] for token in parsed.get("added_tokens", ())}


class PieceCache:
    """Encodes texts piece by piece and remembers the pieces, in two generations of bounded size."""

    def __init__(self, special: dict[str, int]):
        self.special = {text: array("I", [number]).tobytes() for text, number in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of a text that starts and ends between words."""
        raise NotImplementedError

    def remembered(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode_piece(piece)
        if len(piece) <= LONG_PIECE:
            if len(self.known) >= PIECES_KEPT:
                self.known, self.older = {}, self.known
            self.known[piece] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        # A space before anything but white space always starts a word, so texts part there.
        first, *rest = _WORD_START.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        known, remembered = self.known.get, self.remembered
        parts = [remembered(first)] if first else []
        parts += [known(piece) or remembered(piece) for piece in map(" ".__add__, rest)]
        return b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Token ids of a text, little-endian unsigned 32-bit; special tokens written out in it get their own ids."""
        if not any(token in text for token in self.special):
            return self._encode_plain(text)
        return b"".join(self.special.get(part) or self._encode_plain(part) for part in self.special_pattern.split(text) if part)


class TokenAutomaton(PieceCache):
    """Compiled from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        self.ids, special = read_vocabulary(definition)
        super().__init__(special)
        self.labels = {number: token for token, number in self.ids.items()} | {n: text.encode() for text, n in special.items()}
        self.words = regex.compile(WORD_PATTERN)
        self.longest = max(map(len, self.ids))
        self.arcs = ahocorasick.Automaton()  # tells how far any token reaches from a place
        for token in self.ids:
            self.arcs.add_word(token.decode("latin-1"), 1)
        model = json.loads(definition)["model"]
        self._compile([m if isinstance(m, list) else m.split(" ") for m in model["merges"]], model["vocab"])
        self.pairs: dict[tuple[int, int], bool] = {}

    def _compile(self, merges: list[list[str]], vocab: dict[str, int]) -> None:
        self.rank: dict[tuple[int, int], int] = {}
        self.left = {number: ((number, _OPEN),) for number in vocab.values()}
        self.right = dict(self.left)
        for rank, (a, b) in enumerate(merges):
            first, second, joined = vocab[a], vocab[b], vocab[a + b]
            if (first, second) in self.rank:
                continue
            self.rank[first, second] = rank
            if len(self.left[joined]) == 1:
                self.left[joined] = ((joined, _OPEN), (first, rank), *self.left[first][1:])
                self.right[joined] = ((joined, _OPEN), (second, rank), *self.right[second][1:])

    def may_follow(self, before: int, after: int) -> bool:
        """Whether no merge joins the open edges of two neighbouring tokens."""
        known = self.pairs.get((before, after))
        if known is None:
            known = True
            for a, a_open in self.right[before]:
                for b, b_open in self.left[after]:
                    rank = self.rank.get((a, b), _OPEN)
                    if rank < a_open and rank <= b_open and rank < _OPEN:
                        known = False
                        break
                if not known:
                    break
            if len(self.pairs) >= PIECES_KEPT:
                self.pairs.clear()
            self.pairs[before, after] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        ids, size, reach = self.ids, len(word), self.arcs.longest_prefix
        spelled = word.decode("latin-1")
        longest, closed = self.longest, set()
        path: list[int] = []
        places = [0]
        begin, end, before = 0, reach(spelled), -1
        while begin < size:
            while end > begin:
                token = ids.get(word[begin:end])
                if token is not None and end not in closed and (before < 0 or self.may_follow(before, token)):
                    break
                end -= 1
            if end > begin:
                path.append(token)
                places.append(end)
                begin, end, before = end, end + reach(spelled[end:end + longest]), token
            else:
                closed.add(begin)
                places.pop()
                path.pop()
                begin, end, before = places[-1], begin - 1, path[-1] if path else -1
        return path

    def encode_piece(self, piece: str) -> bytes:
        words = self.words.findall(piece)
        if len(words) == 1:
            return array("I", self.encode_word(piece.encode())).tobytes()
        return b"".join([self.known.get(word) or self.remembered(word) for word in words])

    def decode(self, ids: bytes) -> str:
        """The labels of a token sequence; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def automaton(definition: str) -> TokenAutomaton:
    """The automaton of a tokenizer file, compiled once per Python process."""
    return TokenAutomaton(definition)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the default one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """Replace text by its token ids: ``ids`` is binary, little-endian unsigned 32-bit integers.

    With ``decoded`` the text decoded from the ids is added. A NULL text is empty and has
    no ids. The other columns of ``docs`` stay; the vocabulary is the only thing broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    others = [f for f in docs.schema if f.name not in ("text", "ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = automaton(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [tokens.encode(text.decode()) for text in texts_of(part.column("text"))]
                columns = [*(part.column(f.name) for f in others), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(tokens.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in others), "ids", *["decoded"] * decoded])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "ids binary", *["decoded string"] * decoded])
    return docs.select(*(f.name for f in others), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def run_token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, decoded=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
