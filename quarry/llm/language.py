"""Language of documents and of the spans inside mixed ones.

The script of a word narrows the languages it can belong to. Its score for each of them is
the sum of log-probabilities of its three-byte strings, learned from labelled text. A
Viterbi pass over the words, with a penalty for every switch, labels spans; a document's
language is the one that covers most of its words' bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import row_chunks, text_slices, texts_of
from quarry.llm.sampling import hashed_sample_each
from quarry.sources.tables import read_table

SAMPLE_ROWS = 10_000   # labelled documents that the scores are learned from, shared evenly by the languages
BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0  # in nats: about the evidence of three clear words
NO_SCRIPT = -30.0      # score of a language that is not written in a word's script
UNKNOWN = "und"

# Script of a character by the first byte of its UTF-8 form: 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian and
# Hebrew, 5 Arabic, 6 scripts of South and South-East Asia, 7 kana and Han, 8 Hangul.
_SCRIPT = np.zeros(256, np.uint8)
for _script, _first, _last in ((1, 0x41, 0x5A), (1, 0x61, 0x7A), (1, 0xC3, 0xC9), (2, 0xCD, 0xCF), (3, 0xD0, 0xD4), (4, 0xD5, 0xD7),
                               (5, 0xD8, 0xDD), (6, 0xE0, 0xE1), (7, 0xE3, 0xE9), (8, 0xEA, 0xED)):
    _SCRIPT[_first:_last + 1] = _script
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-byte strings by place, and start, end and script of every word."""
    low = np.frombuffer(data.lower(), np.uint8)
    space = _SPACE[low]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    padded = np.concatenate([[32], low, [32]]).astype(np.uint32)
    padded[padded < 33] = 32
    grams = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    script = np.maximum.reduceat(_SCRIPT[low], start) if len(start) else np.zeros(0, np.uint8)
    return grams, start, end, script


class LanguageModel:
    """Log-probabilities of three-byte strings and the scripts of each language."""

    def __init__(self, texts: dict[str, list[bytes]]):
        self.languages = sorted(texts)
        table = np.zeros((BUCKETS, len(self.languages)))
        self.scripts = np.zeros((9, len(self.languages)), np.float32)
        for column, language in enumerate(self.languages):
            grams, start, end, script = _words(b" ".join(texts[language]))
            table[:, column] = np.bincount(grams, minlength=BUCKETS) + 0.5
            used = np.bincount(script, minlength=9)
            self.scripts[1:, column] = np.where(used[1:] * 50 >= used[1:].sum(), 0, NO_SCRIPT)
        # A script that no language was seen in says nothing.
        self.scripts[(self.scripts < 0).all(axis=1)] = 0
        table = np.log(table / table.sum(axis=0))
        self.table = (table - table.mean(axis=1, keepdims=True)).astype(np.float32)

    def word_scores(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (words x languages), starts and lengths of the words in a text."""
        grams, start, end, script = _words(data)
        sums = np.zeros((len(grams) + 1, len(self.languages)))
        np.cumsum(self.table[grams], axis=0, out=sums[1:])
        scores = (sums[end] - sums[start]) + self.scripts[script]
        return np.where(script[:, None] > 0, scores, 0).astype(np.float32), start, end - start


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, for many documents side by side.

    ``scores`` holds the words of all documents one after another and ``counts`` how many
    each has. A step advances every document that still has words.
    """
    labels = np.zeros(len(scores), np.int16)
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    alive = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), side="right")
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    stays = np.zeros(scores.shape, bool)
    came = np.zeros(len(scores), np.int16)
    for step, n in enumerate(alive.tolist()):
        rows, best = first[:n] + step, total[:n]
        top = best.argmax(axis=1)
        switched = best[np.arange(n), top] - penalty
        stays[rows] = best >= switched[:, None]
        came[rows] = top
        total[:n] = np.maximum(best, switched[:, None]) + scores[rows]
    state = total.argmax(axis=1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        rows, now = first[:n] + step, state[:n]
        labels[rows] = now
        state[:n] = np.where(stays[rows, now], now, came[rows])
    return labels


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents (doc_id, text, lang), chosen by the hash of their id.

    Every language gets its own share of them, so a rare one is learned as well.
    """
    texts: dict[str, list[bytes]] = {}
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    for row in hashed_sample_each(known, "lang", "doc_id", rows):
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return LanguageModel(texts)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text[:64].decode("utf-8", "ignore"))) or any(map(str.isalpha, text.decode()))


def detect_languages(docs: DataFrame, model: LanguageModel, with_text: bool = False) -> DataFrame:
    """Add lang_pred, score (share of the words' bytes in that language) and spans.

    ``spans`` lists language, first word and number of words. A text that is NULL or has no
    letter is ``und`` with score 0 and no spans, as is every text when the model has learned no
    language. The text is carried on only ``with_text``.
    """
    others = [f for f in docs.schema if f.name not in ("lang_pred", "score", "spans") and (with_text or f.name != "text")]
    kind = pa.list_(pa.struct([("lang", pa.string()), ("word", pa.int64()), ("words", pa.int64())]))
    names = model.languages
    if not names:
        return docs.select(*(f"`{f.name}`" for f in others), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<lang: string, word: long, words: long>>").alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = texts_of(batch.column("text"))
            scores, sizes, counts = [np.zeros((0, len(names)), np.float32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in row_chunks(map(len, texts)):
                part, start, size = model.word_scores(b"\n".join(texts[a:b]))
                ends = np.cumsum([len(t) + 1 for t in texts[a:b]])
                scores.append(part)
                sizes.append(size)
                counts.append(np.diff(np.searchsorted(start, ends), prepend=0))
            sizes, counts = np.concatenate(sizes), np.concatenate(counts)
            labels = label_words(np.concatenate(scores), counts)
            found, shares, spans, at = [], [], [], 0
            for text, count in zip(texts, counts.tolist()):
                own, at = labels[at:at + count], at + count
                if not count or not _has_letter(text):
                    found.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                covered = np.bincount(own, weights=sizes[at - count:at], minlength=len(names))
                cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), count]
                found.append(names[covered.argmax()])
                shares.append(float(covered.max() / covered.sum()))
                spans.append([{"lang": names[own[a]], "word": a, "words": b - a} for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(found, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kind)],
                [*(f.name for f in others), "lang_pred", "score", "spans"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others),
                        "lang_pred string, score double, spans array<struct<lang: string, word: long, words: long>>"])
    return docs.select(*(f.name for f in others if f.name != "text"), "text").mapInArrow(run, schema)


def keep_known_languages(docs: DataFrame, least_share: float = 0.34) -> DataFrame:
    """Documents of which at least ``least_share`` is in one language; texts without a letter go.

    The model learns from the documents' own lang column.
    """
    found = detect_languages(docs, fit(docs.where(~held_out())), with_text=True)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share)).select(docs.columns)


def held_out(doc_id="doc_id"):
    """The third of the documents, by hash of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of all documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return detect_languages(docs.drop("lang").withColumn("held_out", held_out()), model).drop("spans")
