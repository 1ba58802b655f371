"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text: both hold the words that are common
in ordinary text, and each adds the words that are typical of its own class. A window that
compresses shorter with the toxic dictionary holds toxic wording. A document's score comes
from how many of its windows pass a few thresholds, calibrated on labelled documents that
the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import zip_longest
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import texts_of
from quarry.llm.language import held_out
from quarry.llm.sampling import hashed_sample_each
from quarry.sources.tables import read_table

SAMPLE_PER_CLASS = 4000  # labelled documents of each class that the model is fitted on
WINDOW_WORDS = 8
COMMON_WORDS = 1500
TYPICAL_BYTES = 6000     # of words that are typical of one class
LEAST_RATIO = 3          # how much more frequent a typical word is in its class than in the other
GAINS = (1, 2, 3, 5)     # bytes saved by the toxic dictionary
_LETTERS = re.compile(r"[^\W\d_]+")


def _word_counts(texts: list[str]) -> Counter:
    """In how many texts each word occurs."""
    counts: Counter = Counter()
    for text in texts:
        counts.update(set(_LETTERS.findall(text.lower())))
    return counts


def _word_contexts(texts: list[str]) -> Counter:
    """After how many different words each word occurs, which copies of a text do not raise."""
    pairs = set()
    for text in texts:
        words = _LETTERS.findall(text.lower())
        pairs.update(zip(["", *words], words))
    return Counter(word for _, word in pairs)


def _typical(own: dict[str, list[str]], other: dict[str, list[str]]) -> list[str]:
    """Words whose share of texts is most characteristic of a class, best last.

    A word counts when the odds are under one in 20 that any word of its language differs as much by chance.
    The languages take turns until ``TYPICAL_BYTES`` are filled.
    """
    ranked = []
    for language in sorted(own):
        counts, contexts, others = _word_counts(own[language]), _word_contexts(own[language]), _word_counts(other.get(language, []))
        ratio = len(own[language]) / max(1, len(other.get(language, [])))
        worth = {}
        for word, n in counts.items():
            n, expected = min(n, contexts[word]), (others[word] + 0.5) * ratio
            if n >= LEAST_RATIO * expected:
                worth[word] = n * log(n / expected) - n + expected
        ranked.append(sorted((w for w in worth if worth[w] >= log(20 * len(counts))), key=lambda w: (-worth[w], w)))
    chosen, size = {}, 0
    for word in (w for turn in zip_longest(*ranked) for w in turn if w):
        size += 0 if word in chosen else len(word.encode()) + 1
        if size > TYPICAL_BYTES:
            break
        chosen[word] = True
    return list(chosen)[::-1]


def _without_copies(texts: list[str]) -> list[str]:
    """The texts that are not mostly made of five-word passages of earlier ones, so that copies are no evidence."""
    seen, kept = set(), []
    for text in texts:
        words = text.lower().split()
        passages = {hash(tuple(words[i:i + 5])) for i in range(max(1, len(words) - 4))}
        if 2 * len(passages & seen) <= len(passages):
            kept.append(text)
        seen |= passages
    return kept


def _by_language(texts: list[str], languages: list[str | None] | None) -> dict[str, list[str]]:
    found = defaultdict(list)
    for text, language in zip(texts, languages or [None] * len(texts)):
        found[language or ""].append(text)
    return {language: _without_copies(own) for language, own in found.items()}


def train_dictionaries(toxic: list[str], ordinary: list[str], toxic_languages: list[str | None] | None = None,
                       ordinary_languages: list[str | None] | None = None) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary; the languages of the texts are optional."""
    bad, good = _by_language(toxic, toxic_languages), _by_language(ordinary, ordinary_languages)
    common = [w for w, _ in sorted(_word_counts(ordinary).items(), key=lambda x: (-x[1], x[0]))[:COMMON_WORDS]][::-1]
    contents = []
    for typical in (_typical(bad, good), _typical(good, bad)):
        contents.append((" " + " ".join([*typical, *common]) + " ").encode())
    return contents[0], contents[1]


class CompressionModel:
    """Scores texts by the windows that a toxic dictionary compresses better."""

    def __init__(self, dictionaries: tuple[bytes, bytes], weights: np.ndarray | None = None):
        self.dictionaries, self.weights = dictionaries, weights
        settings = zstandard.ZstdCompressionParameters.from_level(
            7, source_size=64, dict_size=max(map(len, dictionaries)), min_match=3, hash_log=13, chain_log=13, window_log=15,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        self.compress = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress for content in dictionaries]

    def __reduce__(self):
        return CompressionModel, (self.dictionaries, self.weights)

    def features(self, text: str) -> np.ndarray:
        """A constant, the logarithm of the number of windows, and of those that gain enough."""
        words, (toxic, ordinary) = text.lower().split(), self.compress
        gains = []
        for at in range(0, len(words), WINDOW_WORDS):
            window = (" " + " ".join(words[at:at + WINDOW_WORDS]) + " ").encode("utf-8", "replace")
            gains.append(len(ordinary(window)) - len(toxic(window)))
        gained = np.array(gains, np.int64)
        return np.log1p([np.e - 1, len(gains), *((gained >= least).sum() for least in GAINS)])

    def calibrate(self, texts: list[str], toxic: np.ndarray) -> None:
        """Fit logistic weights to labelled texts by Newton steps with a small ridge.

        A class counts by the root of its size, so that a rare one is not missed and the other not accused.
        """
        rows = np.array([self.features(t) for t in texts]).reshape(len(texts), len(GAINS) + 2)
        weights = np.zeros(rows.shape[1])
        worth = (len(toxic) / np.maximum(1, 2 * np.where(toxic == 1, toxic.sum(), (1 - toxic).sum()))) ** 0.5
        for _ in range(25):
            share = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (worth * (toxic - share)) - 0.1 * weights
            curve = (rows * (worth * share * (1 - share))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
            weights += np.linalg.solve(curve, slope)
        self.weights = weights

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> CompressionModel:
    """Fit a model on about ``per_class`` documents (doc_id, text, lang) of each class in ``labels`` (doc_id, toxic).

    They are chosen by the hash of their id, evenly from all languages; half of them make
    the dictionaries, half calibrate the thresholds. Only ids are joined with the labels. The texts of
    the chosen documents are then picked out of a scan, so no text is shuffled.
    """
    labelled = docs.select("doc_id", "lang").join(labels, "doc_id")
    halves_of: dict[object, tuple[int, int]] = {}
    for toxic in (0, 1):
        rows = hashed_sample_each(labelled.where(F.col("toxic") == toxic).select("doc_id", "lang"), "lang", "doc_id", per_class)
        halves_of |= {row["doc_id"]: (i % 2, toxic) for i, row in enumerate(rows)}
    chosen = docs.sparkSession.createDataFrame([(i,) for i in halves_of], docs.select("doc_id").schema)
    halves: list[list[tuple[str, str | None, int]]] = [[], []]
    for row in sorted(docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text", "lang").collect(), key=str):
        half, toxic = halves_of[row["doc_id"]]
        halves[half].append((row["text"] or "", row["lang"], toxic))
    texts, languages = ([[row[k] for row in halves[0] if row[2] == toxic] for toxic in (1, 0)] for k in (0, 1))
    model = CompressionModel(train_dictionaries(*texts, *languages))
    model.calibrate([t for t, _, _ in halves[1]], np.array([y for _, _, y in halves[1]], float))
    return model


def score_documents(docs: DataFrame, model: CompressionModel, threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``threshold`` on); a NULL or empty text gets the base score.

    The text column is not carried on; all other columns are.
    """
    others = [f for f in docs.schema if f.name not in ("text", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.decode()) for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(scores, pa.float64())],
                                             [*(f.name for f in others), "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "score double"])
    scored = docs.select(*(f.name for f in others), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of them, by hash of the id, is held out from fitting."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, source_dir, "labels").where("toxic is not null").select("doc_id", "toxic")
    model = fit(docs.where(~held_out()), labels)
    return score_documents(docs.drop("lang").withColumn("held_out", held_out()), model)
