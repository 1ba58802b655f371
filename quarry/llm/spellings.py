"""Groups spelling variants of the words of a corpus: words one letter apart, the rarer led to the commoner.

Every word has a vector of counts, one for each group of letters. A word one letter away has
one more in a single group, one less in a single group, or both. The vectors are arranged in a
trie by their successive counts. A depth-first search follows a word's own counts and may
spend one surplus and one deficit; words at the leaves it reaches are verified letter by letter.

Spark deals the words by the counts of a few coarse groups of letters, so each task holds the
trie of a small part, and sends every word to the parts that its budget can reach. A part with
very many words is split into pieces, and the searched words visit each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import persist, run_folder

LETTER = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUPS = 24           # letters are dealt to groups by code point
COARSE = (1, 2, 3, 4, 6, 8, 12)  # numbers of coarse groups to deal words by; they divide GROUPS
PIECE_WORDS = 50_000  # about how many words one trie in a task holds
BATCH = 200_000      # places in the trie visited at once


class CountTrie:
    """Words by their letter-group counts; searches find the words that are one letter away."""

    def __init__(self, words: list[str]):
        self.codes, self.starts, counts = _vectors(words)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.width = int(counts.max(initial=0)) + 3
        node = np.zeros(len(words), np.int64)
        self.children: list[np.ndarray] = []  # of each level: parent and count in one sorted number
        for column in counts.T:
            keys = node * self.width + column + 1
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            self.children.append(keys[new])
            node = np.cumsum(new) - 1
        self.leaves = np.append(np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])), len(words))

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the trie's words) that are exactly one letter apart."""
        codes, starts, counts = _vectors(words)
        every = np.lexsort(counts.T[::-1])  # like words together read the same parts of the trie
        found, stack = [], [(0, every, np.zeros(len(words), np.int64), np.zeros(len(words), np.int8))]
        while stack:
            level, word, node, spent = stack.pop()
            if len(word) > BATCH:
                half = len(word) // 2
                stack += [(level, word[:half], node[:half], spent[:half]), (level, word[half:], node[half:], spent[half:])]
                continue
            if level == GROUPS:
                size = self.leaves[node + 1] - self.leaves[node]
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                other, word = self.order[np.repeat(self.leaves[node], size) + within], np.repeat(word, size)
                near = _one_apart((codes, starts, word), (self.codes, self.starts, other))
                found.append((word[near], other[near]))
                continue
            children, steps = self.children[level], []
            own = node * self.width + counts[word, level] + 1
            for step, price in ((0, 0), (1, 1), (-1, 2)):  # a child with as many, one more or one less
                able = np.flatnonzero(spent & price == 0) if price else slice(None)
                keys = own[able] + step
                at = np.minimum(np.searchsorted(children, keys), len(children) - 1)
                hit = np.flatnonzero(children[at] == keys)
                steps.append((word[able][hit], at[hit], spent[able][hit] | price))
            stack.append((level + 1, *(np.concatenate(parts) for parts in zip(*steps))))
        return tuple(np.concatenate(parts) for parts in zip(*found))


def _vectors(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in one array, where each word starts in it, and the counts of its letter groups."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(w) for w in words], np.int64)
    cells = np.repeat(np.arange(len(words)) * GROUPS, sizes) + codes % GROUPS
    counts = np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return codes, np.concatenate([[0], np.cumsum(sizes)]), counts


def _one_apart(left, right) -> np.ndarray:
    """Which pairs of words differ by exactly one inserted, deleted or replaced code point."""
    (a, a_starts, i), (b, b_starts, j) = left, right
    a_size, b_size = a_starts[i + 1] - a_starts[i], b_starts[j + 1] - b_starts[j]
    shorter = np.minimum(a_size, b_size)
    same = [np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)]  # equal letters from the front, from the back
    for from_back, equal in enumerate(same):
        at, other = (a_starts[i + 1] - 1, b_starts[j + 1] - 1) if from_back else (a_starts[i], b_starts[j])
        open_, step = np.flatnonzero(shorter > 0), 0
        while len(open_):
            move = -step if from_back else step
            open_ = open_[a[at[open_] + move] == b[other[open_] + move]]
            equal[open_] += 1
            step += 1
            open_ = open_[shorter[open_] > step]
    longer = np.maximum(a_size, b_size)
    return (longer - shorter <= 1) & (same[0] + same[1] >= longer - 1) & ((longer > shorter) | (same[0] < longer))


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): letter runs of the texts with A-Z in lower case, and how often each occurs.

    Shorter and rarer words are left out: there, one letter more often makes another word than a variant.
    """
    found = F.explode(F.regexp_extract_all("text", F.lit(f"({LETTER}{{{least_letters},}})"), 1))
    return (docs.select(found.alias("word")).groupBy(F.translate("word", UPPER, LOWER).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _deal(groups: int):
    """Rows of a word for the part that holds it and, as searched word, for all parts in reach."""
    weights = np.random.default_rng(11).integers(1, 1 << 62, groups) * 2 + 1
    one = np.eye(groups, dtype=np.int64)
    reach = [np.zeros(groups, np.int64), *one, *-one, *(one[i] - one[j] for i in range(groups) for j in range(groups) if i != j)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _vectors(batch.column("word").to_pylist())[2].reshape(-1, GROUPS // groups, groups).sum(axis=1)
            part = (counts * weights).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.zeros(len(part), bool)), *batch.columns], names=["part", "searched", "word", "n"])
            for move in reach:
                able = pa.array((counts + move >= 0).all(axis=1))
                rows = batch.filter(able)
                yield pa.RecordBatch.from_arrays([pa.array(part + (move * weights).sum()).filter(able), pa.array(np.ones(rows.num_rows, bool)), *rows.columns],
                                                 names=["part", "searched", "word", "n"])
    return run


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For searched words, how many words of their piece are near and the commonest of them."""
    piece, words, counts, trie = None, [], [], None
    for batch in batches:
        parts, searched = batch.column("part").to_numpy(), batch.column("searched").to_numpy(zero_copy_only=False)
        pieces = batch.column("piece").to_numpy()
        cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (pieces[1:] != pieces[:-1]) | (searched[1:] != searched[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(parts)] if len(parts) else []):
            rows = batch.slice(start, end - start)
            if (parts[start], pieces[start]) != piece:
                piece, words, counts, trie = (parts[start], pieces[start]), [], [], None
            if not searched[start]:
                words += rows.column("word").to_pylist()
                counts.append(rows.column("n").to_numpy())
                continue
            if not words:
                continue
            if trie is None:
                trie, ns = CountTrie(words), np.concatenate(counts)
                by_name = np.empty(len(words), np.int64)
                by_name[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
            asked, near = trie.near(rows.column("word").to_pylist())
            order = np.lexsort((by_name[near], -ns[near], asked))
            asked, near = asked[order], near[order]
            first = np.flatnonzero(np.concatenate([[True], asked[1:] != asked[:-1]])) if len(asked) else asked
            yield pa.RecordBatch.from_arrays(
                [rows.column("word").take(pa.array(asked[first])), pa.array(np.diff(np.append(first, len(asked)))),
                 pa.array(ns[near[first]]), pa.array([words[k] for k in near[first]], pa.string())], names=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame, piece_words: int = PIECE_WORDS) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one letter apart from each, and the commonest of them.

    ``words`` holds distinct words and their counts n. Words without a near one are left out. Of near
    words that are equally common the first in code-point order counts.
    """
    total = words.count()
    groups = next((g for g in COARSE if piece_words * 4 ** g >= total), COARSE[-1])
    dealt = words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(
        _deal(groups), "part long, searched boolean, word string, n long")
    # Only parts beyond the size of a piece are listed, so there are at most total / piece_words of them.
    large = (dealt.where(~F.col("searched")).groupBy("part").agg(F.ceil(F.count("*") / piece_words).cast("int").alias("pieces"))
             .where(F.col("pieces") > 1))
    pieces = F.coalesce("pieces", F.lit(1))
    visited = F.when(F.col("searched"), F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), pieces).cast("int")))
    found = (dealt.join(F.broadcast(large), "part", "left").select("part", F.explode(visited).alias("piece"), "searched", "word", "n")
             .repartition("part", "piece").sortWithinPartitions("part", "piece", "searched")
             .mapInArrow(_search, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rarity")).alias("near_n")))


def _roots(links: DataFrame, folder: str) -> DataFrame:
    """(word, root): where the links (word, form) end.

    A form is many times as common as its variant, so chains are short; each round halves them.
    """
    step, reached = 0, links.select("word", F.col("form").alias("root"))
    while True:
        step += 1
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = persist(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{step}")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead every word to its usual spelling.

    ``words`` holds distinct words and their counts n, as ``word_counts`` gives them. A word's form is
    its commonest near word, if that occurs at least ``times`` as often, else NULL; its root is where
    forms lead in the end, the word itself if it has none. Returns word, form, root, n, n_near (how many
    words are one letter apart) and form_n. An empty table gives an empty result; rows with a NULL or
    empty word are ignored, and further columns are not carried on.
    """
    folder = run_folder(words.sparkSession, "spellings")
    words = persist(words.where("word <> ''").select("word", "n"), f"{folder}/words")
    usual = F.col("near_n") >= times * F.col("n")
    rows = persist(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), f"{folder}/forms")
    roots = _roots(rows.where("form is not null").select("word", "form"), folder)
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
