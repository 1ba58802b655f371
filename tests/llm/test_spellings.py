"""Spelling variants, compared with a check of all pairs of words."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.spellings import CountTrie, group_spellings, near_words, word_counts


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@settings(max_examples=150, deadline=None)
@given(st.sets(st.text(st.sampled_from("abyzäÿ😀"), min_size=1, max_size=6), min_size=1, max_size=60))
def test_trie_finds_all_words_one_letter_apart(words):
    words = sorted(words)
    asked, near = CountTrie(words).near(words)
    assert sorted(zip(asked.tolist(), near.tolist())) == [
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b)]


def test_parts_and_pieces_find_the_same(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abcdé") for _ in range(rng.randint(2, 7))): rng.randint(1, 5) for _ in range(700)}
    counts["a" * 3000] = counts["a" * 2999] = 2
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {}
    for a in counts:
        near = [b for b in counts if one_apart(a, b)]
        if near:
            best = min(near, key=lambda b: (-counts[b], b))
            expected[a] = (len(near), best, counts[best])
    for size in (20, 10_000):  # many parts, some in several pieces, or one part
        assert {r[0]: tuple(r)[1:] for r in near_words(words, size).collect()} == expected


def test_forms_lead_to_the_commonest_spelling(spark):
    rows = [("separate", 5000), ("seperate", 400), ("seperatte", 30), ("seperatteX", 3), ("alone", 7), (None, 3), ("", 9)]
    got = {r["word"]: r for r in group_spellings(spark.createDataFrame(rows, "word string, n long").selectExpr("*", "1 AS form")).collect()}
    assert [got[w]["form"] for w, _ in rows[:5]] == [None, "separate", "seperate", "seperatte", None]
    assert [got[w]["root"] for w, _ in rows[:5]] == ["separate"] * 4 + ["alone"]
    assert [tuple(got[w])[3:] for w in ("seperate", "alone")] == [(400, 2, 5000), (7, 0, None)]
    assert len(got) == 5


def test_word_counts(spark):
    docs = spark.createDataFrame([("Letters, LETTERS and Écritures",), ("écritures letters1letters",), (None,), ("",)], "text string")
    assert {tuple(r) for r in word_counts(docs, least_count=1).collect()} == {("letters", 4), ("Écritures", 1), ("écritures", 1)}
    assert group_spellings(word_counts(docs.limit(0))).count() == 0
