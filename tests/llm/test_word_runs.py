"""Runs of repeated words, compared with a search over all periods."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.word_runs import find_runs, runs_of_texts, summarise_runs, without_runs


def all_runs(words, least):
    """Every run, found by trying each period from each place."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(least, 2 * period) and not smaller:
                found.add((start, length, period))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60)
repeating = st.builds(lambda head, part, times, tail: head + part * times + tail, words, words.map(lambda w: w[:9]), st.integers(0, 8), words)


@settings(max_examples=200, deadline=None)
@given(st.lists(repeating, min_size=1, max_size=4), st.sampled_from([2, 5, 12]))
def test_equals_search_over_all_periods(texts, least):
    assert runs_of_texts(texts, least) == [all_runs(t, least) for t in texts]


def test_long_text_of_one_word():
    assert runs_of_texts([[b"on"] * 50_000, []]) == [[(0, 50_000, 1)], []]


def test_summary_of_rows(spark):
    song = "la la la la la la la la la la la la la the end"
    twice = "start " + "one two three four five six " * 2 + "one stop"
    rows = [(1, song, "x"), (1, song, "x"), (2, twice, None), (3, None, "y"), (4, "", "y"), (None, " \n\t ", "z")]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "runs", "collapsed"]
    got = sorted((tuple(r) for r in summarise_runs(found).collect()), key=str)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [(1, 1, 0, 13, 1, 13000, sha("0,13,1\n"), sha("la the end"))] * 2
    expected += [(2, 1, 1, 13, 6, 2166, sha("1,13,6\n"), sha("start one two three four five six stop"))]
    expected += [(i, 0, None, None, None, None, sha(""), sha("")) for i in (3, 4, None)]
    assert got == sorted(expected, key=str)


def test_empty_table_and_overlapping_runs(spark):
    assert summarise_runs(find_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
    assert without_runs([b"a", b"b", b"a", b"b", b"b"], [(0, 4, 2), (3, 2, 1)]) == [b"a", b"b"]
