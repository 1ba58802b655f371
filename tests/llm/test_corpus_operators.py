"""Operators across rows, each against a brute-force version on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import conversations, near_duplicates, nearest_vectors, repeated_passages
from quarry.llm.arrow import text_slices
from quarry.llm.components import connected_components


def _corpus() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, periodic text, short, blank and missing ones."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéo") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, texts = text(90), []
    for k in range(12):
        base = text(150)
        texts += [base, base]
        for edits in (1, 2, 3, 4, 5):
            changed = base.split(" ")
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(" ".join(changed))
        texts.append(text(rng.randint(5, 60)) + " " + shared + " " + text(rng.randint(5, 60)))
    texts += ["ab " * 700, "ab " * 500, "z" * 900, "", None, " \n", "one two three", "One TWO three", "one two three four", text(4000)]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (5, texts[5], "x")]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def test_near_duplicates_match_all_pairs(spark):
    rows = _corpus()
    sets, parent = [], {i: i for i, _, _ in rows if i is not None}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    for a, (i, _, _) in enumerate(rows):
        for b in range(a):
            j = rows[b][0]
            both = len(sets[a] & sets[b])
            if both and None not in (i, j) and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and root(i) != root(j):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    expected = sorted((i if i is not None else -1, len(s), root(i) if i is not None else -1) for (i, _, _), s in zip(rows, sets))
    for node_size in (500, 3):  # the small size sends nodes through further levels and into blocks
        found = near_duplicates.near_duplicate_groups(_frame(spark, rows), 85, node_size=node_size).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, -1 if r.component_id is None else r.component_id) for r in found) == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(spark):
    docs = _frame(spark, _corpus())
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 81} & set(ids) and not {1, 9} & set(ids)
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def _without_windows(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    counts = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    out = []
    for t in texts:
        covered = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - length + 1):
            if counts[t[p:p + length]] > 1:
                covered[p:p + length] = True
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        out.append((bytes(b for b, c in zip(t, covered) if not c), spans))
    return out


def test_repeated_passages_match_all_windows(spark, monkeypatch):
    rows = _corpus()
    texts = [(t or "").encode() for _, t, _ in rows]
    for crowd in (repeated_passages.CROWD, 2):  # with 2, most groups are counted window by window
        monkeypatch.setattr(repeated_passages, "CROWD", crowd)
        for length in (60, 400):
            found = repeated_passages.cut_repeats(_frame(spark, rows), length).collect()
            expected = _without_windows(texts, length)
            assert sorted((bytes(r.kept), len(r.spans), r.n_bytes) for r in found) == sorted((k, n, len(t)) for (k, n), t in zip(expected, texts))


def test_repeats_are_found_however_tables_are_joined(spark, monkeypatch):
    # Made-up text: every passage is shared by two documents with other words around it. Joins
    # that start as shuffles, as over large tables, must not part the strings that are compared.
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    rows = []
    for copies in [2] * 300 + [5]:  # the last one is counted window by window
        shared = " ".join(word() for _ in range(70))
        rows += [(len(rows) + k, " ".join([*(word() for _ in range(30)), shared, *(word() for _ in range(30))]), "x") for k in range(copies)]
    rng.shuffle(rows)
    monkeypatch.setattr(repeated_passages, "CROWD", 2)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for length, words in ((400, None), (1 << 16, 50)):
            found = repeated_passages.cut_repeats(_frame(spark, rows), length, words=words).collect()
            assert [len(r.spans) for r in found] == [1] * len(rows)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_repeated_words_match_all_windows(spark, monkeypatch):
    rows = _corpus()
    texts = [(t or "").encode() for _, t, _ in rows]
    places = [[m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", t)] for t in texts]
    words = [[t[a:b] for a, b in own] for t, own in zip(texts, places)]
    counts = Counter(tuple(w[k:k + 50]) for w in words for k in range(len(w) - 49))
    expected = []
    for text, own, w in zip(texts, places, words):
        covered = np.zeros(len(text), bool)
        for k in range(len(w) - 49):
            if counts[tuple(w[k:k + 50])] > 1:
                covered[own[k][0]:own[k + 49][1]] = True
        expected.append(bytes(b for b, c in zip(text, covered) if not c))
    for crowd in (repeated_passages.CROWD, 2):
        monkeypatch.setattr(repeated_passages, "CROWD", crowd)
        found = repeated_passages.cut_repeats(_frame(spark, rows), 1 << 16, words=50).collect()
        assert sorted(bytes(r.kept) for r in found) == sorted(expected)


def test_short_words_make_a_passage_too(spark):
    # Made-up text: 55 words in fewer than 400 bytes, shared by two documents; 45 words are no passage.
    shared, few = " ".join(f"w{i}" for i in range(55)), " ".join(f"v{i}" for i in range(45))
    docs = _frame(spark, [(1, f"one {shared} end {few}", "x"), (2, f"two {shared.replace(' ', '  ')} stop {few}", "x")])
    assert {" ".join(r.text.split()) for r in repeated_passages.without_repeats(docs).collect()} == {f"one end {few}", f"two stop {few}"}


def test_whole_characters_stay(spark):
    shared = "é" * 300
    docs = _frame(spark, [(1, "a" + shared + "ñ", "x"), (2, "bb" + shared + "ò", "x")])
    assert {r.text for r in repeated_passages.without_repeats(docs, 60).collect()} == {"añ", "bbò"}


def test_summary_holds_the_remaining_text(spark, tmp_path):
    # Made-up text: é and è share their first byte, which goes with the passage before it.
    shared = " ".join(f"w{i}" for i in range(120))
    rows = [(1, f"one {shared}é", "x"), (2, f"second {shared}è", "x"), (3, "alone", "x"), (4, None, "x")]
    _frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeated_passages.run_repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in found.items()} == {1: "one\ufffd", 2: "second\ufffd", 3: "alone", 4: ""}
    assert [found[i].n_removed for i in (1, 2, 3, 4)] == [len(shared) + 2] * 2 + [0, 0]


def test_summary_has_a_text_without_short_passages(spark, tmp_path):
    # Made-up text: 55 shared words are fewer than 400 bytes, 120 are more; é and è share their first byte.
    few, many = " ".join(f"v{i}" for i in range(55)), " ".join(f"w{i}" for i in range(120))
    rows = [(1, f"one {few} end", "x"), (2, f"two {few} stop", "x"), (3, f"third {many}é", "x"), (4, f"last {many}è", "x"), (5, None, "x")]
    _frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeated_passages.run_repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r.clean_text.split() for i, r in found.items()} == {1: ["one", "end"], 2: ["two", "stop"], 3: ["thirdé"], 4: ["lastè"], 5: []}
    assert [found[i].n_removed for i in (1, 2, 3, 4, 5)] == [0, 0, len(many) + 2, len(many) + 2, 0]


def test_found_repeats_are_shuffled_once_to_their_documents(spark):
    # Made-up texts; rows without an id and with the id 0 share one.
    shared, own = "".join(chr(97 + k * k % 23) for k in range(80)), "0123456789" * 3
    rows = [(None, shared, "x"), (0, shared, "x"), (None, own, "x"), (1, own[:15] + shared, "x"), (2, None, "x")]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cut = repeated_passages.cut_repeats(_frame(spark, rows), 60, words=50)
        assert cut._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        left = sorted((r.doc_id is None, r.doc_id or 0, bytes(r.kept).decode()) for r in cut.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert left == [(False, 0, ""), (False, 1, own[:15]), (False, 2, ""), (True, 0, ""), (True, 0, own)]


def test_tasks_hold_a_bounded_slice_of_text():
    # A whole batch can hold any amount of text; what is taken from it at once can't.
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 600, None, "y" * 600, "é" * 1000, ""], "n": [1, 2, 3, 4, 5]})
    slices = list(text_slices([batch], 1000))
    assert [s.column("n").to_pylist() for s in slices] == [[1, 2], [3], [4], [5]]


def test_nearest_vectors_recall_and_order(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.7 * rng.normal(size=16)).tolist(), 0) for i in range(3000)]
    rows += [(3000 + i, rows[0][1], 0) for i in range(200)]  # one very common vector
    odd = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] * 16, 0), (9004, [], 0), (9005, [None] * 16, 0), (None, [1.0] * 16, 0), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found: dict[int, list] = {}
    for r in nearest_vectors.nearest_vectors(frame, F.col("vec_id") % 100 == 0, 10, block_rows=1500).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    share = []
    assert sorted(found) == [i for i in ids if i % 100 == 0]
    for query, got in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((ids, -scores))[:10]
        share.append(len({v for v, _ in got} & set(ids[best].tolist())) / 10)
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and np.allclose([s for _, s in got], [vectors[v] @ vectors[query] for v, _ in got])
    assert np.mean(share) >= 0.9


def test_vectors_are_prepared_once_for_rows_and_queries(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    plan = nearest_vectors.nearest_vectors(frame, F.col("vec_id") == 1)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [vec_id") == 1 and "array<double>" not in plan


def test_candidates_are_the_vectors_found_in_enough_windows():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 8)) + 4 * rng.normal(size=(15, 8))[np.arange(3000) % 15]
    index = nearest_vectors.CollisionIndex(np.arange(3000), vectors)
    levelled = np.column_stack([vectors, np.sqrt(np.maximum(index.radius ** 2 - (vectors ** 2).sum(axis=1), 0))]) @ index.directions
    found, widened = dict(index.candidates(vectors[:60])), 0
    assert sorted(found) == list(range(60))
    for number, rows in found.items():
        centre = np.append(vectors[number] * index.radius / np.linalg.norm(vectors[number]), 0) @ index.directions
        width = index.width
        while len(expected := np.flatnonzero((np.abs(levelled - centre) < width).sum(axis=1) >= nearest_vectors.COLLISIONS)) < 400:
            width *= nearest_vectors.WIDENING
            widened += 1
        assert rows.tolist() == expected.tolist()
    assert widened


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Made-up chat turns; 2 and 3 are snapshots of 1, 4 equals 1, 5 differs in its first turn.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    rows = [(conv, place, role, text, "x") for conv, n in ((1, 4), (2, 2), (3, 1), (4, 4)) for place, (role, text) in enumerate(turns[:n])]
    rows += [(5, 0, "system", "hi", "x"), (5, 1, "assistant", "hello", "x"), rows[0], (None, 0, "user", "alone", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns string")
    got = {r.conv_id: (r.n_turns, r.n_logged, r.text) for r in conversations.longest_conversations(frame).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: (4, 2), 5: (2, 1), None: (1, 1)}
    assert got[5][2] == "<|system|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n"
    assert conversations.longest_conversations(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
