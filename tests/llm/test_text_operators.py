"""Operators on single texts: against plain Python versions, library results and held-out labels."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import language, line_quality, main_text, packing, token_automaton, toxicity
from tests.conftest import data_dir

# Made-up texts with odd cases: missing, empty, blank, ties, repeats, symbols, other scripts, one very long.
TEXTS = [None, "", " \n\t ", "one two", "a b c d e " * 6, "Plain words make a line that ends well.\n" * 2, "###$$$ %% && ||\nshort\n",
         "naïve café — 日本語 テキスト 🙂  double  space <|endoftext|> tail", "x" * 5000, "word " * 3000, "Ünïcode\x85and\x1cothers"]


def _docs(spark, texts=TEXTS):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, "no id here", None, None), (3, texts[3] if len(texts) > 3 else None, "clash", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, kept string")


def _by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_line_figures_match_plain_python(spark):
    got = _by_id(line_quality.with_line_quality(_docs(spark)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                          len(lines) - len(set(lines)), len(repeated), failed), text


def test_line_rules_clean_and_reject(spark):
    good = "This sentence is long enough and it ends with a mark."
    rows = [(1, f"{good}\nHome | News | Shop\nMenu\nAnother line follows it, with quite different words inside.", 1), (2, "$$$ ### %%% one two three four five six seven eight\n" * 2, 2)]
    out = line_quality.keep_good_text(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in out] == [(1, f"{good}\nAnother line follows it, with quite different words inside.", 113)]


def test_tokens_match_the_library_and_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_automaton.TOKENIZER))
    tokenizer.no_truncation()
    got = _by_id(token_automaton.encode_documents(_docs(spark), decoded=True), "ids", "decoded")
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i][0], "<u4").tolist() == ids
        assert got[i][1] == (text or "")


@pytest.mark.parametrize("capacity", [7, 64])
def test_packing_is_gapless_and_tight(spark, capacity):
    rows = packing.pack_documents(_docs(spark), capacity).collect()
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 2
    long_pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 9)
    assert all(length == capacity for _, _, length in long_pieces[1:])
    assert [s for _, s, _ in long_pieces] == np.cumsum([0, *(n for _, _, n in long_pieces[:-1])]).tolist()


def test_packing_plan_places_every_piece():
    counts = {1: 5, 3: 4, 5: 7, 6: 2, 9: 3, 10: 2}
    placed: Counter = Counter()
    for times, pieces in packing.packing_plan(counts, 10):
        assert sum(pieces) <= 10
        placed.update({size: times * pieces.count(size) for size in set(pieces)})
    assert placed == Counter(counts)


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = language.run_languages(spark, data_dir("sf0.01")).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_rare_languages_are_learned(spark):
    # Invented words stand in for a common and a rare language.
    rows = [(i, "kalo miru tesa nolo kiru mosa", "aa") for i in range(20_000)] + [(20_000 + i, "schwunt grolf dretz blonk strupf", "bb") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, rows=400)
    assert model.languages == ["aa", "bb"]
    got = _by_id(language.detect_languages(docs.where("doc_id >= 19999").drop("lang"), model), "lang_pred")
    assert got == {19_999: ("aa",), 20_000: ("bb",), 20_001: ("bb",)}


def test_language_spans_and_odd_texts(spark):
    # Invented word lists stand in for two languages.
    model = language.LanguageModel({"aa": [b"kalo miru tesa nolo kiru mosa " * 50], "bb": [b"schwunt grolf dretz blonk strupf " * 50]})
    mixed = "kalo miru tesa nolo kiru mosa kalo miru schwunt grolf dretz blonk"
    got = _by_id(language.detect_languages(_docs(spark, [mixed, None, "", "123 !!", "Привет мир"]), model), "lang_pred", "score", "spans")
    assert got[0][0] == "aa" and [(s["lang"], s["word"], s["words"]) for s in got[0][2]] == [("aa", 0, 8), ("bb", 8, 4)]
    assert [got[i][0] for i in (1, 2, 3)] == ["und"] * 3 and got[4][0] in ("aa", "bb")


def test_no_language_can_be_learned(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "xx")], "doc_id long, text string, lang string")
    assert _by_id(language.detect_languages(docs, language.fit(docs)), "lang_pred", "score", "spans") == {1: ("und", 0.0, []), 2: ("und", 0.0, [])}
    assert language.keep_known_languages(docs).count() == 0


def test_toxicity_on_held_out_documents(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = toxicity.run_toxicity(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    toxic, clean = (np.array([r.score for r in rows if r.toxic == y]) for y in (1, 0))
    assert ((toxic[:, None] > clean) + 0.5 * (toxic[:, None] == clean)).mean() > 0.93
    assert (clean < 0.7).mean() > 0.97


def test_every_typical_word_enters_the_dictionary():
    # Made-up words stand in for insults: 100 in one language, some of three letters, and one in a language with few toxic texts.
    plain = [f"plain{chr(97 + i)}" for i in range(26)]
    rude = [f"{a}{b}{'x' * (1 + i % 4)}" for i, (a, b) in enumerate((a, b) for a in "bcdfghjklm" for b in "aeiouwyrst")]
    words = lambda i, own: " ".join(f"{plain[(i * 5 + k * 7 + i // 26) % 26]} {w}" for k, w in enumerate(own))
    toxic = [words(i, [rude[i % 100], rude[(i * 7 + 3) % 100]]) for i in range(600)] + [words(i, ["zog"]) for i in range(20)]
    ordinary = [words(i, [plain[i % 26]] * 2) for i in range(620)]
    languages = ["aa"] * 600 + ["bb"] * 20
    content = toxicity.train_dictionaries(toxic, ordinary, languages, languages)[0].decode().split()
    assert {*rude, "zog"} <= set(content)


def test_toxicity_scores_odd_texts(spark):
    model = toxicity.CompressionModel(toxicity.train_dictionaries(["awful words"] * 4, ["kind words"] * 4), np.array([-1.0, 0, 1, 1, 1, 1]))
    got = _by_id(toxicity.score_documents(_docs(spark), model), "score", "predicted")
    assert len(got) == len(TEXTS) + 1 and all(0 <= score <= 1 for score, _ in got.values())
    assert got[0] == got[1] and toxicity.score_documents(_docs(spark).limit(0), model).count() == 0


@pytest.fixture(scope="module")
def labeller(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").select("html").collect()
    return main_text.train([r.html for r in pages if r.html], steps=160)


def test_main_text_of_real_layouts(spark, labeller):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, labeller).collect()}
    for page in pages.collect():
        article = re.search(r"<article>(.*?)(?:</article>|$)", page.html, re.S)
        expected = " ".join(main_text.unescape(re.sub(r"<[^>]*>", " ", article[1])).split())
        assert found[page.page_id] == expected


def test_main_text_of_other_markup(spark, labeller):
    text = "Thion and the erent of words, with more of them to come " * 3
    html = (f"<body><div class='menu'><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div><div class='entry-content'><p>First {text}.</p>"
            f"<p>Second &amp; {text}.</p></div><div class='comments'><div class='comment'><p>Reader {text}.</p></div></div><footer>Legal</footer>")
    rows = spark.createDataFrame([(1, html, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(rows, labeller).collect()}
    assert got[1] == f"First {text}.".replace(" .", " .") + f" Second & {text}." and got[2] == got[3] == ""


def test_pages_that_mark_their_article_are_found_and_needed(spark):
    plain, marked = "<div><p>Some text</p></div>", "<article><p>Some text</p></article>"
    pages = spark.createDataFrame([(i, marked if i % 1000 == 7 else plain) for i in range(3000)], "page_id long, html string")
    assert main_text.training_pages(pages, 20) == [marked] * 3
    with pytest.raises(ValueError, match="marks its article"):
        main_text.train([plain] * 5)


def test_labeller_gradient_is_exact():
    random = np.random.default_rng(0)
    net = main_text.BlockLabeller(5)
    net.weights = [w.astype(np.float64) for w in net.weights]
    inputs, present = random.normal(size=(4, 3, 5)), np.array([[1, 1, 1], [1, 1, 1], [1, 0, 1], [1, 0, 0]], bool)
    labels = (random.random((4, 3)) > 0.5) * present

    def loss():
        p = net.predict(inputs, present)
        return -(np.log(np.where(labels, p, 1 - p)) * present).sum() / present.sum()

    for w, g in zip(net.weights, net.gradient(inputs, present, labels)):
        at = tuple(random.integers(n) for n in w.shape)
        w[at] += 1e-4
        high = loss()
        w[at] -= 2e-4
        low = loss()
        w[at] += 1e-4
        assert abs((high - low) / 2e-4 - g[at]) < 1e-4


def test_quotes_in_tags():
    pages = {'One <a href="x" y">link</a> here.': "One link here.", "<p title='a > b'>Text</p>": "Text", '<p class=a"b>Quote</p>': "Quote",
             "<p" + ' a="b"' * 5000 + " never closed": None}
    for html, text in pages.items():
        found = " ".join(b[1] for b in main_text.blocks_of(html))
        assert text is None or found == text
