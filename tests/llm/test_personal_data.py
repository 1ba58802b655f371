"""Personal data by form, compared with plain Python, and words that reveal it. All persons and numbers are made up."""

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.llm.personal_data import PATTERNS, find_personal_data, occurrences, with_matches, without_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans(text):
    return {kind: [(m.start(), m.end(), m.group()) for m in re.finditer(p, text or "") if holds(kind, m.group())] for kind, p in PLAIN.items()}


def found(spark, texts, kinds=tuple(PATTERNS), find=with_matches):
    rows = find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{k: [tuple(m)[:3] for m in r[k]] for k in kinds} for r in sorted(rows)]


TEXTS = [None, "", "nobody", "a@b.c%d@e.f.g x.@y.z", "1.2.3.4.5.6.7.8 0256.1.1.1 001.2.3.255 1.2.3.256", "4111 1111 1111 1111-1 4111-1111-1111-1111",
         "+1 (017) 555-7713 +12 +1234567890123456", "😀 é me@x.org\n" * 300, "a" * 900 + "@", "1" * 900, "+1" + " " * 900, "000000000000"]


def test_odd_texts(spark):
    assert found(spark, TEXTS) == [spans(t) for t in TEXTS]
    long = ["a" * 500_000 + "@", "1" * 500_000, "+1" + " " * 500_000, "me@x.org " * 20_000]  # must not take quadratic time
    assert [[len(row[k]) for k in PATTERNS] for row in found(spark, long)] == [[0] * 4] * 3 + [[20_000, 0, 0, 0]]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.sampled_from("a.@-+ 1234()é%"), max_size=60), min_size=40, max_size=80))
def test_random_texts(spark, texts):
    assert found(spark, texts) == [spans(t) for t in texts]


def _corpus():
    plain = [f"plain text number {i} with several usual words and nothing else in it" for i in range(400)]
    told = [text.replace("@", " Quillibert q.b@mail.example ") for text in (
        "write to @ in Rome", "news by train from @ again", "after lunch we met @ there", "questions about music answers @ soon", "our club elected @ last year",
        "work orders go through @ first", "every Monday evening @ plays", "good friends know @ well")]
    copies = ["the same Zanderino writes from zed@mail.example every day"] * 50
    return plain + told + copies + ["Yesterday, Quillibert! was seen; quilliberts were not.", "words near q.b@mail.example"]


def test_words_that_reveal_an_entity(spark):
    texts = _corpus()
    got = found(spark, texts, ("term",), find_personal_data)
    names = {i: [m[2] for m in row["term"]] for i, row in enumerate(got) if row["term"]}
    assert set(names) == {i for i, t in enumerate(texts) if "Quillibert" in t}
    assert {n for found_ in names.values() for n in found_} == {"Quillibert"}
    docs = spark.createDataFrame([(t, 1) for t in texts] + [(None, 2)], "text string, email int")
    clean = [r["text"] for r in without_personal_data(docs).where("text is null or text like 'Yesterday%' or text like '%Zanderino%'").distinct().collect()]
    assert None in clean and "the same Zanderino writes from [email] every day" in clean
    assert any(re.fullmatch(r"Yesterday, \[name\]! was seen; quilliberts were not.", t) for t in clean if t)


def test_common_words_are_counted_before_they_are_joined(spark, capsys):
    docs = spark.createDataFrame([("The cat, the dog and THE bird",)] * 50 + [(None,)], "text string")
    counts = occurrences(docs, spark.createDataFrame([("the",), ("dog",), ("fish",)], "word string"))
    assert {tuple(r) for r in counts.select("word", "n").collect()} == {("the", 150), ("dog", 50)}
    capsys.readouterr()
    counts.explain()
    steps = capsys.readouterr().out
    assert 0 <= steps.index("Join") < steps.index("HashAggregate") < steps.index("Generate")  # the last step stands first


def test_empty_table_and_summary(spark, tmp_path):
    from quarry.llm.personal_data import run_personal_data
    assert find_personal_data(spark.createDataFrame([], "text string, ip string")).count() == 0
    spark.createDataFrame([(7, "call +1 (017) 555-7713 or x@y.zz"), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in run_personal_data(spark, str(tmp_path)).collect()}
    listed = "phone:5:22,email:26:32"
    assert got == {7: (1, 0, 0, 1, hashlib.sha256(listed.encode()).hexdigest(), listed), 8: (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")}
