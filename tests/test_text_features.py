import pytest
from quarry.plans import text as TX


def test_count_term_case_and_overlap(spark):
    df = spark.createDataFrame([("The theme, THE end; Straße",), (None,), ("aaaa",)], "text string")
    r = TX.count_term(df, "the").first()
    assert (r.matches, r.documents_with_match) == (3, 1)
    assert TX.count_term(df, "aa").first().matches == 2
    assert TX.count_term(df, "STRASSE").first().matches == 0


def test_render_keeps_unknown_slots_and_inserted_text(spark):
    df = spark.createDataFrame([(1, "{{text}}", None)], "doc_id bigint, lang string, text string")
    templates = [("t", 1, "a {{lang}} b {{text}} {{mood}} {x}"), ("t", 3, "{{lang}}!")]
    assert TX.render_prompts(df, templates, "t", version=1).first().prompt == "a {{text}} b  {{mood}} {x}"
    assert TX.render_prompts(df, templates, "t").first().version == 3


def test_short_ids_unique_and_repeatable(spark):
    pages = spark.createDataFrame([(i, "https://x.example/a" if i % 2 else None) for i in range(50)],
                                  "page_id bigint, url string")
    empty = spark.createDataFrame([], "short_id string")
    a = {r.page_id: r for r in TX.assign_short_ids(pages, empty).collect()}
    b = {r.page_id: r.short_id for r in TX.assign_short_ids(pages, empty).collect()}
    ids = [r.short_id for r in a.values() if r.short_id]
    assert len(ids) == 25 == len(set(ids))
    assert all(len(s) == 6 and s.isalnum() for s in ids)
    assert all(a[i].attempts == 0 and a[i].short_id is None for i in range(0, 50, 2))
    assert {k: v.short_id for k, v in a.items()} == b


def test_short_ids_retry_on_collision(spark):
    pages = spark.createDataFrame([(1, "u"), (2, "u")], "page_id bigint, url string")
    first = TX.assign_short_ids(pages, spark.createDataFrame([], "short_id string"))
    taken = first.where("page_id = 1").select("short_id")
    again = TX.assign_short_ids(pages.where("page_id = 1"), taken).first()
    assert again.attempts == 2 and again.short_id != taken.first().short_id
