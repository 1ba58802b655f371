"""Finds personal data in texts, and the words of a corpus that give it away.

Addresses and numbers are found by their form. They are the protected entities. A name or a
nickname beside them has no such form, but the corpus shows what it reveals: when a word
occurs in texts mostly close to one entity, whoever reads the word learns the entity. With
p(e) as the share of all text that lies close to an entity, IC(e) = -ln p(e) as its information and
PMI(e; w) = ln p(e | w) / p(e) as what a word tells about it, the word discloses the share PMI / IC. Words above one threshold are
generalised to a placeholder, those above a higher one are removed, wherever they stand.

All steps are column expressions, joins and aggregations. The patterns never go back over
matched text, so the time is in proportion to the text whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

# Possessive forms of the patterns; an attempt starts only where a run of characters begins or the last match ended.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "phone": "+"}  # texts without it hold none
_PART = "0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

NEARBY = 80             # characters on each side of an entity whose words may reveal it
LEAST_CONTEXTS = 3      # different surroundings that a word must share with an entity
GENERALISED, REMOVED = 0.9, 0.97  # shares of an entity's information that a word may disclose
_PUNCTUATION = ".,;:!?…()[]{}<>\"'’“”„«»*_-–—"
_WORD = r"(?U)^\p{L}[\p{L}'’-]++$"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running_sums(values: Column) -> Column:
    """Sums of an array up to each place, in blocks, so that long arrays are not copied for every place."""

    def append(sums: Column, value: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + value))

    def by_blocks(all_: Column, step: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / step).cast("int")), lambda b: F.slice(all_, b * step + 1, step))
        zero = F.lit(0).cast("long")
        totals = F.aggregate(F.transform(blocks, lambda b: F.aggregate(b, zero, lambda x, y: x + y)), F.array(zero), append)
        return _let(blocks, lambda parts: _let(totals, lambda before: F.flatten(F.transform(
            parts, lambda part, b: F.slice(F.aggregate(part, F.array(F.get(before, b)), append), F.lit(2), F.size(part))))))

    return _let(values, lambda v: _let(F.ceil(F.sqrt(F.size(v) + 1)).cast("int"), lambda step: by_blocks(v, step)))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str | Column) -> Column:
    """Matches of one kind in a text: start, end, value and the text close by, by code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>")

    def place(values: Column) -> Column:
        def located(between: Column) -> Column:
            sizes = F.flatten(F.transform(values, lambda v, i: F.array(F.length(between[i]).cast("long"), F.length(v).cast("long"))))
            return _let(_running_sums(sizes), lambda ends: F.transform(values, lambda v, i: F.struct(
                ends[2 * i].alias("start"), ends[2 * i + 1].alias("end"), v.alias("value"),
                F.right(between[i], F.lit(NEARBY)).alias("before"), F.left(between[i + 1], F.lit(NEARBY)).alias("after"))))

        return F.when(F.size(values) == 0, empty).otherwise(_let(F.split(text, pattern), located))

    found = _let(F.regexp_extract_all(text, pattern, 0), place)
    if kind in SIGNS:
        found = F.when(F.contains(text, F.lit(SIGNS[kind])), found)
    return F.filter(F.coalesce(found, empty), lambda m: _valid(kind, m["value"]))


def with_matches(docs: DataFrame) -> DataFrame:
    """Add a column of matches for each kind; a NULL text has none."""
    return docs.withColumns({kind: _matches(F.col("text"), kind, pattern) for kind, pattern in PATTERNS.items()})


def _tokens(text: Column) -> Column:
    """Lower-case words, one per row, without the punctuation around them."""
    return F.explode(F.transform(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(_PUNCTUATION))))


def _whole_words(window: Column, outermost: str) -> Column:
    """The text close by without its outermost word, which the end of the window may have cut."""
    return F.when(F.length(window) == NEARBY, F.regexp_replace(window, outermost, "")).otherwise(window)


def occurrences(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(word, n): how often each of the distinct ``words`` occurs in the texts.

    Counting comes before the join, which so has one row for a word however common it is.
    """
    counts = docs.select(_tokens(F.col("text")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.join(broadcast_if_small(words), "word")


def revealing_words(docs: DataFrame, folder: str) -> DataFrame:
    """(word, disclosure): words of the corpus and the greatest share of an entity's information that each discloses.

    A word must share at least ``LEAST_CONTEXTS`` surroundings with the entity, and at least half as many
    surroundings as occurrences, so that copies of a text are no evidence.
    """
    def mentioned(kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(F.concat(F.lit(f"{kind}:"), F.lower(m["value"])).alias("entity"), F.concat_ws(
            " ", _whole_words(m["before"], "^[^\\x20\\x09-\\x0D]++"), _whole_words(m["after"], "[^\\x20\\x09-\\x0D]++$")).alias("nearby")))

    mentions = with_matches(docs.select("text")).select(F.explode(F.concat(*map(mentioned, PATTERNS))).alias("m")).select("m.*")
    mentions = persist(mentions, f"{folder}/mentions")
    words = F.array_distinct(F.filter(F.transform(F.split(F.lower("nearby"), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(_PUNCTUATION))),
                                      lambda w: (F.length(w) >= 3) & w.rlike(_WORD)))
    # The least and the greatest hash of the other words name the surroundings; near copies mostly share them.
    near = mentions.select("entity", words.alias("words")).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    others = F.array_remove("hashes", F.xxhash64("word"))
    together = (near.select("entity", "hashes", F.explode("words").alias("word"))
                .withColumn("around", F.struct(F.array_min(others), F.array_max(others)))
                .groupBy("entity", "word", "around").agg(F.count("*").alias("n"))
                .groupBy("entity", "word").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
                .where((F.col("contexts") >= LEAST_CONTEXTS) & (2 * F.col("contexts") >= F.col("together"))))
    together = persist(together, f"{folder}/together")
    counts = occurrences(docs, together.select("word").distinct())
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 1
    share = F.least(F.lit(1.0), F.col("mentions") * 2 * NEARBY / F.lit(size))  # of all text that lies close to the entity
    told = F.log(F.least(F.lit(1.0), F.col("together") / F.col("n")))
    return (together.join(mentions.groupBy("entity").agg(F.count("*").alias("mentions")), "entity").join(counts, "word")
            .withColumn("disclosure", F.when(share < 1, 1 - told / F.log(share)).otherwise(0.0))
            .groupBy("word").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") >= GENERALISED))


def with_revealing(docs: DataFrame, words: DataFrame, folder: str) -> DataFrame:
    """Add ``generalised`` and ``removed``: patterns of the revealing words that each text holds, or NULL."""
    key = F.md5("text")
    held = (docs.select(key.alias("_key"), _tokens(F.col("text")).alias("word"))
            .join(broadcast_if_small(words), "word").groupBy("_key", "word").agg(F.first("disclosure").alias("disclosure")))
    chosen = {name: F.array_sort(F.collect_set(F.when(where, F.col("word")))) for name, where in
              (("generalised", F.col("disclosure") < REMOVED), ("removed", F.col("disclosure") >= REMOVED))}
    patterns = held.groupBy("_key").agg(*(F.when(F.size(words_) > 0, F.concat(
        F.lit(r"(?iU)(?<![\p{L}\p{N}])(?:"), F.array_join(words_, "|"), F.lit(r")(?![\p{L}\p{N}])"))).alias(name) for name, words_ in chosen.items()))
    patterns = persist(patterns, f"{folder}/patterns")  # read twice, to count and to join
    return docs.withColumn("_key", key).join(broadcast_if_small(patterns), "_key", "left").drop("_key")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the matches of every kind and ``term``, the places of revealing words.

    Each is an array of start, end (exclusive, in code points), value and the text close by. A NULL or
    empty text has none; repeated rows are kept, as are all other columns, except that those named
    ``email``, ``ip``, ``card``, ``phone``, ``term``, ``generalised`` and ``removed`` are replaced.
    """
    docs = docs.drop(*PATTERNS, "term", "generalised", "removed")
    folder = run_folder(docs.sparkSession, "personal-data")
    words = persist(revealing_words(docs, folder), f"{folder}/words")
    if words.isEmpty():
        none = F.lit(None).cast("string")
        marked = docs.withColumns({"generalised": none, "removed": none})
    else:
        marked = with_revealing(docs, words, folder)
    either = F.when(F.coalesce("generalised", "removed").isNotNull(), F.concat_ws("|", "generalised", "removed"))
    return with_matches(marked).withColumn("term", _matches(F.col("text"), "term", either))


def _without(text: Column, kind: str) -> Column:
    """The text with a placeholder for each match of one kind."""

    def replaced(values: Column) -> Column:
        return _let(F.split(text, PATTERNS[kind]), lambda between: F.array_join(F.flatten(F.transform(between, lambda part, i: F.array(
            part, F.when(F.get(values, i).isNull(), "").when(_valid(kind, F.get(values, i)), f"[{kind}]").otherwise(F.get(values, i))))), ""))

    return _let(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 0), replaced)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` sanitised: ``[email]`` and the like for entities, ``[name]`` for generalised words.

    Words that disclose more are removed. NULL texts stay NULL.
    """
    columns, found = docs.columns, find_personal_data(docs)
    text = F.col("text")
    for kind in PATTERNS:
        found = found.withColumn("text", _without(text, kind))
    for name, put in (("generalised", "[name]"), ("removed", "")):
        found = found.withColumn("text", F.when(F.col(name).isNull(), text).otherwise(F.regexp_replace(text, F.col(name), F.lit(put))))
    return found.select(*columns)


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents.

    ``spans`` lists ``kind:start:end`` by start, joined by commas; ``base_sha256`` is the lowercase hex
    digest of that list without revealing words.
    """
    found = find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))

    def placed(place: int, kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    def listed(kinds: list[str]) -> Column:
        spans = F.array_sort(F.concat(*(placed(i, kind) for i, kind in enumerate(kinds))))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = list(PATTERNS)
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
                        F.sha2(listed(kinds), 256).alias("base_sha256"), listed([*kinds, "term"]).alias("spans"))
