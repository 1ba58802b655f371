"""Line-first quality rules: drop bad lines, then documents that lost too much text.

Each line is judged alone: lines of symbols, menus of separated links, short lines without
an end mark, and boilerplate sentences fail. A document is rejected when the surviving
lines hold less than half of its characters, when it has hardly any words, or
when it mostly repeats itself. All rules are column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED = 20        # percent of words inside repeated five-word windows
MAX_LOST = 50            # percent of characters that the line rules may remove
MAX_DUPLICATE_LINES = 30  # percent of lines with words that repeat an earlier one
MAX_LINE_SYMBOLS = 10    # percent of a line's characters
SHORT_LINE = 4           # words; shorter lines need an end mark

# Phrases of consent banners, legal footers and page furniture.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here to", "enable javascript", "privacy policy",
    "sign up for our newsletter", "subscribe to our", "terms of use", "terms of service", "this site uses cookies",
    "we use cookies", "alle rechte vorbehalten", "diese website verwendet cookies", "tous droits réservés",
    "ce site utilise des cookies", "todos los derechos reservados", "este sitio utiliza cookies",
)
BOILERPLATE_LENGTH = 200   # longer lines are prose that mentions such a phrase


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it per element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")


def _symbols(text: Column) -> Column:
    """How many ``SYMBOLS`` a text holds; texts without one are only searched, not rebuilt."""
    return F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0)


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more."""
    def covered(windows: Column) -> Column:
        filed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def places(f: Column) -> Column:
            again = F.filter(f, lambda x, i: (F.get(f, i - 1)["w"] == x["w"]).eqNullSafe(True)
                             | (F.get(f, i + 1)["w"] == x["w"]).eqNullSafe(True))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        return _once(_once(filed, places), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(5), F.coalesce(F.get(p, i + 1) - x, F.lit(5)))),
            F.lit(0), lambda a, x: a + x))

    def windows(h: Column) -> Column:
        pairs = F.zip_with(h, F.slice(h, F.lit(2), F.size(h)), lambda a, b: F.xxhash64(a, b))
        return _once(pairs, lambda p: F.slice(F.zip_with(
            F.zip_with(p, F.slice(p, F.lit(3), F.size(p)), lambda a, b: F.xxhash64(a, b)),
            F.slice(h, F.lit(5), F.size(h)), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size(h) - 4))

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 6, F.lit(0)).otherwise(
        _once(_once(hashes, windows), count)).cast("long")


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; blank lines do."""
    few_words = ~line.rlike("(?:[^ \\t-\\r]+[ \\t-\\r]+){%d}[^ \\t-\\r]" % (SHORT_LINE - 1))
    ended = F.right(F.rtrim(line), F.lit(3)).rlike("[.!?…:;。！？][\"'”’»)\\]\\s]*$")
    symbols = 100 * _symbols(line) <= MAX_LINE_SYMBOLS * F.length(line)
    boilerplate = (F.length(line) <= BOILERPLATE_LENGTH) & _once(
        F.lower(line), lambda low: reduce(or_, (low.contains(phrase) for phrase in BOILERPLATE)))
    return ~line.rlike("[^ \\t-\\r]") | ((ended | ~few_words) & symbols & ~boilerplate)


def with_line_quality(docs: DataFrame) -> DataFrame:
    """Add the text left by the line rules and the figures and verdict on each document.

    New columns: cleaned, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept. A NULL or blank text has no words, so it fails. ``docs`` needs a
    text column; columns of ``docs`` with the names above are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def figures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n"), F.length(F.array_join(words, "")).cast("long").alias("chars"),
                        repeated_words(words).alias("repeated"))

    def verdicts(lines: Column) -> Column:
        worded = F.filter(lines, lambda x: x.rlike("[^ \\t-\\r]"))
        return _once(worded, lambda w: F.struct(
            F.size(w).cast("long").alias("n"), F.size(F.array_distinct(w)).cast("long").alias("distinct"),
            F.array_join(F.filter(lines, good_line), "\n").alias("cleaned")))

    out = docs.withColumns({"_words": _once(words_of(text), figures), "_lines": _once(F.split(text, "\n"), verdicts),
                            "n_symbols": _symbols(text).cast("long")})
    out = out.withColumns({
        "cleaned": F.col("_lines.cleaned"), "n_words": F.col("_words.n"), "word_chars": F.col("_words.chars"),
        "n_dup_lines": F.col("_lines.n") - F.col("_lines.distinct"), "n_repeat_words": F.col("_words.repeated"),
        "base_failed": (F.col("_words.n") < MIN_WORDS)
        | (100 * F.col("_words.repeated") > MAX_REPEATED * F.col("_words.n"))})
    lost = F.length(text) - F.length("cleaned")
    return out.withColumn("kept", ~F.col("base_failed") & (100 * lost <= MAX_LOST * F.length(text))
                          & (100 * F.col("n_dup_lines") <= MAX_DUPLICATE_LINES * F.col("_lines.n"))).drop("_words", "_lines")


def keep_good_text(docs: DataFrame) -> DataFrame:
    """Documents that pass, with failing lines removed and n_chars brought up to date."""
    fields = {c: F.col(c) for c in docs.columns} | {"text": F.col("cleaned")}
    if "n_chars" in docs.columns:
        fields["n_chars"] = F.length("cleaned").cast(dict(docs.dtypes)["n_chars"])
    # The verdict is read inside the generated row, so the rules run once and not again in a pushed-down filter.
    row = F.struct(*(c.alias(name) for name, c in fields.items()))
    return with_line_quality(docs).select(F.inline(F.when(F.col("kept"), F.array(row)))).select(docs.columns)


def run_line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return with_line_quality(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
