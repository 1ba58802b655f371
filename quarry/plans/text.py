"""Text jobs: tokenising and encoding pairs for a summariser, overlap metrics, prompts, ids.

Tokens are maximal runs of Unicode letters or digits, lower-cased, taken with
the JVM regex engine over whole texts. Overlap metrics count n-gram matches
and the longest common subsequence of each pair where the pair lives (a
small Arrow-batched helper, since pairs are independent) and aggregate the
per-pair numbers across the corpus with Spark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quarry.functions.columns import count_if, seeded_order_key
from quarry.operators.joins import broadcast_if_small
from quarry.operators.sequence import with_position
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
# Reserved token ids of the encoder.
PAD, UNK, START, END = 0, 1, 2, 3
FIRST_ID = 4
# Alphabet of short ids: digits, upper case, lower case.
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SLOT = re.compile(r"\{\{([A-Za-z0-9_]+)\}\}")


def tokens(text: str | Column) -> Column:
    """Lower-cased maximal runs of letters or digits; NULL text gives an empty list."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.transform(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.lower),
                      F.array().cast("array<string>"))


# ---------------------------------------------------------------- encoding

def build_vocabulary(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Token → id, by descending corpus frequency then token, numbered from FIRST_ID."""
    freq = (texts.select(F.explode(tokens(text_col)).alias("token"))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("freq")))
    numbered = with_position(freq, [F.col("freq").desc(), F.col("token").asc()], "_p")
    return numbered.select("token", (F.col("_p") + FIRST_ID - 1).cast("int").alias("token_id"))


def _padded(ids: Column, length: int) -> Column:
    """[START] + ids + [END], then PAD up to ``length`` (ids hold at most length-2 entries)."""
    ids = F.coalesce(ids, F.array().cast("array<int>"))
    return F.concat(F.array(F.lit(START)), ids, F.array(F.lit(END)),
                    F.array_repeat(F.lit(PAD), length - 2 - F.size(ids)))


def encode_text_pairs(pairs: DataFrame, vocab: DataFrame, max_in: int = 224, max_out: int = 80,
                      key: str = "doc_id") -> DataFrame:
    """Fixed-length input ids with attention mask from ``text`` and label ids from ``summary``.

    Either column may hold a text or, where it has been split already, an array of tokens.
    Text and summary tokens go through one explode, one vocabulary join and
    one grouping per pair; each side keeps only the tokens that fit.
    """
    def tokens_in(name: str) -> Column:
        return F.coalesce(name, F.array().cast("array<string>")) if isinstance(pairs.schema[name].dataType, ArrayType) else tokens(name)

    sides = F.concat(
        F.transform(F.slice(tokens_in("text"), 1, max_in - 2),
                    lambda t, i: F.struct(F.lit(0).alias("side"), i.alias("pos"),
                                          t.alias("token"))),
        F.transform(F.slice(tokens_in("summary"), 1, max_out - 2),
                    lambda t, i: F.struct(F.lit(1).alias("side"), i.alias("pos"),
                                          t.alias("token"))))
    # Common tokens would make a shuffle join on token skewed; the vocabulary
    # is shipped whole when its size allows.
    ids = (pairs.select(key, F.explode(sides).alias("t")).select(key, "t.*")
                .join(broadcast_if_small(vocab), "token", "left")
                .groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct(
                    "side", "pos", F.coalesce("token_id", F.lit(UNK)).alias("id")))).alias("_s")))
    def side_ids(side):
        return F.transform(F.filter("_s", lambda s: s["side"] == side), lambda s: s["id"])

    encoded = pairs.select(key).join(ids, key, "left").select(
        key, _padded(side_ids(0), max_in).cast("array<int>").alias("input_ids"),
        _padded(side_ids(1), max_out).cast("array<int>").alias("labels"))
    mask = F.transform("input_ids", lambda t: F.when(t != PAD, 1).otherwise(0)).cast("array<int>")
    return encoded.select(key, "input_ids", mask.alias("attention_mask"), "labels")


def training_batches(encoded: DataFrame, size: int = 8, seed: int = 7,
                     key: str = "doc_id") -> DataFrame:
    """Seeded shuffle into batches of ``size``; decoder input and target are shifted labels."""
    p = with_position(encoded, [seeded_order_key(seed, key), key], "_p")
    n = F.size("labels") - 1
    return p.select(
        key, ((F.col("_p") - 1) / size).cast("bigint").alias("batch_id"),
        F.pmod(F.col("_p") - 1, F.lit(size)).cast("int").alias("slot"), "input_ids",
        "attention_mask", F.slice("labels", 1, n).alias("decoder_input_ids"),
        F.slice("labels", 2, n).alias("target_ids"))


# ---------------------------------------------------------------- overlap metrics

def ngrams(toks: Column, n: int) -> Column:
    """Space-joined n-grams of a token array (tokens hold no spaces)."""
    if n == 1:
        return toks
    return F.transform(F.sequence(F.lit(0), F.size(toks) - n),
                       lambda i: F.concat_ws(" ", F.slice(toks, i + 1, n)))


def clipped_overlap(pred: Sequence, ref: Sequence, n: int) -> int:
    """Matches of prediction n-grams in the reference, each counted at most as often as there."""
    if len(pred) < n or len(ref) < n:
        return 0
    cp = Counter(tuple(pred[i:i + n]) for i in range(len(pred) - n + 1))
    cr = Counter(tuple(ref[i:i + n]) for i in range(len(ref) - n + 1))
    return sum((cp & cr).values())


def lcs_length(a: Sequence, b: Sequence) -> int:
    """Longest common subsequence length, bit-parallel over ``b`` (Allison and Dix 1986).

    Bit j of ``v`` tracks row differences of the dynamic programme at column
    j; one addition and a few masks advance a whole row per token of ``a``.
    """
    m = len(b)
    if len(a) == 0 or m == 0:
        return 0
    masks: dict = {}
    for j, y in enumerate(b):
        masks[y] = masks.get(y, 0) | (1 << j)
    full = (1 << m) - 1
    v = full
    for x in a:
        u = v & masks.get(x, 0)
        v = ((v + u) | (v - u)) & full
    return m - bin(v).count("1")


MAX_N = 4


def _pair_stats(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
    rows = []
    for p, r in zip(pred, ref):
        p = list(p) if p is not None else []
        r = list(r) if r is not None else []
        rows.append([clipped_overlap(p, r, n) for n in range(1, MAX_N + 1)] + [lcs_length(p, r)])
    return pd.DataFrame(rows, columns=[f"o{n}" for n in range(1, MAX_N + 1)] + ["lcs"])


def pair_stats(pred: str, ref: str) -> Column:
    """Struct of clipped n-gram matches o1..o4 and the LCS length of two token-array columns.

    Each pair is independent, so the counting runs where the pair is, per
    Arrow batch, and only the per-pair numbers move on.
    """
    schema = ", ".join([f"o{n} bigint" for n in range(1, MAX_N + 1)] + ["lcs bigint"])
    return F.pandas_udf(_pair_stats, schema)(F.col(pred), F.col(ref))


def with_pair_stats(pairs: DataFrame) -> DataFrame:
    """(pair_id, pred and ref lengths, o1..o4, lcs) per token pair."""
    return spread(pairs).select("pair_id", F.size("pred").alias("lp"), F.size("ref").alias("lr"),
                        pair_stats("pred", "ref").alias("s")).select("pair_id", "lp", "lr", "s.*")


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores, for CPU-heavy steps."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # a Spark Connect session exposes neither; leave the layout to Spark
        return df
    return df.repartition(cores) if parts < cores else df


def _count(length: Column, n: int) -> Column:
    return F.greatest(length - (n - 1), F.lit(0))


def _f_score(overlap: Column, pred_n: Column, ref_n: Column) -> Column:
    p = F.try_divide(overlap.cast("double"), pred_n)
    r = F.try_divide(overlap.cast("double"), ref_n)
    return F.when(overlap > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def rouge(pairs: DataFrame) -> DataFrame:
    """Mean ROUGE-1, ROUGE-2 and ROUGE-L F-scores over (pair_id, pred, ref) token pairs."""
    st = with_pair_stats(pairs)
    lp, lr = F.col("lp"), F.col("lr")
    per = st.select(_f_score(F.col("o1"), _count(lp, 1), _count(lr, 1)).alias("rouge1"),
                    _f_score(F.col("o2"), _count(lp, 2), _count(lr, 2)).alias("rouge2"),
                    _f_score(F.col("lcs"), lp, lr).alias("rouge_l"))
    return per.agg(F.count(F.lit(1)).alias("pairs"), F.avg("rouge1").alias("rouge1"),
                   F.avg("rouge2").alias("rouge2"), F.avg("rouge_l").alias("rouge_l"))


def bleu(pairs: DataFrame, max_n: int = MAX_N) -> DataFrame:
    """Corpus BLEU with brevity penalty, no smoothing, over (pair_id, pred, ref) token pairs."""
    st = with_pair_stats(pairs)
    lp = F.col("lp")
    row = st.agg(*[F.try_divide(F.sum(f"o{n}").cast("double"), F.sum(_count(lp, n)))
                   .alias(f"p{n}") for n in range(1, max_n + 1)],
                 F.sum("lp").alias("c"), F.sum("lr").alias("r"))
    bp = F.when(F.col("c") > F.col("r"), 1.0).otherwise(F.exp(1 - F.col("r") / F.col("c")))
    ps = [F.col(f"p{n}") for n in range(1, max_n + 1)]
    any_zero = reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(0.0)) == 0 for p in ps])
    mean_log = reduce(lambda a, b: a + b, [F.log(p) for p in ps]) / max_n
    return row.select(F.when(any_zero, 0.0).otherwise(bp * F.exp(mean_log)).alias("bleu"),
                      *ps, bp.alias("bp"))


def embedding_match_score(tokens_df: DataFrame) -> DataFrame:
    """Mean greedy-matching precision, recall and F1 between prediction and reference vectors.

    ``tokens_df`` has (group_id, side, vec) with side 'pred' or 'ref'. Each
    group's vectors are gathered into two arrays (a group is one text pair),
    and every best match is computed with nested array functions.
    """
    def unit(v):
        norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
        return F.transform(v, lambda x: x / norm)

    g = (tokens_df.select("group_id", "side", unit(F.col("vec").cast("array<double>")).alias("u"))
                  .groupBy("group_id")
                  .agg(F.collect_list(F.when(F.col("side") == "pred", F.col("u"))).alias("p"),
                       F.collect_list(F.when(F.col("side") == "ref", F.col("u"))).alias("r"))
                  .where((F.size("p") > 0) & (F.size("r") > 0)))

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    def best_mean(xs, ys):
        best = F.transform(xs, lambda a: F.array_max(F.transform(ys, lambda b: dot(a, b))))
        return F.aggregate(best, F.lit(0.0), lambda s, x: s + x) / F.size(xs)

    per = g.select(best_mean(F.col("p"), F.col("r")).alias("precision"),
                   best_mean(F.col("r"), F.col("p")).alias("recall"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    return per.agg(F.count(F.lit(1)).alias("groups"), F.avg("precision").alias("precision"),
                   F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))


# ---------------------------------------------------------------- prompts, terms, ids

def pick_template(templates: Sequence[tuple[str, int, str]], name: str,
                  version: int | None = None) -> tuple[int, str]:
    """The named template's given version, or its greatest version."""
    found = [(v, t) for n, v, t in templates if n == name and (version is None or v == version)]
    if not found:
        raise KeyError(f"no template {name!r} version {version}")
    return max(found)


def render_template(template: str, columns: Sequence[str]) -> Column:
    """The template as a concat of its literal text and the row's values for known slots.

    Slots naming no column stay as written; values are inserted as text
    (NULL as empty) and are never searched for slots again.
    """
    pieces: list[Column] = []
    pos = 0
    for m in SLOT.finditer(template):
        if m.group(1) in columns:
            pieces.append(F.lit(template[pos:m.start()]))
            pieces.append(F.coalesce(F.col(m.group(1)).cast("string"), F.lit("")))
            pos = m.end()
    pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def render_prompts(docs: DataFrame, templates: Sequence[tuple[str, int, str]], name: str,
                   version: int | None = None, key: str = "doc_id") -> DataFrame:
    """One filled prompt per row from the chosen template version."""
    v, template = pick_template(templates, name, version)
    return docs.select(key, F.lit(name).alias("prompt_name"), F.lit(v).cast("int").alias("version"),
                       render_template(template, docs.columns).alias("prompt"))


def count_term(docs: DataFrame, term: str, text_col: str = "text") -> DataFrame:
    """Case-insensitive (Unicode) non-overlapping matches of ``term``, substrings included."""
    pattern = "(?iu)\\Q" + term + "\\E"
    n = F.coalesce(F.regexp_count(F.col(text_col), F.lit(pattern)), F.lit(0))
    return docs.agg(F.lit(term).alias("term"), F.sum(n).cast("bigint").alias("matches"),
                    count_if(n > 0).alias("documents_with_match")).select(
        "term", F.coalesce("matches", F.lit(0)).alias("matches"), "documents_with_match")


def _short_id(key: Column, attempt: int, seed: int) -> Column:
    value = F.pmod(F.xxhash64(F.lit(seed), key, F.lit(attempt)), F.lit(62 ** 6))
    digits = [F.substring(F.lit(BASE62), (F.floor(value / 62 ** k) % 62 + 1).cast("int"), 1)
              for k in range(5, -1, -1)]
    return F.concat(*digits)


def assign_short_ids(pages: DataFrame, existing: DataFrame, attempts: int = 10, seed: int = 0,
                     key: str = "page_id", url: str = "url") -> DataFrame:
    """Unique six-character base-62 ids; colliding rows draw again, at most ``attempts`` times.

    In each round, a candidate already taken, or drawn by a row with a smaller
    key in the same round, is a collision. Rounds after the first only touch
    the rows still waiting, and every round is checkpointed.
    """
    taken = existing.select(F.col("short_id").alias("_cand")).distinct()
    waiting = pages.where(F.col(url).isNotNull()).select(key, url)
    done = None
    for attempt in range(1, attempts + 1):
        cand = waiting.withColumn("_cand", _short_id(F.col(key), attempt, seed))
        # Taken ids are found by probing the taken set with this round's
        # candidates; after the first round the candidates are few and are
        # broadcast, so the growing taken set is never shuffled again.
        hits = taken.join(broadcast_if_small(cand.select("_cand").distinct()), "_cand",
                          "left_semi")
        fresh = cand.join(hits, "_cand", "left_anti")
        first = fresh.groupBy("_cand").agg(F.min(key).alias(key))
        won = (first.join(fresh, ["_cand", key])
                    .select(key, url, F.col("_cand").alias("short_id"),
                            F.lit(attempt).alias("attempts")).checkpoint(eager=True))
        done = won if done is None else done.unionByName(won)
        taken = taken.unionByName(won.select(F.col("short_id").alias("_cand")))
        waiting = waiting.join(won.select(key), key, "left_anti").checkpoint(eager=True)
    failed = waiting.select(key, url, F.lit(None).cast("string").alias("short_id"),
                            F.lit(attempts).alias("attempts"))
    rejected = pages.where(F.col(url).isNull()).select(
        key, url, F.lit(None).cast("string").alias("short_id"), F.lit(0).alias("attempts"))
    return (done.unionByName(failed).unionByName(rejected)
                .withColumn("attempts", F.col("attempts").cast("int")))


# ---------------------------------------------------------------- SQL

COUNT_TERM_SQL = """
SELECT 'the' AS term,
       coalesce(sum(coalesce(len(regexp_extract_all(text, '(?i)the')), 0)), 0) AS matches,
       count_if(coalesce(len(regexp_extract_all(text, '(?i)the')), 0) > 0) AS documents_with_match
FROM documents
"""

# Prompt templates of name doc-summary, by version.
DOC_SUMMARY_TEMPLATES = [
    ("doc-summary", 1, "Summarize this {{lang}} text: {{text}}"),
    ("doc-summary", 2, "Language: {{lang}} / Source: {{source}} / Text: {{text}} / "
                       "Answer as {summary: ...} and keep {{mood}}"),
]

RENDER_PROMPTS_SQL = """
SELECT doc_id, 'doc-summary' AS prompt_name, 2 AS version,
       'Language: ' || coalesce(lang, '') || ' / Source: ' || coalesce(source, '') || ' / Text: '
       || coalesce(text, '') || ' / Answer as {summary: ...} and keep {{mood}}' AS prompt
FROM documents
"""


# ---------------------------------------------------------------- jobs

def run_count_term(spark: SparkSession, src: str, term: str = "the") -> DataFrame:
    return count_term(read_table(spark, src, "documents"), term)


def run_render_prompts(spark: SparkSession, src: str) -> DataFrame:
    return render_prompts(read_table(spark, src, "documents"), DOC_SUMMARY_TEMPLATES,
                          "doc-summary")


def run_assign_short_ids(spark: SparkSession, src: str) -> DataFrame:
    """Assign ids to every page, append them to the id table and report pages left without one."""
    out = run_folder(spark, "assign_short_ids")
    existing = spark.createDataFrame([], "short_id string, page_id bigint, url string")
    existing.write.mode("overwrite").parquet(f"{out}/short_urls")
    result = persist(assign_short_ids(read_table(spark, src, "pages"),
                                      spark.read.parquet(f"{out}/short_urls")), f"{out}/assigned")
    (result.where(F.col("short_id").isNotNull()).select("short_id", "page_id", "url")
           .write.mode("append").parquet(f"{out}/short_urls"))
    result.where(F.col("short_id").isNull()).write.mode("overwrite").parquet(f"{out}/unassigned")
    return result.select("page_id", "url", "short_id", "attempts")

