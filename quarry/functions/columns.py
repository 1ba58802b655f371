"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: str | Column) -> Column:
    """Text without surrounding white space of any kind, no-break spaces and tabs included."""
    return F.regexp_replace(col(c), "^[\\s\\p{Z}]+|[\\s\\p{Z}]+\\z", "")


def norm_lower(c: str | Column) -> Column:
    """Lower-cased text, so case and surrounding white space do not matter."""
    return F.lower(stripped(c))


def norm_upper(c: str | Column) -> Column:
    """Upper-cased text without surrounding white space."""
    return F.upper(stripped(c))


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column as a double, divided once from the exact sum."""
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole microseconds; NULL when either side is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false. Always a bigint, never NULL."""
    return F.count(F.when(cond, F.lit(1)))


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose failure condition holds, in rule order.

    ``rules`` pairs a rule name with a condition that is true when the row
    breaks the rule; a NULL condition counts as passing.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(names, lambda x: x.isNotNull())


def md5_text(parts: Iterable[str | Column], sep: str = "||") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``."""
    return F.md5(F.concat_ws(sep, *[col(p) for p in parts]))


def net_weight(package: str | Column = "package_kg", places: str | Column = "places") -> Column:
    """Net weight of a shipment: kilograms per package times packages, exact in decimals."""
    return col(package) * col(places)


def seeded_order_key(seed: int, key: str | Column) -> Column:
    """Repeatable pseudo-random order: hex MD5 of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))


def is_one_object(text: str | Column) -> Column:
    """Whether a text is one JSON object with nothing after it.

    Parsers stop where a value ends. So the text is put in a list, alone and before another element: both
    lengths are only right if the text closes nothing but itself.
    """
    text = col(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return text.rlike(r"\A\s*\{") & text.rlike(r"\}\s*\z") & (alone == 1) & (followed == 2)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a key, which is valid; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def mean_of_cents(amount: str | Column) -> Column:
    """Exact mean of amounts in whole cents, rounded half away from zero to two decimals; an aggregate."""
    cents, n = F.sum((col(amount) * 100).cast("decimal(38,0)")), F.count(col(amount))
    whole = F.call_function("div", 2 * F.abs(cents) + n, F.nullif(2 * n, F.lit(0)))
    return (F.signum(cents).cast("decimal(1,0)") * whole.cast("decimal(19,0)") / 100).cast("decimal(19,2)")
