"""Scalar column functions: dates, bands, JSON, checked casts and repeatable random values.

Each returns a built-in Spark expression, so it runs inside generated code
on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import col

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_date(text: str | Column, fmt: str = "dd-MM-yyyy HH:mm", lenient: bool = False) -> Column:
    """Text to date with ``fmt``; bad input raises, or gives NULL when ``lenient``."""
    if lenient:
        return F.to_date(F.try_to_timestamp(col(text), F.lit(fmt)))
    return F.to_date(F.to_timestamp(col(text), fmt))


def date_parts(ts: str | Column) -> Column:
    """Struct of date, month, day of month, yyyymm (int) and ISO date text."""
    t = col(ts)
    return F.struct(F.to_date(t).alias("date"), F.month(t).alias("month"),
                    F.dayofmonth(t).alias("day"), (F.year(t) * 100 + F.month(t)).alias("yyyymm"),
                    F.date_format(t, "yyyy-MM-dd").alias("text"))


def shift_time(ts: str | Column, n: int, unit: str = "DAY") -> Column:
    """Timestamp moved by ``n`` units (negative moves back)."""
    return F.timestamp_add(unit, F.lit(n), col(ts))


def band(x: str | Column, lo: float, hi: float, names: Sequence[str] = ("low", "medium", "high")
         ) -> Column:
    """``x < lo`` → first name, ``lo <= x <= hi`` → second, ``x > hi`` → third; NULL in none."""
    c = col(x)
    return (F.when(c < lo, names[0]).when(c.between(lo, hi), names[1])
             .when(c > hi, names[2]))


def array_length(c: str | Column) -> Column:
    """Length of an array, NULL for NULL."""
    return F.when(col(c).isNotNull(), F.size(col(c)))


def json_field(text: str | Column, path: str, type_: str = "string") -> Column:
    """A field of JSON text (``$.a.b``) cast with ``try_cast`` to ``type_``."""
    return F.get_json_object(col(text), path).try_cast(type_)


def json_object(fields: Mapping[str, str | Column] | Sequence[str]) -> Column:
    """JSON text of the given fields; timestamps keep microseconds and NULL fields are kept."""
    if isinstance(fields, Mapping):
        parts = [col(v).alias(k) for k, v in fields.items()]
    else:
        parts = [F.col(f) for f in fields]
    return F.to_json(F.struct(*parts), {"timestampNTZFormat": ISO_MICROS,
                                        "timestampFormat": ISO_MICROS,
                                        "ignoreNullFields": "false"})


def nested_json(c: str | Column) -> Column:
    """JSON text of a nested value (list or struct), timestamps with microseconds, NULLs kept."""
    return F.to_json(col(c), {"timestampNTZFormat": ISO_MICROS, "timestampFormat": ISO_MICROS,
                              "ignoreNullFields": "false"})


def documents_as_json(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table with the given nested columns stored as JSON text, for stores without
    nested types; NULL stays NULL and an empty list stays ``[]``."""
    return df.withColumns({c: nested_json(c) for c in columns})


def iso_nested_times(array: str | Column, field: str) -> Column:
    """The array with ``field`` of every element rewritten as ISO text with microseconds."""
    return F.transform(col(array), lambda e: e.withField(
        field, F.date_format(e[field], ISO_MICROS)))


def cast_numeric(c: str | Column, type_: str, scale: int | None = None,
                 half_even: bool = False) -> Column:
    """Checked cast (NULL when out of range) with optional rounding, half-up or half-even."""
    v = col(c)
    if scale is not None:
        v = F.bround(v, scale) if half_even else F.round(v, scale)
    return v.try_cast(type_)


def random_columns(key: str | Column, seed: int) -> Column:
    """Repeatable pseudo-random values for a key: UUID text, MD5 text, uniform [0,1), int 0..99."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    uuid = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
    uniform = F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(16 ** 13)
    return F.struct(uuid.alias("uuid"), h.alias("md5"), uniform.alias("uniform"),
                    F.floor(uniform * 100).cast("int").alias("number"))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add columns the frame lacks with their default; present columns (NULLs too) stay."""
    missing = {k: v for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def union_labelled(first: DataFrame, second: DataFrame, label: str = "label",
                   values: tuple = (0, 1)) -> DataFrame:
    """Stack two tables of the same columns, tagging each with its label value."""
    return (first.withColumn(label, F.lit(values[0]))
                 .unionByName(second.withColumn(label, F.lit(values[1]))))
