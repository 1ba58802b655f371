"""Keeping one row per key.

Both operators aggregate by key with ``max_by``/``min_by`` over an ordering
struct instead of ranking with a window: aggregation combines map-side before
the shuffle, so a key repeated many times (a hot key) is reduced on every
executor instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    pick = F.max_by if latest else F.min_by
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys)
              .agg(pick(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
              .select(*df.columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key (NULLs lowest).

    Rows that tie on every order column should be identical copies; any one
    of them is kept.
    """
    return _pick(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key (NULLs lowest)."""
    return _pick(df, keys, order, latest=False)
