"""Join helpers that keep hot keys and small dimensions from concentrating work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a bounded count proves it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a large table
    costs no more than reading that many rows; beyond the bound the join is
    left to a shuffle join (with adaptive skew splitting).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_keys(keys: DataFrame, table: DataFrame, on: str | Sequence[str],
                found: str = "found") -> DataFrame:
    """Each key row with the matching table row's columns and a ``found`` flag."""
    on_cols = [on] if isinstance(on, str) else list(on)
    marked = table.withColumn("_found", F.lit(True))
    return (keys.join(marked, on_cols, "left")
                .withColumn(found, F.coalesce(F.col("_found"), F.lit(False))).drop("_found"))


def filter_values(df: DataFrame, column: str | Column, values: Sequence | None = None) -> DataFrame:
    """Rows whose ``column`` is among ``values`` (a single value is equality); None keeps all rows."""
    if values is None:
        return df
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c.isin(list(values)))
