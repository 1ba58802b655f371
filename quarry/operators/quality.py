"""Constraints as data-quality checks.

A database would abort the statement on a violation; these operators return
the violating rows or counts instead and leave the caller to raise or to
quarantine. Each check is one aggregation or one anti join, so it runs in a
single distributed pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import count_if, failed_rules


class QualityError(ValueError):
    """Raised when a check fails and the caller asked to raise."""


def with_problems(df: DataFrame, rules: Sequence[tuple[str, Column]],
                  name: str = "problems") -> DataFrame:
    """Add an array of the names of the broken rules (empty when the row is clean)."""
    return df.withColumn(name, failed_rules(rules))


def split_clean(df: DataFrame, name: str = "problems") -> tuple[DataFrame, DataFrame]:
    """Rows without problems, and the quarantined rest (with their problems)."""
    clean = df.where(F.size(name) == 0)
    quarantine = df.where(F.size(name) > 0)
    return clean, quarantine


@dataclass(frozen=True)
class ColumnRule:
    """A declared constraint on one column.

    ``rule`` is ``not_null`` or ``in_range``; for ``in_range`` the column must
    fit ``type`` (for example ``int`` or ``decimal(19,2)``).
    """
    column: str
    rule: str
    type: str | None = None


def violation(df: DataFrame, rule: ColumnRule) -> Column:
    c = F.col(rule.column)
    if rule.rule == "not_null":
        return c.isNull()
    if rule.rule == "in_range":
        return c.isNotNull() & c.try_cast(rule.type).isNull()
    raise ValueError(f"unknown rule {rule.rule}")


def check_columns(df: DataFrame, spec: Sequence[ColumnRule]) -> DataFrame:
    """One row per (column_name, rule) with the number of violating rows, zeros included."""
    counts = df.agg(*[count_if(violation(df, r)).alias(f"_v{i}") for i, r in enumerate(spec)])
    stacked = ", ".join(f"'{r.column}', '{r.rule}', _v{i}" for i, r in enumerate(spec))
    return counts.selectExpr(f"stack({len(spec)}, {stacked}) AS (column_name, rule, violations)")


def raise_on_violations(report: DataFrame, count_col: str = "violations") -> None:
    """Raise QualityError when any reported count is above zero."""
    bad = report.where(F.col(count_col) > 0)
    failing = bad.count()
    if failing:
        raise QualityError(f"{failing} failing checks, first: {bad.first().asDict()}")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows; NULL keys never collide."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference has no equal parent value."""
    parents = parent.select(F.col(parent_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return (child.where(F.col(child_col).isNotNull())
                 .join(parents, F.col(child_col) == F.col("_ref"), "left_anti"))


def domain_violations(df: DataFrame, column: str | Column, allowed: Sequence[str]) -> DataFrame:
    """Values outside ``allowed`` with how many rows hold them; NULL passes."""
    c = F.col(column) if isinstance(column, str) else column
    return (df.select(c.alias("bad_value")).where(F.col("bad_value").isNotNull()
                                                  & ~F.col("bad_value").isin(list(allowed)))
              .groupBy("bad_value").agg(F.count(F.lit(1)).alias("rows")))


def orphan_counts(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """One row: all child rows, and rows and distinct values whose reference has no parent.

    The child is first reduced to one row per reference value (combined
    map-side), so a value held by a large share of the child rows never
    lands in one join task. A NULL reference is never an orphan.
    """
    per_value = child.groupBy(child_col).agg(F.count(F.lit(1)).alias("_n"))
    parents = (parent.select(F.col(parent_col).alias("_ref")).where(F.col("_ref").isNotNull())
                     .distinct().withColumn("_found", F.lit(True)))
    joined = per_value.join(parents, F.col(child_col) == F.col("_ref"), "left")
    lost = F.col(child_col).isNotNull() & F.col("_found").isNull()
    return joined.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
                      F.coalesce(F.sum(F.when(lost, F.col("_n"))), F.lit(0)).cast("bigint")
                      .alias("orphan_rows"),
                      count_if(lost).alias("orphan_keys"))


def bad_urls(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` is not an absolute http(s) URL with a host."""
    c = F.col(column)
    scheme = F.lower(F.try_parse_url(c, F.lit("PROTOCOL")))
    host = F.try_parse_url(c, F.lit("HOST"))
    ok = scheme.isin("http", "https") & host.isNotNull() & (F.length(host) > 0)
    return df.where(c.isNotNull() & ~F.coalesce(ok, F.lit(False)))


def empty_lists(df: DataFrame, column: str) -> DataFrame:
    """Rows whose list ``column`` is NULL or empty."""
    return df.where(F.coalesce(F.size(column), F.lit(0)) <= 0)
