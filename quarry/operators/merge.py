"""Keyed table maintenance on immutable files: upsert, insert-ignore, update, incremental load.

Each operator returns the table's next state as a DataFrame; the caller
writes it to a new location (never over the files being read). All are anti
and semi joins plus a union, so they run as ordinary shuffles on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.dedup import first_per_key, latest_per_key


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows win on a key match, whole (NULLs included); other target rows stay."""
    keys = list(keys)
    return (target.join(source.select(*keys), keys, "left_anti")
                  .unionByName(source.select(*target.columns)))


def new_keys(target: DataFrame, source: DataFrame, keys: Sequence[str],
             order: Sequence[str]) -> DataFrame:
    """The first source row in ``order`` of each key the target lacks: the rows to append."""
    keys = list(keys)
    first = first_per_key(source, keys, order).select(*target.columns)
    return first.join(target.select(*keys), keys, "left_anti")


def insert_ignore(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Stored rows win; a new key gets its first source row in ``order``."""
    return target.unionByName(new_keys(target, source, keys, order))


def update_by_key(target: DataFrame, source: DataFrame,
                  keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Replace matched target rows only; returns (next state, rejected source rows)."""
    keys = list(keys)
    known = source.join(target.select(*keys), keys, "left_semi")
    rejected = source.join(target.select(*keys), keys, "left_anti")
    return upsert(target, known, keys), rejected


def incremental_load(target: DataFrame, source: DataFrame, run_date, days: int = 3,
                     key: str = "id", ts: str = "updated_at",
                     order: Sequence[str] = ("updated_at",),
                     only_newer: bool = False) -> tuple[DataFrame, DataFrame]:
    """Upsert source rows changed since ``run_date - days`` (no upper bound) by ``key``.

    Within the window the greatest ``order`` wins per key. Every target row
    of a changed key is replaced by that one row; window keys missing from
    the target are inserted. Returns (next state, one-row report of inserted
    and updated keys). With ``only_newer`` a window row replaces the target's
    rows only when it is newer (greater ``ts``) than every one of them.
    """
    start = F.lit(run_date).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    window = source.where(F.col(ts) >= start)
    latest = latest_per_key(window.select(*target.columns), [key], list(order))
    if only_newer:
        stored = target.groupBy(key).agg(F.max(ts).alias("_stored"))
        latest = (latest.join(stored, key, "left")
                        .where(F.col("_stored").isNull() | (F.col(ts) > F.col("_stored")))
                        .drop("_stored"))
    known = target.select(key).distinct().withColumn("_known", F.lit(True))
    report = (latest.select(key).join(known, key, "left")
                    .agg(F.count(F.when(F.col("_known").isNull(), 1)).alias("inserted"),
                         F.count(F.when(F.col("_known"), 1)).alias("updated")))
    return upsert(target, latest, [key]), report
