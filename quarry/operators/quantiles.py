"""Quantile cut points and trimming, exact or approximate.

Exact cut points are found by counting: the range that holds a wanted rank is
divided into cells, the values of each cell are counted, and the cell with the
rank is the next range. Nothing is sorted, shuffled whole or stored, and a few
scans of one column suffice. The approximate path is one mergeable sketch
(``percentile_approx``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1024  # counted at once in each range


def order_statistics(values: DataFrame, ranks: Sequence[int]) -> dict[int, float]:
    """The values at 1-based ``ranks`` of the one double column, which holds no NULL; NaN counts as the greatest."""
    x = F.col(values.columns[0])
    infinite = float("inf")
    finite = ~F.isnan(x) & (F.abs(x) < infinite)
    low, n, least, most, high = values.agg(F.count_if(x == -infinite), F.count_if(finite), F.min(F.when(finite, x)),
                                           F.max(F.when(finite, x)), F.count_if(x == infinite)).first()
    found = {r: -infinite if r <= low else infinite if r <= low + n + high else float("nan") for r in ranks if not low < r <= low + n}
    # Per rank still sought: the range that holds it and its rank there.
    open_ = {r: (least, most, r - low) for r in ranks if r not in found}
    while open_:
        found |= {r: lo for r, (lo, hi, _) in open_.items() if lo == hi}
        open_ = {r: span for r, span in open_.items() if r not in found}
        if not open_:
            break
        ranges = sorted({span[:2] for span in open_.values()})
        cells = [F.when(x.between(lo, hi), F.struct(F.lit(i).alias("range"), F.least(F.lit(CELLS - 1), F.floor(
            (x / 2 - lo / 2) / (hi / 2 - lo / 2) * CELLS)).alias("cell"))) for i, (lo, hi) in enumerate(ranges)]
        counts = (values.select(x, F.coalesce(*cells).alias("_at")).where("_at is not null").groupBy("_at")
                  .agg(F.count("*").alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).collect())  # at most CELLS rows a range
        for rank, (lo, hi, within) in open_.items():
            for cell in sorted((c for c in counts if ranges[c["_at"]["range"]] == (lo, hi)), key=lambda c: c["lo"]):
                if within <= cell["n"]:
                    open_[rank] = (cell["lo"], cell["hi"], within)
                    break
                within -= cell["n"]
    return found


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float]) -> list[float] | None:
    """Linearly interpolated quantiles (position (n-1)q among sorted non-NULL values)."""
    values = df.select(F.col(column).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    n = values.count()
    if n == 0:
        return None
    spots = [(n - 1) * q for q in qs]
    at = order_statistics(values, sorted({rank for p in spots for rank in (math.floor(p) + 1, math.ceil(p) + 1)}))
    return [at[math.floor(p) + 1] if p == math.floor(p) else
            at[math.floor(p) + 1] + (p - math.floor(p)) * (at[math.ceil(p) + 1] - at[math.floor(p) + 1]) for p in spots]


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float],
                     accuracy: int = 10_000) -> list | None:
    """Quantiles from one ``percentile_approx`` sketch; each is an observed value."""
    return df.agg(F.percentile_approx(column, list(qs), accuracy)).first()[0]


def trim_quantiles(df: DataFrame, column: str, lo: float = 0.05, hi: float = 0.95,
                   approx: bool = False, accuracy: int = 10_000) -> tuple[DataFrame, Column, Column]:
    """Rows strictly between the ``lo`` and ``hi`` quantiles of ``column``, and the two cut points.

    The cut points are computed first and the filter compares with them as
    constants, so the filter is a plain predicate on the rows.
    """
    cuts = (approx_quantiles(df, column, [lo, hi], accuracy) if approx
            else exact_quantiles(df, column, [lo, hi]))
    if cuts is None:
        return df.limit(0), F.lit(None), F.lit(None)
    lo_v, hi_v = F.lit(cuts[0]), F.lit(cuts[1])
    c = F.col(column)
    return df.where((c > lo_v) & (c < hi_v)), lo_v, hi_v
