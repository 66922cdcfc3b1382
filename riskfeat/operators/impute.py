"""Statistics learned on training rows and applied as column expressions.

Each fit is one aggregation; only per-column statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of the non-null values of each column (None when all null)."""
    if not cols:
        return {}
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def fit_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of the non-null values of each column."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column; ties go to the smallest
    value in binary order. Counting runs as one distributed aggregation over
    (column, value) pairs, so no column's values gather in one task."""
    if not cols:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    counted = (
        df.select(F.inline(pairs))
        .where(F.col("v").isNotNull())
        .groupBy("c", "v")
        .count()
    )
    best = counted.groupBy("c").agg(F.min_by("v", F.struct((-F.col("count")).alias("n"), F.col("v"))).alias("mode"))
    modes: dict[str, str | None] = {c: None for c in cols}
    for r in best.collect():
        modes[r["c"]] = r["mode"]
    return modes


def fill_expr(col: str, value: object) -> Column:
    return F.coalesce(F.col(col), F.lit(value)).alias(col)


def mean_fill_expr(col: str, mean: float) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(float(mean))).alias(col)


def min_max_expr(col: str, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo); a constant column scales to 0; nulls stay null."""
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double").alias(col)
    if hi == lo:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias(col)
    return ((x - F.lit(float(lo))) / F.lit(float(hi - lo))).alias(col)
