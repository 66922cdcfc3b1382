"""Rule-based cleaning of categorical columns and the null-category guard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeat.functions.columns import string_columns


def remap_with_null(col: str, mapping: dict[str, str], null_to: str | None) -> Column:
    """Replace listed values, and null with ``null_to``; others pass unchanged."""
    expr = F.col(col)
    branches = None
    for src, dst in mapping.items():
        cond = F.col(col) == F.lit(src)
        branches = F.when(cond, F.lit(dst)) if branches is None else branches.when(cond, F.lit(dst))
    if null_to is not None:
        cond = F.col(col).isNull()
        branches = F.when(cond, F.lit(null_to)) if branches is None else branches.when(cond, F.lit(null_to))
    return expr if branches is None else branches.otherwise(expr)


def one_versus_rest(col: str, keep: str, other: str) -> Column:
    """``keep`` stays; every other value, null included, becomes ``other``."""
    return F.when(F.col(col).eqNullSafe(F.lit(keep)), F.lit(keep)).otherwise(F.lit(other))


def keep_list(col: str, keep: Sequence[str], other: str = "Other") -> Column:
    """Values in ``keep`` stay; the rest, null included, become ``other``."""
    return F.when(F.col(col).isin(*keep), F.col(col)).otherwise(F.lit(other))


def null_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Null count of each column, in one aggregation."""
    if not cols:
        return {}
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    return {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}


class NullCategoryError(ValueError):
    """Raised when categorical columns hold nulls no rule accounts for."""


def guard_null_categories(df: DataFrame, allowed: Sequence[str], table: str = "table") -> dict[str, int]:
    """Fail, naming the columns, when a string column outside ``allowed``
    holds a null. Returns the null counts of every string column."""
    counts = null_counts(df, string_columns(df))
    bad = sorted(c for c, n in counts.items() if n > 0 and c not in set(allowed))
    if bad:
        raise NullCategoryError(f"{table}: unexpected null categories in {bad}")
    return counts
