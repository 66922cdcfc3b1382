"""Data-quality checks that fail a job instead of letting it continue wrongly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(AssertionError):
    """A data-quality check failed."""


def key_report(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """rows, distinct keys, keys occurring more than once and rows with a null
    key, from one aggregation of the per-key counts."""
    keys = list(keys)
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull().cast("int")
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(null_key).alias("_null"))
    row = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("_null") == 0).alias("distinct_keys"),
        F.count_if((F.col("_n") > 1) & (F.col("_null") == 0)).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).alias("null_keys"),
    ).first()
    return {k: int(row[k]) for k in ("rows", "distinct_keys", "duplicated_keys", "null_keys")}


def assert_one_row_per_key(df: DataFrame, keys: Sequence[str] | str, what: str = "result") -> int:
    """Raise unless every row has a distinct, non-null key. Returns the row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rep = key_report(df, keys)
    if rep["duplicated_keys"] or rep["null_keys"]:
        raise DataCheckError(f"{what}: key {keys} not unique: {rep}")
    return rep["rows"]


def assert_covers(result: DataFrame, source: DataFrame, key: str, what: str = "result") -> None:
    """Raise when a key of ``source`` is missing from ``result``."""
    lost = source.select(key).where(F.col(key).isNotNull()).distinct().join(result.select(key), key, "left_anti")
    n = lost.limit(20).collect()
    if n:
        raise DataCheckError(f"{what}: keys lost, e.g. {[r[key] for r in n]}")
