"""Reproducible splits, folds and oversampling.

Membership is a seeded function of the key (see ``functions.hashing``), and
exact sizes come from distributed global positions, so results do not depend
on partitioning or row order and no step gathers rows into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeat.functions.hashing import uniform_int
from riskfeat.operators.ranking import with_position


def split_sizes(n: int, test_share: float = 0.2, dev_share_of_rest: float = 0.25) -> tuple[int, int, int]:
    """(train, dev, test): test = ceil(0.2 n), dev = ceil(0.25 (n - test))."""
    test = math.ceil(test_share * n)
    dev = math.ceil(dev_share_of_rest * (n - test))
    return n - test - dev, dev, test


def assign_split(
    df: DataFrame,
    key: str,
    seed: int = 42,
    test_share: float = 0.2,
    dev_share_of_rest: float = 0.25,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` in (train, dev, test) with exact sizes.

    Rows are ordered by a seeded hash of the key (the key breaks ties); the
    first ceil(0.2 n) are test, the next ceil(0.25 of the rest) dev.
    """
    ranked = with_position(
        df, [uniform_int(f"split{seed}", F.col(key)), F.col(key)], pos_col="_spos", total_col="_stotal"
    )
    n = F.col("_stotal")
    test = F.ceil(n * F.lit(test_share))
    dev = F.ceil((n - test) * F.lit(dev_share_of_rest))
    pos = F.col("_spos")
    label = F.when(pos < test, "test").when(pos < test + dev, "dev").otherwise("train")
    return ranked.select(*df.columns, label.alias(split_col))


def assign_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Stratified folds: within each label, rows ordered by a seeded hash of the
    key are dealt round-robin into ``k`` folds, so class counts per fold differ
    by at most one."""
    ranked = with_position(df, [F.col(label), uniform_int(f"fold{seed}", F.col(key)), F.col(key)], pos_col="_fpos")
    starts = ranked.groupBy(label).agg(F.min("_fpos").alias("_fstart"))
    # a label has two values, each of which holds a large share of the rows
    out = ranked.join(F.broadcast(starts), label, "left")
    fold = F.pmod(F.col("_fpos") - F.col("_fstart"), F.lit(k)).cast("int")
    return out.select(*df.columns, fold.alias(fold_col))


def oversample_positives(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Append N - P copies of positive rows drawn with replacement, so the
    result is exactly half positive. Returns ``df`` plus ``is_copy``.

    Positives are numbered by distributed position; draw j picks the positive
    numbered ``hash(seed, j) mod P``. Draws are generated with ``spark.range``
    and joined on that number, so neither side passes through the driver.
    """
    spark = df.sparkSession
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    ).first()
    p, n = int(counts["p"]), int(counts["n"])
    original = df.withColumn("is_copy", F.lit(False))
    if n <= p or p == 0:
        return original
    positives = with_position(
        df.where(F.col(label) == 1), [uniform_int(f"over{seed}", F.col(key)), F.col(key)], pos_col="_opos"
    )
    draws = spark.range(n - p).select(F.pmod(uniform_int(f"draw{seed}", F.col("id")), F.lit(p)).alias("_opos"))
    copies = draws.join(positives, "_opos").select(*df.columns).withColumn("is_copy", F.lit(True))
    return original.unionByName(copies)
