"""Global ranks, running sums and exact order statistics without a
single-partition window.

A window ``OVER (ORDER BY x)`` with no partition moves every row into one task.
Instead Spark range-partitions the rows by the sort key, and they are written
once with the number of their range. The ranges' total weights (one number per
range) become offsets, and the running sum inside a range is an ordinary window.

Hot values: callers collapse equal sort keys into one weighted row first
(``exact_quantiles``, ``exact_auc``), so a value repeated across a large share
of the rows becomes a single row and cannot overload a range.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeat.session import new_work_dir


# Rows that make it worth another range, up to one for each shuffle partition.
ROWS_PER_RANGE = 20_000


def _in_ranges(keyed: DataFrame, keys: list[str], ranges: int | None) -> DataFrame:
    """``keyed`` with the number ``_b`` of the range of ``keys`` each row is in.

    Placing the ranges takes a sample, so the rows are kept until all are
    written: what computes them runs only once. The written table fixes the
    ranges for every later step.
    """
    path = new_work_dir(keyed.sparkSession, "ranges")
    keyed.persist()
    try:
        if not ranges:
            partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            ranges = min(partitions, 1 + keyed.count() // ROWS_PER_RANGE)
        ranged = keyed.repartitionByRange(ranges, *keys).withColumn("_b", F.spark_partition_id())
        ranged.write.parquet(path)
    finally:
        keyed.unpersist()
    return keyed.sparkSession.read.schema(ranged.schema).parquet(path)


def with_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column | None = None,
    before_col: str = "_before",
    total_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add the sum of ``weight`` (default 1) over all rows strictly before
    each row in the order ``order``.

    Rows with equal keys are ordered arbitrarily among themselves, so callers
    that need a fixed answer give distinct keys (or collapse ties into
    weights). ``total_col`` also carries the total weight.
    """
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = df.select(
        *df.columns,
        *[o.alias(k) for o, k in zip(order, keys)],
        (weight if weight is not None else F.lit(1)).cast("long").alias("_w"),
    )
    bucketed = _in_ranges(keyed, keys, buckets)
    # at most one row per range
    totals = {row["_b"]: row["weight"] for row in bucketed.groupBy("_b").agg(F.sum("_w").alias("weight")).collect()}
    weights = [totals.get(b, 0) for b in range(max(totals, default=0) + 1)]
    offsets = F.expr(f"array({', '.join(f'{n}L' for n in accumulate(weights, initial=0))})")
    inside = Window.partitionBy("_b").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bucketed.withColumn("_local", F.sum("_w").over(inside) - F.col("_w")).select(
        *df.columns,
        (offsets[F.col("_b")] + F.col("_local")).alias(before_col),
        *([F.lit(sum(weights)).cast("long").alias(total_col)] if total_col else []),
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    pos_col: str = "_pos",
    total_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the order ``order``.

    With distinct keys the positions are a fixed function of the data,
    whatever the partitioning or row order.
    """
    return with_running_sum(df, order, None, pos_col, total_col, buckets)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    For a group with n non-null values, quantile p sits at position p (n - 1)
    of the sorted values, interpolated between its floor and ceiling. Equal
    values are first collapsed to (value, count), so the sort handles distinct
    values only. ``group_cols`` must have few distinct values (columns, labels,
    models): the lookup table of one row per group and probability is
    broadcast. Returns ``group_cols + [prob, quantile, n]``.
    """
    groups = list(group_cols)
    vals = df.select(*groups, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not groups:
        vals, groups = vals.withColumn("_nogroup", F.lit(0)), ["_nogroup"]
    counted = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_running_sum(counted, [*[F.col(g) for g in groups], F.col("_v")], F.col("_c"), "_before", buckets=buckets)
    stats = ranked.groupBy(*groups).agg(F.sum("_c").alias("_n"), F.min("_before").alias("_start"))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = stats.select(*groups, "_n", "_start", F.explode(prob_arr).alias("prob"))
    targets = targets.withColumn("_at", F.col("prob") * (F.col("_n") - 1)).select(
        "*", F.floor("_at").cast("long").alias("_lo"), F.ceil("_at").cast("long").alias("_hi")
    )
    rel = ranked.select(*groups, "_v", "_c", "_before")
    gnames = [f"_t{i}" for i in range(len(groups))]

    def value_at(rank_col: str, name: str) -> DataFrame:
        # one row per group and probability; groups are low-cardinality by contract
        t = F.broadcast(
            targets.select(
                *[F.col(g).alias(a) for g, a in zip(groups, gnames)],
                F.col("prob").alias("_tprob"),
                (F.col("_start") + F.col(rank_col)).alias("_abs"),
            )
        )
        cond = [F.col(g).eqNullSafe(F.col(a)) for g, a in zip(groups, gnames)]
        cond += [F.col("_before") <= F.col("_abs"), F.col("_abs") < F.col("_before") + F.col("_c")]
        joined = rel.join(t, cond)
        return joined.select(*[F.col(a) for a in gnames], F.col("_tprob"), F.col("_v").alias(name))

    lo = value_at("_lo", "_vlo")
    hi = value_at("_hi", "_vhi").withColumnRenamed("_tprob", "_hprob")
    for a in gnames:
        hi = hi.withColumnRenamed(a, f"{a}h")
    out = targets.join(lo, [F.col(g).eqNullSafe(F.col(a)) for g, a in zip(groups, gnames)] + [F.col("prob") == F.col("_tprob")])
    out = out.join(hi, [F.col(g).eqNullSafe(F.col(f"{a}h")) for g, a in zip(groups, gnames)] + [F.col("prob") == F.col("_hprob")])
    frac = F.col("_at") - F.col("_lo")
    return out.select(
        *[g for g in groups if g != "_nogroup"],
        "prob",
        (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("quantile"),
        F.col("_n").alias("n"),
    )


def exact_auc(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs in
    which the positive scores higher, ties counting one half.

    Computed as the Mann-Whitney statistic from mid-ranks over distinct
    scores. Returns ``group_cols + [positives, negatives, auc]``; auc is null
    when a class is empty.
    """
    groups = list(group_cols)
    base = df.select(
        *groups, F.col(score_col).cast("double").alias("_s"), F.col(label_col).cast("int").alias("_y")
    ).where(F.col("_s").isNotNull() & F.col("_y").isNotNull())
    ties = base.groupBy(*groups, "_s").agg(F.count(F.lit(1)).alias("_c"), F.sum("_y").alias("_p"))
    ranked = with_running_sum(ties, [*[F.col(g) for g in groups], F.col("_s")], F.col("_c"), "_before", buckets=buckets)
    per_group = ranked.groupBy(*groups).agg(
        F.min("_before").alias("_start"),
        F.sum("_p").alias("positives"),
        (F.sum("_c") - F.sum("_p")).alias("negatives"),
        # positives of each tie block times the block's 1-based mid-rank (absolute)
        F.sum(F.col("_p") * (F.col("_before") + (F.col("_c") + 1) / 2.0)).alias("_rank_sum"),
    )
    p, n = F.col("positives"), F.col("negatives")
    u = F.col("_rank_sum") - p * F.col("_start") - p * (p + 1) / 2.0
    return per_group.select(
        *groups,
        p.cast("long").alias("positives"),
        n.cast("long").alias("negatives"),
        F.when((p > 0) & (n > 0), u / (p * n)).cast("double").alias("auc"),
    )
