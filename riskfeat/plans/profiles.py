"""Profiling and data-quality jobs over the applicant and history tables.

Every job is a handful of aggregations: wide tables are profiled with one
``agg`` holding an expression per column, or unpivoted into (column, value)
rows and grouped, never looped column by column. Statistics that need order
(quantiles, row ranges) use the distributed positions of
``operators.ranking``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeat.functions.columns import numeric_columns, string_columns
from riskfeat.functions.stats import student_t_two_sided_p
from riskfeat.operators.quality import DataCheckError, key_report
from riskfeat.operators.ranking import exact_quantiles, with_position
from riskfeat.operators.sampling import assign_split
from riskfeat.sources.tables import APPLICATION_TABLES, HISTORY_TABLES, INPUT_TABLES, read_table
from riskfeat.plans.applicants import APPLICANT_NUMERIC_COLUMNS, APPLICANT_STRING_COLUMNS

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


def _long(df: DataFrame, cols: list[str], id_cols: list[str] = (), value_type: str = "double") -> DataFrame:
    """(id_cols..., column, value) rows for ``cols``, nulls kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(*id_cols, F.inline(pairs))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of every input table, in one job."""
    parts = []
    for name in INPUT_TABLES:
        df = read_table(spark, data_dir, name, nan_as_null=False)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column."""
    train = _train(spark, data_dir)
    cols = numeric_columns(train, exclude=(KEY,))
    long = _long(train, cols)
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column"])
    quart = q.groupBy("column").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    return basic.join(quart, "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def null_counts_long(df: DataFrame) -> DataFrame:
    """(column, null_count, rows) for every column, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)
    ]
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)])
    return df.agg(*aggs).select(F.col("_rows").alias("rows"), F.inline(pairs))


def null_profile_of(df: DataFrame) -> DataFrame:
    counts = null_counts_long(df)
    share = F.when(F.col("rows") > 0, F.col("null_count") / F.col("rows")).otherwise(F.lit(0.0))
    return counts.select(
        "column",
        F.col("null_count").cast("long").alias("null_count"),
        share.alias("null_share"),
        F.least(F.floor(share * 10) / 10.0, F.lit(0.9)).cast("double").alias("share_band"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, share and share band of every applicant column."""
    return null_profile_of(_train(spark, data_dir))


def sparse_column_drop(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Columns whose training null share is strictly above ``threshold``."""
    return null_profile(spark, data_dir).where(F.col("null_share") > threshold).select("column", "null_share")


def missingness_map(spark: SparkSession, data_dir: str, buckets: int = 20) -> DataFrame:
    """Null share per column within equal row ranges ordered by applicant id."""
    train = _train(spark, data_dir)
    ranked = with_position(train, [F.col(KEY)], pos_col="_r", total_col="_n")
    bucket = F.floor(F.col("_r") * buckets / F.col("_n")).cast("int")
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(train.columns)
    ]
    per_bucket = ranked.groupBy(bucket.alias("bucket")).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("_nulls")) for i, c in enumerate(train.columns)])
    return per_bucket.select("bucket", "rows", F.inline(pairs)).select(
        "bucket", "column", F.col("rows").cast("long"), (F.col("_nulls") / F.col("rows")).alias("null_share")
    )


def co_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ordered pairs of nullable columns: how often B is null when A is.

    Each row emits one (a, b) record per pair of its null columns, which
    are counted with a partial aggregation: the expansion is bounded by the
    number of column pairs, and no aggregate grows with the pair count.
    """
    train = _train(spark, data_dir)
    counts = {r["column"]: r["null_count"] for r in null_counts_long(train).collect()}
    cols = [c for c in train.columns if counts[c] > 0]
    if len(cols) < 2:
        return spark.createDataFrame([], "a string, b string, a_nulls long, both_nulls long, share double")
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    nulls = train.select(F.array_compact(names).alias("_n"))
    pairs = nulls.select(F.explode("_n").alias("a"), "_n").select("a", F.explode("_n").alias("b")).where(F.col("a") != F.col("b"))
    both = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("both_nulls"))
    grid = spark.createDataFrame([(a, b, counts[a]) for a in cols for b in cols if a != b], "a string, b string, a_nulls long")
    # the grid has one row per column pair: schema-sized
    return grid.join(F.broadcast(both), ["a", "b"], "left").select(
        "a", "b", "a_nulls", F.coalesce(F.col("both_nulls"), F.lit(0)).cast("long").alias("both_nulls"),
        (F.coalesce(F.col("both_nulls"), F.lit(0)) / F.col("a_nulls")).alias("share"),
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of every level of every categorical column."""
    train = _train(spark, data_dir)
    cols = string_columns(train)
    total = train.count()
    counted = _long(train, cols, value_type="string").groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    # ranks are taken over each column's distinct levels, which are few
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc_nulls_last("value"))
    return counted.select(
        "column", "value", "count", (F.col("count") / F.lit(total)).alias("share"), F.row_number().over(w).alias("rank")
    )


def occupation_by_income_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each occupation (null included) within each income type."""
    cols = ["NAME_INCOME_TYPE", "OCCUPATION_TYPE"]
    both = _train(spark, data_dir).select(*cols).unionByName(read_table(spark, data_dir, "application_test").select(*cols))
    counted = both.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("NAME_INCOME_TYPE")
    return counted.select(*cols, "count", (F.col("count") / F.sum("count").over(w)).alias("share"))


def label_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-label rate for each level (null included) of each categorical column."""
    train = _train(spark, data_dir)
    long = _long(train, string_columns(train), id_cols=[LABEL], value_type="string")
    return long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")
    ).select("column", "value", "rows", "positives", (F.col("positives") / F.col("rows")).alias("rate"))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null count of every column of every applicant and
    history table (NaN, where stored, is a value)."""
    parts = []
    for name in APPLICATION_TABLES + HISTORY_TABLES:
        df = read_table(spark, data_dir, name, nan_as_null=False)
        arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"d{i}").alias("distinct")) for i, c in enumerate(df.columns)])
        parts.append(
            df.agg(*[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(df.columns)]).select(
                F.lit(name).alias("table"), F.inline(arr)
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "column", F.col("distinct").cast("long"))


def approx_column_cardinality(spark: SparkSession, data_dir: str, log_entries: int = 15) -> DataFrame:
    """Approximate distinct counts of the large history tables, from one theta
    sketch per column in a single pass.

    A sketch keeps 2 ** ``log_entries`` hashes: columns with fewer distinct
    values are counted without error, others to within about 1% in 95% of cases.
    """
    rows = []
    for name in ("bureau_balance", "installments_payments", "pos_cash_balance", "credit_card_balance"):
        df = read_table(spark, data_dir, name, nan_as_null=False)
        counts = [F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c).cast("string"), log_entries)) for c in df.columns]
        rows += [(name, c, int(n or 0)) for c, n in zip(df.columns, df.agg(*[n.alias(f"d{i}") for i, n in enumerate(counts)]).first())]
    return spark.createDataFrame(rows, "table string, column string, approx_distinct long")


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about n / accuracy) of every numeric
    instalment column, with the exact count of non-null values."""
    inst = read_table(spark, data_dir, "installments_payments")
    cols = numeric_columns(inst, exclude=(KEY, "SK_ID_PREV"))
    long = _long(inst, cols)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("column").agg(F.count("value").alias("n"), q.alias("_q")).select(
        "column", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def _pearson(x: str, y: str):
    """(n, r) on pairwise-complete rows; r null for n < 2 or a constant column."""
    n = F.regr_count(F.col(y), F.col(x))
    r = F.try_divide(F.regr_sxy(F.col(y), F.col(x)), F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))
    r = F.when((n >= 2), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return n, r


def pairwise_sums(table: DataFrame, cols: list[str]) -> DataFrame:
    """What correlations need of every pair of columns, over the rows that have
    both: (a, b, n, sa, sb, saa, sbb, sab, lo_a, hi_a, lo_b, hi_b), with a and b
    as places in ``cols`` and values taken from their column's mean.

    A task adds its rows up in matrices and hands on one row per pair.
    """
    means = table.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    centre = np.array([0.0 if m is None else m for m in means])
    a, b = np.triu_indices(len(cols), 1)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shape = (len(cols), len(cols))
        # [i, j]: of column i where column j has a value
        n, total, squares, products = (np.zeros(shape) for _ in range(4))
        low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
        for rows in batches:
            values = rows.to_numpy(float) - centre
            known = ~np.isnan(values)
            filled = np.where(known, values, 0.0)
            n += known.T.astype(float) @ known
            total += filled.T @ known
            squares += (filled**2).T @ known
            products += filled.T @ filled
            # most columns lack the same rows, if any
            patterns, of = np.unique(known, axis=1, return_inverse=True)
            for k, pattern in enumerate(patterns.T):
                if pattern.any():
                    like = np.flatnonzero(of.ravel() == k)
                    least, most = np.fmin.reduce(values[pattern]), np.fmax.reduce(values[pattern])
                    low[:, like] = np.fmin(low[:, like], least[:, None])
                    high[:, like] = np.fmax(high[:, like], most[:, None])
        yield pd.DataFrame(
            {
                "a": a, "b": b, "n": n[a, b].astype(int),
                "sa": total[a, b], "sb": total[b, a], "saa": squares[a, b], "sbb": squares[b, a], "sab": products[a, b],
                "lo_a": low[a, b], "hi_a": high[a, b], "lo_b": low[b, a], "hi_b": high[b, a],
            }
        )

    sums, lows, highs = ("sa", "sb", "saa", "sbb", "sab"), ("lo_a", "lo_b"), ("hi_a", "hi_b")
    schema = ", ".join(["a int, b int, n long", *[f"{c} double" for c in ("sa", "sb", "saa", "sbb", "sab", "lo_a", "hi_a", "lo_b", "hi_b")]])
    values = table.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    return values.mapInPandas(add_up, schema).groupBy("a", "b").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric columns, pairwise complete."""
    train = _train(spark, data_dir)
    cols = sorted(numeric_columns(train, exclude=(KEY,)))
    r = F.expr("(sab - sa * sb / n) / sqrt((saa - sa * sa / n) * (sbb - sb * sb / n))")
    varies = (F.col("n") >= 2) & (F.col("lo_a") < F.col("hi_a")) & (F.col("lo_b") < F.col("hi_b"))
    found = pairwise_sums(train, cols).select(
        "a", "b", "n", F.when(varies, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r")
    )
    # pairs of an empty table still get a row
    pairs = [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    every = spark.createDataFrame(pairs, "i int, j int, first string, second string")
    return every.join(found, (F.col("i") == F.col("a")) & (F.col("j") == F.col("b")), "left").select(
        F.col("first").alias("a"), F.col("second").alias("b"), F.coalesce("n", F.lit(0).cast("long")).alias("n"), "r"
    )


def target_correlation_ranking(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` numeric columns by |Pearson r| with the label."""
    train = _train(spark, data_dir)
    cols = numeric_columns(train, exclude=(KEY, LABEL))
    aggs = [_pearson(c, LABEL)[1].alias(f"r{i}") for i, c in enumerate(cols)]
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"r{i}").alias("r")) for i, c in enumerate(cols)])
    rs = train.agg(*aggs).select(F.inline(arr)).where(F.col("r").isNotNull())
    # one row per column: a schema-sized table
    w = Window.orderBy(F.desc(F.abs("r")), F.asc("column"))
    ranked = rs.select(F.row_number().over(w).alias("rank"), "column", "r", F.abs("r").alias("abs_r"))
    return ranked.where(F.col("rank") <= top)


def correlation_test(spark: SparkSession, data_dir: str, a: str = "EXT_SOURCE_1", b: str = LABEL) -> DataFrame:
    """Pearson r of two columns with t and its two-sided p-value."""
    train = _train(spark, data_dir)
    n, r = _pearson(a, b)
    row = train.agg(n.alias("n"), r.alias("r")).first()
    nn, rr = int(row["n"]), row["r"]
    t = p = None
    if rr is not None and nn > 2:
        t = math.inf if abs(rr) >= 1 else rr * math.sqrt((nn - 2) / (1 - rr * rr))
        p = student_t_two_sided_p(t, nn - 2)
    return spark.createDataFrame([(a, b, nn, rr, t, p)], "a string, b string, n long, r double, t double, p double")


def equal_width_histogram(values: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max; the last bin
    also holds the maximum; empty bins are included."""
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    mm = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = mm["lo"], mm["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count long")
    w = (hi - lo) / bins
    if w == 0:
        idx = F.lit(0)
    else:
        idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of applicant credit amounts."""
    return equal_width_histogram(_train(spark, data_dir), "AMT_CREDIT", bins)


def previous_loan_age_distribution(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of earlier loans' age in years; placeholder dates excluded."""
    prev = read_table(spark, data_dir, "previous_application")
    ages = prev.where(F.col("DAYS_FIRST_DUE") < 0).select((-F.col("DAYS_FIRST_DUE") / 365.0).alias("age"))
    return equal_width_histogram(ages, "age", bins)


def kernel_density(spark: SparkSession, data_dir: str, column: str = "EXT_SOURCE_3", group: str = LABEL, points: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) on a 200-point grid per group.

    Tasks add up the kernels of all their values at every grid point, and only
    these sums are shuffled.
    """
    train = _train(spark, data_dir)
    v = train.select(F.col(group).alias("g"), F.col(column).cast("double").alias("x")).where(
        F.col("x").isNotNull() & F.col("g").isNotNull()
    )
    stats = v.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.select(
        F.col("g").cast("int").alias("g"), "n", "lo", ((F.col("hi") - F.col("lo")) / (points - 1)).alias("step"),
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
    )

    def kernels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for (g, lo, step, h), x in rows.groupby(["g", "lo", "step", "h"])["x"]:
                away = (lo + step * np.arange(points) - x.to_numpy()[:, None]) / h
                sums[g] = sums.get(g, 0) + np.exp(-0.5 * away**2).sum(axis=0)
        for g, total in sums.items():
            yield pd.DataFrame({"g": g, "point": np.arange(points), "k": total})

    # one row per group value, joined to every value of that group
    added = v.join(F.broadcast(stats), "g").select(F.col("g").cast("int").alias("g"), "x", "lo", "step", "h").mapInPandas(kernels, "g int, point int, k double")
    return added.groupBy("g", "point").agg(F.sum("k").alias("k")).join(F.broadcast(stats), "g").select(
        F.col("g").alias(group),
        "point",
        (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
        (F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def box_statistics(spark: SparkSession, data_dir: str, column: str = "AMT_CREDIT", group: str = LABEL) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group."""
    train = _train(spark, data_dir)
    v = train.select(F.col(group).alias("_g"), F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    q = exact_quantiles(v, "x", [0.25, 0.5, 0.75], ["_g"])
    quart = q.groupBy("_g").agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(nm) for p, nm in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))],
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select(
        F.col("_g").alias("_fg"), (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi")
    )
    # one row per group value (the label): safe to broadcast
    tagged = v.join(F.broadcast(fences), v["_g"].eqNullSafe(fences["_fg"]))
    whiskers = tagged.groupBy("_g").agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("upper_whisker"),
    )
    w2 = whiskers.select(F.col("_g").alias("_wg"), F.col("lower_whisker").alias("_lw"), F.col("upper_whisker").alias("_uw"))
    outl = v.join(F.broadcast(w2), v["_g"].eqNullSafe(w2["_wg"])).groupBy("_g").agg(
        F.count_if((F.col("x") < F.col("_lw")) | (F.col("x") > F.col("_uw"))).alias("n_outliers")
    )
    return quart.join(whiskers, "_g").join(outl, "_g").select(
        F.col("_g").alias(group), F.col("n").cast("long"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long"),
    )


def split_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Size, label rate and simple feature statistics of each split."""
    train = _train(spark, data_dir)
    split = assign_split(train.select(KEY), KEY, seed=seed)
    df = train.select(KEY, LABEL, "AMT_CREDIT", "EXT_SOURCE_2").join(split, KEY)
    basic = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.avg("AMT_CREDIT").alias("mean_amt_credit"),
        F.avg("EXT_SOURCE_2").alias("mean_ext_source_2"),
    )
    med = exact_quantiles(df, "AMT_CREDIT", [0.5], ["split"]).select("split", F.col("quantile").alias("median_amt_credit"))
    return basic.join(med, "split", "left").select(
        "split", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_rate"),
        "mean_amt_credit", "median_amt_credit", "mean_ext_source_2",
    )


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible future first-due dates by contract type and value."""
    prev = read_table(spark, data_dir, "previous_application")
    bad = prev.where(F.col("DAYS_FIRST_DUE") > 0)
    return bad.groupBy("NAME_CONTRACT_TYPE", F.col("DAYS_FIRST_DUE").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def applications_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applicants have each number of earlier applications, overall
    and counting only approved or unused offers."""
    prev = read_table(spark, data_dir, "previous_application")
    per = prev.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("NAME_CONTRACT_STATUS").isin("Approved", "Unused offer")).alias("taken"),
    )
    long = per.select(F.inline(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("all").alias("n_applications")),
        F.struct(F.lit("taken").alias("scope"), F.col("taken").alias("n_applications")),
    )))
    return long.groupBy("scope", F.col("n_applications").cast("long").alias("n_applications")).agg(
        F.count(F.lit(1)).alias("applicants")
    )


def rows_at_extreme(spark: SparkSession, data_dir: str, column: str = "AMT_INCOME_TOTAL") -> DataFrame:
    """Every applicant tied at the column's maximum."""
    train = _train(spark, data_dir)
    top = train.agg(F.max(column).alias("_m"))
    # a one-row table: broadcasting it is always safe
    return train.join(F.broadcast(top), F.col(column) == F.col("_m")).select(KEY, column, LABEL)


def whole_table_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, positives and income statistics of the labelled applicants."""
    train = _train(spark, data_dir)
    inc = F.col("AMT_INCOME_TOTAL")
    return train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.avg(inc).alias("income_mean"),
        F.sum(inc).alias("income_sum"),
        F.min(inc).alias("income_min"),
        F.max(inc).alias("income_max"),
    ).select("rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_share"),
             "income_mean", "income_sum", "income_min", "income_max")


# (table, key column) pairs whose key must identify rows.
DECLARED_KEYS = (
    ("application_train", KEY),
    ("application_test", KEY),
    ("application_both", KEY),
    ("bureau", "SK_ID_BUREAU"),
    ("previous_application", "SK_ID_PREV"),
    ("column_descriptions", "ENTRY_ID"),
)


def unique_key_check(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Row, distinct, duplicated and null key counts per declared key."""
    rows = []
    for table, key in DECLARED_KEYS:
        if table == "application_both":
            df = read_table(spark, data_dir, "application_train").select(key).unionByName(
                read_table(spark, data_dir, "application_test").select(key)
            )
        else:
            df = read_table(spark, data_dir, table).select(key)
        rep = key_report(df, [key])
        ok = rep["rows"] == rep["distinct_keys"] and rep["null_keys"] == 0
        rows.append((table, key, rep["rows"], rep["distinct_keys"], rep["duplicated_keys"], rep["null_keys"], ok))
    bad = [(t, k) for t, k, *_, ok in rows if not ok]
    if fail and bad:
        raise DataCheckError(f"key checks failed: {bad}")
    return spark.createDataFrame(
        rows, "table string, key_column string, rows long, distinct_keys long, duplicated_keys long, null_keys long, ok boolean"
    )


def key_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys missing from their parent table, per (child, key)."""
    def keys(name, key):
        return read_table(spark, data_dir, name).select(key)

    apps = keys("application_train", KEY).unionByName(keys("application_test", KEY))
    pairs = [(c, KEY, apps) for c in ("bureau", "previous_application", "installments_payments", "pos_cash_balance", "credit_card_balance", "saved_scores")]
    pairs.append(("bureau_balance", "SK_ID_BUREAU", keys("bureau", "SK_ID_BUREAU")))
    pairs += [(c, "SK_ID_PREV", keys("previous_application", "SK_ID_PREV")) for c in ("installments_payments", "pos_cash_balance", "credit_card_balance")]
    parts = []
    for child, key, parent in pairs:
        per_key = keys(child, key).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        found = parent.where(F.col(key).isNotNull()).distinct().withColumn("_found", F.lit(True))
        parts.append(
            per_key.join(found, key, "left").agg(
                F.count(F.lit(1)).alias("child_keys"),
                F.count_if(F.col("_found").isNotNull()).alias("matched"),
                F.count_if(F.col("_found").isNull()).alias("orphan_keys"),
                F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
            ).select(F.lit(child).alias("child_table"), F.lit(key).alias("key_column"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("child_table", "key_column", *[F.col(c).cast("long") for c in ("child_keys", "matched", "orphan_keys", "orphan_rows")])


def loan_owner_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many loans have each number of distinct owners, per history table."""
    parts = []
    for name in ("installments_payments", "pos_cash_balance", "credit_card_balance"):
        df = read_table(spark, data_dir, name)
        owners = df.groupBy("SK_ID_PREV").agg(F.count_distinct(KEY).alias("owners"))
        parts.append(owners.groupBy("owners").agg(F.count(F.lit(1)).alias("loans")).select(F.lit(name).alias("table"), "owners", "loans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", F.col("owners").cast("long"), F.col("loans").cast("long"))


def null_profile_with_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null profile of the applicant columns with their dictionary text,
    sparsest first."""
    from riskfeat.sources.dictionary import column_dictionary

    prof = null_profile(spark, data_dir)
    desc = column_dictionary(spark, data_dir).where(F.col("Table") == "application_{train|test}.csv").select(
        F.col("Row").alias("column"), "Description"
    )
    # both sides have one row per column name
    w = Window.orderBy(F.desc("null_share"), F.asc("column"))
    return prof.join(desc, "column", "left").select(
        "column", "null_share", "Description", F.row_number().over(w).alias("rank")
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

WHOLE_TABLE_AGGREGATES_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE TARGET = 1) AS positives,
       count(*) FILTER (WHERE TARGET = 1) / count(*) AS positive_share,
       avg(AMT_INCOME_TOTAL) AS income_mean, sum(AMT_INCOME_TOTAL) AS income_sum,
       min(AMT_INCOME_TOTAL) AS income_min, max(AMT_INCOME_TOTAL) AS income_max
FROM application_train
"""

ROWS_AT_EXTREME_SQL = """
SELECT SK_ID_CURR, AMT_INCOME_TOTAL, TARGET FROM application_train
WHERE AMT_INCOME_TOTAL = (SELECT max(AMT_INCOME_TOTAL) FROM application_train)
"""

SENTINEL_AUDIT_SQL = """
SELECT NAME_CONTRACT_TYPE, DAYS_FIRST_DUE AS value, count(*) AS rows
FROM previous_application WHERE DAYS_FIRST_DUE > 0 GROUP BY ALL
"""

APPLICATIONS_PER_APPLICANT_SQL = """
WITH per AS (
  SELECT SK_ID_CURR, count(*) AS n_all,
         count(*) FILTER (WHERE NAME_CONTRACT_STATUS IN ('Approved', 'Unused offer')) AS n_taken
  FROM previous_application GROUP BY SK_ID_CURR
)
SELECT 'all' AS scope, n_all AS n_applications, count(*) AS applicants FROM per GROUP BY n_all
UNION ALL
SELECT 'taken', n_taken, count(*) FROM per GROUP BY n_taken
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT AMT_CREDIT AS x FROM application_train WHERE AMT_CREDIT IS NOT NULL),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 100 AS w FROM v),
b AS (
  SELECT CASE WHEN m.w = 0 THEN 0 ELSE CAST(least(floor((x - m.lo) / m.w), 99) AS INTEGER) END AS bin, count(*) AS n
  FROM v, m GROUP BY 1
)
SELECT CAST(r.i AS INTEGER) AS bin, m.lo + r.i * m.w AS lower, m.lo + (r.i + 1) * m.w AS upper,
       coalesce(b.n, 0) AS count
FROM range(100) r(i) CROSS JOIN m LEFT JOIN b ON b.bin = r.i
"""

PREVIOUS_LOAN_AGE_DISTRIBUTION_SQL = """
WITH v AS (SELECT -DAYS_FIRST_DUE / 365.0 AS x FROM previous_application WHERE DAYS_FIRST_DUE < 0),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 100 AS w FROM v),
b AS (
  SELECT CASE WHEN m.w = 0 THEN 0 ELSE CAST(least(floor((x - m.lo) / m.w), 99) AS INTEGER) END AS bin, count(*) AS n
  FROM v, m GROUP BY 1
)
SELECT CAST(r.i AS INTEGER) AS bin, m.lo + r.i * m.w AS lower, m.lo + (r.i + 1) * m.w AS upper,
       coalesce(b.n, 0) AS count
FROM range(100) r(i) CROSS JOIN m LEFT JOIN b ON b.bin = r.i
"""

LOAN_OWNER_CHECK_SQL = """
SELECT 'installments_payments' AS "table", owners, count(*) AS loans
FROM (SELECT SK_ID_PREV, count(DISTINCT SK_ID_CURR) AS owners FROM installments_payments GROUP BY 1) GROUP BY owners
UNION ALL
SELECT 'pos_cash_balance', owners, count(*)
FROM (SELECT SK_ID_PREV, count(DISTINCT SK_ID_CURR) AS owners FROM pos_cash_balance GROUP BY 1) GROUP BY owners
UNION ALL
SELECT 'credit_card_balance', owners, count(*)
FROM (SELECT SK_ID_PREV, count(DISTINCT SK_ID_CURR) AS owners FROM credit_card_balance GROUP BY 1) GROUP BY owners
"""

OCCUPATION_BY_INCOME_TYPE_SQL = """
WITH b AS (
  SELECT NAME_INCOME_TYPE, OCCUPATION_TYPE FROM application_train
  UNION ALL SELECT NAME_INCOME_TYPE, OCCUPATION_TYPE FROM application_test
),
c AS (SELECT NAME_INCOME_TYPE, OCCUPATION_TYPE, count(*) AS count FROM b GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY NAME_INCOME_TYPE) AS share FROM c
"""

BOX_STATISTICS_SQL = """
WITH v AS (SELECT TARGET, AMT_CREDIT AS x FROM application_train WHERE AMT_CREDIT IS NOT NULL),
q AS (
  SELECT TARGET, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY TARGET
),
w AS (
  SELECT q.TARGET, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM v JOIN q USING (TARGET) GROUP BY q.TARGET
)
SELECT q.TARGET, n, q1, median, q3, q3 - q1 AS iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE v.TARGET = q.TARGET AND (x < lower_whisker OR x > upper_whisker)) AS n_outliers
FROM q JOIN w USING (TARGET)
"""

SPLIT_COMPARISON_SQL = """
WITH h AS (
  SELECT SK_ID_CURR, TARGET, AMT_CREDIT, EXT_SOURCE_2,
         row_number() OVER (ORDER BY CAST(('0x' || substr(md5('split42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 15)) AS BIGINT),
                            SK_ID_CURR) - 1 AS pos,
         count(*) OVER () AS n
  FROM application_train
),
s AS (
  SELECT *, CASE WHEN pos < ceil(0.2 * n) THEN 'test'
                 WHEN pos < ceil(0.2 * n) + ceil(0.25 * (n - ceil(0.2 * n))) THEN 'dev' ELSE 'train' END AS split
  FROM h
)
SELECT split, count(*) AS rows, count(*) FILTER (WHERE TARGET = 1) AS positives,
       count(*) FILTER (WHERE TARGET = 1) / count(*) AS positive_rate, avg(AMT_CREDIT) AS mean_amt_credit,
       quantile_cont(AMT_CREDIT, 0.5) AS median_amt_credit, avg(EXT_SOURCE_2) AS mean_ext_source_2
FROM s GROUP BY split
"""

NUMERIC_SUMMARY_SQL = f"""
WITH l AS (
  SELECT "column", x
  FROM (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in APPLICANT_NUMERIC_COLUMNS)} FROM application_train)
  UNPIVOT (x FOR "column" IN ({", ".join(APPLICANT_NUMERIC_COLUMNS)}))
)
SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM l GROUP BY "column"
"""

APPLICANT_SPLIT_SQL = """
WITH h AS (
  SELECT SK_ID_CURR,
         row_number() OVER (ORDER BY CAST(('0x' || substr(md5('split42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 15)) AS BIGINT),
                            SK_ID_CURR) - 1 AS pos,
         count(*) OVER () AS n
  FROM application_train
)
SELECT SK_ID_CURR, CASE WHEN pos < ceil(0.2 * n) THEN 'test'
                        WHEN pos < ceil(0.2 * n) + ceil(0.25 * (n - ceil(0.2 * n))) THEN 'dev' ELSE 'train' END AS split
FROM h
"""

_APPLICATION_TRAIN_COLUMNS = ("SK_ID_CURR",) + APPLICANT_NUMERIC_COLUMNS + APPLICANT_STRING_COLUMNS

SPARSE_COLUMN_DROP_SQL = f"""
WITH l AS (
  SELECT col, v
  FROM (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _APPLICATION_TRAIN_COLUMNS)} FROM application_train)
  UNPIVOT INCLUDE NULLS (v FOR col IN ({", ".join(_APPLICATION_TRAIN_COLUMNS)}))
)
SELECT col AS "column", count(*) FILTER (WHERE v IS NULL) / count(*) AS null_share FROM l
GROUP BY col HAVING count(*) FILTER (WHERE v IS NULL) / count(*) > 0.2
"""

VALUE_FREQUENCIES_SQL = f"""
WITH c AS (
  SELECT col, v, count(*) AS n
  FROM (SELECT {", ".join(APPLICANT_STRING_COLUMNS)} FROM application_train)
  UNPIVOT INCLUDE NULLS (v FOR col IN ({", ".join(APPLICANT_STRING_COLUMNS)}))
  GROUP BY ALL
)
SELECT col AS "column", v AS value, n AS count, n / (SELECT count(*) FROM application_train) AS share,
       CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, v ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

LABEL_RATE_BY_CATEGORY_SQL = f"""
SELECT col AS "column", v AS value, count(*) AS rows, count(*) FILTER (WHERE TARGET = 1) AS positives,
       count(*) FILTER (WHERE TARGET = 1) / count(*) AS rate
FROM (SELECT TARGET, {", ".join(APPLICANT_STRING_COLUMNS)} FROM application_train)
UNPIVOT INCLUDE NULLS (v FOR col IN ({", ".join(APPLICANT_STRING_COLUMNS)}))
GROUP BY ALL
"""


def _is_missing_sql(c: str) -> str:
    if c in APPLICANT_STRING_COLUMNS:
        return f"{c} IS NULL"
    return f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"


NULL_PROFILE_SQL = f"""
SELECT "column", null_count, null_count / n AS null_share, least(floor(null_count / n * 10) / 10, 0.9) AS share_band
FROM (
  SELECT count(*) AS n, {", ".join(f"count(*) FILTER (WHERE {_is_missing_sql(c)}) AS {c}" for c in _APPLICATION_TRAIN_COLUMNS)}
  FROM application_train
) UNPIVOT (null_count FOR "column" IN ({", ".join(_APPLICATION_TRAIN_COLUMNS)}))
"""

MISSINGNESS_MAP_SQL = f"""
WITH o AS (
  SELECT *, CAST(floor(20 * (row_number() OVER (ORDER BY SK_ID_CURR) - 1) / count(*) OVER ()) AS INTEGER) AS bucket
  FROM application_train
)
SELECT bucket, "column", rows, nulls / rows AS null_share
FROM (
  SELECT bucket, count(*) AS rows,
         {", ".join(f"count(*) FILTER (WHERE {_is_missing_sql(c)}) AS {c}" for c in _APPLICATION_TRAIN_COLUMNS)}
  FROM o GROUP BY bucket
) UNPIVOT (nulls FOR "column" IN ({", ".join(_APPLICATION_TRAIN_COLUMNS)}))
"""

CO_MISSINGNESS_SQL = f"""
WITH f AS (
  SELECT row_number() OVER () AS rid, {", ".join(f"{_is_missing_sql(c)} AS {c}" for c in _APPLICATION_TRAIN_COLUMNS)}
  FROM application_train
),
l AS (SELECT rid, col FROM f UNPIVOT (missing FOR col IN ({", ".join(_APPLICATION_TRAIN_COLUMNS)})) WHERE missing),
cols AS (SELECT col, count(*) AS a_nulls FROM l GROUP BY col),
both_null AS (SELECT x.col AS a, y.col AS b, count(*) AS n FROM l x JOIN l y ON x.rid = y.rid AND x.col <> y.col GROUP BY ALL)
SELECT ca.col AS a, cb.col AS b, ca.a_nulls, coalesce(both_null.n, 0) AS both_nulls,
       coalesce(both_null.n, 0) / ca.a_nulls AS share
FROM cols ca JOIN cols cb ON ca.col <> cb.col
LEFT JOIN both_null ON both_null.a = ca.col AND both_null.b = cb.col
"""


def _pearson_sql(x: str, y: str) -> str:
    sxy, sxx, syy = (f"regr_{s}(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE))" for s in ("sxy", "sxx", "syy"))
    n = f"regr_count(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE))"
    return f"CASE WHEN {n} >= 2 AND {sxx} * {syy} <> 0 THEN greatest(least({sxy} / sqrt({sxx} * {syy}), 1.0), -1.0) END"


_CORRELATED = tuple(sorted(APPLICANT_NUMERIC_COLUMNS))

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS n, "
    f"{_pearson_sql(a, b)} AS r FROM application_train"
    for i, a in enumerate(_CORRELATED)
    for b in _CORRELATED[i + 1:]
)

_LABEL_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_pearson_sql(c, 'TARGET')} AS r FROM application_train"
    for c in APPLICANT_NUMERIC_COLUMNS
    if c != "TARGET"
)

TARGET_CORRELATION_RANKING_SQL = f"""
WITH rs AS ({_LABEL_CORRELATIONS_SQL}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, "column") AS INTEGER) AS rank, "column", r, abs(r) AS abs_r
  FROM rs WHERE r IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 20
"""

_KEY_PAIRS = (
    ("bureau", "SK_ID_CURR", "applications"), ("previous_application", "SK_ID_CURR", "applications"),
    ("installments_payments", "SK_ID_CURR", "applications"), ("pos_cash_balance", "SK_ID_CURR", "applications"),
    ("credit_card_balance", "SK_ID_CURR", "applications"), ("saved_scores", "SK_ID_CURR", "applications"),
    ("bureau_balance", "SK_ID_BUREAU", "bureau"), ("installments_payments", "SK_ID_PREV", "previous_application"),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application"), ("credit_card_balance", "SK_ID_PREV", "previous_application"),
)

KEY_COVERAGE_CHECK_SQL = "WITH applications AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)\n" + (
    "\nUNION ALL\n".join(
        f"SELECT '{child}' AS child_table, '{key}' AS key_column, count(*) AS child_keys, "
        f"count(*) FILTER (WHERE found) AS matched, count(*) FILTER (WHERE NOT found) AS orphan_keys, "
        f"coalesce(sum(n) FILTER (WHERE NOT found), 0)::BIGINT AS orphan_rows "
        f"FROM (SELECT {key}, count(*) AS n, {key} IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) AS found "
        f"FROM {child} WHERE {key} IS NOT NULL GROUP BY {key})"
        for child, key, parent in _KEY_PAIRS
    )
)

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER AS n_columns"
    for t in INPUT_TABLES
)

# Values are compared as text; -0.0 equals 0.0 as a number, so it is folded in.
COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", col AS \"column\", "
    f"count(DISTINCT CASE WHEN v = '-0.0' THEN '0.0' ELSE v END) AS \"distinct\" "
    f"FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {t}) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*))) "
    f"GROUP BY col"
    for t in APPLICATION_TABLES + HISTORY_TABLES
)


def _key_check_sql(table: str, key: str, source: str) -> str:
    return f"""SELECT '{table}' AS "table", '{key}' AS key_column, sum(n) AS rows,
       count(*) FILTER (WHERE k IS NOT NULL) AS distinct_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicated_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       sum(n) = count(*) FILTER (WHERE k IS NOT NULL) AND coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AS ok
FROM (SELECT {key} AS k, count(*) AS n FROM {source} GROUP BY {key})"""


UNIQUE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    _key_check_sql(
        table,
        key,
        "(SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)"
        if table == "application_both" else table,
    )
    for table, key in DECLARED_KEYS
)

KERNEL_DENSITY_SQL = """
WITH v AS (
  SELECT TARGET AS g, CAST(EXT_SOURCE_3 AS DOUBLE) AS x FROM application_train
  WHERE EXT_SOURCE_3 IS NOT NULL AND NOT isnan(EXT_SOURCE_3) AND TARGET IS NOT NULL
),
s AS (
  SELECT g, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, (max(x) - min(x)) / 199 AS step
  FROM v GROUP BY g HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
grid AS (SELECT s.*, p.point, s.lo + p.point * s.step AS gx FROM s, range(200) p(point))
SELECT CAST(grid.g AS INTEGER) AS TARGET, CAST(grid.point AS INTEGER) AS point, grid.gx AS x,
       sum(exp(-0.5 * pow((grid.gx - v.x) / grid.h, 2)) / sqrt(2 * pi())) / (grid.n * grid.h) AS density
FROM grid JOIN v ON v.g = grid.g
GROUP BY grid.g, grid.point, grid.gx, grid.n, grid.h
"""

NULL_PROFILE_WITH_DESCRIPTIONS_SQL = f"""
WITH p AS ({NULL_PROFILE_SQL}),
d AS (
  SELECT "Row" AS "column", Description FROM (
    SELECT *, row_number() OVER (PARTITION BY "Row" ORDER BY ENTRY_ID DESC) AS rn FROM column_descriptions
    WHERE "Table" = 'application_{{train|test}}.csv'
  ) WHERE rn = 1
)
SELECT p."column", p.null_share, d.Description,
       CAST(row_number() OVER (ORDER BY p.null_share DESC, p."column") AS INTEGER) AS rank
FROM p LEFT JOIN d ON d."column" = p."column"
"""
