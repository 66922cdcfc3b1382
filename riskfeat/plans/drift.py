"""Whether the applicants to be scored still resemble those a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.functions.columns import numeric_columns, sql_name, sql_string, string_columns
from riskfeat.operators.ranking import with_running_sum
from riskfeat.plans.applicants import APPLICANT_NUMERIC_COLUMNS, APPLICANT_STRING_COLUMNS
from riskfeat.sources.tables import read_table

KEY = "SK_ID_CURR"
BINS = 10
LEAST_SHARE = 0.0001


def value_counts(old: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(column, value, old, new): how often each value occurs in each table."""
    pairs = ", ".join(f"named_struct('column', {sql_string(c)}, 'value', CAST({sql_name(c)} AS {kind}))" for c in columns)
    rows = [t.selectExpr(f"inline(array({pairs}))", f"{is_old} AS is_old") for t, is_old in ((old, True), (new, False))]
    return rows[0].unionByName(rows[1]).groupBy("column", "value").agg(F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new"))


def drift(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """The share of nulls in both tables and the population stability index of
    each column: (column, train_null_share, test_null_share, psi).

    Null is a bin of its own. A text has a bin for each value; numbers have ten,
    with about equally many rows of ``old``. A number's bin follows from how many
    old values lie below it, so no limits between bins have to be found first.
    """
    numbers = value_counts(old, new, [c for c in numeric_columns(old) if c in columns], "DOUBLE")
    known = with_running_sum(numbers.where("value IS NOT NULL"), [F.col("column"), F.col("value")], F.col("old"), "below")
    whole = known.groupBy("column").agg(F.min("below").alias("start"), F.greatest(F.sum("old"), F.lit(1)).alias("n"))
    tenth = F.least(F.floor((F.col("below") - F.col("start")) * BINS / F.col("n")), F.lit(BINS - 1)).cast("string")
    binned = known.join(whole, "column").select("column", tenth.alias("bin"), "old", "new")
    missing = numbers.where("value IS NULL").select("column", F.lit(None).cast("string").alias("bin"), "old", "new")
    texts = value_counts(old, new, [c for c in string_columns(old) if c in columns], "STRING").withColumnRenamed("value", "bin")

    n_old, n_new = old.count(), new.count()
    share = lambda c, n: F.col(c) / F.lit(max(n, 1))
    p, q = (F.greatest(share(c, n), F.lit(LEAST_SHARE)) for c, n in (("old", n_old), ("new", n_new)))
    null_share = lambda c, n: F.coalesce(F.sum(F.when(F.col("bin").isNull(), share(c, n))), F.lit(0.0))
    counted = binned.unionByName(missing).unionByName(texts).groupBy("column", "bin").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return counted.groupBy("column").agg(
        null_share("old", n_old).alias("train_null_share"),
        null_share("new", n_new).alias("test_null_share"),
        F.sum((q - p) * F.log(q / p)).alias("psi"),
    )


def applicant_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every column that both applicant tables have."""
    old, new = (read_table(spark, data_dir, t) for t in ("application_train", "application_test"))
    return drift(old, new, [c for c in old.columns if c in new.columns and c != KEY])


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_COLUMNS = [(c, "number") for c in APPLICANT_NUMERIC_COLUMNS if c != "TARGET"] + [(c, "text") for c in APPLICANT_STRING_COLUMNS]


def _bins_sql(column: str, kind: str) -> str:
    if kind == "text":
        return f"SELECT '{column}' AS c, side, {column} AS bin FROM b"
    value = f"CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END"
    edges = f"SELECT quantile_disc({value}, [{', '.join(f'{k / BINS}' for k in range(1, BINS))}]) FROM application_train"
    return f"SELECT '{column}' AS c, side, CASE WHEN {value} IS NOT NULL THEN len(list_filter(({edges}), lambda e: e < {value})) END::VARCHAR AS bin FROM b"


_SHARED = ", ".join(c for c, _ in _COLUMNS)
APPLICANT_DRIFT_REPORT_SQL = f"""
WITH b AS (SELECT 0 AS side, {_SHARED} FROM application_train UNION ALL SELECT 1, {_SHARED} FROM application_test),
n AS (SELECT count(*) FILTER (WHERE side = 0) AS n0, count(*) FILTER (WHERE side = 1) AS n1 FROM b),
v AS ({" UNION ALL ".join(_bins_sql(c, k) for c, k in _COLUMNS)}),
s AS (SELECT c, bin, count(*) FILTER (WHERE side = 0) / any_value(n0) AS p, count(*) FILTER (WHERE side = 1) / any_value(n1) AS q FROM v, n GROUP BY c, bin)
SELECT c AS "column", coalesce(sum(p) FILTER (WHERE bin IS NULL), 0) AS train_null_share, coalesce(sum(q) FILTER (WHERE bin IS NULL), 0) AS test_null_share,
  sum((greatest(q, {LEAST_SHARE}) - greatest(p, {LEAST_SHARE})) * ln(greatest(q, {LEAST_SHARE}) / greatest(p, {LEAST_SHARE}))) AS psi
FROM s GROUP BY c
"""
