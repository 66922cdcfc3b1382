"""Loan-level jobs over the monthly and payment histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.operators.ranking import with_position
from riskfeat.sources.tables import read_table


def latest_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Every row at its key's largest ``order_col``, ties and repeats kept.

    The per-key maximum is a partial aggregation and is joined back on
    (key, value); unlike a window over the key, a key holding a large share
    of the rows is split by adaptive skew-join handling rather than sorted
    in one task.
    """
    latest = df.groupBy(key).agg(F.max(order_col).alias("_latest"))
    return df.join(latest, (df[key] == latest[key]) & (df[order_col] == latest["_latest"]), "left_semi")


def latest_record_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point-of-sale loan's rows at its most recent month."""
    return latest_rows(read_table(spark, data_dir, "pos_cash_balance", nan_as_null=False), "SK_ID_PREV", "MONTHS_BALANCE")


def loan_group_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based id of each distinct (SK_ID_PREV, SK_ID_CURR) pair in key
    order, with the pair's payment row count."""
    inst = read_table(spark, data_dir, "installments_payments")
    pairs = inst.groupBy("SK_ID_PREV", "SK_ID_CURR").agg(F.count(F.lit(1)).alias("rows"))
    ranked = with_position(pairs, [F.col("SK_ID_PREV"), F.col("SK_ID_CURR")], pos_col="_p")
    return ranked.select("SK_ID_PREV", "SK_ID_CURR", (F.col("_p") + 1).alias("comb_id"), "rows")


def loan_history_preview(spark: SparkSession, data_dir: str, loan: int | None = None, rows: int = 10) -> DataFrame:
    """The first ``rows`` payment rows of one loan (by default the smallest
    loan id) in instalment order. The loan filter is pushed to the scan."""
    inst = read_table(spark, data_dir, "installments_payments", nan_as_null=False)
    if loan is None:
        loan = inst.agg(F.min("SK_ID_PREV")).first()[0]
    one = inst.where(F.col("SK_ID_PREV") == F.lit(loan))
    order = [
        F.col("NUM_INSTALMENT_NUMBER").asc(),
        F.col("DAYS_ENTRY_PAYMENT").asc_nulls_last(),
        F.col("AMT_PAYMENT").asc_nulls_last(),
        F.col("NUM_INSTALMENT_VERSION").asc(),
        F.col("DAYS_INSTALMENT").asc(),
        F.col("AMT_INSTALMENT").asc(),
    ]
    # the preview is a top-k: a bounded number of rows reach the final sort
    top = one.orderBy(*order).limit(rows).collect()
    numbered = [(i + 1, *[r[c] for c in inst.columns]) for i, r in enumerate(top)]
    schema = "row_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in inst.schema.fields)
    return spark.createDataFrame(numbered, schema)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

LATEST_RECORD_PER_LOAN_SQL = """
SELECT p.* FROM pos_cash_balance p
JOIN (SELECT SK_ID_PREV, max(MONTHS_BALANCE) AS m FROM pos_cash_balance GROUP BY SK_ID_PREV) l
  ON p.SK_ID_PREV = l.SK_ID_PREV AND p.MONTHS_BALANCE = l.m
"""

LOAN_GROUP_IDS_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, row_number() OVER (ORDER BY SK_ID_PREV, SK_ID_CURR) AS comb_id, count(*) AS rows
FROM installments_payments GROUP BY SK_ID_PREV, SK_ID_CURR
"""

LOAN_HISTORY_PREVIEW_SQL = """
WITH one AS (
  SELECT * FROM installments_payments WHERE SK_ID_PREV = (SELECT min(SK_ID_PREV) FROM installments_payments)
)
SELECT CAST(row_number() OVER (ORDER BY NUM_INSTALMENT_NUMBER, DAYS_ENTRY_PAYMENT NULLS LAST, AMT_PAYMENT NULLS LAST,
       NUM_INSTALMENT_VERSION, DAYS_INSTALMENT, AMT_INSTALMENT) AS INTEGER) AS row_no, *
FROM one QUALIFY row_no <= 10
"""
