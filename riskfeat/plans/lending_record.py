"""What earlier lending says about applicants: how the types of credit they hold
elsewhere go with payment difficulties, and how the lender decided before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.sources.tables import read_table

# Days before the current application that a decision may lie back.
WINDOWS = (90, 365, 1095)
STATUSES = ("Approved", "Refused", "Canceled")


def bureau_credit_type_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled applicants with payment difficulties, for each type of
    credit held elsewhere. An applicant counts once in each type held."""
    labels = read_table(spark, data_dir, "application_train").select("SK_ID_CURR", "TARGET")
    held = read_table(spark, data_dir, "bureau").select("SK_ID_CURR", "CREDIT_TYPE").distinct()
    return held.join(labels, "SK_ID_CURR").groupBy("CREDIT_TYPE").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col("TARGET") == 1).alias("positives"),
        (F.count_if(F.col("TARGET") == 1) / F.count(F.lit(1))).alias("rate"),
    )


def previous_status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of approved, refused and cancelled earlier
    applications per applicant over recent windows, empty windows included.

    All windows are counted in one aggregation per applicant and turned into
    rows afterwards, so the applications are neither repeated nor shuffled twice.
    """
    earlier = read_table(spark, data_dir, "previous_application")
    counts = []
    for days in WINDOWS:
        inside = F.col("DAYS_DECISION").between(-days, 0)
        by_status = [F.count_if(inside & (F.col("NAME_CONTRACT_STATUS") == s)).alias(f"{s.lower()}_{days}") for s in STATUSES]
        counts += [F.count_if(inside).alias(f"applications_{days}"), *by_status]
    names = ["applications", *[s.lower() for s in STATUSES]]
    rows = F.array(*[F.struct(F.lit(d).alias("window_days"), *[F.col(f"{n}_{d}").alias(n) for n in names]) for d in WINDOWS])
    return (
        earlier.groupBy("SK_ID_CURR")
        .agg(*counts)
        .select("SK_ID_CURR", F.inline(rows))
        .select("*", *[F.try_divide(n, "applications").alias(f"{n}_share") for n in names[1:]])
    )


BUREAU_CREDIT_TYPE_RATES_SQL = """
SELECT CREDIT_TYPE, count(DISTINCT SK_ID_CURR) AS applicants,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE TARGET = 1) AS positives,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE TARGET = 1) / count(DISTINCT SK_ID_CURR) AS rate
FROM bureau JOIN application_train USING (SK_ID_CURR)
GROUP BY CREDIT_TYPE
"""

PREVIOUS_STATUS_FEATURES_SQL = """
WITH counted AS (
  SELECT SK_ID_CURR, window_days,
         count(*) FILTER (WHERE recent) AS applications,
         count(*) FILTER (WHERE recent AND NAME_CONTRACT_STATUS = 'Approved') AS approved,
         count(*) FILTER (WHERE recent AND NAME_CONTRACT_STATUS = 'Refused') AS refused,
         count(*) FILTER (WHERE recent AND NAME_CONTRACT_STATUS = 'Canceled') AS canceled
  FROM (SELECT p.*, w.window_days, DAYS_DECISION BETWEEN -w.window_days AND 0 AS recent
        FROM previous_application p, (VALUES (90), (365), (1095)) w(window_days))
  GROUP BY ALL
)
SELECT *, approved / nullif(applications, 0) AS approved_share, refused / nullif(applications, 0) AS refused_share,
       canceled / nullif(applications, 0) AS canceled_share
FROM counted
"""
