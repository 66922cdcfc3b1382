"""How applicants with similar external scores repaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.operators.neighbours import ROWS_PER_CELL, nearest_points
from riskfeat.sources.tables import read_applications

SCORES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
NEIGHBOURS = 500


def neighbour_default_rate(
    spark: SparkSession, data_dir: str, neighbours: int = NEIGHBOURS, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Share with payment difficulties among the labelled applicants nearest to
    each applicant in the three external scores, the applicant left out.

    Missing scores count as the labelled applicants' mean. Applicants with equal
    scores have the same nearest ones, up to themselves: so each place is
    searched once, for one more neighbour than needed, and every applicant then
    leaves out either itself or the last one.
    """
    labelled, unlabelled = read_applications(spark, data_dir)
    means = labelled.agg(*[F.coalesce(F.avg(F.col(s).cast("double")), F.lit(0.0)).alias(s) for s in SCORES]).first()
    # adding 0.0 turns a negative zero into zero, as joins and groups see it
    place = [(F.coalesce(F.col(s).cast("double"), F.lit(means[s])) + F.lit(0.0)).alias(s) for s in SCORES]
    difficulties = F.coalesce(F.col("TARGET") == 1, F.lit(False))
    known = labelled.select(F.col("SK_ID_CURR").cast("long").alias("id"), difficulties.alias("marked"), *place)
    everyone = known.withColumn("is_known", F.lit(True)).unionByName(
        unlabelled.select(F.col("SK_ID_CURR").cast("long").alias("id"), F.lit(False).alias("marked"), *place, F.lit(False).alias("is_known"))
    )
    found = nearest_points(everyone, known, SCORES, neighbours + 1, rows_per_cell)
    full = F.col("listed") > neighbours
    in_list = F.col("is_known") & (~full | (F.col("last_distance") > 0) | (F.col("id") <= F.col("last_id")))
    left_out = F.when(in_list, F.col("marked")).otherwise(full & F.col("last_marked"))
    n = F.col("listed") - (in_list | full).cast("long")
    positives = F.col("n_marked") - left_out.cast("long")
    radius = F.when(in_list | ~full, F.col("last_distance")).otherwise(F.col("distance_before"))
    return everyone.join(found, list(SCORES)).select(
        F.col("id").alias("SK_ID_CURR"),
        n.alias("neighbours"),
        positives.alias("positives"),
        F.try_divide(positives, n).alias("rate"),
        F.when(n > 0, radius).alias("radius"),
    )


NEIGHBOUR_DEFAULT_RATE_SQL = """
WITH scores AS (
  SELECT SK_ID_CURR, TARGET, COLUMNS(['EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3']) FROM application_train
  UNION ALL BY NAME
  SELECT SK_ID_CURR, NULL AS TARGET, COLUMNS(['EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3']) FROM application_test
), means AS (
  SELECT coalesce(avg(EXT_SOURCE_1) FILTER (WHERE NOT isnan(EXT_SOURCE_1)), 0) AS m1,
         coalesce(avg(EXT_SOURCE_2) FILTER (WHERE NOT isnan(EXT_SOURCE_2)), 0) AS m2,
         coalesce(avg(EXT_SOURCE_3) FILTER (WHERE NOT isnan(EXT_SOURCE_3)), 0) AS m3
  FROM application_train
), places AS (
  SELECT SK_ID_CURR, TARGET,
         CASE WHEN isnan(EXT_SOURCE_1) OR EXT_SOURCE_1 IS NULL THEN m1 ELSE EXT_SOURCE_1 END AS x,
         CASE WHEN isnan(EXT_SOURCE_2) OR EXT_SOURCE_2 IS NULL THEN m2 ELSE EXT_SOURCE_2 END AS y,
         CASE WHEN isnan(EXT_SOURCE_3) OR EXT_SOURCE_3 IS NULL THEN m3 ELSE EXT_SOURCE_3 END AS z
  FROM scores, means
), pairs AS (
  SELECT a.SK_ID_CURR, b.TARGET, b.SK_ID_CURR AS other,
         (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z) AS squared
  FROM places a JOIN places b ON b.TARGET IS NOT NULL AND a.SK_ID_CURR <> b.SK_ID_CURR
), nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY squared, other) <= 500
)
SELECT p.SK_ID_CURR, count(n.other) AS neighbours, count(*) FILTER (WHERE n.TARGET = 1) AS positives,
       count(*) FILTER (WHERE n.TARGET = 1) / nullif(count(n.other), 0) AS rate, sqrt(max(n.squared)) AS radius
FROM places p LEFT JOIN nearest n USING (SK_ID_CURR)
GROUP BY p.SK_ID_CURR
"""
