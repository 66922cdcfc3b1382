"""Jobs over saved model scores: metrics against the known labels,
calibration, blending and score-distribution reports.

Saved scores may hold exact repeats (a file appended twice); every job counts
a (SK_ID_CURR, MODEL) score once. Labels come from the labelled applicants;
scores of applicants without a label are left out of the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.operators.metrics import (
    calibration_bins,
    log_loss_by,
    platt_fit,
    platt_apply,
    regression_errors_by,
    threshold_auc_by,
)
from riskfeat.operators.ranking import exact_auc
from riskfeat.session import new_work_dir
from riskfeat.sources.sinks import write_predictions_csv
from riskfeat.sources.tables import read_table

KEY = "SK_ID_CURR"


def saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(SK_ID_CURR, MODEL, score) with repeated rows counted once."""
    return read_table(spark, data_dir, "saved_scores").select(KEY, "MODEL", F.col("TARGET").alias("score")).distinct()


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved scores joined to the applicants' labels (unlabelled left out)."""
    labels = read_table(spark, data_dir, "application_train").select(KEY, F.col("TARGET").alias("label"))
    return saved_scores(spark, data_dir).join(labels, KEY, "inner")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each saved model (ties count one half)."""
    return exact_auc(labelled_scores(spark, data_dir), "label", "score", ["MODEL"])


def threshold_auc(spark: SparkSession, data_dir: str, thresholds: int = 200) -> DataFrame:
    """ROC AUC on a fixed grid of thresholds with trapezoid summation."""
    return threshold_auc_by(labelled_scores(spark, data_dir), "label", "score", ["MODEL"], thresholds)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each saved model."""
    return log_loss_by(labelled_scores(spark, data_dir), "label", "score", ["MODEL"])


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and MAE of each model and of its constant positive-share baseline."""
    return regression_errors_by(labelled_scores(spark, data_dir), "label", "score", "MODEL")


def calibration_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean score and positive share in quantile bins of each model's scores."""
    return calibration_bins(labelled_scores(spark, data_dir), "label", "score", ["MODEL"], bins)


def score_pairs(spark: SparkSession, data_dir: str, x_model: str = "boosted_trees", y_model: str = "feed_forward_net") -> DataFrame:
    """(SK_ID_CURR, x, y) for applicants scored by both models."""
    s = saved_scores(spark, data_dir)
    per = s.groupBy(KEY).agg(
        F.max(F.when(F.col("MODEL") == x_model, F.col("score"))).alias("x"),
        F.max(F.when(F.col("MODEL") == y_model, F.col("score"))).alias("y"),
    )
    return per.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def joint_score_distribution(spark: SparkSession, data_dir: str, cells: int = 20) -> DataFrame:
    """Counts of applicants on a grid of the two models' scores."""
    def cell(c: str):
        return F.least(F.floor(F.col(c) * cells), F.lit(cells - 1)).cast("int")

    return score_pairs(spark, data_dir).groupBy(cell("x").alias("x_bin"), cell("y").alias("y_bin")).agg(
        F.count(F.lit(1)).alias("applicants")
    )


def score_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest score of each model and how many applicants tie at it."""
    s = saved_scores(spark, data_dir)
    top = s.groupBy("MODEL").agg(F.max("score").alias("max_score"), F.count_distinct(KEY).alias("n_scored"))
    # one row per model, each of which scores every applicant
    at = s.join(F.broadcast(top), "MODEL").where(F.col("score") == F.col("max_score")).groupBy("MODEL").agg(
        F.count_distinct(KEY).alias("n_at_max")
    )
    return top.join(at, "MODEL", "left").select(
        "MODEL", "max_score", F.coalesce(F.col("n_at_max"), F.lit(0)).cast("long").alias("n_at_max"), F.col("n_scored").cast("long")
    )


def blend_scores(spark: SparkSession, data_dir: str, models: tuple[str, str] = ("boosted_trees", "feed_forward_net")) -> DataFrame:
    """Mean of two models' scores per applicant scored by both."""
    pairs = score_pairs(spark, data_dir, *models)
    return pairs.select(KEY, ((F.col("x") + F.col("y")) / 2.0).alias("TARGET"))


def score_blend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blend two saved models and write the prediction file (CSV with header)."""
    out_dir = out_dir or new_work_dir(spark, "blend")
    blended = blend_scores(spark, data_dir)
    return write_predictions_csv(blended, f"{out_dir}/blend_predictions", KEY, "TARGET")


def sigmoid_calibration(spark: SparkSession, data_dir: str, model: str = "boosted_trees") -> DataFrame:
    """Fit a Platt sigmoid on labelled applicants' scores of one frozen model
    and apply it to every applicant that model scored."""
    s = saved_scores(spark, data_dir).where(F.col("MODEL") == model)
    labels = read_table(spark, data_dir, "application_train").select(KEY, F.col("TARGET").alias("label"))
    a, b = platt_fit(s.join(labels, KEY), "score", "label")
    return s.select(KEY, "score", platt_apply(F.col("score"), a, b).alias("calibrated"), F.lit(a).alias("A"), F.lit(b).alias("B"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_LABELLED_SCORES_CTE = """
s AS (SELECT DISTINCT SK_ID_CURR, MODEL, TARGET AS score FROM saved_scores),
l AS (SELECT s.SK_ID_CURR, s.MODEL, s.score, a.TARGET AS y FROM s JOIN application_train a USING (SK_ID_CURR))
"""

EXACT_AUC_SQL = f"""
WITH {_LABELLED_SCORES_CTE},
pairs AS (
  SELECT p.MODEL, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM l p JOIN l n ON p.MODEL = n.MODEL AND p.y = 1 AND n.y = 0 GROUP BY p.MODEL
)
SELECT MODEL, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives, pairs.auc
FROM l LEFT JOIN pairs USING (MODEL) GROUP BY MODEL, pairs.auc
"""

LOG_LOSS_SQL = f"""
WITH {_LABELLED_SCORES_CTE},
c AS (SELECT MODEL, y, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM l)
SELECT MODEL, count(*) AS rows, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM c GROUP BY MODEL
"""

REGRESSION_ERRORS_SQL = f"""
WITH {_LABELLED_SCORES_CTE},
rate AS (SELECT MODEL, avg(y) AS r FROM l GROUP BY MODEL)
SELECT MODEL, count(*) AS rows, avg((score - y) * (score - y)) AS mse, avg(abs(score - y)) AS mae FROM l GROUP BY MODEL
UNION ALL
SELECT l.MODEL || '_constant', count(*), avg((r - y) * (r - y)), avg(abs(r - y)) FROM l JOIN rate USING (MODEL) GROUP BY l.MODEL
"""

THRESHOLD_AUC_SQL = f"""
WITH {_LABELLED_SCORES_CTE},
t AS (
  SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / 199.0 END AS th FROM range(200) r(i)
),
m AS (SELECT DISTINCT MODEL FROM l),
rates AS (
  SELECT m.MODEL, t.i,
    (SELECT count(*) FILTER (WHERE y = 1 AND score > t.th) FROM l WHERE l.MODEL = m.MODEL)
      / (SELECT count(*) FILTER (WHERE y = 1) FROM l WHERE l.MODEL = m.MODEL) AS tpr,
    (SELECT count(*) FILTER (WHERE y = 0 AND score > t.th) FROM l WHERE l.MODEL = m.MODEL)
      / (SELECT count(*) FILTER (WHERE y = 0) FROM l WHERE l.MODEL = m.MODEL) AS fpr
  FROM m, t
)
SELECT a.MODEL, sum((a.fpr - b.fpr) * (a.tpr + b.tpr) / 2) AS auc_grid
FROM rates a JOIN rates b ON a.MODEL = b.MODEL AND b.i = a.i + 1 GROUP BY a.MODEL
"""

CALIBRATION_CURVE_SQL = f"""
WITH {_LABELLED_SCORES_CTE},
e AS (
  SELECT MODEL, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM l GROUP BY MODEL
),
b AS (
  SELECT l.MODEL, l.y, l.score, len(list_filter(e.q, lambda x: x <= l.score)) AS bin FROM l JOIN e USING (MODEL)
)
SELECT MODEL, CAST(bin AS INTEGER) AS bin, count(*) AS rows, avg(score) AS mean_score, avg(y) AS positive_share
FROM b GROUP BY MODEL, bin
"""

SCORE_SATURATION_SQL = """
WITH s AS (SELECT DISTINCT SK_ID_CURR, MODEL, TARGET AS score FROM saved_scores),
m AS (SELECT MODEL, max(score) AS max_score, count(DISTINCT SK_ID_CURR) AS n_scored FROM s GROUP BY MODEL)
SELECT m.MODEL, m.max_score, count(DISTINCT s.SK_ID_CURR) FILTER (WHERE s.score = m.max_score) AS n_at_max, m.n_scored
FROM m JOIN s USING (MODEL) GROUP BY m.MODEL, m.max_score, m.n_scored
"""

_SCORE_PAIRS_CTE = """
s AS (SELECT DISTINCT SK_ID_CURR, MODEL, TARGET AS score FROM saved_scores),
p AS (
  SELECT x.SK_ID_CURR, x.score AS x, y.score AS y
  FROM s x JOIN s y ON x.SK_ID_CURR = y.SK_ID_CURR AND x.MODEL = 'boosted_trees' AND y.MODEL = 'feed_forward_net'
)
"""

JOINT_SCORE_DISTRIBUTION_SQL = f"""
WITH {_SCORE_PAIRS_CTE}
SELECT CAST(least(floor(x * 20), 19) AS INTEGER) AS x_bin, CAST(least(floor(y * 20), 19) AS INTEGER) AS y_bin,
       count(*) AS applicants
FROM p GROUP BY ALL
"""

SCORE_BLEND_SQL = f"""
WITH {_SCORE_PAIRS_CTE}
SELECT SK_ID_CURR, (x + y) / 2 AS TARGET FROM p
"""
