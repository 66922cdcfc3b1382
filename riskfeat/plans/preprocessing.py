"""Preprocessing with functions of one's own, saved and reloaded as a whole."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.functions.columns import numeric_columns, string_columns
from riskfeat.models.stages import FunctionStage, MeanImputer, MinMax, OneHot
from riskfeat.operators.cleaning import null_counts
from riskfeat.operators.rollup import FeatureBlock
from riskfeat.session import new_work_dir
from riskfeat.sources.tables import read_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# Largest share of missing values with which a column is kept.
MOST_MISSING = 0.2


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.drop(*columns)


def nulls_as_level(df: DataFrame, level: str) -> DataFrame:
    """Nulls in string columns become ``level``."""
    return df.fillna(level)


def fit_with_functions(train: DataFrame) -> PipelineModel:
    """Fit on ``train``: drop sparse columns and name missing categories, both by
    functions; then fill numeric columns with means and scale them to their
    range, and encode each level seen."""
    features = [c for c in train.columns if c not in (KEY, LABEL)]
    n = train.count()
    sparse = [c for c, missing in null_counts(train, features).items() if missing > MOST_MISSING * n]
    stages = [FunctionStage.of(drop_columns, columns=sparse), FunctionStage.of(nulls_as_level, level="nan")]
    ready = PipelineModel(stages).transform(train)
    numbers = numeric_columns(ready, exclude=(KEY, LABEL))
    for estimator in (MeanImputer(inputCols=numbers), MinMax(inputCols=numbers), OneHot(inputCols=string_columns(ready), safeNames=False)):
        stages.append(estimator.fit(ready))
        ready = stages[-1].transform(ready)
    return PipelineModel(stages)


def saved_custom_preprocessing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit preprocessing on the labelled applicants, save it, and prepare the
    unlabelled ones with the reloaded whole: (SK_ID_CURR, feature, value) rows."""
    path = f"{out_dir or new_work_dir(spark, 'preprocessing')}/fitted"
    fit_with_functions(read_table(spark, data_dir, "application_train")).write().save(path)
    prepared = PipelineModel.load(path).transform(read_table(spark, data_dir, "application_test"))
    features = [c for c in prepared.columns if c != KEY]
    numbered = prepared.select(KEY, *[F.col(f"`{c}`").alias(f"f{i}") for i, c in enumerate(features)])
    return FeatureBlock(numbered, KEY, [(f"f{i}", c) for i, c in enumerate(features)]).long()
