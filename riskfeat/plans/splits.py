"""Reproducible train/dev/test splits, cross-validation folds and
oversampling of the labelled applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.operators.sampling import assign_folds, assign_split, oversample_positives as _oversample
from riskfeat.sources.tables import read_table

KEY = "SK_ID_CURR"


def applicant_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exact 60/20/20 train/dev/test split of the labelled applicants."""
    return assign_split(read_table(spark, data_dir, "application_train").select(KEY), KEY, seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five folds of the labelled applicants, balanced by label."""
    train = read_table(spark, data_dir, "application_train").select(KEY, "TARGET")
    return assign_folds(train, KEY, "TARGET", k=k, seed=seed).select(KEY, "fold")


def oversample_positives(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled applicants plus copies of positives drawn to reach 50/50."""
    train = read_table(spark, data_dir, "application_train").select(KEY, "TARGET")
    return _oversample(train, KEY, "TARGET", seed=seed).select(KEY, "TARGET", "is_copy")
