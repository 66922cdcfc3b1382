"""Reading the input tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Floating
columns may hold NaN where the producer meant "missing"; readers turn NaN
into SQL NULL by default so aggregates skip it, as the modelling code expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Applicant tables, labelled and unlabelled.
APPLICATION_TABLES = ("application_train", "application_test")

# Child and grandchild tables that roll up to the applicant.
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)

# Every table the jobs read.
INPUT_TABLES = APPLICATION_TABLES + HISTORY_TABLES + ("saved_scores", "column_descriptions")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating column, in one projection."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floating:
        return df
    return df.select(
        *[
            F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)).alias(c) if c in floating else F.col(c)
            for c in df.columns
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Read one input table; NaN becomes NULL unless ``nan_as_null`` is false."""
    df = spark.read.parquet(table_path(data_dir, name))
    return nan_to_null(df) if nan_as_null else df


def read_applications(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The labelled and unlabelled applicant tables."""
    return read_table(spark, data_dir, "application_train"), read_table(spark, data_dir, "application_test")
