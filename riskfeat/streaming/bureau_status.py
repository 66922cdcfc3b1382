"""Per-loan bureau status features kept current from a stream of monthly rows.

Every feature is built from mergeable aggregates (counts per status, the
largest month, and the largest month of each status), so Spark's streaming
state store keeps them exactly under any arrival order and batching. The
checkpoint holds source progress and state; changed loans are upserted into
an output table after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskfeat.plans.features import ARREARS_STATUSES, BUREAU_STATUSES, DEFAULT_STATUSES
from riskfeat.streaming import upsert_log

KEY = "SK_ID_BUREAU"
PREFIX = "bureau_balance_"

BUREAU_BALANCE_SCHEMA = StructType(
    [
        StructField("SK_ID_BUREAU", LongType()),
        StructField("MONTHS_BALANCE", LongType()),
        StructField("STATUS", StringType()),
    ]
)


def status_state(rows: DataFrame) -> DataFrame:
    """Mergeable per-loan aggregates (works on a batch or a stream)."""
    month, status = F.col("MONTHS_BALANCE"), F.col("STATUS")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(status == F.lit(s)).alias(f"t{s}") for s in BUREAU_STATUSES]
    aggs.append(F.max(month).alias("latest"))
    aggs += [F.max(F.when(status == F.lit(s), month)).alias(f"m{s}") for s in BUREAU_STATUSES]
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)


def features_from_state(state: DataFrame) -> DataFrame:
    """The per-loan feature columns from the aggregates of ``status_state``."""
    latest = {s: F.coalesce((F.col(f"m{s}") == F.col("latest")).cast("int"), F.lit(0)) for s in BUREAU_STATUSES}
    cols = [F.col(KEY), F.col("n").alias(PREFIX + "MONTH_COUNT")]
    cols += [F.col(f"t{s}").alias(f"{PREFIX}total_STATUS_{s}") for s in BUREAU_STATUSES]
    cols += [latest[s].alias(f"{PREFIX}latest_STATUS_{s}") for s in BUREAU_STATUSES]
    cols.append((-F.col("latest")).alias(PREFIX + "age_of_latest_bureau_loan_status"))
    cols.append(F.greatest(*[latest[s] for s in ARREARS_STATUSES]).alias(PREFIX + "latest_in_arrears"))
    cols.append(F.greatest(*[latest[s] for s in DEFAULT_STATUSES]).alias(PREFIX + "latest_in_default"))
    return state.select(*cols)


def run_bureau_status_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    schema: StructType = BUREAU_BALANCE_SCHEMA,
) -> None:
    """Process every file now in ``source_dir`` (one micro-batch per
    ``files_per_batch`` files) and stop; a later call resumes from the
    checkpoint and picks up only new files."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .select(KEY, "MONTHS_BALANCE", "STATUS")
    )
    features = features_from_state(status_state(stream))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, output_dir, batch_id)

    query = (
        features.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_bureau_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """The output table as it stands: one row per loan seen so far."""
    empty = features_from_state(status_state(spark.createDataFrame([], BUREAU_BALANCE_SCHEMA)))
    return upsert_log.current(spark, output_dir, [KEY], empty.schema)
