"""What the corpus operators share: reading, word patterns, saved tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.session import new_work_dir

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later
    steps neither recompute it nor depend on the executors that made it."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def learnable_labels(labels: DataFrame, column: str, most: int) -> DataFrame:
    """Labels that may be learnt from: (labelled, label), one for each of at
    most ``most`` documents that aren't held out, a sample by hash. Of clashing
    labels the more frequent one holds, and 0 on a tie."""
    return (
        labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg((F.avg(F.col(column).cast("int")) > 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(most)
    )


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
