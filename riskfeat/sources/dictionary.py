"""The column dictionary: which table a column belongs to and what it means.

It is the table ``column_descriptions``; ``load_csv_tables`` makes it from the
dictionary's ISO-8859-1 file.
Repeated (Table, Row) entries are resolved by keeping the latest entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.sources.tables import read_table

def resolve_dictionary(entries: DataFrame, pattern: str = "") -> DataFrame:
    """One row per (Table, Row): the entry with the largest ENTRY_ID wins.
    ``pattern`` keeps only rows whose Row contains it (case-sensitive)."""
    latest = entries.groupBy("Table", "Row").agg(
        F.max_by(F.struct("Description", "Special"), F.col("ENTRY_ID")).alias("_e")
    )
    out = latest.select("Table", "Row", F.col("_e.Description").alias("Description"), F.col("_e.Special").alias("Special"))
    if pattern:
        out = out.where(F.col("Row").contains(pattern))
    return out


def column_dictionary(spark: SparkSession, data_dir: str, pattern: str = "") -> DataFrame:
    """The resolved dictionary, optionally filtered by a name fragment."""
    return resolve_dictionary(read_table(spark, data_dir, "column_descriptions"), pattern)


COLUMN_DICTIONARY_SQL = """
SELECT "Table", "Row", Description, Special FROM (
  SELECT *, row_number() OVER (PARTITION BY "Table", "Row" ORDER BY ENTRY_ID DESC) AS rn FROM column_descriptions
) WHERE rn = 1
"""
