"""Loading CSV files into typed tables.

Files have a header line, declared column types and a declared encoding. Quoted
fields may hold commas, quotes and line breaks. Producers write a missing value
in many ways; every one of them becomes null, and all other text stays as it is.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from riskfeat.functions.columns import sql_name, sql_string
from riskfeat.sources.tables import table_path

# What stands for a missing value, besides an empty field.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV file, or a folder of them, as a table with ``schema``.

    The header must name the columns of the schema in their order. A value that
    doesn't fit its column's type stops the job.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text)
        .option("header", True)
        .option("enforceSchema", False)
        .option("encoding", encoding)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    value = lambda name: F.when(~F.col(sql_name(name)).isin("", *MISSING_TOKENS), F.col(sql_name(name)))
    return raw.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def column_totals(table: DataFrame, name: str) -> DataFrame:
    """(table, column, rows, nulls, total) for each column, in one aggregation:
    total adds up the numbers, or the lengths of the texts, that aren't null."""
    size = lambda f: F.col(sql_name(f.name)) if isinstance(f.dataType, NumericType) else F.length(F.col(sql_name(f.name)).cast("string"))
    found = [F.struct(F.count(sql_name(f.name)).alias("n"), F.sum(size(f).cast("double")).alias("total")).alias(f"c{i}") for i, f in enumerate(table.schema)]
    rows = [f"named_struct('column', {sql_string(f.name)}, 'nulls', rows - c{i}.n, 'total', c{i}.total)" for i, f in enumerate(table.schema)]
    listed = table.agg(F.count(F.lit(1)).alias("rows"), *found).selectExpr("rows", f"inline(array({', '.join(rows)}))")
    return listed.select(F.lit(name).alias("table"), "column", "rows", "nulls", "total")


def load_csv_tables(
    spark: SparkSession, csv_dir: str, out_dir: str, schemas: Mapping[str, StructType], encodings: Mapping[str, str] | None = None
) -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` for every table in ``schemas`` and write it
    as Parquet to ``out_dir``, where all jobs can read it.

    ``encodings`` names those that aren't UTF-8. Returns ``column_totals`` of
    the written tables.
    """
    totals = []
    for name, schema in schemas.items():
        table = read_csv_table(spark, f"{csv_dir}/{name}.csv", schema, (encodings or {}).get(name, "UTF-8"))
        table.write.parquet(table_path(out_dir, name))
        totals.append(column_totals(spark.read.schema(schema).parquet(table_path(out_dir, name)), name))
    return reduce(DataFrame.unionByName, totals)
