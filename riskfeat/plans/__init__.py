"""Credit-data jobs built from the generic operators.

Each public job function takes ``(spark, data_dir)`` (plus options) and returns
a DataFrame; ``data_dir`` holds one Parquet dataset per input table.
"""
