"""The streaming jobs, stopped and restarted, agree with the batch jobs on
small inputs built here (repeated rows and out-of-order months included)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskfeat.plans.features import bureau_status_block
from riskfeat.streaming.bureau_status import BUREAU_BALANCE_SCHEMA, current_bureau_status, run_bureau_status_stream


def _waves(spark, rows, schema, folder):
    df = spark.createDataFrame(rows, schema)
    first = df.where(F.xxhash64(*df.columns) % 2 == 0)
    second = df.exceptAll(first)
    return df, first, second


def test_bureau_stream_restart_matches_batch(spark, tmp_path):
    rows = [(1, -2, "0"), (1, 0, "C"), (1, -1, "1"), (2, -3, "2"), (2, -4, "1"), (2, -3, "2"), (3, 0, "X"), (3, 0, "5")]
    df, first, second = _waves(spark, rows, BUREAU_BALANCE_SCHEMA, tmp_path)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first.write.parquet(f"{src}/w1")
    run_bureau_status_stream(spark, f"{src}/*", out, ckpt)
    second.write.parquet(f"{src}/w2")
    run_bureau_status_stream(spark, f"{src}/*", out, ckpt)
    # a third start with nothing new changes nothing
    run_bureau_status_stream(spark, f"{src}/*", out, ckpt)
    got = current_bureau_status(spark, out)
    want = bureau_status_block(df).wide()
    assert got.count() == want.count() == 3
    assert got.exceptAll(want.select(*got.columns)).count() == 0
