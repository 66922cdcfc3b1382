"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from riskfeat.sources.tables import INPUT_TABLES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("riskfeat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskfeat-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table."""
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9) -> None:
    """Same columns, same rows (ordered by ``keys``), floats within ``rtol``."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(expected.columns)
    a = actual[cols].sort_values(keys, na_position="last").reset_index(drop=True)
    e = expected[cols].sort_values(keys, na_position="last").reset_index(drop=True)
    for c in cols:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            x = av.astype("float64").to_numpy()
            y = ev.astype("float64").to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=1e-9, equal_nan=True)
            assert ok.all(), f"{c}: first mismatch at {np.argmin(ok)}: {x[~ok][:5]} vs {y[~ok][:5]}"
        else:
            left = av.astype(object).where(av.notna(), None).tolist()
            right = ev.astype(object).where(ev.notna(), None).tolist()
            if pd.api.types.is_numeric_dtype(av) and pd.api.types.is_numeric_dtype(ev):
                left = [None if v is None else int(v) for v in left]
                right = [None if v is None else int(v) for v in right]
            assert left == right, f"{c}: {[(p, q) for p, q in zip(left, right) if p != q][:5]}"
