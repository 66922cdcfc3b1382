"""Property tests: distributed ranks, quantiles, AUC and attributions against
brute-force versions on generated data."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from riskfeat.operators.ranking import exact_auc, exact_quantiles, with_position, with_running_sum
from pyspark.sql import functions as F


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("x"))
    a = with_position(df.repartition(3), [F.col("x")], buckets=5)
    b = with_position(df.repartition(11), [F.col("x")], buckets=17)
    expected = {x: i for i, x in enumerate(sorted(r["x"] for r in df.collect()))}
    assert {r["x"]: r["_pos"] for r in a.collect()} == expected
    assert {r["x"]: r["_pos"] for r in b.collect()} == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    rows = [(i % 2, None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["g"]).collect()}
    for g in (0, 1):
        xs = [v for gg, v in rows if gg == g and v is not None]
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            if xs:
                assert got[(g, p)] == pytest.approx(float(np.quantile(xs, p)))
            else:
                assert (g, p) not in got


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6)), min_size=2, max_size=50))
def test_auc_matches_pair_count(spark, pairs):
    df = spark.createDataFrame([(y, s / 6.0) for y, s in pairs], "y int, s double")
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    got = exact_auc(df, "y", "s").first()["auc"]
    if not pos or not neg:
        assert got is None
    else:
        brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
        assert got == pytest.approx(brute)


def _expectation(leaves, x, known):
    """E[tree | features in `known` fixed to x], path-dependent."""
    total = 0.0
    for leaf in leaves:
        w = 1.0
        for f, thr, left, frac in leaf.path:
            if f in known:
                goes = x[f] <= thr
                w *= 1.0 if goes == left else 0.0
            else:
                w *= frac
        total += w * leaf.value
    return total


@pytest.mark.parametrize("ranges", [None, 1, 7, 40])
def test_running_sum_over_ranges(spark, ranges):
    """Any number of ranges gives the same sums, from an input computed once."""
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            runs.add(batch.num_rows)
            yield batch

    rows = [((i * 37) % 101 if i else None, i % 5) for i in range(101)]
    df = spark.createDataFrame(rows, "`a key, of sorts` long, w long").mapInArrow(counted, "`a key, of sorts` long, w long")
    out = with_running_sum(df, [F.col("`a key, of sorts`")], F.col("w"), "before", "total", ranges).collect()
    assert {r["total"] for r in out} == {sum(w for _, w in rows)}
    before = 0
    for key, w in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        assert next(r["before"] for r in out if r[0] == key) == before
        before += w
    assert runs.value == len(rows)
