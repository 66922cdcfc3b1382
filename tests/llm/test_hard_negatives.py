"""Hard negatives against a comparison of all pairs, one by one."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskfeat.llm import hard_negatives
from riskfeat.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, anchor string, cell int"
ODD = [
    (900, None, 1),
    (901, [0.5, None, 0.5], 1),
    (902, [0.5, math.nan, 0.5], 1),
    (903, [0.5, math.inf, 0.5], 1),
    (904, [0.5, 0.5, 0.5], None),
    (None, [0.5, 0.5, 0.5], 1),
]


def vectors(spark, rows):
    return spark.createDataFrame([(*r, 0.5, "elsewhere", 1) for r in rows], SCHEMA).repartition(3)


def negatives_by_hand(rows) -> set[tuple]:
    rows = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows]
    found = set()
    for anchor, label, vector in (r for r in rows if r[0] % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            found |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("in_block", [7, 2_048])
def test_equals_all_pairs(spark, monkeypatch, in_block):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", in_block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", in_block)
    r = random.Random(3)
    # few different values, so that many scores tie; some point away from each other
    rows = [(i, [r.choice([-0.5, 0.0, 0.25, 0.5, 0.75]) for _ in range(3)], r.choice([0, 0, 0, 1, 2])) for i in range(80)]
    rows += [(100 + i, [0.5, 0.5, 0.5], 1) for i in range(20)]
    repeated = rows[:10] * 3
    found = [tuple(x) for x in mine_hard_negatives(vectors(spark, rows + repeated + ODD), F.col("vec_id") % 5 == 0).collect()]
    expected = negatives_by_hand(rows)
    assert expected and len(found) == len(expected)
    assert set(found) == expected


def test_products_beyond_doubles_stay_exact(spark):
    big = float(2**20)
    rows = [(0, [big, 1.0], 1), (1, [big, 1.0], 1), (2, [big * 0.75, 1.0], 2)]
    (row,) = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") == 0).collect()
    assert row["positive_score"] == (2**28) ** 2 + 256**2
    assert row["negative_score"] == 2**28 * (2**28 * 3 // 4) + 256**2


def test_no_rows_and_no_anchors(spark):
    assert mine_hard_negatives(vectors(spark, []), F.col("vec_id") == 0).collect() == []
    assert mine_hard_negatives(vectors(spark, [(1, [1.0], 1), (2, [1.0], 2)]), F.col("vec_id") == 0).collect() == []
