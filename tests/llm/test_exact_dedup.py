"""Copies are exactly the texts equal without white space; the coding is lossless."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from riskfeat.llm import exact_dedup
from riskfeat.llm.exact_dedup import golomb_decode, golomb_encode, group_copies
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_coding_round_trip():
    r = np.random.default_rng(1)
    for values in ([0], [7], [2**64 - 1], [0, 1, 2], r.integers(0, 2**63, 5000), r.integers(0, 900, 500)):
        distinct = np.unique(np.array(values, np.uint64))
        assert (golomb_decode(len(distinct), *golomb_encode(distinct)) == distinct).all()


def test_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "OWNED_FINGERPRINTS", 40)  # several owners
    texts = [*ODD_TEXTS, *[prose(i % 30, 25) for i in range(90)], prose(3, 25).replace(" ", "\n\n"), "o ne", "On e"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in group_copies(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    for same, members in groups.items():
        stays = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (stays, len(members), i == stays)
            assert got[i].text_sha256 == hashlib.sha256(same.encode()).hexdigest()


def test_odd_rows(spark):
    rows = group_copies(documents(spark, [(1, "a", None), (1, "a", None), (None, "a", "s"), (2, "b", "s")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in rows) == [
        (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True), (2, 2, 1, True),
    ]
    # without any id, and with ids that are text
    nameless = group_copies(documents(spark, [(None, "a", None), (None, "a", None), (None, "b", None)])).collect()
    assert sorted((r.group_size, r.kept) for r in nameless) == [(1, True), (2, False), (2, True)]
    named = group_copies(documents(spark, [(7, "a a", None), (10, "a a", None), (8, "aa", None)]).withColumn("doc_id", F.col("doc_id").cast("string")))
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in named.collect()) == [("10", "10", True), ("7", "10", False), ("8", "10", False)]
    assert group_copies(documents(spark, [])).count() == 0


def test_few_rows_are_left_to_be_joined(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, NULL, id) AS doc_id", "'x' AS text")
    wanted = rows.where("doc_id % 100 = 3 OR doc_id IS NULL").select("doc_id")
    left = {r["doc_id"] for r in exact_dedup.marked_rows(rows, wanted, "doc_id").collect()}
    assert {r["doc_id"] for r in wanted.collect()} <= left
    assert len(left) < 220
