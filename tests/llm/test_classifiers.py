"""Held-out accuracy of the quality and toxicity classifiers, and odd rows."""

from __future__ import annotations

import zlib

import pytest

from riskfeat.llm.common import learnable_labels, read_corpus
from riskfeat.llm.quality import corpus_quality, score_quality
from riskfeat.llm.toxicity import corpus_toxicity, score_toxicity
from tests.llm.rows import ODD_TEXTS, documents


@pytest.mark.parametrize(
    ("job", "column", "threshold", "least"), [(corpus_quality, "quality", 0.3, 0.95), (corpus_toxicity, "toxic", 0.5, 0.95)]
)
def test_held_out_accuracy(spark, data_root, job, column, threshold, least):
    data_dir = f"{data_root}/sf0.1"
    rows = {r.doc_id: r for r in job(spark, data_dir).collect()}
    assert len(rows) == read_corpus(spark, data_dir).count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in rows.values())
    labels = [(rows[x.doc_id].predicted, x[column]) for x in read_corpus(spark, data_dir, "labels").collect() if rows[x.doc_id].held_out]
    right = sum(p == y for p, y in labels) / len(labels)
    majority = max(sum(y for _, y in labels), sum(1 - y for _, y in labels)) / len(labels)
    assert right > max(least, majority + 0.05)


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_odd_rows(spark, score):
    rows = [(i, t, "s") for i, t in enumerate(ODD_TEXTS)]
    docs = documents(spark, [*rows, rows[3], (None, "no id", None)])
    labels = spark.createDataFrame(
        [(1, 1, 0), (3, 0, 1), (3, 0, 1), (6, None, None), (7, 1, 1), (9, 1, 0), (99, 1, 1), (None, 0, 0)], "doc_id long, quality int, toxic int"
    )
    for known in (labels, labels.limit(0)):
        got = score(docs, known).collect()
        assert len(got) == len(rows) + 2
        assert all(0 <= r.score <= 1 and r.held_out is not None for r in got)
    assert score(documents(spark, []), labels).count() == 0


def test_clashing_labels(spark):
    """The more frequent label holds, 0 on a tie; held-out documents have none."""
    rows = [(1, 1), (1, 1), (1, 0), (3, 1), (3, 0), (4, 1), (4, None), (None, 1)] + [(i, 1) for i in range(100, 120)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    got = {r.labelled: r.label for r in learnable_labels(labels, "quality", 100).collect()}
    learnt = {i for i, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 5}
    assert got == {i: int(i != 3) for i in learnt}
    assert learnable_labels(labels, "quality", 2).count() == 2
