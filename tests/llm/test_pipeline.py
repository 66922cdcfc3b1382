"""The stages work on each other's output and their decisions take effect."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from riskfeat.llm.common import read_corpus, saved
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_stages(spark, sf001):
    docs, kept = read_corpus(spark, sf001), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, sf001), "test-stage")
        assert after.columns == docs.columns
        kept.append({r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    assert all(later <= earlier for earlier, later in zip(kept, kept[1:]))
    good = {r.doc_id for r in read_corpus(spark, sf001, "labels").where("quality = 1").collect()}
    assert len(good & kept[0]) > 0.98 * len(good)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert encoded.count() == docs.count() and encoded.where("size(ids) = 0").count() == 0


def test_odd_rows(spark, sf001):
    rows = [(i, t, "s") for i, t in enumerate(ODD_TEXTS)]
    for docs in (documents(spark, [*rows, rows[9], (None, "no id", None)]), documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sf001)
            assert out.count() <= 2 * docs.count()


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_rows_without_own_id(spark, sf001, monkeypatch):
    """Rows are judged one by one, also where they have no doc_id or share one."""
    a, b, c, d = (prose(i, 80) for i in range(4))
    near = a + " end"
    docs = documents(spark, [(None, a, "s"), (None, b, "s"), (None, a, "s"), (1, a, "s"), (1, c, "s"), (2, d, "s"), (2, d, "s")])
    once = [(1, a), (1, c), (2, d), (None, b)]
    assert left(corpus_pipeline.drop_copies(spark, docs, sf001)) == sorted(once, key=str)
    assert left(corpus_pipeline.drop_near_copies(spark, docs, sf001)) == sorted(once, key=str)
    similar = documents(spark, [(None, near, "s"), (None, b, "s"), (3, a, "s"), (3, c, "s")])
    assert left(corpus_pipeline.drop_near_copies(spark, similar, sf001)) == sorted([(None, b), (3, a), (3, c)], key=str)

    def keep_b_and_c(docs, labels, key="doc_id"):
        return docs.select(key, docs["text"].isin(b, c).cast("int").alias("predicted"))

    monkeypatch.setattr(corpus_pipeline, "score_quality", keep_b_and_c)
    good = [(None, b), (1, c)]
    assert left(corpus_pipeline.keep_good(spark, docs, sf001)) == sorted(good, key=str)


def test_mix_takes_rows_not_ids(spark, sf001):
    """The words taken are those the mix planned, although all rows share an id or have none."""
    texts = [prose(i, 50) for i in range(60)]
    docs = documents(spark, [(None if i % 2 else 1, t, "abc"[i % 3]) for i, t in enumerate(texts)])
    taken = [r.text for r in corpus_pipeline.mix(spark, docs, sf001).collect()]
    assert max(taken.count(t) for t in texts) <= 2
    assert abs(len(taken) - 90) <= 3


def test_clashing_columns(spark, sf001):
    """Columns named like those that the stages add come through unchanged."""
    names = {c: F.concat(F.lit(c), "text") for c in ("key", "row", "copies", "taken_key", "dropped_key")}
    docs = documents(spark, [(i, prose(i, 60), "s") for i in range(4)]).withColumns(names)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns
        assert out.where(" OR ".join(f"{c} <> concat('{c}', text)" for c in names)).count() == 0
