"""Fingerprints of texts: equality by the root, likeness, and the place of edits."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from riskfeat.llm.fingerprints import PIECE, edits, likeness, merkle_tree, with_fingerprint
from tests.llm.rows import ODD_TEXTS, documents, prose

STORY = "\n".join(". ".join(prose(10 * p + s, 9) for s in range(4)) + "." for p in range(6))


def compare(spark, before, after):
    pair = with_fingerprint(with_fingerprint(spark.createDataFrame([(before, after)], "a string, b string"), "a", "f"), "b", "g")
    return pair.select(likeness(F.col("f"), F.col("g")).alias("near")).first()["near"]


def test_equal_texts_only_have_equal_fingerprints(spark):
    texts = [*ODD_TEXTS, "a b", "a  b", "a b ", "b a", "a\nb", "a\n\nb", "a.b", "a. b", STORY, STORY + " "]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts * 2)])
    found = {r["row_id"]: r for r in with_fingerprint(docs.withColumnRenamed("doc_id", "row_id").withColumn("fingerprint", F.lit(0))).collect()}
    assert len(found) == 2 * len(texts)
    by_text = {(found[i]["text"] or ""): found[i]["fingerprint"] for i in found}
    assert all(by_text[r["text"] or ""] == r["fingerprint"] for r in found.values())
    assert len({f.split(":")[0] for f in by_text.values()}) == len(by_text)


def test_pieces_make_up_the_paragraph():
    for text in ["", "  a", "...", "a b c d e f", "one. two three", "x" * 5000, "東京" * 50, " . a .b. "]:
        pieces = re.findall(PIECE, text)
        assert "".join(pieces) == text and all(pieces)


def test_likeness(spark):
    third = len(STORY) // 3
    assert compare(spark, STORY, STORY) == 1.0
    assert compare(spark, None, "") == 1.0
    assert compare(spark, STORY, "") == 0.0
    assert 0.55 < compare(spark, STORY, STORY[:-third] + prose(99, 200)[:third]) < 0.75
    assert compare(spark, STORY, prose(98, 200)) < 0.05
    # an insertion leaves all other sentences alone
    assert compare(spark, STORY, "new words here. " + STORY) > 0.95
    assert compare(spark, STORY, "\n".join(reversed(STORY.split("\n")))) < 1.0


def test_edits_are_located(spark):
    def places(before, after):
        row = spark.createDataFrame([(before, after)], "a string, b string")
        found = row.select(edits(merkle_tree(F.col("a")), merkle_tree(F.col("b"))).alias("e")).first()["e"]
        return [(e["section"], e["paragraph"], e["pieces"]) for e in found]

    text = "one two. three four.\nfive six.\n\nseven eight. nine ten.\neleven"
    assert places(text, text) == []
    assert places(text, text.replace("nine", "9")) == [(1, 0, [1])]
    assert places(text, text.replace("five", "5").replace("eleven", "11")) == [(0, 1, [0]), (1, 1, [0])]
    assert places("", "new") == [(0, 0, [0])]
