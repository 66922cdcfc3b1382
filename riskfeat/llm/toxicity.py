"""Toxicity scores by boosted trees over a few dense features.

Abuse shows in words, in whom they are aimed at and in how they are written:
the features are the density of abusive words, how many of them stand near a
second-person pronoun, capitals, exclamation marks and disguised spellings. The
lexicon of abusive word stems is learnt from labelled documents. The trees'
scores are calibrated to probabilities by isotonic regression on labelled
documents that the trees haven't seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.llm.common import held_out, learnable_labels, read_corpus, saved, text_or_empty

# Bound on the labelled documents learnt from, a sample by hash.
LABELLED_DOCUMENTS = 20_000
# A stem is the beginning of a word, in any of these lengths. It is abusive if
# enough toxic documents have it, and by this factor more often than others do.
# Lengths and factor were chosen by cross-validation on documents not held out.
STEM_LENGTHS = (5, 6, 7, 8)
FEWEST_DOCUMENTS = 5
LEAST_RATIO = 25
NEAR_WORDS = 5
TOXIC_FROM = 0.5
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
FEATURES = ("abusive_share", "abusive_words", "aimed_share", "capital_share", "exclamation_share", "symbol_share", "disguised_share")
WORDS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")


def learn_lexicon(docs: DataFrame, sample: DataFrame) -> list[str]:
    """Stems that are much more frequent in toxic documents than in others."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    stems = F.array_distinct(F.flatten(F.array(*[F.transform(found, lambda w, n=n: F.substring(w, 1, n)) for n in STEM_LENGTHS])))
    totals = sample.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    counts = texts.select("label", F.explode(stems).alias("stem")).groupBy("stem").agg(
        F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean")
    )
    ratio = (F.col("in_toxic") / max(toxic, 1)) / ((F.col("in_clean") + 0.5) / max(clean, 1))
    chosen = counts.where((F.length("stem") >= STEM_LENGTHS[0]) & (F.col("in_toxic") >= FEWEST_DOCUMENTS) & (ratio >= LEAST_RATIO))
    # bounded by the words of the labelled sample
    return [r["stem"] for r in chosen.orderBy(F.desc("in_toxic"), "stem").collect()]


def by_beginning(lexicon: list[str]) -> dict[str, tuple[str, ...]]:
    """Stems by their first letters, so that most words need one look."""
    found: dict[str, tuple[str, ...]] = {}
    for stem in lexicon:
        start = stem[: STEM_LENGTHS[0]]
        found[start] = (*found.get(start, ()), stem)
    return found


def text_features(text: str, stems: dict[str, tuple[str, ...]]) -> tuple[float, ...]:
    """The features of one whole text, in the order of FEATURES."""
    words = WORDS.findall(text.lower())
    n_words = len(words) or 1
    start = STEM_LENGTHS[0]
    hits = [i for i, w in enumerate(words) if w[:start] in stems and w.startswith(stems[w[:start]])]
    aimed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    raw = np.frombuffer(text.encode(), np.uint8)
    n = len(raw) or 1
    return (
        len(hits) / n_words,
        float(len(hits)),
        aimed / n_words,
        np.count_nonzero(raw - np.uint8(65) < 26) / n,
        text.count("!") / n,
        sum(map(text.count, "#$%&*@")) / n,
        len(DISGUISED.findall(text)) / n_words,
    )


def dense_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """(doc_id, <features>) for every whole text."""
    known = by_beginning(lexicon)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(text.as_py(), known) for text in batch.column("text")], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], names=["doc_id", *FEATURES])

    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *[f"{f} double" for f in FEATURES]])
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(describe, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: (doc_id, held_out, score, predicted).

    ``score`` is the calibrated probability that the text is toxic;
    ``predicted`` is 1 from 0.5 on. Labels of held-out documents are never
    used; of clashing labels for a document the more frequent one is. Null and
    empty texts have no abusive words and score like other texts without any.
    Labels of one kind only, or none, give that kind's share as every score.
    Repeated rows give repeated rows; other columns are ignored.
    """
    sample = saved(learnable_labels(labels, "toxic", LABELLED_DOCUMENTS), "toxicity-labels")
    features = saved(dense_features(docs, learn_lexicon(docs, sample)), "toxicity-features")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    known = saved(
        assembled.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
        .select("features", "label", (F.crc32(F.concat(F.lit("fold"), F.col("labelled").cast("string"))) % 4 == 0).alias("calibrates")),
        "toxicity-known",
    )
    parts = {r["calibrates"]: (r["n"], r["kinds"]) for r in known.groupBy("calibrates").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("kinds")).collect()}
    if parts.get(False, (0, 0))[1] < 2 or parts.get(True, (0, 0))[0] == 0:
        share = known.agg(F.avg("label")).first()[0] or 0.0
        scored = features.select("doc_id", F.lit(float(share)).alias("score"))
    else:
        trees = GBTClassifier(labelCol="label", maxDepth=3, maxIter=15, seed=1, cacheNodeIds=False).fit(known.where("NOT calibrates").coalesce(4))
        margin = vector_to_array("rawPrediction")[1]
        raw = trees.transform(known.where("calibrates")).select(margin.alias("margin"), F.col("label").cast("double").alias("label"))
        calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(raw)
        margins = trees.transform(assembled).select("doc_id", margin.alias("margin"))
        scored = calibration.transform(margins).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document."""
    return score_toxicity(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
