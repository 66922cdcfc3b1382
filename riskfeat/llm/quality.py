"""Quality scores by the vote of similar labelled documents.

A document's terms are its byte trigrams, which show symbols, capitals, tables
and foreign text alike, and one more term for how much of it repeats itself at
once. Weighted by their rarity in the whole corpus and projected onto the main
directions of the labelled documents, they become a latent-semantic vector.
Every document is compared with every labelled vector, in blocks, and takes the
labels of the nearest, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.llm.common import held_out, learnable_labels, read_corpus, text_or_empty

TRIGRAMS = 2048
REPETITION_LEVELS = 16
TERMS = TRIGRAMS + REPETITION_LEVELS
# A trigram that came up to this many bytes before counts as repetition.
LONGEST_LAG = 24
# Bound on the labelled documents that vote; they are a sample by hash.
LABELLED_DOCUMENTS = 5000
DIMENSIONS = 32
NEIGHBOURS = 25
BLOCK = 256
ACCEPTED_FROM = 0.3


def term_counts(text: bytes) -> np.ndarray:
    """How often each hashed term occurs in one whole text."""
    counts = np.zeros(TERMS, np.float32)
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return counts
    code = raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA77) ^ raw[2:] * np.uint32(0xC2B2AE3D)
    term = (code * np.uint32(0x27D4EB2F) >> np.uint32(21)).astype(np.uint16)
    counts[:TRIGRAMS] = np.bincount(term, minlength=TRIGRAMS)
    repeats = np.zeros(len(term), bool)
    for lag in range(2, min(LONGEST_LAG, len(term) - 1) + 1):
        repeats[lag:] |= term[lag:] == term[:-lag]
    # the level's term weighs as much as all trigrams together
    counts[TRIGRAMS + min(REPETITION_LEVELS - 1, int(repeats.mean() * REPETITION_LEVELS))] = len(term)
    return counts


@dataclass
class NeighbourVote:
    """A fitted classifier: term weights, projection, labelled vectors, labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (np.sqrt(counts) * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by
        cosine; a document like no other gets the share among all."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0)
        share, little = self.labels.mean(), 1e-3
        return np.clip((weight * self.labels[nearest] + little * share).sum(1) / (weight + little).sum(1), 0, 1)


def main_directions(rows: np.ndarray, dimensions: int, seed: int = 0) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration."""
    start = np.random.default_rng(seed).standard_normal((rows.shape[1], dimensions + 8)).astype(np.float32)
    for _ in range(6):
        start, _ = np.linalg.qr(rows.T @ (rows @ start))
    _, _, right = np.linalg.svd(rows @ start, full_matrices=False)
    return (start @ right.T)[:, :dimensions].astype(np.float32)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents of the corpus each term occurs, and their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(TERMS + 1, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                seen[:TERMS] += term_counts(text.as_py()) > 0
                n += 1
        seen[TERMS] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(seen)], names=["term", "documents"])

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    totals = texts.mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    found = np.zeros(TERMS + 1)
    for row in totals.collect():  # one row per term
        found[row["term"]] = row["documents"]
    return found[:TERMS], int(found[TERMS])


def fit_vote(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """Learn from at most LABELLED_DOCUMENTS labelled documents that are not
    held out; term weights come from the whole corpus."""
    sample = learnable_labels(labels, "quality", LABELLED_DOCUMENTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.sqrt(term_counts(text.as_py())).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("labelled"), batch.column("label"), pa.array(rows, pa.binary())], names=["id", "label", "terms"])

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    matched = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("labelled", "label", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # documents that repeat a labelled id vote with one text
    known = matched.mapInArrow(count, f"id {kind}, label int, terms binary").groupBy("id", "label").agg(F.min("terms").alias("terms"))
    # bounded by LABELLED_DOCUMENTS rows of TERMS half floats
    rows = sorted(known.collect(), key=lambda r: r["id"])
    frequencies, n = document_frequencies(docs)
    weights = (np.log((n + 1) / (frequencies + 1)) + 1).astype(np.float32)
    counts = np.array([np.frombuffer(r["terms"], np.float16) for r in rows], np.float32).reshape(-1, TERMS) ** 2
    weighted = np.sqrt(counts) * weights
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    directions = main_directions(weighted, DIMENSIONS) if len(rows) else np.zeros((TERMS, 1), np.float32)
    vote = NeighbourVote(weights, directions, np.zeros((0, 1)), np.array([r["label"] for r in rows], np.float32))
    vote.vectors = vote.project(counts)
    return vote


def score_quality(docs: DataFrame, labels: DataFrame, row_key: str | None = None) -> DataFrame:
    """Score every whole text: (doc_id, held_out, score, predicted), after the
    column ``row_key`` if one is named.

    ``score`` is between 0 and 1, higher for better text; ``predicted`` is 1
    from 0.3 on. Labels of held-out documents are never used; of clashing
    labels for a document the more frequent one is. Null and empty
    texts get the share of good labels; without any label every score is 0.5.
    Repeated rows give repeated rows; other columns are ignored.
    """
    vote = docs.sparkSession.sparkContext.broadcast(fit_vote(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                counts = np.stack([term_counts(text.as_py()) for text in block.column("text")])
                scores = pa.array(vote.value.score(counts).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*[block.column(c) for c in names], scores], names=[*names, "score"])

    names = [row_key, "doc_id"] if row_key else ["doc_id"]
    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in names]
    scored = docs.select(*names, text_or_empty().cast("binary").alias("text")).mapInArrow(score, ", ".join([*kinds, "score double"]))
    return scored.select(
        *names, held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted")
    )


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return score_quality(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
