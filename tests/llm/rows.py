"""Small document tables for the corpus tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, host string, size long, row long"
# Columns that clash with names the operators use inside.
EXTRA = ("elsewhere.example", 5, 1)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text, source) rows."""
    full = [(i, t, "en", s, len(t or ""), *EXTRA) for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def prose(seed: int, n_words: int) -> str:
    """Random words, made up for the tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("etaoinshrdlu", k=r.randint(2, 8))) for _ in range(n_words))


ODD_TEXTS = [
    None,
    "",
    " ",
    "one",
    "\n\n\t",
    "naïve café – 東京 🙂​",
    "tab\tand\x0bvertical\x0cform\rreturn",
    "same line\nsame line\n\nsame line",
    "x" * 5000,
    prose(1, 6000),
    "a b c d e f g h " * 40,
]
