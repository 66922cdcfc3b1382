"""Quality rules judged per host.

One bad page says little about its host, and a host with three pages says
little about itself. Every document is measured against simple rules; the
failures are counted per host; each host's failure rates are pulled towards
the corpus-wide rate by a beta prior fitted to all hosts' counts, the more so the
fewer documents it has; and hosts whose shrunken rate is too high lose
all their documents. Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.llm.common import read_corpus, saved, text_or_empty, words

FEWEST_WORDS = 20
REPEAT_WINDOW = 8
# Rules whose failures are counted per host, on the measures of one document.
RULES = {
    "too_short": f"n_words < {FEWEST_WORDS}",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
WORST_HOST_RATE = 0.5
# Documents that the prior counts for: never so few that one page condemns its host.
WEAKEST_PRIOR, STRONGEST_PRIOR = 5, 1_000_000


def document_measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, for each whole text: (doc_id, host, n_words,
    word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words).

    ``n_lines`` counts lines with a word and ``n_dup_lines`` those equal to an
    earlier one. ``n_repeat_words`` counts the words inside windows of eight
    words that occur twice or more in the text. A null text has no words.
    """
    split = docs.select("doc_id", F.col("source").alias("host"), text_or_empty().alias("text")).select(
        "*", words(F.col("text")).alias("words"), F.expr(r"filter(split(text, '\n'), x -> x RLIKE '[^\\x20\\x09-\\x0D]')").alias("lines")
    )
    n = REPEAT_WINDOW
    windows = split.select(
        "*",
        F.expr(
            f"CASE WHEN size(words) > {n} THEN transform(sequence(1, size(words) - {n - 1}),"
            f" i -> xxhash64(slice(words, i, {n}))) ELSE array() END"
        ).alias("windows"),
    )
    # Only a text that repeats a window has its windows sorted, with their
    # places, to find the repeated ones.
    placed = windows.select(
        "*",
        F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows)"
            " THEN sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))) ELSE array() END"
        ).alias("placed"),
    )
    starts = placed.select(
        "*",
        F.expr(
            "sort_array(transform(filter(placed, (x, k) -> x.h = get(placed, k - 1).h OR x.h = get(placed, k + 1).h), x -> x.i))"
        ).alias("starts"),
    )
    covered = f"aggregate(transform(starts, (s, k) -> least({n}, coalesce(get(starts, k + 1) - s, {n}))), 0L, (a, x) -> a + x)"
    return starts.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"),
    )


def host_rates(measures: DataFrame) -> DataFrame:
    """Shrunken failure rates per host: (host, documents, <rule>_rate ...,
    host_rejected).

    A rule's failures per host follow a beta-binomial distribution, fitted by
    moments: hosts count by their documents, and the spread that chance alone
    gives rates of so few documents is taken off, which leaves the hosts' own.
    Hosts that differ by no more than chance, hosts of one page each and a
    single host give a strong prior, so none stands out. Documents without a
    host form none.
    """
    # one row per host: the counts are combined before they are shuffled
    counts = measures.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    )
    n = F.col("documents").cast("double")
    moments = counts.agg(
        (F.count(F.lit(1)) - 1).alias("others"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("spread_documents"),
        *[(F.sum(r) / F.sum(n)).alias(f"{r}_mean") for r in RULES],
        *[(F.sum(F.col(r) * F.col(r) / n) - F.sum(r) * F.sum(r) / F.sum(n)).alias(f"{r}_spread") for r in RULES],
    )
    rates = counts.join(F.broadcast(moments))  # one row
    for r in RULES:
        # how alike documents of one host are: 0 if hosts differ by chance only, 1 if each fails as a whole
        alike = f"try_divide(try_divide({r}_spread, {r}_mean * (1 - {r}_mean)) - others, spread_documents - others)"
        strength = F.expr(
            f"CASE WHEN {alike} > 0 THEN least(greatest(1 / {alike} - 1, {WEAKEST_PRIOR}D), {STRONGEST_PRIOR}D) ELSE {STRONGEST_PRIOR}D END"
        )
        rates = rates.withColumn(f"{r}_rate", (F.col(r) + F.col(f"{r}_mean") * strength) / (F.col("documents") + strength))
    return rates.select(
        "host",
        "documents",
        *[f"{r}_rate" for r in RULES],
        (F.greatest(*[F.col(f"{r}_rate") for r in RULES]) > WORST_HOST_RATE).alias("host_rejected"),
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document: (doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, host,
    host_rejected).

    A document fails on its own when it has under twenty words or when more
    than 30% of them lie in repeated windows; else its host decides. Documents
    without a host (null source) are judged on their own. Repeated rows count
    as documents and are all returned; other columns are ignored.
    """
    measures = saved(document_measures(docs), "host-rules")
    verdicts = host_rates(measures).select("host", "host_rejected")
    failed = F.expr(f"({RULES['too_short']}) OR ({RULES['repetitive']})")
    rejected = F.coalesce(F.col("host_rejected"), F.lit(False))
    return measures.join(verdicts, "host", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~rejected).alias("kept"),
        "host",
        rejected.alias("host_rejected"),
    )


def corpus_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its own and its host's quality."""
    return judge_documents(read_corpus(spark, data_dir))
