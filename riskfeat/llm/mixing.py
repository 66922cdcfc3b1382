"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order, served twice
over if need be. A document's virtual finish time is the number of words its
source has given once it is through, divided by the source's target, so all
sources reach their targets at the same virtual time. Documents are taken in
the order of finish times until the total budget is spent.

Running sums never put a source into one task: the shuffled order is cut into
slices, more of them the more documents there are, whose totals are added up
first. Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeat.llm.common import WORD, read_corpus, saved, text_or_empty

# Weights of the sources in name order, repeating.
WEIGHTS = (3, 1, 2)
# Words to take for each word there is, and how often a document may be taken.
BUDGET = 1.5
MOST_PASSES = 2
# Documents of the shuffled order in a slice, about.
SLICE_DOCUMENTS = 50_000
# Slices of virtual time in each narrowing step.
SLICES = 1024
# Documents among which the end of the budget is found by a plain sort.
SORTED_AT_ONCE = 10_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words to take from each source: (source, source_size, target).

    The budget is shared by weight; a source stops at twice its size, and what
    it leaves goes to the others by weight. In the order of size for weight the
    full sources come first, so one pass finds where the rest begins. One row
    per source is all that is sorted.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = totals.select("*", F.get(weights, place % len(WEIGHTS)).alias("weight")).select(
        "*", (MOST_PASSES * F.col("source_size")).cast("double").alias("most")
    )
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rest = weighed.select(
        "*",
        (BUDGET * F.sum("source_size").over(everything)).alias("budget"),
        (F.sum("most").over(fullest.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most")).alias("given"),
        F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)).alias("weight_left"),
    ).select("*", ((F.col("budget") - F.col("given")) / F.col("weight_left")).alias("per_weight"))
    level = F.max(F.when(F.col("per_weight") * F.col("weight") <= F.col("most"), F.col("per_weight"))).over(everything)
    return rest.select("source", "source_size", F.least(F.col("most"), level * F.col("weight")).alias("target"))


def queue_documents(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add each document's virtual finish time on the first pass, and the
    virtual time a whole pass over its source takes."""
    bits = max(10, (sizes.count() // SLICE_DOCUMENTS).bit_length())
    # the text's hash tells rows apart that share an id or have none
    shuffled = sizes.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "text_hash")).withColumn("slice", F.shiftrightunsigned("turn", 64 - bits))
    slices = shuffled.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(
        F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = shuffled.withColumn("so_far", F.sum("size").over(inside))
    joined = placed.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    by = targets.withColumnRenamed("source", "from")
    return joined.join(by, F.col("source").eqNullSafe(F.col("from"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.try_divide(F.col("before") + F.col("so_far"), F.col("target")).alias("finish"),
        F.try_divide(F.col("source_size"), F.col("target")).alias("pass_time"),
    )


def end_of_budget(queued: DataFrame, budget: float) -> float:
    """The virtual time at which the documents finished so far fill the budget.

    Time is cut into equal slices, the slice in which the budget ends is cut
    again, and so on until few documents are left to sort.
    """
    served = queued.where("size > 0").select(
        "size", F.explode(F.array(*[F.col("finish") + n * F.col("pass_time") for n in range(MOST_PASSES)])).alias("finish")
    )
    low, high, spent = 0.0, 2.0, 0
    while True:
        width = (high - low) / SLICES
        inside = served.where((F.col("finish") > low) & (F.col("finish") <= high))
        slices = inside.groupBy(F.ceil((F.col("finish") - low) / width).alias("slice")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")
        )
        for row in sorted(slices.collect()):  # at most SLICES + 1 rows
            if spent + row["size"] > budget:
                break
            spent += row["size"]
        else:
            return high
        low, high = low + (row["slice"] - 1) * width, low + row["slice"] * width
        if row["documents"] <= SORTED_AT_ONCE or width < 1e-12:
            break
    last = served.where((F.col("finish") > low) & (F.col("finish") <= high)).groupBy("finish").agg(F.sum("size").alias("size"))
    running = last.select("finish", F.sum("size").over(Window.orderBy("finish")).alias("running"))
    return running.where(F.col("running") + spent <= budget).agg(F.max("finish")).first()[0] or low


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How much the mix takes of every document: (doc_id, size, source_size,
    target, taken, copies).

    ``size`` is the number of words, ``taken`` is ``copies`` times that, with 0,
    1 or 2 copies. Documents are taken whole: the one a source is serving when
    the budget ends is taken if at least half of it was served. A null source
    is a source of its own, the last in name order; a null text has no words
    and is never taken. Rows that repeat a doc_id are documents of their own.
    The same rows and seed give the same mix, also where ids repeat or lack.
    """
    sizes = saved(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(text_or_empty()).alias("text_hash"),
        ),
        "mix-sizes",
    )
    targets = saved(source_targets(sizes), "mix-targets")
    queued = saved(queue_documents(sizes, targets, seed), "mix-queue")
    budget = BUDGET * (targets.agg(F.sum("source_size")).first()[0] or 0)
    end = end_of_budget(queued, budget)
    half = F.try_divide(F.col("size"), 2 * F.col("target"))
    copies = sum((F.col("finish") + n * F.col("pass_time") - half <= end).cast("int") for n in range(MOST_PASSES))
    return queued.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0)).select(
        "doc_id",
        "size",
        "source_size",
        F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of the whole corpus."""
    return mix_sources(read_corpus(spark, data_dir))
