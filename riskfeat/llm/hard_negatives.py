"""Mining hard negatives: for an anchor and a similar row of its own label, the
rows of other labels that come close to it without being as similar.

Scores are integer inner products, so that order and ties are the same on every
machine. The anchors are compared with all rows in blocks, and a block only
passes on what can be in the result: each anchor's best rows of its label first,
then, once these are known, the best rows below each of them.

What is left is sorted by (anchor, descending score, id) within the partitions
of one shuffle by anchor, and read as a stream: a positive opens a window of
scores below its own, the rows of other labels that follow fill it, and at most
one window for each positive is in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeat.llm.common import saved

POSITIVES = 5
NEGATIVES = 3
# A negative has from 50 to 95 percent of the positive's score.
LEAST_PERCENT = 50
MOST_PERCENT = 95
# Steps in which components are counted.
STEPS = 256
# Rows and anchors compared in one task.
ROWS_IN_BLOCK = 2_048
ANCHORS_IN_BLOCK = 2_048
# Whole numbers are exact as doubles below this.
EXACT = 2.0**53
NONE = np.iinfo(np.int64).min


def prepared(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """(vec_id, label, vector, anchor), one row for each vec_id, components as whole numbers."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    row = F.struct(F.col("label").cast("long").alias("label"), steps.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products, exact: as doubles where these hold them."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    return anchors.astype(float) @ rows.T.astype(float) if largest < EXACT else anchors @ rows.T


def first_of_each(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places (anchor, row) of each anchor's ``k`` highest allowed scores,
    the earlier row first among equals."""
    open_scores = np.where(allowed, scores, NONE)
    least = np.partition(open_scores, -k, axis=1)[:, -k] if k < scores.shape[1] else np.full(len(scores), NONE)
    anchor, row = np.nonzero(allowed & (open_scores >= least[:, None]))
    order = np.lexsort((row, -scores[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[rank < k], row[rank < k]


def column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def matrix(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def pairs(anchors: pa.Table, rows: pa.Table, scores: np.ndarray, anchor: np.ndarray, row: np.ndarray) -> pa.Table:
    found = (column(anchors, "vec_id")[anchor], column(rows, "vec_id")[row], scores[anchor, row].astype(np.int64))
    return pa.table(dict(zip(("anchor_id", "vec_id", "score"), found)))


PAIRS = "anchor_id long, vec_id long, score long"


def compared(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int, find) -> DataFrame:
    """``find`` applied to every block of anchors with every block of rows."""
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("rows_in", every(row_blocks)).withColumn("anchors_in", block(anchor_blocks))
    right = rows.withColumn("anchors_in", every(anchor_blocks)).withColumn("rows_in", block(row_blocks))
    # one number for a pair of blocks
    cell = (F.col("rows_in") * anchor_blocks + F.col("anchors_in")).cast("long")
    left, right = (side.withColumn("cell", cell).groupBy("cell") for side in (left, right))
    return left.cogroup(right).applyInArrow(find, PAIRS)


def best_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """Each anchor's most similar rows of its label in this block."""
    if not anchors.num_rows or not rows.num_rows:
        return pa.table({n: pa.array([], pa.int64()) for n in ("anchor_id", "vec_id", "score")})
    rows = rows.sort_by("vec_id")
    scores = products(matrix(anchors, "vector"), matrix(rows, "vector"))
    same = column(anchors, "label")[:, None] == column(rows, "label")
    other = column(anchors, "vec_id")[:, None] != column(rows, "vec_id")
    return pairs(anchors, rows, scores, *first_of_each(scores, same & other, POSITIVES))


def best_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """For each anchor and positive, the first rows of other labels in this
    block that its window takes; a row that several windows take comes once."""
    if not anchors.num_rows or not rows.num_rows:
        return pa.table({n: pa.array([], pa.int64()) for n in ("anchor_id", "vec_id", "score")})
    rows = rows.sort_by("vec_id")
    scores = products(matrix(anchors, "vector"), matrix(rows, "vector"))
    differs = column(anchors, "label")[:, None] != column(rows, "label")
    found = []
    for positive in matrix(anchors, "positive_scores").T:
        # whole bounds of the window; a missing positive takes nothing
        least, most = -(-positive * LEAST_PERCENT // 100), positive * MOST_PERCENT // 100
        taken = differs & (scores >= least[:, None]) & (scores <= most[:, None]) & (positive >= 0)[:, None]
        anchor, row = first_of_each(scores, taken, NEGATIVES)
        found.append(anchor * rows.num_rows + row)
    places = np.unique(np.concatenate(found))
    return pairs(anchors, rows, scores, places // rows.num_rows, places % rows.num_rows)


def fill_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by anchor and descending score, and give each positive
    the first negatives within its window."""
    anchor, windows = None, []
    for batch in batches:
        filled = []
        for anchor_id, negative, vec_id, score in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "negative", "vec_id", "score"))):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not negative:
                windows.append([vec_id, score, 0])
                continue
            for window in windows:
                positive_id, positive_score, rank = window
                if rank < NEGATIVES and LEAST_PERCENT * positive_score <= 100 * score <= MOST_PERCENT * positive_score:
                    window[2] = rank + 1
                    filled.append((anchor, positive_id, rank + 1, vec_id, positive_score, score))
        columns = list(zip(*filled)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds, among all rows
    of (vec_id, embedding, label): (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score).

    An anchor's positives are the five most similar other rows of its label, or
    all if there are fewer. Each gets the three most similar rows of other
    labels whose score is between 50 and 95 percent of its own, or fewer. Equal
    scores are ordered by vec_id.

    Rows without a vec_id, a label or a vector, or with a component that is null
    or not finite, take no part. Repeated rows count once; of different rows with
    one vec_id, the one with the smallest label, then vector, counts. Shorter
    vectors are filled up with zeros. Other columns are ignored.
    """
    kept = saved(prepared(rows, is_anchor), "negatives-rows")
    n, n_anchors, width = kept.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(width, 1)) - F.size("vector")))
    kept = kept.withColumn("vector", filled)
    blocks = (1 + n // ROWS_IN_BLOCK, 1 + n_anchors // ANCHORS_IN_BLOCK)
    everything, anchors = kept.select("vec_id", "label", "vector"), kept.where("anchor").select("vec_id", "label", "vector")

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = compared(everything, anchors, *blocks, best_positives).withColumn("place", F.row_number().over(order))
    positives = saved(positives.where(F.col("place") <= POSITIVES).drop("place"), "negatives-positives")
    # always as many scores, -1 for a missing one
    scores = F.slice(F.concat(F.collect_list("score"), F.array_repeat(F.lit(-1).cast("long"), POSITIVES)), 1, POSITIVES)
    of_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("positive_scores"))
    known = saved(anchors.join(of_anchor, "vec_id"), "negatives-anchors")
    negatives = compared(everything, known, *blocks, best_negatives)

    found = positives.withColumn("negative", F.lit(False)).unionByName(negatives.withColumn("negative", F.lit(True)))
    streamed = found.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return streamed.mapInArrow(
        fill_windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
