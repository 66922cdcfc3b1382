"""From raw documents to token ids for training.

Each stage takes all documents the one before it kept and is written before the
next one reads it: poor documents go, then exact and near copies, the sources
are mixed to their weights, and the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.llm.bpe import encode_documents
from riskfeat.llm.common import read_corpus, saved
from riskfeat.llm.exact_dedup import group_copies
from riskfeat.llm.mixing import mix_sources
from riskfeat.llm.near_dedup import group_near_copies
from riskfeat.llm.quality import score_quality
from riskfeat.operators.ranking import with_position


def with_keys(docs: DataFrame) -> DataFrame:
    """(key, row): the rows as structs, each with a key that no other row has
    and that sorts as doc_id does, rows without one last.

    Where every row has a doc_id of its own, that is the key. Otherwise it is
    the row's position, written with the rows so that it stays the same. The
    structs keep the names of the rows' columns apart from those used here.
    """
    rows = docs.select(F.struct("*").alias("row"))
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return rows.select(F.col("row.doc_id").alias("key"), "row")
    order = [F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.xxhash64("row"), F.monotonically_increasing_id()]
    return saved(with_position(rows, order, "key"), "pipeline-keys")


def by_key(keyed: DataFrame) -> DataFrame:
    """The documents with their keys for doc_ids, for an operator to judge."""
    return keyed.select(F.col("key").alias("doc_id"), "row.text", "row.source")


def without(keyed: DataFrame, dropped: DataFrame, name: str = "doc_id") -> DataFrame:
    """The rows whose key isn't in the column ``name`` of ``dropped``. The
    dropped ones are the fewer, so Spark can often send just their keys around."""
    gone = dropped.select(F.col(name).alias("dropped_key"))
    return keyed.join(gone, F.col("key") == F.col("dropped_key"), "left_anti").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null and empty
    texts get the share of good labels as their score; each row is judged on
    its own, so repeated rows stay or go together."""
    keyed = with_keys(docs)
    scored = score_quality(keyed.select("key", "row.doc_id", "row.text"), read_corpus(spark, sf_dir, "labels"), "key")
    return without(keyed, scored.where("predicted = 0"), "key")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: the longest original, then
    the smallest doc_id. Null and empty texts form one group."""
    keyed = with_keys(docs)
    return without(keyed, group_copies(by_key(keyed)).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts. Texts too short to compare
    are similar to equal ones only."""
    keyed = with_keys(docs)
    return without(keyed, group_near_copies(by_key(keyed)).where("NOT kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every row as often as the mix wants it: never, once or twice. Null
    texts and texts without words are never taken; rows without a source are a
    source of their own."""
    keyed = with_keys(docs)
    taken = mix_sources(by_key(keyed)).where("copies > 0").select(F.col("doc_id").alias("taken_key"), "copies")
    times = keyed.join(taken, F.col("key") == F.col("taken_key"))
    return times.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: (doc_id, ids). A text that the mix took
    twice is encoded twice."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
