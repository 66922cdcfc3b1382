"""Exact de-duplication through an exchange of compressed fingerprints.

Most documents have no copy, so moving their texts to find that out is waste.
Documents are numbered in shards. Each shard sorts its 64-bit fingerprints and
sends every range of them, Golomb-coded, to the owner of the range; the owner
answers with a bitmap of those that another shard has too. Only documents whose
fingerprint is repeated then send their texts, which are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.llm.common import WHITE_SPACE, read_corpus, saved, text_or_empty

# Documents in a shard, and fingerprints that one owner compares at a time.
SHARD_BITS = 18
OWNED_FINGERPRINTS = 2_000_000
# Bits that mark wanted keys (4 MB), and the power of two of them in one of Spark's bitmaps.
MARKS = 1 << 25
BLOCK_BITS = 15


def normalised(text: Column) -> Column:
    """The text without ASCII white space; texts are copies if equal in this."""
    return F.regexp_replace(text, WHITE_SPACE, "")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted distinct unsigned integers by their gaps.

    A gap is split by a power of two near the mean gap: the quotients are
    written in unary, the remainders in ``bits`` bits each. Returns (bits,
    quotients, remainders).
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values)
    bits = max(0, mean.bit_length() - 1)
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(bits, dtype=np.uint64)
    remainders = (gaps[:, None] >> places & np.uint64(1)).astype(np.uint8)
    return bits, np.packbits(unary).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(count: int, bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``count`` integers that were coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    low = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * bits).reshape(count, bits)
    for place in range(bits):
        gaps |= low[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The rows of (row, shard, fingerprint) whose fingerprint some other row has: (row)."""
    owners = max(1, -(-prints.count() // OWNED_FINGERPRINTS))
    span = (1 << 64) // owners + 1

    def send(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(shard["fingerprint"].to_numpy().view(np.uint64))
        number = shard["shard"].iloc[0]
        bounds = [np.searchsorted(values, np.uint64(min(o * span, (1 << 64) - 1))) for o in range(owners)] + [len(values)]
        blocks = []
        for owner in range(owners):
            part = values[bounds[owner] : bounds[owner + 1]]
            if len(part):
                blocks.append((owner, number, len(part), *golomb_encode(part - np.uint64(owner * span))))
        return pd.DataFrame(blocks, columns=["owner", "shard", "count", "bits", "quotients", "remainders"])

    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        parts = [golomb_decode(b.count_, b.bits, b.quotients, b.remainders) for b in blocks.rename(columns={"count": "count_"}).itertuples()]
        distinct, inverse, seen = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        flags = np.split(seen[inverse] > 1, np.cumsum([len(p) for p in parts])[:-1])
        return pd.DataFrame({"owner": blocks["owner"], "shard": blocks["shard"], "count": blocks["count"], "bitmap": [np.packbits(f).tobytes() for f in flags]})

    def mark(shard: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values, inverse, seen = np.unique(shard["fingerprint"].to_numpy().view(np.uint64), return_inverse=True, return_counts=True)
        elsewhere = np.concatenate(
            [np.unpackbits(np.frombuffer(a.bitmap, np.uint8), count=a.number) for a in answers.rename(columns={"count": "number"}).sort_values("owner").itertuples()]
        )
        return shard.loc[(elsewhere.astype(bool) | (seen > 1))[inverse], ["row"]]

    blocks = prints.groupBy("shard").applyInPandas(
        send, "owner long, shard long, count long, bits long, quotients binary, remainders binary"
    )
    answers = blocks.groupBy("owner").applyInPandas(compare, "owner long, shard long, count long, bitmap binary")
    return prints.groupBy("shard").cogroup(answers.groupBy("shard")).applyInPandas(mark, "row long")


def marked_rows(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose key is in ``wanted``, and a few others.

    The wanted keys are marked in a bitmap of fixed size that every task gets, so
    that a join by key needn't move the rest, however large the tables are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    block, bit = F.shiftright(place, BLOCK_BITS), place.bitwiseAND((1 << BLOCK_BITS) - 1)
    marks = wanted.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(marks), block == F.col("_block")).where(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1)
    return found.select(*rows.columns)


def group_copies(docs: DataFrame) -> DataFrame:
    """Find the copies of every document: (doc_id, keep_id, group_size, kept,
    text_sha256).

    Texts are copies when equal without ASCII white space; null counts as
    empty, and empty texts are copies of each other. Of each group the longest
    original text stays, then the smallest doc_id, rows without one last. Just
    one row of a group is kept, also where rows repeat doc_id and text. A
    doc_id may be of any type that has an order; other columns are ignored.
    """
    text = text_or_empty()
    numbered = saved(
        docs.select(
            "doc_id",
            F.length(text).alias("length"),
            F.sha2(normalised(text), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "exact-dedup-fingerprints",
    )
    prints = numbered.select("row", F.shiftright("row", SHARD_BITS).alias("shard"), F.xxhash64("text_sha256").alias("fingerprint"))
    suspects = saved(numbered.join(repeated_fingerprints(prints), "row"), "exact-dedup-suspects")
    same_id = F.col("doc_id").eqNullSafe(F.col("suspect"))
    texts = marked_rows(docs.select("doc_id", text.alias("text")), suspects.select("doc_id"), "doc_id").join(
        # as an inner join, for Spark would do a semi join first and so move all texts
        suspects.select(F.col("doc_id").alias("suspect")).distinct(), same_id
    ).select("text")
    # Equal texts meet here in full; copies are combined before they are sent.
    equal = (
        texts.groupBy(normalised(F.col("text")).alias("same"))
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("same", 256).alias("sha"), "group_size")
    )
    preference = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    stays = suspects.groupBy(F.col("text_sha256").alias("sha")).agg(F.min_by(F.struct("doc_id", "row"), preference).alias("stays"))
    groups = equal.join(stays, "sha").select("sha", "group_size", F.col("stays.doc_id").alias("keep_id"), F.col("stays.row").alias("keep_row"))
    return numbered.join(groups, F.col("text_sha256") == F.col("sha"), "left").select(
        "doc_id",
        F.when(F.col("sha").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("sha").isNull() | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def corpus_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies in the whole corpus."""
    return group_copies(read_corpus(spark, data_dir))
