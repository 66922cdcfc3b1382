"""The prefix tree of conversations: which openings they share, and how much
text a store or a cache saves that keeps each shared turn once.

A turn becomes a pair of hashes, a conversation the list of its turns' pairs.
Equal conversations are counted first, then the different ones are dealt into
shards by ranges of their lists. In a shard the lists form padded matrices of a
few turns' width. They are sorted column by column, and wherever a column, or one
before it, differs from the row above, a node starts. Everything known of a node
is a sum or minimum over the rows from its start to the next, one pass for each
depth.

A shard also gets the last row before it and the first one after it, without
weight, so that each node starts in one shard only. Nodes which these rows share
go on in another shard; they come out in parts and are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeat.llm.common import read_corpus, saved, text_or_empty

# Turns in a padded matrix, and on average in a shard.
WIDTH = 16
TURNS_IN_SHARD = 200_000
# Fills up short rows; no turn has it, as the first hash of a turn is odd.
PAD = np.iinfo(np.int64).min
NOBODY = np.iinfo(np.int64).max
MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = (
    "high long, low long, parent_high long, parent_low long, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, parted boolean, parent_parted boolean"
)


def as_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, chars): two hashes and the length of every turn, in order."""
    role, text = text_or_empty("role"), text_or_empty("text")
    turn = F.struct(
        "turn",
        F.xxhash64(role, text).bitwiseOR(F.lit(1)).alias("high"),
        F.xxhash64(F.lit(1), role, text).alias("low"),
        F.length(text).cast("long").alias("chars"),
    )
    ordered = F.sort_array(F.collect_list("turn"))
    found = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    found = found.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(t["high"], t["low"]))).alias("ids"),
        F.transform("turns", lambda t: t["chars"]).alias("chars"),
    )
    if conversations is None:
        return found
    everyone = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = F.array().cast("array<long>")
    return everyone.join(found, "conv_id", "full").select("conv_id", F.coalesce("ids", none).alias("ids"), F.coalesce("chars", none).alias("chars"))


def digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read ids sorted by sequence and value, and give for each sequence its
    first id and the SHA-256 of all, joined by commas. However many there are,
    only the running hash is kept."""
    sequence, first, running = None, None, None
    for batch in batches:
        done = []
        for high, low, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if (high, low) == sequence:
                running.update(b",%d" % conv_id)
                continue
            if sequence is not None:
                done.append((first, running.hexdigest()))
            sequence, first, running = (high, low), conv_id, hashlib.sha256(b"%d" % conv_id)
        yield digests(done)
    if sequence is not None:
        yield digests([(first, running.hexdigest())])


def digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    first, digest = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(digest, pa.string())], names=["first_id", "ends_sha256"])


def padded(ids: np.ndarray, first: np.ndarray, length: np.ndarray, rows: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray]:
    """Turns ``begin`` to ``begin + WIDTH`` of the given rows as a matrix, and which of its places are turns."""
    column = begin + np.arange(WIDTH)
    real = column < length[rows, None]
    out = np.full((len(rows), WIDTH, 2), PAD)
    out[real] = ids[(first[rows, None] + column)[real]]
    return out, real


def sorted_rows(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The rows in the order of their turns. The last columns are sorted first;
    rows that don't reach them keep their place before those that do."""
    order = np.arange(len(length))
    for begin in reversed(range(0, length.max(initial=0), WIDTH)):
        reaches = length[order] > begin
        rows = order[reaches]
        matrix, _ = padded(ids, first, length, rows, begin)
        order = np.concatenate([order[~reaches], rows[np.lexsort(matrix.reshape(len(rows), -1).T[::-1])]])
    return order


def node_starts(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For every turn of sorted rows, whether it starts a node: whether it or a
    turn before it differs from the row above."""
    starts = np.zeros(len(ids), bool)
    changed = np.zeros(len(length), bool)
    for begin in range(0, length.max(initial=0), WIDTH):
        rows = np.flatnonzero(length > begin)
        matrix, real = padded(ids, first, length, rows, begin)
        differs = np.ones((len(rows), WIDTH), bool)
        differs[1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        # a row whose upper neighbour doesn't reach these columns differs from it
        differs[:, 0] |= changed[rows] | (np.diff(rows, prepend=-2) != 1)
        differs = np.logical_or.accumulate(differs, axis=1)
        starts[(first[rows, None] + begin + np.arange(WIDTH))[real]] = differs[real]
        changed[rows] = differs[:, -1]
    return starts


def from_here(values: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For every turn the sum of ``values`` from it to the end of its row."""
    total = np.append(0, np.cumsum(values))
    return np.repeat(total[first + length], length) - total[:-1]


def shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of a shard, with what its rows add to them."""
    flat = shard["ids"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    chars = shard["chars"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    length = shard["depth"].to_numpy()
    first = np.cumsum(length) - length
    order = sorted_rows(flat, first, length)

    places = np.repeat(first[order] - (np.cumsum(length[order]) - length[order]), length[order]) + np.arange(len(flat))
    ids, chars, length = flat[places], chars[places], length[order]
    first = np.cumsum(length) - length
    weight, member = shard["n"].to_numpy()[order], shard["conv_id"].to_numpy()[order]
    digest = shard["ends_sha256"].to_numpy()[order]
    guest = weight == 0

    starts = node_starts(ids, first, length)
    of_row = np.repeat(np.arange(len(length)), length)
    shared = np.bincount(of_row, weights=~starts, minlength=len(length)).astype(np.int64)
    # a row ends in a leaf unless the next one goes on from its end
    leaf = np.append(shared[1:] != length[:-1], True) & ~guest
    text = from_here(chars, first, length) * weight[of_row] - from_here(np.where(starts, chars, 0), first, length) * ~guest[of_row]

    def at(values: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
        """Values of the rows' turns at a depth, 0 where they have ended."""
        out = np.zeros(len(rows), values.dtype)
        reaches = length[rows] >= depth
        out[reaches] = values[first[rows[reaches]] + depth - 1]
        return out

    parts = []
    key = np.zeros((len(length), 2), np.uint64)
    parent_member, parent_parted = np.full(len(length), NOBODY), np.zeros(len(length), bool)
    for depth in range(length.max(initial=0) + 1):
        rows = np.flatnonzero(length >= depth)
        start = np.flatnonzero(at(starts, rows, depth)) if depth else np.zeros(1, np.int64)
        top, size = rows[start], np.diff(start, append=len(rows))
        above = key[top]
        if depth:
            key[rows] = (key[rows] ^ ids[first[rows] + depth - 1].view(np.uint64)) * MIX
            key[rows] ^= key[rows] >> np.uint64(29)
        total = lambda values: np.add.reduceat(values.astype(np.int64), start)
        members, parted = np.minimum.reduceat(member[rows], start), total(guest[rows]) > 0
        ends = np.where(length[top] == depth, digest[top], None)
        columns = [
            *key[top].view(np.int64).T, *above.view(np.int64).T, np.full(len(top), depth), members, parent_member[top],
            total(weight[rows]), total(at(starts, rows, depth + 1) & ~guest[rows]), total(leaf[rows]),
            total(at(text, rows, max(depth, 1))), ends, parted, parent_parted[top],
        ]
        own = total(~guest[rows]) > 0
        parts.append([c[own] for c in columns])
        parent_member[rows], parent_parted[rows] = np.repeat(members, size), np.repeat(parted, size)
    names = [field.split()[0] for field in NODE.split(", ")]
    kinds = {"string": pa.string(), "boolean": pa.bool_(), "long": pa.int64()}
    columns = [np.concatenate(c) for c in zip(*parts)]
    return pa.table({n: pa.array(c, kinds[f.split()[1]]) for n, c, f in zip(names, columns, NODE.split(", "))})


def with_neighbours(sharded: DataFrame) -> DataFrame:
    """Add to each shard the last row before it and the first one after it, without weight."""
    edges = sharded.groupBy("shard").agg(F.min(F.struct("ids", "chars")).alias("least"), F.max(F.struct("ids", "chars")).alias("most"))
    # one row for each shard
    order = Window.orderBy("shard")
    around = edges.select("shard", F.array(F.lag("most").over(order), F.lead("least").over(order)).alias("around"))
    around = around.select("shard", F.explode("around").alias("row"))
    guests = around.where("row IS NOT NULL").select(
        "shard", "row.ids", "row.chars", F.lit(NOBODY).alias("conv_id"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("ends_sha256")
    )
    return sharded.unionByName(guests).withColumn("depth", F.size("chars").cast("long"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of all conversations in ``turns`` (conv_id, turn, role, text).

    One row for each different sequence of a conversation's first turns, from
    the empty one at depth 0: conv_id, the smallest id of a conversation that
    starts so; depth; parent_conv_id, the same of the node above (null at the
    root); n_convs, the conversations that start so; n_children; n_leaves, the
    nodes below it, itself included, without children; saved_tokens, the code
    points that need not be stored again in it and below it; ends_sha256, the
    SHA-256 of the ascending ids, joined by commas, of the conversations that
    end here.

    Turns are ordered by number, missing numbers first; turns with the same
    number come in a fixed order of their own. Missing roles and texts count as
    empty, repeated rows are turns of their own, and turns without a conv_id are
    ignored. ``conversations`` may name conversations without any turn, which
    end at the root. No conversations give no rows. Other columns are ignored.
    """
    sequences = saved(as_sequences(turns, conversations), "trie-sequences")
    named = sequences.select(F.xxhash64("ids").alias("high"), F.xxhash64(F.lit(1), "ids").alias("low"), "conv_id")
    ends = named.repartition("high", "low").sortWithinPartitions("high", "low", "conv_id").mapInArrow(digest_members, "first_id long, ends_sha256 string")
    different = sequences.groupBy("ids", "chars").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    different = saved(different.join(ends, F.col("conv_id") == F.col("first_id")).drop("first_id"), "trie-different")
    n_turns = different.agg(F.coalesce(F.sum(F.size("chars")), F.lit(0))).first()[0]
    ranges = different.repartitionByRange(1 + n_turns // TURNS_IN_SHARD, "ids").withColumn("shard", F.spark_partition_id())
    sharded = saved(ranges, "trie-shards")
    nodes = saved(with_neighbours(sharded).groupBy("shard").applyInArrow(shard_nodes, NODE), "trie-nodes")

    key = ["high", "low", "depth"]
    joined = nodes.where("parted").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in COUNTS],
        *[F.max(c).alias(c) for c in ("ends_sha256", "parent_high", "parent_low")],
    )
    joined = saved(joined, "trie-joined")
    above = joined.select(*[F.col(c).alias(f"above_{c}") for c in (*key, "conv_id")])
    columns = ["depth", "conv_id", *COUNTS, "ends_sha256"]
    below = nodes.where("parent_parted AND NOT parted").select(*columns, "parent_high", "parent_low").unionByName(joined.drop("high", "low"))
    match = [F.col("parent_high") == F.col("above_high"), F.col("parent_low") == F.col("above_low"), F.col("depth") == F.col("above_depth") + 1]
    below = below.join(above, match, "left").select(*columns, F.col("above_conv_id").alias("parent_conv_id"))
    whole = nodes.where("NOT parted AND NOT parent_parted").select(*columns, F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"))
    return whole.unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def corpus_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of all conversations as they are."""
    return build_trie(read_corpus(spark, data_dir, "conversations"))
