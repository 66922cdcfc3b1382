"""Removing repeated passages: every byte inside a 100-byte string that the
corpus has earlier.

Equal 100-byte strings have the same smallest 32-byte string in them. It is the
anchor under which they meet: all windows with the same anchor form a segment,
and only segments whose anchor occurs elsewhere are looked at again. Segments
are dealt into tasks by anchor, equal ones once. An anchor with too many
different segments for a task, as at the edges of a very common passage, has its
windows compared one by one instead, spread over all tasks.

In a task, segments form shards. Each shard has its suffixes in order and a
Burrows-Wheeler transform over symbols of ten bytes. The transforms are merged
by refining an interleave of the shards: a pass deals every shard's symbols out
along the interleave and moves each entry to its symbol, which orders the merged
suffixes by ten more bytes, without sorting them anew. Where symbols or earlier
blocks part, common prefixes end; after ten passes the blocks are the intervals
of suffixes that share 100 bytes, and the earliest of each is the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.llm.common import read_corpus, saved, text_or_empty

SHORTEST = 100
ANCHOR_BYTES = 32
REACH = SHORTEST - ANCHOR_BYTES + 1
SYMBOL_BYTES = 10
PASSES = SHORTEST // SYMBOL_BYTES
# Bytes of a text looked at together, segments merged in a task at a time (which takes 100 MB) and in a shard.
PIECE = 1 << 20
SEGMENTS_PER_TASK = 5_000
SEGMENTS_PER_SHARD = 1_000
# Different segments of one anchor that a task takes; of more, single windows are compared.
SEGMENTS_PER_ANCHOR = 1_000
MIX = np.uint64(0x9E3779B97F4A7C15)
# What is known of a segment whose bytes are wanted.
WANTED = ("anchor", "digest", "start", "windows", "crowded")


def rolled(text: np.ndarray, length: int, hashed: np.ndarray | None = None, step: int = 1) -> np.ndarray:
    """Rolling sums over all strings of ``length`` bytes, a power of two, going on
    from those over ``step`` bytes if there are any."""
    hashed = (text.astype(np.uint64) + np.uint64(1)) * MIX if hashed is None else hashed
    while step < length:
        hashed = (hashed[:-step] ^ hashed[:-step] >> np.uint64(31)) * np.uint64(2 * step + 0x5851F42D) + hashed[step:]
        step *= 2
    return hashed


def mixed(hashed: np.ndarray) -> np.ndarray:
    """Hashes from rolling sums."""
    return (hashed ^ hashed >> np.uint64(32)) * MIX


def anchors(strings: np.ndarray) -> np.ndarray:
    """For each 100-byte window the place of its smallest anchor string, the
    leftmost among equals."""
    value, place = (strings >> np.uint64(32)).astype(np.uint32), np.arange(len(strings), dtype=np.int32)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        value = np.minimum(value[step:], value[:-step])
        width += step
    return place


def segments_of(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: (start, windows, anchor, digest)."""
    found = []
    for base in range(0, max(1, len(text) - SHORTEST + 1), PIECE):
        piece = text[base : base + PIECE + SHORTEST - 1]
        if len(piece) < SHORTEST:
            break
        sums = rolled(piece, ANCHOR_BYTES)
        strings = mixed(sums)
        place = anchors(strings)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        windows = np.diff(start, append=len(place))
        # two overlapping strings of 64 bytes cover a window, its first and last windows a segment
        halves = rolled(piece, 64, sums, ANCHOR_BYTES)
        window = lambda at: mixed(halves[at]) * np.uint64(3) ^ mixed(halves[at + SHORTEST - 64]) >> np.uint64(7)
        digest = (window(start) * MIX ^ window(start + windows - 1)) + windows.astype(np.uint64)
        found.append((start + base, windows, strings[place[start]].view(np.int64), digest.view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(4))


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable argsort of non-negative 32-bit integers, by halves: numpy sorts
    16-bit integers in linear time."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((values >> 16).astype(np.uint16)[order], kind="stable")]


def suffix_order(symbols: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Suffixes of one shard ordered by PASSES symbols, by doubling."""
    rank, depth, ahead = symbols, 1, following
    while depth < PASSES:
        pair = rank.astype(np.int64) << 32 | rank[ahead]
        _, rank = np.unique(pair, return_inverse=True)
        ahead, depth = ahead[ahead], 2 * depth
    return stable_order(rank)


def merge_transforms(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge Burrows-Wheeler transforms, given as symbols in suffix order.

    Returns the interleave (which shard each merged suffix comes from) and the
    block of each, equal for suffixes that share PASSES symbols.
    """
    interleave = np.repeat(np.arange(len(shards), dtype=np.int16), [len(s) for s in shards])
    symbols, block = np.concatenate(shards), np.zeros(len(interleave), np.int32)
    for _ in range(PASSES):
        dealt = np.empty_like(symbols)
        dealt[np.argsort(interleave, kind="stable")] = symbols
        moved = stable_order(dealt)
        interleave, parted = interleave[moved], np.diff(dealt[moved], prepend=-1) != 0
        block = np.cumsum(parted | (np.diff(block[moved], prepend=-1) != 0), dtype=np.int32)
    return interleave, block


def merged_blocks(contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte position of the joined segments, its block of suffixes
    that share 100 bytes. Also the start of each segment.

    A segment's places ten bytes apart form a ring, so that every suffix has a
    symbol before it; no window reaches over the end of its segment.
    """
    length = np.array([len(c) for c in contents])
    first = np.cumsum(length) - length
    joined = np.frombuffer(b"".join(contents) + bytes(SYMBOL_BYTES), np.uint8)
    symbols = np.zeros(len(joined) - SYMBOL_BYTES, np.int64)
    words = [sum(joined[k + j : len(symbols) + k + j].astype(np.int64) << 8 * (4 - j) for j in range(5)) for k in (0, 5)]
    _, high = np.unique(words[0], return_inverse=True)
    _, low = np.unique(words[1], return_inverse=True)
    _, symbols = np.unique(high.astype(np.int64) << 32 | low, return_inverse=True)
    symbols = symbols.astype(np.int32)
    owner = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(symbols)) - first[owner]
    following = np.where(place + SYMBOL_BYTES < length[owner], place + SYMBOL_BYTES, place % SYMBOL_BYTES) + first[owner]
    preceding = np.empty_like(following)
    preceding[following] = np.arange(len(following))
    bounds = [*first[::SEGMENTS_PER_SHARD], len(symbols)]
    orders = [suffix_order(symbols[a:b], following[a:b] - a) + a for a, b in zip(bounds, bounds[1:])]
    interleave, block = merge_transforms([symbols[preceding[order]] for order in orders])
    merged = np.empty(len(symbols), np.int64)
    merged[np.argsort(interleave, kind="stable")] = np.concatenate(orders)
    of_place = np.empty(len(symbols), np.int32)
    of_place[merged] = block
    return of_place, first


def texts_of(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text): the texts as bytes. ``version`` tells texts with
    the same doc_id apart and is equal for repeated rows."""
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).select("doc_id", F.xxhash64("text").alias("version"), "text")


def find_segments(docs: DataFrame) -> DataFrame:
    """(doc_id, version, start, windows, anchor, digest) for every text of 100 bytes or more."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [segments_of(np.frombuffer(text.as_py(), np.uint8)) for text in batch.column("text")]
            of = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
            columns = [pa.array(np.concatenate(c)) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
            names = [batch.column(c).take(pa.array(of)) for c in ("doc_id", "version")]
            yield pa.RecordBatch.from_arrays([*names, *columns], names=["doc_id", "version", "start", "windows", "anchor", "digest"])

    texts = texts_of(docs).where(f"doc_id IS NOT NULL AND length(text) >= {SHORTEST}")
    return texts.mapInArrow(cut, "doc_id long, version long, start long, windows long, anchor long, digest long")


def cut_segments(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Add the bytes of each segment, taken from where it occurs first."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, texts = batch.column("wanted"), batch.column("text").to_pylist()
            of, fields = wanted.value_parent_indices(), dict(zip(WANTED, wanted.flatten().flatten()))
            places = zip(*(c.to_pylist() for c in (of, fields["start"], fields["windows"])))
            content = pa.array([texts[i][s : s + w + SHORTEST - 1] for i, s, w in places], pa.binary())
            names = [batch.column(c).take(of) for c in ("doc_id", "version")]
            yield pa.RecordBatch.from_arrays([*fields.values(), *names, content], names=[*WANTED, "doc_id", "version", "content"])

    wanted = variants.groupBy("doc_id", "version").agg(F.collect_list(F.struct(*WANTED)).alias("wanted"))
    texts = texts_of(docs).join(wanted, ["doc_id", "version"])
    contents = texts.mapInArrow(cut, "anchor long, digest long, start long, windows long, crowded boolean, doc_id long, version long, content binary")
    # a repeated row gives its segments again
    return contents.dropDuplicates(["anchor", "digest"])


def judge_segments(segments: pd.DataFrame) -> pd.DataFrame:
    """Which windows of each segment's first occurrence occur earlier still:
    (anchor, digest, repeated)."""
    segments = segments.sort_values(["doc_id", "version", "start"], ignore_index=True)
    block, first = merged_blocks(list(segments["content"]))
    windows = segments["windows"].to_numpy()
    owner = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    own = block[first[owner] + offset]
    # segments are in corpus order, and so are the windows: the first of a block is the original
    _, originals = np.unique(own, return_index=True)
    repeated = np.ones(len(own), bool)
    repeated[originals] = False
    masks = np.split(repeated, np.cumsum(windows)[:-1])
    return segments[["anchor", "digest"]].assign(repeated=[np.packbits(m).tobytes() for m in masks])


def judge_windows(segments: DataFrame) -> DataFrame:
    """The same as ``judge_segments`` for any number of segments with one anchor.

    Windows meet by 128 bits of hash, whatever their anchor, and equal ones are
    combined before they are sent; the earliest is the original.
    """
    window = F.expr(f"substring(content, offset + 1, {SHORTEST})")
    windows = segments.select("doc_id", "version", "start", "content", F.explode(F.expr("sequence(0, CAST(windows AS int) - 1)")).alias("offset"))
    originals = (
        windows.select("doc_id", "version", "start", "offset", F.xxhash64(window).alias("high"), F.xxhash64(F.lit(1), window).alias("low"))
        .groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "version", "start", "offset")).alias("first"))
        .groupBy("first.doc_id", "first.version", "first.start")
        .agg(F.collect_list("first.offset").alias("originals"))
    )

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            masks = []
            for windows, originals in zip(rows["windows"], rows["originals"]):
                repeated = np.ones(windows, bool)
                if originals is not None:
                    repeated[originals] = False
                masks.append(np.packbits(repeated).tobytes())
            yield rows[["anchor", "digest"]].assign(repeated=masks)

    judged = segments.select("anchor", "digest", "doc_id", "version", "start", "windows").join(originals, ["doc_id", "version", "start"], "left")
    return judged.mapInPandas(mark, "anchor long, digest long, repeated binary")


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 100-byte string that starts earlier in
    the corpus, by doc_id and place: (doc_id, n_bytes, n_removed, n_spans,
    kept_sha256), with ``keep_text`` also ``kept_text``, the rest as bytes.

    Strings are judged on the input, overlaps count, matches never cross
    documents, and texts are UTF-8 bytes; null counts as empty. Rows that repeat
    both doc_id and text are one document, and each gets its result; different
    texts with the same doc_id are documents of their own. A document without a
    doc_id is left as it is. Other columns are ignored.
    """
    segments = find_segments(docs)
    shared = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    met = saved(segments.join(shared, "anchor").distinct(), "repeats-segments")
    first_of = F.min(F.struct("doc_id", "version", "start", "windows")).alias("first")
    variants = saved(met.groupBy("anchor", "digest").agg(first_of).select("anchor", "digest", "first.*"), "repeats-variants")
    # segments with the same anchor but other bytes around it may share some windows
    rivals = variants.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rivals = rivals.select("anchor", (F.col("n") > SEGMENTS_PER_ANCHOR).alias("crowded"))
    contents = saved(cut_segments(docs, variants.join(rivals, "anchor")), "repeats-contents")
    merged = contents.where("NOT crowded")
    tasks = max(1, -(-merged.count() // SEGMENTS_PER_TASK))
    judged = merged.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task")).applyInPandas(
        lambda rows: judge_segments(rows), "anchor long, digest long, repeated binary"
    )
    judged = saved(judged.unionByName(judge_windows(contents.where("crowded"))), "repeats-judged")
    firsts = variants.select("anchor", "digest", F.struct("doc_id", "version", "start").alias("first"))
    firsts = firsts.join(judged, ["anchor", "digest"], "left")
    # the first occurrence has its own windows judged, any other is a repeat throughout
    is_first = F.struct("doc_id", "version", "start") == F.col("first")
    found = (
        met.join(firsts, ["anchor", "digest"])
        .where(~is_first | F.col("repeated").isNotNull())
        .select("doc_id", "version", F.struct("start", "windows", F.when(is_first, F.col("repeated")).alias("repeated")).alias("found"))
    )
    by_document = found.groupBy("doc_id", "version").agg(F.collect_list("found").alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], batch.column("found")
            starts, windows, masks = found.flatten().flatten()
            begins, ends, whole = starts.to_numpy(), starts.to_numpy() + windows.to_numpy(), masks.is_null().to_numpy(zero_copy_only=False)
            bounds = np.append(0, np.cumsum(found.value_lengths().fill_null(0).to_numpy())).tolist()
            for text, first, last in zip(batch.column("text"), bounds, bounds[1:]):
                raw = np.frombuffer(text.as_py(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int32)
                of = whole[first:last]
                # all windows of a run repeat, so it is covered from the first to the end of the last
                change[begins[first:last][of]] += 1
                change[ends[first:last][of] + SHORTEST - 1] -= 1
                for i in (first + np.flatnonzero(~of)).tolist():
                    mask = np.unpackbits(np.frombuffer(masks[i].as_py(), np.uint8), count=windows[i].as_py())
                    repeated = begins[i] + np.flatnonzero(mask)
                    change[repeated] += 1
                    change[repeated + SHORTEST] -= 1
                covered = np.cumsum(change[:-1]) > 0
                rest = raw[~covered].tobytes()
                spans = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
                rows.append((len(raw), int(covered.sum()), spans, hashlib.sha256(rest).hexdigest(), rest if keep_text else None))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
            )

    texts = texts_of(docs).join(by_document, ["doc_id", "version"], "left")
    out = texts.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")
    return out if keep_text else out.drop("kept_text")


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from the whole corpus."""
    return remove_repeats(read_corpus(spark, data_dir))
