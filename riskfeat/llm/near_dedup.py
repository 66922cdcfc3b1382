"""Near-duplicate detection by consistent weighted sampling.

A document is the weighted set of its runs of five words; a run weighs more the
more often the text has it and the fewer documents of the corpus do. Improved
consistent weighted sampling picks runs so that two documents pick the same one
with the probability of their weighted Jaccard similarity. Documents that agree
in all picks of a band meet in a bucket, and their similarity is then computed.

A bucket never expands into all its pairs. Its most popular member is compared
with the others first, which joins most buckets into one class. Members of
buckets that still hold several classes meet again if they share one of their
rarest runs, as all similar texts do; texts that only share a common passage
don't. All of these that aren't in one class yet are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeat.llm.common import read_corpus, saved, text_or_empty, words
from riskfeat.llm.components import connected_components

RUN_WORDS = 5
SIMILAR_FROM = 0.8
# Each band is a fixed random choice among the picks. Five picks keep texts apart
# that only share a common passage; many bands still bring similar texts together.
PICKS = 60
PICKS_PER_BAND = 5
BANDS = 60
# Classes of runs whose document frequencies are counted together.
FREQUENCY_CLASSES = 1 << 16
# Random numbers per kind; a run's hash chooses among them for each pick.
POOL = 1 << 16
RUNS_AT_ONCE = 1 << 15
# Pairs whose similarities are computed together.
PAIRS_AT_ONCE = 64
# Members compared with all others that share a rare run in a step.
LEADERS = 500
# Relative error of summed weights.
ROUNDING = 1e-5


class WeightedSampler:
    """Draws the picks of a document."""

    def __init__(self, picks: int, seed: int = 11) -> None:
        r = np.random.default_rng(seed)
        self.factors = (r.integers(1 << 62, size=picks, dtype=np.uint64) << np.uint64(1) | np.uint64(1))[:, None]
        self.rate = r.gamma(2, 1, POOL).astype(np.float32)
        self.log_scale = np.log(r.gamma(2, 1, POOL)).astype(np.float32)
        self.shift = r.random(POOL).astype(np.float32)

    def draw(self, runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit pick per factor: the run of least priority with its level."""
        log_weight = np.log(weights).astype(np.float32)
        best = np.full(len(self.factors), np.inf, np.float32)
        picked = np.zeros(len(self.factors), np.uint64)
        every = np.arange(len(self.factors))
        spread = (runs.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        for start in range(0, len(runs), RUNS_AT_ONCE):
            part = slice(start, start + RUNS_AT_ONCE)
            mixed = (spread[part] ^ spread[part] >> np.uint64(29)) * self.factors
            rate = self.rate[mixed >> np.uint64(48)]
            shift = self.shift[mixed >> np.uint64(32) & np.uint64(POOL - 1)]
            level = np.floor(log_weight[part] / rate + shift)
            priority = self.log_scale[mixed >> np.uint64(40) & np.uint64(POOL - 1)] - rate * (level - shift + 1)
            least = priority.argmin(1)
            lower = priority[every, least] < best
            best = np.where(lower, priority[every, least], best)
            pick = spread[part][least] + level[every, least].astype(np.int64).astype(np.uint64)
            picked = np.where(lower, pick, picked)
        return picked


def runs_of(word_hashes: np.ndarray) -> np.ndarray:
    """32-bit hashes of all runs of five words; a shorter text is one run."""
    hashes = word_hashes.view(np.uint64)
    n = max(1, len(hashes) - RUN_WORDS + 1) if len(hashes) else 0
    run = np.zeros(n, np.uint64)
    for k in range(min(RUN_WORDS, len(hashes))):
        run = (run ^ hashes[k : k + n]) * np.uint64(0xD6E8FEB86659FD93)
        run ^= run >> np.uint64(32)
    return run.astype(np.uint32)


def weigh(runs: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs and their weights: damped count times rarity."""
    distinct, count = np.unique(runs, return_counts=True)
    return distinct, ((1 + np.log(count)) * rarity[distinct % FREQUENCY_CLASSES]).astype(np.float32)


def weighted_runs(runs: pa.ListArray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weigh the sorted runs of many documents: keys of row and run, in order,
    and their weights."""
    ends = runs.offsets.to_numpy()
    row = np.repeat(np.arange(len(runs), dtype=np.uint64), np.diff(ends))
    key = row << np.uint64(32) | runs.values.to_numpy()[ends[0] : ends[-1]].view(np.uint32)
    start = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    count, key = np.diff(start, append=len(key)), key[start]
    return key, (1 + np.log(count)) * rarity[key % np.uint64(FREQUENCY_CLASSES)]


def similarities(a: pa.ListArray, b: pa.ListArray, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of lists of sorted runs."""
    (key_a, weight_a), (key_b, weight_b) = weighted_runs(a, rarity), weighted_runs(b, rarity)
    if not len(key_a) or not len(key_b):
        return np.zeros(len(a))
    at = np.minimum(np.searchsorted(key_a, key_b), len(key_a) - 1)
    common = np.where(key_a[at] == key_b, np.minimum(weight_a[at], weight_b), 0)

    def per_pair(key: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return np.bincount((key >> np.uint64(32)).astype(np.int64), weight, len(a))

    shared = per_pair(key_b, common)
    total = per_pair(key_a, weight_a) + per_pair(key_b, weight_b) - shared
    return shared / np.where(total > 0, total, 1)


def hashed_words(docs: DataFrame) -> DataFrame:
    """(doc_id, words) with 64-bit word hashes of every whole text."""
    return docs.select("doc_id", F.transform(words(text_or_empty()), lambda word: F.xxhash64(word)).alias("words"))


def word_arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    column = batch.column("words")
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    return (values[a:b] for a, b in zip(ends, ends[1:]))


def run_rarity(hashed: DataFrame) -> np.ndarray:
    """Inverse document frequency of each class of runs, over all documents.

    Half of the corpus is added to every frequency: what a third of all
    documents share still counts for over half, so that a large group of near
    copies isn't judged by the few words in which they differ.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FREQUENCY_CLASSES + 1, np.int64)
        for batch in batches:
            for hashes in word_arrays(batch):
                seen[np.unique(runs_of(hashes) % FREQUENCY_CLASSES)] += 1
            seen[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], names=["class", "documents"])

    totals = hashed.select("words").mapInArrow(count, "class long, documents long").groupBy("class").agg(F.sum("documents").alias("documents"))
    seen = np.zeros(FREQUENCY_CLASSES + 1)
    for row in totals.collect():  # at most one row per class
        seen[row["class"]] = row["documents"]
    return np.log1p(1 / (seen[:-1] / max(1, seen[-1]) + 0.5)).astype(np.float32)


def band_choices() -> np.ndarray:
    """Which picks make up each band."""
    r = np.random.default_rng(5)
    return np.array([r.choice(PICKS, PICKS_PER_BAND, replace=False) for _ in range(BANDS)])


def band_keys(hashed: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(doc_id, same, bands): a digest of the word sequence and the band keys,
    none for a text without words."""
    kind = hashed.schema["doc_id"].dataType.simpleString()
    weights = hashed.sparkSession.sparkContext.broadcast(rarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(PICKS)
        band, chosen = np.arange(BANDS, dtype=np.uint64), band_choices()
        for batch in batches:
            same, bands = [], []
            for hashes in word_arrays(batch):
                same.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                if not len(hashes):
                    bands.append(None)
                    continue
                picks = sampler.draw(*weigh(runs_of(hashes), weights.value))[chosen]
                key = band
                for k in range(PICKS_PER_BAND):
                    key = (key ^ picks[:, k]) * np.uint64(0xD6E8FEB86659FD93)
                    key ^= key >> np.uint64(31)
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "same", "bands"]
            )

    return hashed.mapInArrow(sign, f"doc_id {kind}, same binary, bands array<long>")


def node_runs(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, runs) for the documents that need comparing."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pa.array([np.sort(runs_of(h)).view(np.int32) for h in word_arrays(batch)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs], names=["node", "runs"])

    wanted = docs.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return hashed_words(wanted).mapInArrow(pack, f"node {docs.schema['doc_id'].dataType.simpleString()}, runs array<int>")


def similar_pairs(pairs: DataFrame, runs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The labels (label_u, label_v) of those ``pairs`` (u, v) whose similarity
    reaches SIMILAR_FROM."""
    weights = pairs.sparkSession.sparkContext.broadcast(rarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [np.zeros(0, bool)]
            for start in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(start, PAIRS_AT_ONCE)
                close.append(similarities(part.column("runs_u"), part.column("runs_v"), weights.value) >= SIMILAR_FROM)
            yield batch.select(["label_u", "label_v"]).filter(pa.array(np.concatenate(close)))

    kind = pairs.schema["u"].dataType.simpleString()
    joined = pairs.join(runs.select(F.col("node").alias("v"), F.col("runs").alias("runs_v")), "v")
    joined = joined.join(runs.select(F.col("node").alias("u"), F.col("runs").alias("runs_u")), "u")
    return joined.select("label_u", "label_v", "runs_u", "runs_v").mapInArrow(compare, f"label_u {kind}, label_v {kind}")


def relabelled(components: DataFrame, joined: DataFrame) -> DataFrame:
    """``components`` (node, component) after some of them were ``joined``,
    which names the new component of each old one and of nodes alone so far."""
    change = joined.select(F.col("node").alias("old"), F.col("component").alias("new"))
    moved = components.join(change, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
    return moved.union(joined.join(components.select("node"), "node", "left_anti").select("node", "component"))


def rare_runs(nodes: DataFrame, runs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The rarest runs of every one of ``nodes`` (node, label): (bucket, node,
    label, weight, ahead), a bucket being a run, ``weight`` that of the whole text
    and ``ahead`` that of this run and those after it.

    Similar texts differ in at most a fifth of either one's weight. If each
    gives its runs in the same order until they exceed that, the first run that
    both have is among those given. With rare runs first, texts that only share
    a common passage give none of it.
    """
    kind = nodes.schema["node"].dataType.simpleString()
    weights = nodes.sparkSession.sparkContext.broadcast(rarity)

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("runs")
            ends, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint32)
            for row, (a, b) in enumerate(zip(ends, ends[1:])):
                distinct, weight = weigh(values[a:b], weights.value)
                order = np.lexsort((distinct, -weights.value[distinct % FREQUENCY_CLASSES]))
                upto = np.cumsum(weight[order], dtype=np.float64)
                given = distinct[order[upto - weight[order] <= (1 - SIMILAR_FROM) * upto[-1] * (1 + ROUNDING)]]
                at = pa.array(np.full(len(given), row))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(given.astype(np.int64)), batch.column("node").take(at), batch.column("label").take(at)),
                        *(pa.array(np.full(len(given), upto[-1])), pa.array((upto[-1] - upto + weight[order])[: len(given)])),
                    ],
                    names=["bucket", "node", "label", "weight", "ahead"],
                )

    return nodes.join(runs, "node").select("node", "label", "runs").mapInArrow(give, f"bucket long, node {kind}, label {kind}, weight double, ahead double")


def still_mixed(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several labels, with the number of
    members of their label there."""
    classes = members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("label_members"))
    mixed = classes.groupBy("bucket").agg(F.count(F.lit(1)).alias("labels")).where("labels > 1").select("bucket")
    return members.join(classes.join(mixed, "bucket"), ["bucket", "label"])


def join_classes(pairs: DataFrame, members: DataFrame, components: DataFrame | None, runs: DataFrame, rarity: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Compare ``pairs``; return ``members`` and ``components`` with the labels
    of those found similar joined."""
    found = similar_pairs(pairs, runs, rarity).select(F.col("label_u").alias("u"), F.col("label_v").alias("v"))
    joined = saved(connected_components(found), "near-dedup-joined")
    components = joined if components is None else saved(relabelled(components, joined), "near-dedup-components")
    change = joined.select(F.col("node").alias("label"), "component")
    return members.join(change, "label", "left").withColumn("label", F.coalesce("component", "label")).drop("component", "label_members"), components


def find_links(members: DataFrame, runs: DataFrame, rarity: np.ndarray) -> DataFrame | None:
    """Components of similar nodes, from the (bucket, node, popularity) they
    meet in: (node, component) for nodes with a link, None if no nodes meet.

    The most popular member of a bucket is compared with all others. Nodes in
    buckets that still hold several classes then meet anew by their rare runs.
    There members of the smaller classes are compared with the rest and leave,
    until each bucket is left with one class.
    """
    members = saved(members.withColumn("label", F.col("node")), "near-dedup-members")
    if members.isEmpty():
        return None
    lead = members.groupBy("bucket").agg(F.min_by("node", F.struct(-F.col("popularity"), "node")).alias("u"))
    pairs = members.join(lead, "bucket").where("u <> node").select("u", F.col("u").alias("label_u"), F.col("node").alias("v"), F.col("node").alias("label_v"))
    members, components = join_classes(pairs.distinct(), members, None, runs, rarity)
    undecided = saved(still_mixed(members).select("node", "label").distinct(), "near-dedup-undecided")
    members = rare_runs(undecided, runs, rarity)
    by_class = Window.partitionBy("bucket").orderBy("label_members", "label", "node")
    while True:
        members = saved(still_mixed(members), "near-dedup-members")
        if members.isEmpty():
            return components
        first = saved(members.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= LEADERS), "near-dedup-leaders")
        lead = first.select("bucket", F.col("node").alias("u"), F.col("label").alias("label_u"), F.col("weight").alias("weight_u"), F.col("ahead").alias("ahead_u"))
        # where two texts first meet, all that they share lies ahead
        near = F.least("ahead", "ahead_u") >= SIMILAR_FROM / (1 + SIMILAR_FROM) * (1 - ROUNDING) * (F.col("weight") + F.col("weight_u"))
        pairs = members.join(lead, "bucket").where("u <> node AND label <> label_u").where(near)
        # two leaders meet in both orders; one is enough
        ends = F.array_sort(F.array(F.struct(F.col("u").alias("id"), F.col("label_u").alias("label")), F.struct(F.col("node").alias("id"), "label")))
        pairs = pairs.select(ends.alias("ends")).distinct().select(
            *[F.col("ends")[k][part].alias(name) for k, part, name in ((0, "id", "u"), (0, "label", "label_u"), (1, "id", "v"), (1, "label", "label_v"))]
        )
        rest = members.join(first.select("bucket", "node"), ["bucket", "node"], "left_anti")
        members, components = join_classes(pairs, rest, components, runs, rarity)


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Find the class of near copies of every document: (doc_id, class_id,
    class_size, kept).

    Documents are linked when the weighted Jaccard similarity of their runs of
    five words is at least 0.8; a class is what links connect, named by its
    smallest doc_id, which is the one kept. Texts with the same words are
    copies. A text of fewer than five words is a single run; null texts and
    texts without words stay alone. Rows that repeat a doc_id must repeat its
    text and are returned as often; a null doc_id stays alone. Other columns
    are ignored.
    """
    named = docs.select("doc_id", "text")
    hashed = hashed_words(named)
    rarity = run_rarity(hashed)
    signed = saved(band_keys(hashed, rarity), "near-dedup-bands")
    known = signed.where("doc_id IS NOT NULL AND bands IS NOT NULL")
    # one node for each distinct text: its smallest doc_id
    texts = known.groupBy("same").agg(F.min("doc_id").alias("node"))
    nodes = known.join(texts, "same").where("doc_id = node").dropDuplicates(["doc_id"]).select("node", F.explode("bands").alias("bucket"))
    nodes = saved(nodes, "near-dedup-buckets")
    shared = nodes.groupBy("bucket").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    met = saved(nodes.join(shared, "bucket"), "near-dedup-met")
    popular = met.groupBy("node").agg(F.sum("nodes").alias("popularity"))
    members = met.select("bucket", "node").join(popular, "node")
    runs = saved(node_runs(named, popular), "near-dedup-runs")
    components = find_links(members, runs, rarity)
    placed = texts if components is None else texts.join(components, "node", "left")
    placed = placed.select(F.col("same"), F.coalesce("component", "node").alias("class") if components is not None else F.col("node").alias("class"))
    classed = signed.join(placed, "same", "left").select(
        "doc_id", F.when(F.col("doc_id").isNull() | F.col("bands").isNull(), F.col("doc_id")).otherwise(F.col("class")).alias("class_id")
    )
    classed = saved(classed, "near-dedup-classes")
    sizes = classed.where("class_id IS NOT NULL").groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classed.join(sizes, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"), F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def corpus_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near copies in the whole corpus."""
    return group_near_copies(read_corpus(spark, data_dir))
