"""The mix follows the weights, stays within its limits and is repeatable."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskfeat.llm.mixing import mix_sources, queue_documents, source_targets
from tests.llm.rows import ODD_TEXTS, documents


def fair_targets(sizes: dict, weights: dict) -> dict:
    """Share 150% of all words by weight, again and again until no source has over twice its size."""
    left, target, full = 1.5 * sum(sizes.values()), {}, set()
    while len(full) < len(sizes):
        open_weight = sum(weights[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and left * weights[s] / open_weight > 2 * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / open_weight for s in sizes if s not in full}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        full |= over
    return target


def test_targets_and_taken(spark):
    r = random.Random(5)
    many = [(i, "w " * r.randint(1, 40), r.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    docs = documents(spark, many)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(many)
    source = {i: s for i, _, s in many}
    sizes = {s: sum(len(t.split()) for _, t, of in many if of == s) for s in set(source.values())}
    want = fair_targets(sizes, {"a": 3, "b": 1, "c": 2, "d": 3, None: 1})
    for s in sizes:
        own = [x for x in rows if source[x.doc_id] == s]
        assert all(x.source_size == sizes[s] and abs(x.target - want[s]) < 1e-6 for x in own)
        assert abs(sum(x.taken for x in own) - want[s]) <= 40
    assert all(x.taken in (0, x.size, 2 * x.size) for x in rows)
    assert sorted(mix_sources(docs.repartition(5)).collect()) == sorted(rows)


def test_taken_documents(spark):
    """The documents taken are those that finish first, by a plain walk through the queues."""
    r = random.Random(8)
    # ids repeat or lack, so only the texts tell these rows apart
    many = [(r.choice([None, 1, 2]), f"{i} " + "w " * r.randint(0, 9), r.choice("abc")) for i in range(400)]
    docs = documents(spark, many)
    sizes = docs.select("doc_id", "source", F.size(F.split(F.trim("text"), " ")).cast("long").alias("size"), F.xxhash64("text").alias("text_hash"))
    queued = queue_documents(sizes, source_targets(sizes), 7).collect()
    served = sorted((q.finish + n * q.pass_time, q.size) for q in queued for n in (0, 1))
    left = 1.5 * sum(q.size for q in queued)
    end = 0.0
    for finish, size in served:
        if size > left:
            break
        left, end = left - size, finish
    want = sorted((q.source, q.size, sum(q.finish + n * q.pass_time - q.size / q.target / 2 <= end for n in (0, 1))) for q in queued)
    source = {x: q.source for q in queued for x in [(q.source_size, q.target)]}
    first, again = (mix_sources(d).collect() for d in (docs, docs.repartition(7)))
    assert sorted((source[x.source_size, x.target], x.size, x.copies) for x in first) == want
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_odd_rows(spark):
    rows = [(i, t, [None, "", "z"][i % 3]) for i, t in enumerate(ODD_TEXTS)]
    mixed = mix_sources(documents(spark, [*rows, rows[3], (None, "a b", "nul")])).collect()
    assert len(mixed) == len(rows) + 2
    assert all(x.taken == 0 for x in mixed if x.size == 0)
    assert mix_sources(documents(spark, [])).count() == 0
    assert [x.target for x in mix_sources(documents(spark, [(1, None, "a"), (2, "", "b")])).collect()] == [0.0, 0.0]
