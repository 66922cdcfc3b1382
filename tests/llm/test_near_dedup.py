"""Classes equal a brute-force comparison of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from riskfeat.llm.components import connected_components
from riskfeat.llm.near_dedup import FREQUENCY_CLASSES, PICKS, WeightedSampler, band_choices, group_near_copies, similarities, weigh
from tests.llm.rows import ODD_TEXTS, documents, prose


def edited(text: str, changes: int, seed: int) -> str:
    words, r = text.split(), random.Random(seed)
    for i in r.sample(range(len(words)), changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def runs(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_force(texts: dict[int, str]) -> dict[int, int]:
    counts = {i: runs(t) for i, t in texts.items()}
    seen = Counter(run for c in counts.values() for run in c)
    weights = {i: {k: (1 + math.log(n)) * math.log1p(1 / (seen[k] / len(texts) + 0.5)) for k, n in c.items()} for i, c in counts.items()}
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and label[i] != label[j]:
                a, b = weights[i], weights[j]
                low = sum(min(w, b[k]) for k, w in a.items() if k in b)
                total = sum(a.values()) + sum(b.values()) - low
                if total and low / total >= 0.8:
                    old, new = max(label[i], label[j]), min(label[i], label[j])
                    label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_sampling_estimates_similarity():
    shared, own = np.arange(800, dtype=np.uint32), np.arange(1000, 1400, dtype=np.uint32)
    sampler = WeightedSampler(600)
    heavy = np.concatenate([np.full(800, 2.0), np.full(200, 1.0)]).astype(np.float32)
    a = sampler.draw(np.concatenate([shared, own[:200]]), heavy)
    b = sampler.draw(np.concatenate([shared, own[200:]]), heavy)
    assert abs((a == b).mean() - 1600 / 2000) < 0.06


def test_similar_texts_meet_in_a_band():
    """Of pairs that agree in each pick with probability 0.8, hardly any meet in no band."""
    agree = np.random.default_rng(3).random((200_000, PICKS)) < 0.8
    met = np.zeros(len(agree), bool)
    for band in band_choices():
        met |= agree[:, band].all(1)
    assert (~met).mean() < 2e-4


def test_classes(spark):
    base = {i: prose(i, 200 + i) for i in range(12)}
    texts = dict(base)
    for i, text in base.items():  # a hub with copies that are only similar to it, not to each other
        for k in range(6):
            texts[100 + 10 * i + k] = edited(text, 4 if i % 2 else 2, 10 * i + k)
        texts[300 + i] = edited(text, 25, i)
        texts[400 + i] = text.replace(" ", "\n")
    texts |= {500 + i: t for i, t in enumerate(ODD_TEXTS)}
    got = group_near_copies(documents(spark, [(i, t, "s") for i, t in texts.items()])).collect()
    want = brute_force({i: t or "" for i, t in texts.items()})
    sizes = Counter(want.values())
    assert {r.doc_id: r.class_id for r in got} == want
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.doc_id == r.class_id) for r in got)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", None), (1, "a b c d e f", None), (None, "a b c d e f", "s"), (2, "", "s"), (3, None, "s")]
    got = group_near_copies(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 2), (3, 3)]
    assert group_near_copies(documents(spark, [])).count() == 0


def test_components(spark):
    r = random.Random(2)
    chain = [(i, i + 1) for i in range(1, 60)]
    links = chain + [(100, 100 + i) for i in range(1, 40)] + [(r.randint(200, 300), r.randint(200, 300)) for _ in range(60)]
    label = {n: n for link in links for n in link}
    for _ in label:
        for u, v in links:
            label[u] = label[v] = min(label[u], label[v])
    got = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    lone = {u for u, v in links if u == v} - set(got)
    assert got == {n: c for n, c in label.items() if n not in lone}


def test_similarities_match_pairwise_sums():
    r = np.random.default_rng(1)
    rarity = r.random(FREQUENCY_CLASSES).astype(np.float32) + 0.1
    pairs = []
    for length in (0, 1, 3, 40, 200, 0, 77):
        a = np.repeat(r.integers(0, 1 << 32, length, dtype=np.uint32), 1 + r.integers(0, 3, length))
        pairs.append((np.sort(a), np.sort(np.where(r.random(len(a)) < 0.3, np.uint32(7), a))))
    pairs.append((pairs[3][0], pairs[0][0]))

    def plain(a, b):
        a, b = (dict(zip(*weigh(runs, rarity))) for runs in (a, b))
        shared = sum(min(a[run], b[run]) for run in a.keys() & b.keys())
        total = sum(a.values()) + sum(b.values()) - shared
        return shared / total if total else 0

    lists = [pa.array([p[k].view(np.int32) for p in pairs], pa.list_(pa.int32())) for k in (0, 1)]
    want = [plain(a, b) for a, b in pairs]
    assert np.allclose(similarities(*lists, rarity), want, atol=1e-5)
    # a part of a longer column
    assert np.allclose(similarities(*(c.slice(3, 4) for c in lists), rarity), want[3:7], atol=1e-5)
