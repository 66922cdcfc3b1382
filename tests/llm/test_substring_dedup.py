"""Removed bytes equal a brute-force search for earlier 100-byte strings."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import pandas as pd
import pytest

from riskfeat.llm import substring_dedup
from riskfeat.llm.substring_dedup import remove_repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        covered = bytearray(len(raw))
        for k in range(len(raw) - 99):
            window = raw[k : k + 100]
            if window in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(window)
        rest = bytes(b for b, c in zip(raw, covered) if not c)
        spans = sum(1 for a, b in zip(b"\0" + covered, covered) if b and not a)
        out[i] = (len(raw), sum(covered), spans, hashlib.sha256(rest).hexdigest(), rest)
    return out


@pytest.mark.parametrize("small", [False, True])
def test_repeats(spark, monkeypatch, small):
    if small:  # pieces, shards and tasks smaller than the data
        monkeypatch.setattr(substring_dedup, "PIECE", 300)
        monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_SHARD", 40)
        monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_TASK", 400)
    r = random.Random(4)
    passages = [prose(i, 40) for i in range(12)]
    texts = dict(enumerate(ODD_TEXTS))
    for i in range(20, 120):
        parts = [prose(1000 + i, r.randint(0, 60))]
        for _ in range(r.randint(0, 3)):
            passage = r.choice(passages)
            cut = r.randint(0, len(passage) - 90)
            parts.append(passage[cut : cut + r.choice([99, 100, 101, 150, 400])] + r.choice("xyz "))
        texts[i] = "".join(parts)
    texts |= {200: texts[25], 201: "é" * 49 + "ab", 202: "ü" + "é" * 49 + "ab", 203: "ab " * 70, 204: "z" + "ab " * 70}
    docs = documents(spark, [(i, t, "s") for i, t in texts.items()])
    got = {row.doc_id: tuple(row)[1:] for row in remove_repeats(docs, keep_text=True).collect()}
    want = brute_force(texts)
    assert {i: g[:4] for i, g in got.items()} == {i: w[:4] for i, w in want.items()}
    assert all(bytes(got[i][4]) == want[i][4] for i in want)


def test_common_passage_in_many_surroundings(spark, monkeypatch):
    """No task gets more segments of one anchor than it can hold."""
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_ANCHOR", 20)
    judge, passage = substring_dedup.judge_segments, prose(7, 60)

    def judge_few(segments):
        assert segments.groupby("anchor").size().max() <= 20
        return judge(segments)

    monkeypatch.setattr(substring_dedup, "judge_segments", judge_few)
    texts = {i: prose(300 + i // 2, 12) + passage + prose(500 + i // 3, 12) for i in range(90)}
    texts |= {i: prose(i, 20) + prose(8, 40) + prose(i + 50, 20) for i in range(100, 110)}
    got = {row.doc_id: tuple(row)[1:5] for row in remove_repeats(documents(spark, [(i, t, "s") for i, t in texts.items()])).collect()}
    assert got == {i: w[:4] for i, w in brute_force(texts).items()}


@pytest.mark.parametrize("most", [1000, 1])
def test_repeated_rows(spark, monkeypatch, most):
    """A repeated row doesn't count as an earlier copy of itself; other texts with its doc_id do."""
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_ANCHOR", most)
    passage = prose(1, 60)
    first, second = prose(2, 20) + passage + prose(3, 20), prose(4, 20) + passage + prose(5, 20)
    rows = [(1, first, "s"), (1, first, "s"), (2, second, "s"), (2, second, "t")]
    want = brute_force({1: first, 2: second})
    got = remove_repeats(documents(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, *want[i][:4]) for i in (1, 1, 2, 2))
    other = remove_repeats(documents(spark, [(1, first, "s"), (1, second, "s")]), keep_text=True).collect()
    assert sum(passage.encode() in bytes(r.kept_text) for r in other) == 1


def test_odd_rows(spark):
    long = prose(1, 50)
    rows = remove_repeats(documents(spark, [(None, long, "s"), (1, long, None), (2, None, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (2, 0)]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_memory_of_a_full_task():
    """Several tasks of full size fit beside each other."""
    r = random.Random(1)
    n = substring_dedup.SEGMENTS_PER_TASK
    segments = [(i // 3, i, i, 0, 0, 35, r.randbytes(35 + substring_dedup.SHORTEST - 1)) for i in range(n)]
    segments = pd.DataFrame(segments, columns=["anchor", "digest", "doc_id", "version", "start", "windows", "content"])
    tracemalloc.start()
    try:
        judged = substring_dedup.judge_segments(segments)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(judged) == n and peak < 150e6
