"""Token counts equal a plain greedy longest match."""

from __future__ import annotations

import random

import pytest

from riskfeat.llm.bpe import codec_of, read_vocabulary
from riskfeat.llm.piece_counts import LongestMatchCounter, count_tokens
from tests.llm.rows import ODD_TEXTS, documents


def greedy(word: bytes, vocabulary: set[bytes]) -> int:
    longest, count, at = max(map(len, vocabulary)), 0, 0
    while at < len(word):
        at += next(n for n in range(longest, 0, -1) if word[at : at + n] in vocabulary and at + n <= len(word))
        count += 1
    return count


def test_automaton_on_random_vocabularies():
    r = random.Random(3)
    for _ in range(60):
        vocabulary = {b"a", b"b", b"c"} | {bytes(r.choices(b"abc", k=r.randint(2, 6))) for _ in range(r.randint(0, 12))}
        counter = LongestMatchCounter(vocabulary)
        for _ in range(40):
            word = bytes(r.choices(b"abc", k=r.randint(0, 20)))
            assert counter.count(word) == greedy(word, vocabulary)


def test_lacking_bytes():
    with pytest.raises(ValueError, match="single bytes"):
        LongestMatchCounter([b"a", b"ab"])
    with pytest.raises(ValueError, match="single byte"):
        LongestMatchCounter([b"a", b"aa"]).count(b"aab")


def test_documents(spark):
    codec = codec_of(read_vocabulary())
    vocabulary = {raw for i, raw in codec.bytes_of.items() if i not in codec.special.values()}
    docs = documents(spark, [(i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(3, "one", "s")])
    rows = count_tokens(docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        words = (ODD_TEXTS[row.doc_id] or "").encode().split()
        assert row.n_words == len(words)
        assert row.n_tokens == sum(greedy(b" " + w, vocabulary) for w in words)
    assert count_tokens(documents(spark, [])).count() == 0
