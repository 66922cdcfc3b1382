"""Document measures equal a brute-force count; bad hosts lose their documents."""

from __future__ import annotations

import re
from collections import Counter

from riskfeat.llm.host_rules import WEAKEST_PRIOR, host_rates, judge_documents
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures(spark):
    mixed = prose(4, 30)
    texts = [*ODD_TEXTS, mixed + " # $$ " + mixed + "\n" + mixed[:40], " ".join("abcdefgh"), "p q " * 10, "w " * 8, "w " * 9]
    rows = [(i, t, ["a", None][i % 2]) for i, t in enumerate(texts)]
    got = judge_documents(documents(spark, [*rows, rows[3]])).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        want = brute_force(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_host_verdicts(spark):
    good = [(i, prose(i, 60), f"good{i % 4}") for i in range(80)]
    # made-up symbol soup: no document fails on its own, the host does
    bad = [(100 + i, " ".join(w + "$$" for w in prose(200 + i, 60).split()), "bad") for i in range(30)]
    lone = [(200, bad[0][1] + " tail", "new"), (201, prose(201, 60), "bad"), (202, prose(202, 60), None)]
    kept = {r.doc_id: r.kept for r in judge_documents(documents(spark, good + bad + lone)).collect()}
    assert all(kept[i] for i, _, _ in good) and kept[202]
    assert not any(kept[i] for i, _, _ in bad) and not kept[201]
    assert judge_documents(documents(spark, [])).count() == 0


def test_one_page_says_little(spark):
    # made-up symbol soup on 20 of 400 hosts with a single page each
    rows = [(i, prose(i, 30) if i >= 20 else " ".join(w + "$$" for w in prose(i, 30).split()), f"host{i}") for i in range(400)]
    assert judge_documents(documents(spark, rows)).where("NOT kept").count() == 0


def test_shrunken_rates(spark):
    """Rates equal those of a beta-binomial prior computed by hand."""
    failed = {"a": (9, 40), "b": (1, 50), "c": (0, 30), "d": (25, 30), "e": (1, 1)}
    measures = spark.createDataFrame(
        [(h, 30, 0 if i >= bad else 99, 0, 0, 1, 150) for h, (bad, n) in failed.items() for i in range(n)],
        "host string, n_words long, n_symbols long, n_repeat_words long, n_dup_lines long, n_lines long, word_chars long",
    )
    n, x = sum(n for _, n in failed.values()), sum(bad for bad, _ in failed.values())
    mean = x / n
    spread = sum(m * (bad / m - mean) ** 2 for bad, m in failed.values()) / (mean * (1 - mean))
    alike = (spread - 4) / (n - sum(m * m for _, m in failed.values()) / n - 4)
    strength = max(1 / alike - 1, WEAKEST_PRIOR)
    for r in host_rates(measures).collect():
        bad, m = failed[r.host]
        assert abs(r.symbols_rate - (bad + mean * strength) / (m + strength)) < 1e-9
        assert r.host_rejected == (r.host == "d") and r.too_short_rate == 0
