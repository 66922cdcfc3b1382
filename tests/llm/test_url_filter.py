"""Verdicts equal a day-by-day replay of the list."""

from __future__ import annotations

import random
from datetime import date, timedelta
from urllib.parse import urlsplit

from riskfeat.llm.url_filter import address_names, filter_captures

START = date(2024, 1, 1)
ENTRIES = "pattern string, changed_on date, action string, url string"
CAPTURES = "page_id long, url string, fetched_on date, pattern string, name string"


def covers(pattern: str, url: str) -> bool:
    host, path = (urlsplit(url).hostname or "").lower(), urlsplit(url).path.lower()
    if "/" not in pattern:
        return host == pattern or host.endswith("." + pattern)
    return (host + path + "/").startswith(pattern + "/")


def test_replay(spark):
    r = random.Random(9)
    patterns = ["a.example", "b.a.example", "c.example/x", "c.example/x/y", "d.example", "EXAMPLE"]
    entries = [(p, START + timedelta(r.randrange(60)), r.choice(["add", "remove"]), "x") for p in patterns for _ in range(5)]
    urls = ["http://a.example/", "https://u@B.a.example:80/q?x=//d.example", "http://ba.example/", "http://c.example/x/y/z", "http://c.example/xy", "//d.example#a", "http://c.example/X", "http://other.test/"]
    captures = [(i, r.choice(urls), START + timedelta(r.randrange(70)), "p", "n") for i in range(300)]
    rows = filter_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(rows) == len(captures)
    for row in rows:
        valid = set()
        for p in patterns:
            changes = [(d, a == "add") for q, d, a, _ in entries if q == p and d <= row.fetched_on]
            if changes and max(changes)[1]:
                valid.add(p.lower())
        found = [p for p in valid if covers(p, row.url)]
        assert row.blocked == bool(found)
        assert row.pattern == max(found, key=lambda p: (len(p), p), default=None)


def test_long_addresses(spark):
    """An address has no more names than the list's longest entries need."""
    long = "http://" + "w." * 3000 + "x.test" + "/ab" * 8000
    entries = spark.createDataFrame([("x.test", START, "add", ""), ("w.x.test/ab", START, "add", "")], ENTRIES)
    assert address_names(spark.createDataFrame([(long,)], "url string"), 3, 2).count() == 4
    row = filter_captures(spark.createDataFrame([(1, long, START, "", "")], CAPTURES), entries).first()
    assert row.blocked and row.pattern == "x.test"


def test_odd_rows(spark):
    entries = spark.createDataFrame([(None, START, "add", ""), ("x.test", None, "add", ""), ("", START, "add", ""), ("y.test", START, "add", "")], ENTRIES)
    captures = [(1, None, START, "", ""), (2, "", START, "", ""), (3, "not a url", START, "", ""), (4, "http://y.test", None, "", ""), (None, "http://y.test", START, "", ""), (5, "http://y.test", START, "", ""), (5, "http://y.test", START, "", "")]
    got = filter_captures(spark.createDataFrame(captures, CAPTURES), entries).collect()
    assert sorted((r.page_id or 0, r.blocked) for r in got) == [(0, True), (1, False), (2, False), (3, False), (4, False), (5, True), (5, True)]
    assert filter_captures(spark.createDataFrame([], CAPTURES), entries).count() == 0
    assert not filter_captures(spark.createDataFrame(captures, CAPTURES), entries.limit(0)).where("blocked").count()
