"""URL filtering against lists that change over time.

A list of unwanted hosts and paths is a history of additions and removals. What
matters for a page is the list on the day it was fetched, so the history becomes
periods of validity, and every capture is matched with the entries that were
valid then, under each name by which an entry can cover its address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADDED = "add"


def listed_periods(entries: DataFrame) -> DataFrame:
    """(pattern, listed_from, listed_until) from (pattern, changed_on, action).

    An entry is valid from the day it is added until the day before it is
    removed, or for good (null). Adding a listed entry again changes nothing;
    of several changes on one day an addition wins.
    """
    days = (
        entries.where("pattern IS NOT NULL AND changed_on IS NOT NULL AND action IS NOT NULL")
        .groupBy(F.lower("pattern").alias("pattern"), "changed_on")
        .agg(F.max(F.col("action") == ADDED).alias("listed"))
    )
    history = Window.partitionBy("pattern").orderBy("changed_on")
    turns = days.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed <> before")
    return (
        turns.withColumn("listed_until", F.lead("changed_on").over(history))
        .where("listed")
        .select("pattern", F.col("changed_on").alias("listed_from"), "listed_until")
    )


def address_names(address: DataFrame, most_labels: int, most_steps: int) -> DataFrame:
    """Add ``name``, a row for each pattern that would cover ``url``: its host
    and parent domains of up to ``most_labels`` labels, and its host with each
    leading part of the path of up to ``most_steps`` steps. Without these
    bounds the names of a long address would grow with its square."""
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    path = F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*(/[^?#]*)", 1)
    parts = address.select("*", F.split(host, r"\.").alias("labels"), F.split(F.lower(path), "/").alias("steps"))
    domains = (
        f"transform(sequence(1, least(size(labels), {most_labels})),"
        " i -> array_join(slice(labels, size(labels) - i + 1, i), '.'))"
    )
    paths = (
        f"CASE WHEN least(size(steps), {most_steps}) > 1 THEN transform(sequence(2, least(size(steps), {most_steps})),"
        " i -> concat(array_join(labels, '.'), array_join(slice(steps, 1, i), '/'))) ELSE array() END"
    )
    return parts.select(*address.columns, F.explode(F.expr(f"array_distinct(concat({domains}, {paths}))")).alias("name")).where("name <> ''")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge captures (page_id, url, fetched_on) by the list entries (pattern,
    changed_on, action) valid on the day of the fetch: (page_id, url,
    fetched_on, blocked, pattern, listed_from).

    ``pattern`` is the longest entry that covers the address: a host with its
    subdomains, or a host and the beginning of a path by whole steps. A capture
    without a readable address or day is not blocked. Every capture is
    returned, repeated rows as often; other columns are ignored.
    """
    asked = captures.select("page_id", "url", "fetched_on")
    # No name is longer than the longest entries.
    most = entries.agg(
        F.max(F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))).alias("labels"), F.max(F.size(F.split("pattern", "/"))).alias("steps")
    ).first()
    # Each address and day is judged once, however often it was captured.
    dated = asked.select("url", "fetched_on").where("url IS NOT NULL AND fetched_on IS NOT NULL").distinct()
    names = address_names(dated, most["labels"] or 1, most["steps"] or 1)
    valid = (F.col("fetched_on") >= F.col("listed_from")) & (F.col("listed_until").isNull() | (F.col("fetched_on") < F.col("listed_until")))
    matches = names.join(listed_periods(entries), (F.col("name") == F.col("pattern")) & valid)
    verdicts = (
        matches.groupBy(F.col("url").alias("address"), F.col("fetched_on").alias("day"))
        .agg(F.max(F.struct(F.length("pattern"), "pattern", "listed_from")).alias("entry"))
    )
    return asked.join(verdicts, (F.col("url") == F.col("address")) & (F.col("fetched_on") == F.col("day")), "left").select(
        "page_id", "url", "fetched_on", F.col("entry").isNotNull().alias("blocked"), "entry.pattern", "entry.listed_from"
    )
