"""Child-to-parent roll-ups.

A roll-up turns many child rows into one row per parent key: mean, sum, min and
max of numeric columns and per-level counts of categorical columns, all in one
``groupBy().agg()`` so Spark runs a single partial (map-side) aggregation and
one shuffle on the key. Hot keys are harmless: partial aggregation collapses
them before the shuffle.

Semantics kept throughout:
  * nulls are skipped; an all-null group has sum 0 and null mean, min, max;
  * a two-level roll-up aggregates level-one results, so a mean of loan means
    is unweighted by rows;
  * category levels come from the data, and an absent level counts 0. Wide
    frames have a column for each, named from a list that is collected once; for
    long rows the levels stay a table in Spark.

Results are :class:`FeatureBlock` objects: a wide frame with short internal
column names plus the list of public feature names, viewable as wide columns
or as long ``(key, feature, value)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeat.functions.columns import sql_name, sql_string

STATS = ("mean", "sum", "min", "max")


@dataclass
class FeatureBlock:
    """A wide per-key feature frame with internal column names.

    ``features`` pairs each internal column of ``frame`` with its public name.
    A block for long rows may also have ``counts``, a map from feature to count
    for each key, and ``levels``, the table of all features counted there.
    """

    frame: DataFrame
    key: str
    features: list[tuple[str, str]] = field(default_factory=list)
    counts: DataFrame | None = None
    levels: DataFrame | None = None

    @property
    def names(self) -> list[str]:
        return [name for _, name in self.features]

    def wide(self) -> DataFrame:
        """Key plus one column per feature, named by the public names."""
        if self.levels is not None:
            raise ValueError("a block with counted levels has long rows only")
        return self.frame.selectExpr(sql_name(self.key), *[f"{sql_name(i)} AS {sql_name(n)}" for i, n in self.features])

    def long(self, value_type: str = "double") -> DataFrame:
        """One row per (key, feature) with the value cast to ``value_type``.

        The expression is written as SQL text so that Spark parses it once,
        however many features the block has.
        """
        pairs = ", ".join(
            f"named_struct('feature', {sql_string(n)}, 'value', CAST({sql_name(i)} AS {value_type}))" for i, n in self.features
        )
        rows = self.frame.selectExpr(sql_name(self.key), f"inline(array({pairs}))")
        if self.levels is None:
            return rows
        counted = self.counts.crossJoin(self.levels)
        return rows.unionByName(counted.selectExpr(sql_name(self.key), "feature", f"CAST(coalesce(counts[feature], 0) AS {value_type}) AS value"))

    def n_features(self) -> int:
        return len(self.features) + (0 if self.levels is None else self.levels.count())

    def check_names_unique(self) -> None:
        seen: set[str] = set()
        dups = sorted({n for n in self.names if n in seen or seen.add(n)})
        if dups:
            raise ValueError(f"duplicate feature names: {dups[:10]}")


def vocabulary(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each column, in one distributed job.

    The columns are unpivoted and de-duplicated by Spark in a single scan. Only
    callers that name a column for each level need this list; for long rows the
    levels stay in Spark.
    """
    levels: dict[str, list[str]] = {c: [] for c in cols}
    if levels:
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in levels])
        for row in df.select(F.inline(pairs)).where("v IS NOT NULL").distinct().collect():
            levels[row["c"]].append(row["v"])
    return {c: sorted(v) for c, v in levels.items()}


def _stat(stat: str, col: str, alias: str) -> Column:
    """One roll-up statistic of ``col`` as a parsed SQL aggregate."""
    c = sql_name(col)
    if stat == "mean":
        sql = f"avg({c})"
    elif stat == "sum":
        sql = f"coalesce(sum({c}), 0)"
    elif stat in ("min", "max"):
        sql = f"{stat}({c})"
    else:
        raise ValueError(stat)
    return F.expr(f"{sql} AS {sql_name(alias)}")


def _level_count(col: str, level: str, alias: str) -> Column:
    return F.expr(f"count_if({sql_name(col)} = {sql_string(level)}) AS {sql_name(alias)}")


def count_levels(df: DataFrame, rows: DataFrame, key: str, cols: Sequence[str], prefix: str) -> tuple[DataFrame, DataFrame]:
    """``counts`` and ``levels`` of a block: how often each key has each level
    of ``cols`` in ``rows``, over all levels in ``df``."""
    pairs = ", ".join(f"named_struct('source', {sql_string(f'{prefix}COUNT_{c}_')}, 'level', CAST({sql_name(c)} AS STRING))" for c in cols)
    levels = (
        df.selectExpr(f"inline(array({pairs}))").where("level IS NOT NULL").distinct()
        .groupBy(F.concat("source", "level").alias("feature")).agg(F.count(F.lit(1)).alias("n"))
        .selectExpr("if(n = 1, feature, CAST(raise_error('duplicate feature name: ' || feature) AS STRING)) AS feature")
    )
    counts = (
        rows.where(F.col(key).isNotNull()).selectExpr(sql_name(key), f"inline(array({pairs}))")
        .groupBy(key, F.concat("source", "level").alias("feature")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy(key).agg(F.map_from_entries(F.collect_list(F.when(F.col("feature").isNotNull(), F.struct("feature", "n")))).alias("counts"))
    )
    return counts, levels


def rollup(
    df: DataFrame,
    key: str,
    numeric: Sequence[str],
    categorical: dict[str, list[str]] | None = None,
    prefix: str = "",
    stats: Sequence[str] = STATS,
    counted: Sequence[str] = (),
) -> FeatureBlock:
    """One-level roll-up: ``<prefix><col>_<stat>`` for numeric columns and
    ``<prefix>COUNT_<col>_<level>`` for each level of the given vocabularies and,
    in long rows only, of the columns ``counted``."""
    categorical = categorical or {}
    aggs: list[Column] = []
    features: list[tuple[str, str]] = []
    for c in numeric:
        for s in stats:
            internal = f"f{len(features)}"
            aggs.append(_stat(s, c, internal))
            features.append((internal, f"{prefix}{c}_{s}"))
    for c, levels in categorical.items():
        for v in levels:
            internal = f"f{len(features)}"
            aggs.append(_level_count(c, v, internal))
            features.append((internal, f"{prefix}COUNT_{c}_{v}"))
    frame = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    block = FeatureBlock(frame, key, features, *(count_levels(df, df, key, counted, prefix) if counted else ()))
    block.check_names_unique()
    return block


def two_level_rollup(
    df: DataFrame,
    parent: str,
    child: str,
    numeric: Sequence[str],
    categorical: dict[str, list[str]] | None = None,
    prefix: str = "",
    stats: Sequence[str] = STATS,
    counted: Sequence[str] = (),
) -> FeatureBlock:
    """Roll rows up per (child, parent) pair, then roll those results up per
    parent: ``<prefix><col>_<stat1>_<stat2>``, sixteen features per column.

    Category counts are counted per pair and summed per parent, giving
    ``<prefix>COUNT_<col>_<level>`` = the parent's rows with that level; those
    of the columns ``counted`` are in long rows only.
    """
    categorical = categorical or {}
    first: list[Column] = []
    level_one: list[tuple[str, str]] = []
    for c in numeric:
        for s in stats:
            internal = f"l{len(level_one)}"
            first.append(_stat(s, c, internal))
            level_one.append((internal, f"{c}_{s}"))
    counts: list[tuple[str, str]] = []
    for c, levels in categorical.items():
        for v in levels:
            internal = f"k{len(counts)}"
            first.append(_level_count(c, v, internal))
            counts.append((internal, f"{prefix}COUNT_{c}_{v}"))
    pairs = (
        df.where(F.col(parent).isNotNull() & F.col(child).isNotNull())
        .groupBy(child, parent)
        .agg(*first)
    )
    second: list[Column] = []
    features: list[tuple[str, str]] = []
    for internal, name in level_one:
        for s in stats:
            out = f"f{len(features)}"
            second.append(_stat(s, internal, out))
            features.append((out, f"{prefix}{name}_{s}"))
    for internal, name in counts:
        out = f"f{len(features)}"
        second.append(F.expr(f"sum({sql_name(internal)}) AS {sql_name(out)}"))
        features.append((out, name))
    frame = pairs.groupBy(parent).agg(*second)
    block = FeatureBlock(frame, parent, features)
    if counted:
        block.counts, block.levels = count_levels(df, df.where(F.col(child).isNotNull()), parent, counted, prefix)
    block.check_names_unique()
    return block


def _shared_key(blocks: Sequence[FeatureBlock]) -> str:
    """The key of the blocks; raises when keys differ or names collide."""
    key = blocks[0].key
    if any(b.key != key for b in blocks):
        raise ValueError("blocks must share one key")
    all_names = [n for b in blocks for n in b.names]
    seen: set[str] = set()
    dups = sorted({n for n in all_names if n in seen or seen.add(n)})
    if dups:
        raise ValueError(f"duplicate feature names across blocks: {dups[:10]}")
    return key


def combine_blocks_long(blocks: Sequence[FeatureBlock], value_type: str = "double") -> DataFrame:
    """Long rows of all blocks over every key found in any block.

    Each block contributes its own long rows, plus a null-valued row for each
    of its features and each key the block lacks. Only key columns are
    shuffled to find the lacking keys (one distinct and one anti join per
    block); the wide feature rows never meet in a join.
    """
    key = _shared_key(blocks)
    keys = [b.frame.select(key) for b in blocks]
    all_keys = keys[0]
    for k in keys[1:]:
        all_keys = all_keys.unionByName(k)
    all_keys = all_keys.distinct().alias("_all")
    out = None
    for b, k in zip(blocks, keys):
        present = k.alias("_present")
        lacking = all_keys.join(present, F.col(f"_all.{key}").eqNullSafe(F.col(f"_present.{key}")), "left_anti")
        names = ", ".join(sql_string(n) for n in b.names)
        filler = lacking.selectExpr(
            sql_name(key), f"explode(array({names})) AS feature", f"CAST(NULL AS {value_type}) AS value"
        )
        part = b.long(value_type).unionByName(filler)
        if b.levels is not None:
            part = part.unionByName(lacking.crossJoin(b.levels).selectExpr(sql_name(key), "feature", f"CAST(NULL AS {value_type}) AS value"))
        out = part if out is None else out.unionByName(part)
    return out
