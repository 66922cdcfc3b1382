"""Choosing columns by type or name, and making names safe for learners."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """String (categorical) columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def columns_with_prefix(names: Iterable[str], prefixes: Iterable[str]) -> list[str]:
    prefixes = tuple(prefixes)
    return [n for n in names if n.startswith(prefixes)]


def sanitize_name(name: str) -> str:
    """Every character that is not a letter or digit becomes ``_``."""
    return "".join(ch if ch.isalnum() else "_" for ch in name)


def sanitize_names(names: Iterable[str]) -> dict[str, str]:
    """Map each name to a sanitised one, unique even ignoring case.

    Names are visited in binary (code point) order; the first to claim a
    sanitised name keeps it, later ones get ``_2``, ``_3``, ... skipping any
    that is taken or that another name has without a suffix.
    """
    ordered = sorted(set(names))
    bases = {sanitize_name(name).lower() for name in ordered}
    taken: set[str] = set()
    mapping: dict[str, str] = {}
    for original in ordered:
        base = sanitize_name(original)
        candidate, k = base, 2
        while candidate.lower() in taken or (k > 2 and candidate.lower() in bases):
            candidate = f"{base}_{k}"
            k += 1
        taken.add(candidate.lower())
        mapping[original] = candidate
    return mapping


def sql_name(name: str) -> str:
    """``name`` quoted as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
