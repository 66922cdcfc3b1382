"""Portable seeded uniform numbers derived from a key.

``uniform(salt, key)`` is the first 15 hex digits of md5("<salt>:<key>") read
as an integer and divided by 2^60. It depends only on the salt and the key, so
splits, folds and draws do not change with partitioning or row order, and any
SQL engine with md5 can reproduce them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**60)


def uniform_int(salt: str, key: Column) -> Column:
    """The 60-bit integer behind :func:`uniform`."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def uniform(salt: str, key: Column) -> Column:
    """A number in [0, 1) that is a fixed function of ``salt`` and ``key``."""
    return uniform_int(salt, key) / F.lit(_SCALE)


def uniform_py(salt: str, key: object) -> float:
    """The same number computed in Python, for tests and small lookups."""
    digest = hashlib.md5(f"{salt}:{key}".encode()).hexdigest()
    return int(digest[:15], 16) / _SCALE
