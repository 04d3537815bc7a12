"""Repeatable pseudo-random numbers from row ids.

``F.rand(seed)`` depends on how rows are split into partitions, so a re-run on another cluster size would draw
different numbers. Hashing the id instead gives every row the same number on every run and every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(id_col: Column | str, seed: int | str = 42) -> Column:
    """First 8 hex digits of ``md5('<seed>:<id>')`` read as an unsigned 32-bit integer (a bigint)."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
