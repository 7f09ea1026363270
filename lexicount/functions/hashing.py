"""Reproducible per-row random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.util import col_of


def seeded_hash(seed: int, row_id) -> Column:
    """Unsigned 32-bit number drawn from a seed and a unique row id.

    It is the first eight hex digits of md5("<seed>:<row_id>") read as an
    unsigned integer, so the draw depends only on the seed and the id, never on
    how the input is partitioned or ordered, and a re-run after a lost executor
    draws the same numbers. The id must be unique per row: hashing row content
    would move duplicates together.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(row_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
