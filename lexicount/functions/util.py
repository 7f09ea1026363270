"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def part_file_order(name: Column) -> Column:
    """Sort key of a written part file: task number, then the file counter of that task."""
    task = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("bigint")
    counter = F.regexp_extract(name, r"-c(\d+)\.", 1).try_cast("bigint")
    return F.coalesce(task, F.lit(0)) * 1_000_000 + F.coalesce(counter, F.lit(0))
