"""Saved `term<TAB>count` lines: validation, loading, merging and totals.

Earlier runs left count files whose lines may be broken: no tab, a count that
is not an integer, or one too large for 64 bits. Valid lines are typed;
invalid ones go to a quarantine table with their file and line number, and no
count is ever wrapped or truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.records import count_problem, count_value, key_of
from lexicount.operators.counts import exact_sum


def check_count_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add `problem`: null for a valid line, else 'no_tab', 'not_integer' or 'out_of_range'."""
    return lines.withColumn("problem", count_problem(line))


def valid_counts(lines: DataFrame, term: str = "term", line: str = "line",
                 keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Typed rows of the valid lines: `keep..., term, count BIGINT`."""
    checked = check_count_lines(lines, line)
    return checked.where(F.col("problem").isNull()).select(
        *keep, key_of(line).alias(term), count_value(line).alias("count")
    )


def invalid_counts(lines: DataFrame, line: str = "line",
                   keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """The invalid lines with their problem: `keep..., line, problem`."""
    checked = check_count_lines(lines, line)
    return checked.where(F.col("problem").isNotNull()).select(*keep, line, "problem")


def merge_counts(counts: DataFrame, term: str = "term", with_files: bool = True) -> DataFrame:
    """One row per term: the 64-bit sum of its counts and, optionally, its distinct files.

    The sum is exact; it fails only if a term's total leaves 64 bits.
    `files` counts distinct `file_path` values; it is computed exactly with a
    two-level aggregation (term, file) then term, so no per-term set is held.
    """
    if not with_files:
        return counts.groupBy(term).agg(exact_sum("count").cast("bigint").alias("count"))
    per_file = counts.groupBy(term, "file_path").agg(exact_sum("count").alias("_c"))
    return per_file.groupBy(term).agg(
        exact_sum("_c").cast("bigint").alias("count"), F.count(F.lit(1)).alias("files")
    )
