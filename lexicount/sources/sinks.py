"""Writers for delimited text output.

Output folders are never overwritten: Spark's default save mode fails when the
folder exists, which is what a job that must not clobber earlier results wants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.session import new_output_dir


def delimited_line(cols: Sequence[str | Column], sep: str = "\t") -> Column:
    """`c1<sep>c2...` with nulls written as empty fields (concat_ws would drop them)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def readable_fields(cols: Sequence[str], sep: str = "\t") -> list[Column]:
    """The columns, failing on a value that its line could not give back: a line break, or a separator before the last field."""

    def checked(name: str, last: bool) -> Column:
        broken = F.col(name).rlike("[\n\r]" if last else f"[\n\r{sep}]")
        problem = F.raise_error(F.concat(F.lit(f"{name} does not fit a line of text: "), F.col(name)))
        return F.when(broken, problem.cast("string")).otherwise(F.col(name)).alias(name)

    return [checked(name, name == cols[-1]) for name in cols]


def write_delimited(df: DataFrame, path: str, cols: Sequence[str | Column], sep: str = "\t") -> None:
    """Write one `c1<sep>c2` line per row, no header, quoting or escaping.

    Each partition of `df` becomes one part file, in partition order and in the
    row order inside the partition, so a sorted layout is preserved on disk.
    Readers take a U+FEFF that opens a file for a byte-order mark and drop it; a
    first line that begins with one gets another in front.
    """
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0  # row number in the partition
    lines = df.select(delimited_line(cols, sep).alias("value"), first.alias("_first"))
    mark = F.when(F.col("_first") & F.col("value").startswith("\ufeff"), "\ufeff").otherwise("")
    lines.select(F.concat(mark, "value").alias("value")).write.mode("errorifexists").text(path)


def write_partitioned_delimited(
    df: DataFrame, path: str, by: str, cols: Sequence[str | Column], sep: str = "\t"
) -> None:
    """Write `c1<sep>c2` lines into one sub-folder `<by>=<value>` per value of `by`.

    A task writes several folders here, so it can't tell which line opens a file.
    A line that begins with U+FEFF would lose it there, and fails the write; give
    such groups a `write_delimited` of their own.
    """
    line = delimited_line(cols, sep)
    marked = F.raise_error(F.lit("a line of a partitioned text folder must not begin with U+FEFF")).cast("string")
    df.select(F.col(by), F.when(line.startswith("\ufeff"), marked).otherwise(line).alias("value")).write.mode(
        "errorifexists"
    ).partitionBy(by).text(path)


def write_table(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write `df` as a Parquet table and return that table; without a path, to a fresh shared folder called `name`."""
    path = path or new_output_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
