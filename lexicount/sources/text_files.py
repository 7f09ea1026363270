"""Readers for plain text files: lines, key/value records and saved counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.records import count_problem, count_value, key_of, value_of
from lexicount.functions.util import part_file_order


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the given files or folders: `line STRING`.

    LF, CR and CRLF end a line, blank lines are rows, and the line reader
    drops a UTF-8 byte-order mark at the start of a file.
    """
    return spark.read.text(_paths(paths)).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str], through_folder: bool = False) -> DataFrame:
    """Lines with their file and 1-based line number: `file_path, line_no, line`.

    With `through_folder`, numbers run on through the part files of a folder in
    the order in which they were written, so a sorted output gets its positions.

    Spark's line reader does not number lines, and a sort or join would shuffle
    every line. But rows of one file split are read in order by one task. So the
    lines of each split are counted, which says how far its line numbers are
    from the row ids of the scan, and every scan task is told this for its own
    splits. The line reader finishes a line that crosses a split boundary in the
    earlier split, so every line is counted once.
    """
    raw = spark.read.text(_paths(paths)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    folder = F.regexp_extract("file_path", r"^(.*)/", 1)
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    run = Window.partitionBy(folder) if through_folder else Window.partitionBy("file_path")
    order = [part_file_order(name), "file_path"] if through_folder else []
    earlier = run.orderBy(*order, "_split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    # A row id holds the number of its scan task above 33 bits.
    tasks = splits.select(
        F.shiftright("_first", 33).alias("_task"), F.struct("_first", (before - F.col("_first") + 1).alias("_shift")).alias("_at")
    ).groupBy("_task").agg(F.collect_list("_at").alias("_splits"))
    own = F.array_max(F.filter("_splits", lambda split: split["_first"] <= F.col("_row")))
    # Two numbers for each split: less than the list of splits that the scan itself keeps on the driver.
    return raw.withColumn("_task", F.shiftright("_row", 33)).join(F.broadcast(tasks), "_task").select(
        "file_path", (F.col("_row") + own["_shift"]).alias("line_no"), "line"
    )


def read_key_values(spark: SparkSession, paths: str | Sequence[str], sep: str = "\t") -> DataFrame:
    """Key/value text files: split each line at the first `sep`.

    A line without `sep` is all key with an empty value. There is no quoting.
    Columns: key, value.
    """
    lines = read_lines(spark, paths)
    return lines.select(key_of("line", sep).alias("key"), value_of("line", sep).alias("value"))


def read_saved_counts(
    spark: SparkSession, paths: str | Sequence[str], term: str = "term"
) -> tuple[DataFrame, DataFrame]:
    """Saved `term<TAB>count` files as typed rows plus the lines that cannot be read.

    Returns (counts, rejects). counts has file_path, line_no, the text before
    the first tab (named `term`) and `count BIGINT` for every valid line;
    rejects has file_path, line_no, line and problem for every other line.
    """
    lines = read_numbered_lines(spark, paths)
    checked = lines.withColumn("problem", count_problem("line"))
    counts = checked.where(F.col("problem").isNull()).select(
        "file_path", "line_no", key_of("line").alias(term), count_value("line").alias("count")
    )
    rejects = checked.where(F.col("problem").isNotNull()).select("file_path", "line_no", "line", "problem")
    return counts, rejects
