"""Ordering, top-k and position numbering.

* `top_k` is `orderBy(...).limit(k)`, which Spark plans as a per-partition
  top-k followed by a merge of at most k rows per partition
  (`TakeOrderedAndProject`); no full sort happens.
* `top_k_per_group` filters `row_number() <= k` over a window partitioned by
  the group. Spark inserts a partial `WindowGroupLimit` before the shuffle, so
  each map task forwards at most k rows per group and a group that holds a
  third of the input still reaches its final task as a few rows per map task.
* `number_rows` gives every row its 1-based position in a total order without
  a single-partition window: the rows are range-partitioned and sorted across
  the cluster, written once to the shared folder, and each row's position is
  the number of rows in earlier files plus its row index inside its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions.util import col_of, part_file_order
from lexicount.session import new_output_dir


def _cols(order: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(order, (str, Column)):
        order = [order]
    return [col_of(c) for c in order]


def by_count_desc(count: str, *ties: str) -> list[Column]:
    """Frequency order: count descending, then the tie columns ascending (bytewise)."""
    return [F.col(count).desc()] + [F.col(t).asc() for t in ties]


def top_k(df: DataFrame, order: Sequence[str | Column], k: int = 10,
          position: str = "position") -> DataFrame:
    """The first k rows of `order`, numbered 1..k (INT) in that order.

    Fewer rows only when `df` has fewer. Ties must be broken by `order` itself
    for the cut to be defined.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _cols(order)
    limited = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is the right size.
    w = Window.orderBy(*order)
    return limited.withColumn(position, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[str | Column],
                    k: int = 10, position: str = "position") -> DataFrame:
    """The first k rows of `order` inside each group, numbered 1..k (INT)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(
        F.col(position) <= k
    )


def number_rows(df: DataFrame, order: Sequence[str | Column], within: str | None = None,
                position: str = "position", name: str = "numbered") -> DataFrame:
    """Attach a 1-based BIGINT position following `order`, globally or `within` a group.

    The sort is a range-partitioned `orderBy` over all executors; its result is
    written once as Parquet to a fresh folder under the session's shared folder
    (`spark.checkpoint.dir`). That cuts the lineage, so positions stay
    consistent even if an executor is lost afterwards, and it fixes one layout
    from which positions are read: the rows of file `part-i` come before those
    of `part-(i+1)`, and inside a file the Parquet row index is the order.
    Offsets are kept per file, or per file and group, never per group alone, so a
    group holding a third of the data is numbered by many tasks.

    Rows equal in all order columns get consecutive positions, in input order
    where the input order is stable; they never force a range onto one task.
    """
    spark = df.sparkSession
    data_cols = df.columns
    tagged = written_in_order(df, ([F.col(within).asc()] if within else []) + _cols(order), name)
    if within is None:
        offsets = rows_before(tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")))
        return tagged.join(F.broadcast(offsets), "_part").select(  # one number for each written file
            *data_cols, (F.col("_offset") + F.col("_row") + 1).alias(position)
        )
    starts = _group_starts(tagged.groupBy("_part", F.col(within).alias("_group")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    ))
    # Written, so that its size is known: a small table reaches the tasks whole.
    starts_path = new_output_dir(spark, f"{name}-starts")
    starts.write.mode("errorifexists").parquet(starts_path)
    starts = spark.read.parquet(starts_path)
    same = (tagged["_part"] == starts["_in"]) & tagged[within].eqNullSafe(starts["_group"])
    return tagged.join(starts, same).select(
        *data_cols, (F.col("_row") - F.col("_start") + 1).alias(position)
    )


def written_in_order(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Sort `df` over the cluster, write it, and read it back with `_part` and `_row`.

    These are the order of a row's file and the row's index in it.
    """
    path = new_output_dir(df.sparkSession, name)
    # The input position is the last sort key: rows equal in every order column
    # (a hot duplicate) can then still be cut into several ranges.
    df.withColumn("_seq", F.monotonically_increasing_id()).orderBy(*_cols(order), "_seq").drop("_seq").write.mode(
        "errorifexists"
    ).parquet(path)
    return df.sparkSession.read.parquet(path).select(
        "*",
        part_file_order(F.col("_metadata.file_name")).alias("_part"),
        F.col("_metadata.row_index").alias("_row"),
    )


def rows_before(files: DataFrame) -> DataFrame:
    """Add `_offset`, the rows in earlier files, to a table of one row per file."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def _group_starts(groups: DataFrame) -> DataFrame:
    """Where each group starts, as a row index of each file that holds some of it.

    `groups` has one row per file and group. Files follow each other in group
    order, so only the first group of a file can have started earlier, in which
    case its `_start` is negative. One row per file is enough to carry that on.
    """
    files = rows_before(groups.groupBy("_part").agg(
        F.sum("_n").alias("_n"),
        F.min_by(F.struct("_group"), "_first").alias("_head"),
        F.max_by(F.struct("_group"), "_first").alias("_tail"),
        F.max("_first").alias("_tail_first"),
    ))
    in_order = Window.orderBy("_part")
    files = files.withColumn("_goes_on", F.coalesce(F.col("_head") == F.lag("_tail").over(in_order), F.lit(False)))
    tail_start = F.when(~F.col("_goes_on") | (F.col("_tail_first") > 0), F.col("_offset") + F.col("_tail_first"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    carried = files.withColumn("_tail_start", tail_start).select(
        F.col("_part").alias("_in"),
        F.when(F.col("_goes_on"), F.last("_tail_start", ignorenulls=True).over(earlier) - F.col("_offset")).alias("_carried"),
    )
    return groups.join(carried, F.col("_part") == F.col("_in")).select(
        "_in", "_group", F.when(F.col("_first") == 0, F.coalesce("_carried", "_first")).otherwise(F.col("_first")).alias("_start")
    )
