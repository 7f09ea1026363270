"""Physical layouts of record output: ordered shards, shuffles and buckets.

These functions arrange a DataFrame's partitions so that writing it produces
the promised files: `write.text` turns partition i into part file i and keeps
the row order inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.hashing import seeded_hash


def total_order_layout(df: DataFrame, key: str, ties: Sequence[str] = (), shards: int = 10) -> DataFrame:
    """At most `shards` partitions of ascending keys, each sorted by key and ties.

    Spark's range exchange samples the keys on the executors and cuts them into
    `shards` ranges; all rows of a key land in one partition, so part files
    read in name order give the global order.
    """
    return df.repartitionByRange(shards, F.col(key)).sortWithinPartitions(key, *ties)


def hash_shard_layout(df: DataFrame, keys: Sequence[str] | str, shards: int = 2) -> DataFrame:
    """`shards` partitions by key hash, each sorted by the keys.

    Every key lands in exactly one partition; there is no order across them.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.repartition(shards, *keys).sortWithinPartitions(*keys)


def add_shuffle_order(df: DataFrame, id_col: str, shards: int = 10, seed: int = 42,
                      shard: str = "shard", h: str = "h") -> DataFrame:
    """Add the seeded draw `h` of each row and its shard `h mod shards` (INT)."""
    drawn = seeded_hash(seed, id_col)
    return df.withColumn(h, drawn).withColumn(shard, F.pmod(F.col(h), F.lit(shards)).cast("int"))


def shard_layout(df: DataFrame, shard: str, order: Sequence[str], shards: int) -> DataFrame:
    """Partition i holds exactly shard i, sorted by `order`.

    `repartitionById` places rows by the integer id itself, so no two shards
    share a partition as they could under hashing.
    """
    return df.repartitionById(shards, F.col(shard)).sortWithinPartitions(*order)


def group_ordered_layout(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by group and `order`, sorted in each partition.

    Written with `partitionBy(group)`, a large group is spread over many tasks,
    each writing one file of consecutive rows into the group's folder; the files
    of a folder read in name order give the group's order. The input position is
    the last range key, so rows that repeat can still be cut into ranges.
    """
    rows = df.withColumn("_seq", F.monotonically_increasing_id())
    keys = [group, *order, "_seq"]
    return rows.repartitionByRange(*map(F.col, keys)).sortWithinPartitions(*keys).drop("_seq")
