"""Seeded key samples, equal-frequency split points and key ranges.

Together these fix the ranges of a total-order sort from a reproducible
sample, the way a sampled range partitioner does, but as tables that can be
inspected, reused and tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions.hashing import seeded_hash
from lexicount.operators.ranking import rows_before, written_in_order

# The draw is h < fraction * 2**32 for the seeded 32-bit hash h.
HASH_RANGE = 2**32
# Sampled rows are counted in 2**16 slices of h to find where the cap falls;
# the slice table therefore never exceeds 65,536 rows.
_SLICE_SHIFT = 16


def sample_keys(df: DataFrame, key: str, id_col: str, fraction: float = 0.15,
                cap: int = 5_600_000, seed: int = 0) -> DataFrame:
    """Reproducible capped sample: `id_col, key, h` for each drawn row.

    h is the seeded hash of the row id; a row is drawn when
    h < fraction * 2**32. When more than `cap` rows are drawn, the `cap` rows
    with the smallest (h, id) are kept. Repeated keys stay repeated.

    Drawn rows are first counted per slice of h (at most 65,536 slices), which
    reads the ids alone and tells where the cap falls. A second scan then keeps the
    rows below it. Only if the cap cuts through a slice are rows ordered, within
    slices, and these are hardly more than the cap.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be within [0, 1]")
    if cap < 0:
        raise ValueError("cap must not be negative")
    # Compared as a double: h < 0.15 * 2**32 keeps h = floor(0.15 * 2**32).
    limit = float(fraction) * HASH_RANGE
    drawn = (
        df.select(F.col(id_col), F.col(key), seeded_hash(seed, id_col).alias("h"))
        .where(F.col("h") < F.lit(limit))
        .withColumn("_slice", F.shiftright(F.col("h"), 32 - _SLICE_SHIFT))
    )
    slices = drawn.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # The slice table is bounded by 2**16 rows whatever the input size.
    slices = slices.withColumn("_upto", F.sum("_n").over(Window.orderBy("_slice")))
    cut = slices.where(F.col("_upto") > cap).orderBy("_slice").first()
    if cut is None:
        return drawn.drop("_slice")
    by_h = Window.partitionBy("_slice").orderBy("h", id_col)
    kept = drawn.where(F.col("_slice") <= cut["_slice"]).withColumn("_rn", F.row_number().over(by_h))
    room = cap - cut["_upto"] + cut["_n"]
    return kept.where((F.col("_slice") < cut["_slice"]) | (F.col("_rn") <= room)).select(id_col, key, "h")


def _choices_below(rank: str, n: str, ranges: int) -> Column:
    """How many of the ranks round(n * i / ranges), i = 1..ranges-1, lie below `rank`.

    That is i < ranges * (2 * rank - 1) / (2 * n), counted in whole numbers.
    """
    upto = F.expr(f"({ranges} * (2 * {rank} - 1) + 2 * {n} - 1) div (2 * {n}) - 1")
    return F.when(F.col(rank) <= 0, 0).when(F.col(rank) >= F.col(n), ranges - 1).otherwise(F.least(upto, F.lit(ranges - 1)))


def split_points(sample: DataFrame, key: str, ranges: int = 10,
                 out: str = "lower_bound") -> DataFrame:
    """Up to ranges - 1 keys that cut the sample into `ranges` ranges of similar size.

    The n sampled keys are sorted bytewise (duplicates kept) and numbered from
    0; for i = 1..ranges-1 the key at index min(n - 1, round(n * i / ranges))
    (halves up) is chosen, repeated choices are dropped, and the survivors are
    numbered `boundary_no` 1..m in key order. No rows when the sample is empty.

    No task sees the whole sample. Distinct keys are counted, sorted over the
    cluster and written with their counts. The totals of the files tell which of
    them hold a chosen index, and only there is the key looked up.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    counts = sample.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_count"))
    keys = written_in_order(counts, ["_k"], "sampled-keys")
    files = rows_before(keys.groupBy("_part").agg(F.sum("_count").alias("_n"))).select(
        "_part", "_offset", (F.col("_offset") + F.col("_n")).alias("_end"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    chosen = _choices_below("_end", "_total", ranges) > _choices_below("_offset", "_total", ranges)
    # One row for each written file.
    in_file = keys.join(F.broadcast(files.where(chosen)), "_part").withColumn(
        "_end", F.col("_offset") + F.sum("_count").over(Window.partitionBy("_part").orderBy("_k"))
    ).withColumn("_offset", F.col("_end") - F.col("_count"))
    return in_file.where(chosen).select(
        F.row_number().over(Window.orderBy("_k")).cast("int").alias("boundary_no"),
        F.col("_k").alias(out),
    )


def assign_ranges(df: DataFrame, key: str, points: DataFrame, column: str = "lower_bound",
                  out: str = "range_id") -> DataFrame:
    """Add the number of split points <= key (bytewise) of each row; a boundary key goes up.

    All split points travel to the tasks as one sorted array, one string for
    each range, and a binary search finds a key's place in it.
    """
    bounds = points.agg(F.sort_array(F.collect_list(column))).scalar()
    steps = F.expr("sequence(0, cast(ceil(log2(size(_bounds) + 1)) as int))")

    def halve(span, _):
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        below = F.get("_bounds", middle) <= F.col(key)
        done = span["low"] >= span["high"]
        return F.struct(
            F.when(~done & below, middle + 1).otherwise(span["low"]).alias("low"),
            F.when(~done & ~below, middle).otherwise(span["high"]).alias("high"),
        )

    start = F.struct(F.lit(0).alias("low"), F.size("_bounds").alias("high"))
    place = F.aggregate(steps, start, halve, lambda span: span["low"])
    placed = df.withColumn("_bounds", bounds).withColumn(out, F.when(F.col(key).isNotNull(), place))
    return placed.drop("_bounds")
