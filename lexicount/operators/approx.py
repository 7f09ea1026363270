"""Approximate distinct counts and heavy hitters.

Both are mergeable sketches that Spark aggregates partially on each executor,
so only fixed-size sketches cross the shuffle: a HyperLogLog sketch for
distinct counts and a frequent-items sketch for the most frequent terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count. 2**16 registers give a relative
# standard error of about 1.04 / 256 = 0.4%, so a 2% allowance is five
# standard errors away.
DISTINCT_LG_K = 16
# Per-group estimates keep one sketch per group: 2**14 registers (0.8%
# standard error) keep each group's estimate well inside a 5% allowance.
GROUP_DISTINCT_LG_K = 14
# Counters kept by the frequent-items sketch. Its count error is at most
# about 3.5 / counters of all occurrences, so 2**16 counters keep every
# estimate within 0.01% of the total.
TOP_ITEMS_TRACKED = 65536


def approx_distinct(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "distinct",
                    lg_k: int | None = None) -> DataFrame:
    """Estimated number of distinct values of `col`, overall or per `by` group (BIGINT).

    Small counts are exact: the sketch keeps the values themselves until it
    fills. The empty string counts as a value (the sketch passes over it, so
    values enter with a letter in front); null doesn't. An empty input gives 0.
    """
    by = list(by)
    lg_k = lg_k if lg_k is not None else (GROUP_DISTINCT_LG_K if by else DISTINCT_LG_K)
    sketch = F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col).cast("string")), lg_k)
    est = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(out)
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_top_items(df: DataFrame, col: str, k: int = 10, out_count: str = "count_estimate",
                     tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """The k most frequent values of `col` with estimated counts (one row each).

    Every executor builds a frequent-items sketch of its rows; the sketches are
    merged and the k items with the largest estimates are returned. The sketch
    leaves out items that it can't tell from others, as in a table without
    frequent ones; if fewer than k are left, all items are counted exactly.
    """
    top = df.agg(F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})").alias("_top"))
    found = top.select(F.explode("_top").alias("_it")).select(
        F.col("_it.item").alias(col), F.col("_it.count").cast("bigint").alias(out_count)
    )
    rows = found.collect()
    if len(rows) == k:
        return df.sparkSession.createDataFrame(rows, found.schema)
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out_count))
    return counts.orderBy(F.desc(out_count), col).limit(k)
