"""Connected components of links that no single machine holds.

A link leads from a node to a smaller one. Links are turned into stars in rounds
of two steps: each link is moved to the smallest neighbour of its smaller end,
then all links of a node to the smallest one that it knows. Both look up a
node's smallest neighbour, which is summed up and written first. The lookup is
then a plain join, and adaptive execution splits it where a node is the centre of
very many links. The number of rounds grows with the logarithm of the longest
chain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.storage import stored


def _smallest(links: DataFrame) -> DataFrame:
    """node, low: the smallest neighbour of each node that has a smaller one."""
    return stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")), "smallest")


def _moved(links: DataFrame) -> DataFrame:
    """Every link, moved to the smallest neighbour of its smaller end."""
    found = links.join(_smallest(links), F.col("b") == F.col("node"), "left")
    return found.select("a", F.coalesce("low", "b").alias("b")).distinct()


def _gathered(links: DataFrame) -> DataFrame:
    """A link from each node, and from its other neighbours, to the smallest one that it knows."""
    low = _smallest(links)
    rest = links.join(low, F.col("a") == F.col("node")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.unionByName(low.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node that isn't the smallest: id, component.

    `links` has the columns a and b (BIGINT); direction, repetition and links
    of a node to itself don't matter, and null ends are left out.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stored(ends.distinct(), "links")
    state = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).collect()[0]
        if mark == state or not mark[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = mark
        stars = stored(_gathered(stored(_moved(stars), "links")), "links")


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n local nodes the smallest node that the links (left, right) reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
