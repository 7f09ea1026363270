"""Vectors of whole numbers, and blocks of them that meet in one call each.

An exact search compares every query with every row. Rows and queries are dealt
into blocks of bounded size, and each pair of blocks is one group, so the work is
spread evenly whatever ids, labels or copies the rows have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from lexicount.llm.storage import stored

ROWS = 8192
QUERIES = 4096
SCALE = 256


def whole_vectors(vectors: DataFrame, asks: Column, vec_id: str, embedding: str, label: str | None = None,
                  scale: int = SCALE) -> DataFrame:
    """Written rows `number, vec_id, asks, label, vector` with components floor(scale * x).

    Left out are rows without an id, rows whose vector is null, empty or holds
    null or non-finite numbers, vectors that differ in size from most and, where
    `label` is given, rows without one. `number` tells rows apart that share an id.
    """
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & finite)
    if label:
        rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(F.size(embedding).alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return stored(rows.where(F.size(embedding) == (sizes[0][0] if sizes else 0)).select(
        F.monotonically_increasing_id().alias("number"), F.col(vec_id).cast("bigint").alias("vec_id"),
        F.coalesce(asks, F.lit(False)).alias("asks"), (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        F.transform(x, lambda v: F.floor(v * scale)).cast("array<int>").alias("vector"),
    ), "whole-vectors")


def paired(rows: DataFrame, queries: DataFrame) -> PandasCogroupedOps:
    """Each block of rows with each block of queries; both have a column `number`."""
    row_blocks, query_blocks = (1 + df.count() // size for df, size in ((rows, ROWS), (queries, QUERIES)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select(
            "*", F.pmod(F.xxhash64("number"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other),
        ).groupBy("row_block", "query_block")

    return dealt(rows, "row_block", row_blocks, "query_block", query_blocks).cogroup(
        dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
    )


def best_per_query(found: DataFrame, query: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    """The k rows with the highest score for each query out of what its blocks found, with their rank."""
    order = Window.partitionBy(*query).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def as_table(found: list[tuple], schema: list[str]) -> pa.Table:
    """Whole-number columns from tuples of arrays."""
    columns = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*found, strict=True)]
    return pa.table(dict(zip(schema, columns or [np.zeros(0, np.int64)] * len(schema), strict=True)))


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = table[column].combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def exact_type(rows: np.ndarray, queries: np.ndarray) -> type:
    """The smallest float type that holds every inner product and partial sum exactly."""
    largest = int(np.abs(rows.astype(np.int64)).max()) * int(np.abs(queries.astype(np.int64)).max()) * rows.shape[1]
    if largest >= 2 ** 53:
        raise ValueError("the vectors' inner products can exceed 53 bits; use a smaller scale")
    return np.float32 if largest < 2 ** 24 else np.float64
