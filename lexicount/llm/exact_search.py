"""Exact nearest neighbours with vector-approximation files.

The approximation of a vector names the cell of a grid that it lies in, in a
byte or less for each component. A query scans the cells and gets from each a
lower and an upper bound of the inner product. Then it reads exact vectors, those
with the best upper bounds first, until its k-th result is certain: no vector left
can reach it. Few exact vectors are read, and none is missed.

The grid is as wide as each vector needs, so one long vector doesn't coarsen the
cells of the others. Vectors and their cells are scanned block by block; each
block gives at most k results for a query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.vector_blocks import SCALE, as_table, best_per_query, exact_type, matrix, paired, whole_vectors

NEIGHBOURS = 5
# A component's cell is one of 2 ** CELL_BITS.
CELL_BITS = 6
# Queries scanned at once, and exact vectors read at first; later reads double.
AT_ONCE = 256
FIRST_READ = 64
_RESULT = ["query", "query_id", "vec_id", "score"]


def approximations(vectors: DataFrame) -> DataFrame:
    """Add `cells` (a byte for each component) and `width` (whole numbers in a cell) to whole vectors."""
    largest = F.array_max(F.transform("vector", lambda x: F.when(x < 0, -1 - x).otherwise(x)))
    half = 2 ** (CELL_BITS - 1)
    # The smallest power of two that leaves `half` cells on each side of zero.
    width = F.pow(F.lit(2.0), F.greatest(F.ceil(F.log2((largest + 1) / half)), F.lit(0))).cast("bigint")
    return vectors.withColumn("width", width).withColumn(
        "cells", F.transform("vector", lambda x: F.floor(x / F.col("width")).cast("tinyint"))
    )


def _nearest(k: int):
    """The k best rows of a block for each query."""

    def nearest(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by([("vec_id", "ascending"), ("number", "ascending")])
            ids, numbers, width = (rows[c].to_numpy() for c in ("vec_id", "number", "width"))
            exact, asked = matrix(rows), matrix(queries)
            kind = exact_type(exact, asked)
            cells = matrix(rows, "cells").astype(kind)
            query_numbers, query_ids = (queries[c].to_numpy() for c in ("number", "vec_id"))
            for start in range(0, len(asked), AT_ONCE):
                part = asked[start:start + AT_ONCE]
                corners = (part.astype(kind) @ cells.T).astype(np.int64) * width
                for at, (query, corner) in enumerate(zip(part, corners, strict=True), start):
                    # Within a cell, components grow by up to width - 1.
                    upper = corner + (width - 1) * query[query > 0].sum(dtype=np.int64)
                    lower = corner + (width - 1) * query[query < 0].sum(dtype=np.int64)
                    own = np.flatnonzero(numbers == query_numbers[at])
                    upper[own] = lower[own] = np.iinfo(np.int64).min
                    best, score = _certain(exact, query.astype(np.int64), lower, upper, min(k, len(ids) - len(own)))
                    found.append((np.full(len(best), query_numbers[at]), np.full(len(best), query_ids[at]), ids[best], score))
        return as_table(found, _RESULT)

    return nearest


def _certain(exact: np.ndarray, query: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows and their scores; ties go to the earlier row."""
    if k == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    possible = np.flatnonzero(upper >= np.partition(lower, -k)[-k])
    possible = possible[np.argsort(-upper[possible], kind="stable")]
    best = score = np.zeros(0, np.int64)
    start, size = 0, max(FIRST_READ, k)
    while start < len(possible) and (len(best) < k or upper[possible[start]] >= score[-1]):
        read = possible[start:start + size]
        best, score = np.concatenate([best, read]), np.concatenate([score, exact[read] @ query])
        top = np.lexsort((best, -score))[:k]
        best, score = best[top], score[top]
        start, size = start + size, 2 * size
    return best, score


def exact_search(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, vec_id: str = "vec_id", embedding: str = "embedding",
                 scale: int = SCALE) -> DataFrame:
    """The k rows with the largest inner product for each query: query_id, rank, vec_id, score.

    Scores are whole: each component counts as floor(scale * x). Queries are the
    rows where `is_query` holds; every row but the query's own is a candidate, and
    ties go to the smaller id. Rows that share an id stay rows of their own, as
    queries and as candidates. Vectors that are null, empty or hold null or
    non-finite numbers, or differ in size from most, take no part, nor do rows
    without an id. Zero vectors do.
    """
    rows = whole_vectors(vectors, is_query, vec_id, embedding, scale=scale)
    queries = rows.where("asks").select("number", "vec_id", "vector")
    found = paired(approximations(rows), queries).applyInArrow(_nearest(k), ", ".join(f"{c} bigint" for c in _RESULT))
    return best_per_query(found, ["query"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")
