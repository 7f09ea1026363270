"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Each table hashes a vector to a bucket: the cells that its projections on random
normal directions fall into. A neighbour of a query lands in the query's bucket
or in one with some cells changed, and how likely each of them is follows from
the normal distribution and from how near neighbours are. A query visits buckets
in this order until they hold the wanted share of its neighbours. The candidates
of all tables are merged and ranked by exact inner products.

How near neighbours are is measured: some queries, a fixed number of them, are
compared with all vectors first. The nearer neighbours are, the fewer buckets a
query visits; among vectors without any clusters it must visit most of them.

Stored vectors are parted into ranges of similar length. Within a range the
largest inner products belong to the nearest directions, so directions are
hashed, and a query visits buckets of every range. Buckets that share their first
cells form a group. Vectors are sent only to groups that a query visits, large
groups are dealt over several tasks, and each task returns at most k candidates
for a query, leaving out those below the least score that was measured for a k-th
neighbour. A query that finds fewer than k vectors is compared with all of them,
without that bound, so the bound costs no neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.llm.similar_vectors import usable
from lexicount.llm.storage import stored

NEIGHBOURS = 20
TABLES = 3
PROJECTIONS = 12
# Width of a cell, in standard deviations of a projection, and the number of cells.
WIDTH = 1.4
CELLS = 5
# Share of a query's neighbours that the visited buckets should hold.
SHARE = 0.95
# Greatest length in a range by the least one, and the last range, which holds all shorter vectors.
RATIO = 1.25
LAST_RANGE = 1000
# Queries, chosen by hash, whose neighbours show how near neighbours are.
SAMPLE = 200
# Made-up neighbours of a query that show how many buckets it must visit.
DRAWS = 1000
# Stored vectors and queries that meet in one call.
ROWS = 8192
QUERY_BLOCK = 4096
_SEED = 11


def _below(x: np.ndarray) -> np.ndarray:
    """Chance of a standard normal number below x, to three digits."""
    x = np.clip(x, -6, 6)
    return 1 / (1 + np.exp(-1.5976 * x - 0.07056 * x ** 3))


class Tables:
    """The hash functions for vectors of one size.

    `nearness` has the cosines of typical neighbours for every range, `depth` the
    number of leading cells that name a group there.
    """

    def __init__(self, size: int, nearness: dict[int, np.ndarray], depth: dict[int, int]):
        random = np.random.default_rng(_SEED)
        self.directions = random.standard_normal((TABLES, size, PROJECTIONS))
        self.shifts = random.uniform(0, WIDTH, (TABLES, PROJECTIONS))
        self.nearness, self.depth = nearness, depth
        self.draws = random.standard_normal((DRAWS, PROJECTIONS))
        self.picks = random.random(DRAWS)

    def _projected(self, table: int, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.directions[table]

    def _cells(self, table: int, projected: np.ndarray) -> np.ndarray:
        middle = CELLS // 2
        return np.clip(np.floor((projected + self.shifts[table]) / WIDTH), -middle, middle).astype(np.int64) + middle

    def cells(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector, as one cell for each projection."""
        return self._cells(table, self._projected(table, vectors))

    def groups(self, table: int, at: int, cells: np.ndarray) -> np.ndarray:
        """Group numbers of buckets, or of their first cells, in one range."""
        depth = self.depth[at]
        return (table + TABLES * at) * CELLS ** PROJECTIONS + cells[:, :depth] @ CELLS ** np.arange(depth)

    def chances(self, table: int, at: int, queries: np.ndarray) -> np.ndarray:
        """For each query, projection and cell: the logarithm of the chance that a neighbour falls there."""
        typical = min(float(np.median(self.nearness[at])), 0.98)
        middle = typical * self._projected(table, queries)[:, :, None]
        limits = np.arange(1 - CELLS // 2, CELLS // 2 + 1) * WIDTH
        ends = _below((limits - self.shifts[table][:, None] - middle) / np.sqrt(1 - typical ** 2))
        return np.log(np.diff(ends, axis=2, prepend=0, append=1) + 1e-6)

    def least(self, table: int, at: int, queries: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """For each query, the least sum of a bucket's chances with which it is visited."""
        near = self.nearness[at]
        cosine = near[(self.picks * len(near)).astype(np.int64)][:, None]
        noise = np.sqrt(1 - cosine ** 2) * self.draws
        places = np.arange(PROJECTIONS)
        success = [chance[places, self._cells(table, cosine * projected + noise)].sum(axis=1)
                   for chance, projected in zip(chances, self._projected(table, queries), strict=True)]
        # Sums in another order may differ in the last digits.
        return np.quantile(success, (1 - SHARE) ** (1 / TABLES), axis=1) - 1e-9

    def visits(self, queries: np.ndarray) -> list[list[dict]]:
        """For each query, the groups of all ranges that hold a bucket to visit, with the least sum for a visit."""
        found = [[] for _ in queries]
        for at, table in ((at, table) for at in self.nearness for table in range(TABLES)):
            chances = self.chances(table, at, queries)
            for own, chance, least in zip(found, chances, self.least(table, at, queries, chances), strict=True):
                rest = chance.max(axis=1).sum()
                first, success = np.zeros((1, 0), np.int64), np.zeros(1)
                for cell in chance[:self.depth[at]]:
                    rest -= cell.max()
                    success = (success[:, None] + cell).ravel()
                    first = np.c_[np.repeat(first, CELLS, axis=0), np.tile(np.arange(CELLS), len(first))]
                    open_ = success + rest >= least
                    first, success = first[open_], success[open_]
                own += [{"group": group, "least": least} for group in self.groups(table, at, first).tolist()]
        return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _sampled_scores(rows: DataFrame, k: int) -> tuple[np.ndarray, float]:
    """The k largest inner products of each of some queries, by the query's length, with all other vectors.

    Also the least k-th one, or minus infinity if a query has fewer than k.
    """
    sample = rows.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").collect()
    if not sample:
        return np.zeros(0), float("-inf")
    ids = np.array([r.vec_id for r in sample])
    asked = np.array([np.frombuffer(r.vector) for r in sample])
    asked /= np.linalg.norm(asked, axis=1, keepdims=True)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(ids), k), -np.inf)
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                found = asked @ _matrix(part.column(1)).T
                found[ids[:, None] == part.column(0).to_numpy()] = -np.inf
                best = np.partition(np.c_[best, found], -k, axis=1)[:, -k:]
        query, _ = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[best > -np.inf])], names=["query", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    found = rows.select("vec_id", "vector").mapInArrow(scores, "query bigint, score double")
    best = found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k).collect()
    last = [r.score for r in best if r["at"] == k]
    return np.array([r.score for r in best]), min(last) if len(last) == len(ids) else float("-inf")


def _best(k: int, tables: Tables, bound: float):
    """The k best candidates of each query in a call, by exact inner products of at least `bound` times its length."""

    def best(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if rows.num_rows and queries.num_rows:
            at, table = divmod(rows["group"][0].as_py() // CELLS ** PROJECTIONS, TABLES)
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            # Sums of chances for all buckets at once: a bucket is a row with a one for each of its cells.
            buckets = np.eye(CELLS)[tables.cells(table, vectors)].reshape(len(ids), -1)
            asked, least = _matrix(queries["vector"]), queries["least"].to_numpy()
            for at_query, query in enumerate(queries["vec_id"].to_pylist()):
                if at_query % 256 == 0:
                    some = slice(at_query, at_query + 256)
                    chances = tables.chances(table, at, asked[some]).reshape(-1, PROJECTIONS * CELLS)
                    visited = chances @ buckets.T >= least[some, None]
                vector = asked[at_query]
                open_ = visited[at_query % 256] & (ids != query)
                near = np.flatnonzero(open_)
                rough = vectors[near] @ vector
                enough = rough >= bound * np.linalg.norm(vector) - 1e-9
                near, rough = near[enough], rough[enough]
                if len(near) > k:
                    floor = np.partition(rough, -k)[-k]
                    near = near[rough >= floor - 1e-9 * max(1.0, abs(floor))]
                # Summed in one fixed order, so equal vectors have equal scores.
                score = (vectors[near] * vector).sum(axis=1)
                top = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(top), query), ids[near][top], score[top]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return best


def _hashed(rows: DataFrame, result: str, function: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """vec_id, vector and a column `found` with what `function` returns for vectors and their ranges."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("group", pa.int64()), ("least", pa.float64())]) if "struct" in result else pa.int64())
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                found = pa.array(function(_matrix(part.column(1)), part.column(2).to_numpy()), kind)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], names=["vec_id", "vector", "found"])

    return rows.select("vec_id", "vector", "range").mapInArrow(hashed, f"vec_id bigint, vector binary, found {result}")


def _held(rows: DataFrame, tables: Tables) -> DataFrame:
    """Every vector once for each table, with its group there."""

    def groups(vectors: np.ndarray, ranges: np.ndarray) -> list[np.ndarray]:
        found = np.zeros((len(vectors), TABLES), np.int64)
        for table in range(TABLES):
            cells = tables.cells(table, vectors)
            for at in np.unique(ranges).tolist():
                found[ranges == at, table] = tables.groups(table, at, cells[ranges == at])
        return list(found)

    return _hashed(rows, "array<bigint>", groups).select("vec_id", "vector", F.explode("found").alias("group"))


def _visits(queries: DataFrame, tables: Tables) -> DataFrame:
    """Every query once for each group that it visits."""
    found = _hashed(queries, "array<struct<group: bigint, least: double>>", lambda vectors, _: tables.visits(vectors))
    return found.select("vec_id", F.inline("found"))


def _compared(held: DataFrame, visits: DataFrame, asking: DataFrame, tables: Tables, k: int,
              bound: float = float("-inf")) -> DataFrame:
    """The best candidates of every visit (vec_id, group, least), from blocks of bounded size."""
    def blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
        return rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        ).drop(own, other).withColumnsRenamed({"own": own, "other": other}).groupBy("group", "parts", "blocks")

    sizes = stored(blocks(held, "parts", ROWS).join(blocks(visits, "blocks", QUERY_BLOCK), "group"), "groups")
    queries = visits.join(asking, "vec_id").join(sizes, "group")
    return dealt(held.join(sizes, "group"), "parts", "blocks").cogroup(dealt(queries, "blocks", "parts")).applyInArrow(
        _best(k, tables, bound), "query_id bigint, vec_id bigint, score double"
    )


def _packed(size: int):
    @F.arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        values = vectors.to_pylist()
        good = usable(values)
        return pa.array([np.array(v, np.float64).tobytes() if ok and len(v) == size else None
                         for v, ok in zip(values, good, strict=True)], pa.binary())

    return packed


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product for every query: query_id, rank, vec_id, score.

    Queries are the rows where `is_query` holds; all rows but the query's own id
    are candidates. Ties go to the smaller id. Vectors that are null, zero, hold
    null or non-finite numbers, or differ in size from most take no part, nor do
    rows without an id. Of rows that repeat an id, the one with the bytewise
    smallest vector counts, and it asks if any of them does.
    """
    spark = vectors.sparkSession
    sizes = vectors.where(F.size(embedding) > 0).groupBy(F.size(embedding).alias("size")).count()
    size = sizes.orderBy(F.desc("count"), "size").limit(1).collect()
    none = "query_id bigint, rank int, vec_id bigint, score double"
    if not size:
        return spark.createDataFrame([], none)
    exact = F.col(embedding).cast("array<double>")
    rows = vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        _packed(size[0][0])(exact).alias("vector"),
        F.sqrt(F.aggregate(exact, F.lit(0.0), lambda s, x: s + x * x)).alias("length"),
    ).where("vector IS NOT NULL")
    rows = stored(rows.groupBy("vec_id").agg(
        F.max("asks").alias("asks"), F.min(F.struct("vector", "length")).alias("row")
    ).select("vec_id", "asks", "row.*"), "vectors")
    longest = rows.agg(F.max("length")).collect()[0][0]
    if longest is None:
        return spark.createDataFrame([], none)
    shorter = F.floor((F.log(F.lit(longest)) - F.log("length")) / float(np.log(RATIO)))
    rows = rows.withColumn("range", F.coalesce(F.least(shorter, F.lit(LAST_RANGE)), F.lit(LAST_RANGE)).cast("bigint"))
    ranges = rows.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).collect()
    scores, bound = _sampled_scores(rows, k)
    if not len(scores):
        return spark.createDataFrame([], none)
    # In a range of shorter vectors, the same inner product takes a greater cosine.
    near = {r.range: np.sort(np.clip(scores / r.longest, 0, 0.999)) for r in ranges}
    # A cell more divides a group by about three.
    depth = {r.range: min(PROJECTIONS, int(np.ceil(np.log(max(1, r.n / ROWS)) / np.log(3)))) for r in ranges}
    tables = Tables(size[0][0], near, depth)

    held = _held(rows, tables)
    asking = rows.where("asks")
    visits = stored(_visits(asking, tables), "visits")
    asking = asking.select("vec_id", "vector")
    found = stored(_compared(held, visits, asking, tables, k, bound).distinct(), "neighbours")
    full = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = stored(asking.select("vec_id").join(full, "vec_id", "left_anti"), "short-queries")
    if not short.isEmpty():
        # The groups of one table hold every vector once.
        first = held.where(F.floor(F.col("group") / CELLS ** PROJECTIONS) % TABLES == 0)
        every = stored(short.crossJoin(first.select("group").distinct()).withColumn("least", F.lit(float("-inf"))), "all-visits")
        found = found.unionByName(_compared(first, every, asking, tables, k)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
