"""Near-duplicate vectors by spherical-cap filters from structured random codes.

A filter is a direction on the sphere; its cap holds the vectors whose inner
product with it exceeds a threshold. Vectors at a small angle share caps.
Directions come from a product code: space is rotated and cut into blocks, each
block has a few random code vectors, and every combination of them is a filter.
That gives far more filters than vectors, yet a vector's own ones are listed
block by block, leaving off what can't reach the threshold any more.

Vectors are then joined on their filters and compared exactly. The number of
filters follows the number of vectors, so caps stay small as tables grow. A cap
crowded with copies is cut into slices that are compared pair by pair of
slices, so no task holds more than two slices. A pair that shares several caps
counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.components import components, local_roots
from lexicount.llm.storage import stored

SIMILARITY = 0.98
BLOCKS = 4
# A vector belongs to all caps whose inner product is this close to its best one.
# Vectors at the wanted angle differ by less for some cap that they share.
REACH = 0.04
# Filters for each vector of the table; more of them make caps smaller, but put a vector into more caps.
FILTERS = 1
# Vectors compared at a time in a crowded cap.
SLICE = 1024
# Rows handled by one call of a grouped function.
CALL_ROWS = 20_000
_SEED = 7


@lru_cache(maxsize=4)
def codes(size: int, per_block: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation (its columns padded to whole blocks), and the code vectors of each block."""
    random = np.random.default_rng(_SEED)
    width = -(-size // BLOCKS)
    rotation = np.linalg.qr(random.standard_normal((BLOCKS * width, BLOCKS * width)))[0][:size]
    code = random.standard_normal((BLOCKS, per_block, width))
    return rotation, code / np.linalg.norm(code, axis=2, keepdims=True) / np.sqrt(BLOCKS)


def caps_of(unit: np.ndarray, per_block: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every cap that holds a row of `unit`.

    Code vectors suit some vectors better than others, so the threshold of a cap
    is set for each vector, just below the best inner product that it reaches.
    """
    size = unit.shape[1]
    rotation, code = codes(size, per_block)
    blocks = (unit @ rotation).reshape(len(unit), BLOCKS, -1)
    scores = np.einsum("nbw,bkw->bnk", blocks, code)
    best = scores.max(axis=2)
    least = best.sum(axis=0) - REACH
    row, total, cap = np.arange(len(unit)), np.zeros(len(unit)), np.zeros(len(unit), np.int64)
    for b in range(BLOCKS):
        reached = total[:, None] + scores[b][row]
        at, chosen = np.nonzero(reached + best[b + 1:].sum(axis=0)[row][:, None] >= least[row][:, None])
        row, total, cap = row[at], reached[at, chosen], cap[at] * per_block + chosen
    return row, cap


def usable(vectors: list, size: int | None = None) -> np.ndarray:
    """Which vectors are neither null nor zero and hold finite numbers only."""
    return np.array([
        v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors
    ], bool)


def _described(vectors: DataFrame, per_block: int) -> DataFrame:
    """Usable vectors with their caps in ascending order: vec_id, label, caps, unit."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).to_pylist()
            by_size: dict[int, list[int]] = {}
            for i in np.flatnonzero(usable(values)):
                by_size.setdefault(len(values[i]), []).append(i)
            for size, members in by_size.items():
                for at in range(0, len(members), 256):
                    part = members[at:at + 256]
                    exact = np.array([values[i] for i in part], np.float64)
                    exact /= np.abs(exact).max(axis=1, keepdims=True)
                    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
                    row, cap = caps_of(unit, per_block)
                    # Vectors of different sizes never meet.
                    cap = cap * 65_537 + size
                    edges = np.searchsorted(row, np.arange(len(part) + 1))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(part)), batch.column(1).take(pa.array(part)),
                        pa.array([np.sort(cap[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)],
                                 pa.list_(pa.int64())),
                        pa.array([u.tobytes() for u in unit], pa.binary()),
                    ], names=["vec_id", "label", "caps", "unit"])

    return vectors.mapInArrow(rows, "vec_id bigint, label bigint, caps array<bigint>, unit binary")


def _earlier(caps: list[list[int]], cap: int) -> np.ndarray:
    """Rows by earlier caps: two rows have met before if they share one."""
    lists = [np.array(c, np.int64) for c in caps]
    lists = [c[:np.searchsorted(c, cap)] for c in lists]
    _, column = np.unique(np.concatenate(lists), return_inverse=True)
    out = np.zeros((len(caps), int(column.max(initial=-1)) + 1), np.float32)
    out[np.repeat(np.arange(len(caps)), [len(c) for c in lists]), column] = 1
    return out


def _compare(least: float):
    """Links of the vectors in a call: for each vector how many, and the smallest vector they reach."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("label", "cap", "left", "right", "vec_id")])
        keys = np.stack([table[c].to_numpy() for c in ("label", "cap", "left", "right")])
        ids, part, caps, unit = (table[c] for c in ("vec_id", "part", "caps", "unit"))
        ids, part = ids.to_numpy(), part.to_numpy()
        edges = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
        found = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a < 2:
                continue
            rows = np.frombuffer(b"".join(unit[a:b].to_pylist()), np.float64).reshape(b - a, -1)
            linked = rows @ rows.T >= least
            np.fill_diagonal(linked, False)
            if keys[2, a] != keys[3, a]:  # two slices: pairs inside one of them belong to other calls
                linked &= part[a:b, None] != part[None, a:b]
            if linked.any():
                some = np.flatnonzero(linked.any(axis=1))
                met = _earlier(caps[a:b].take(pa.array(some)).to_pylist(), int(keys[1, a]))
                linked = linked[np.ix_(some, some)] & (met @ met.T == 0)
                own = ids[a:b][some]
                roots = local_roots(len(some), *np.nonzero(np.triu(linked)))
                found.append((own, linked.sum(axis=1), own[roots]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "links", "root"), columns, strict=True)))

    return compare


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str | None = "label", least: float = SIMILARITY) -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id, kept.

    Vectors are linked when their cosine, in double precision, is at least
    `least` and their labels are equal and not null (all are compared without a
    `label`). component_id is the smallest vector reachable by links. Vectors
    that are null, zero or hold null or non-finite numbers are linked with
    nothing, as are rows without an id.
    """
    marked = F.lit(0) if label is None else F.col(label)
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), marked.cast("bigint").alias("label"),
                          F.col(embedding).cast("array<double>").alias("embedding"))
    per_block = max(4, round((FILTERS * rows.count()) ** (1 / BLOCKS)))
    described = stored(_described(rows.where("vec_id IS NOT NULL AND label IS NOT NULL"), per_block), "caps")
    listed = described.select("label", "vec_id", F.explode("caps").alias("cap"))

    # Most caps hold one vector only. Crowded ones are cut into slices; each pair of slices meets once.
    sizes = listed.groupBy("label", "cap").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(listed.join(sizes, ["label", "cap"]), "shared-caps")
    sliced = shared.withColumn("slices", F.ceil(F.col("n") / SLICE).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int")
    )
    pairs = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "label", "cap", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
        "part", "vec_id",
    ).join(described.select("vec_id", "caps", "unit"), "vec_id")
    calls = max(1, shared.count() // CALL_ROWS)
    call = F.pmod(F.xxhash64("label", "cap", "left", "right"), F.lit(calls))
    compared = pairs.groupBy(call).applyInArrow(_compare(least), "vec_id bigint, links bigint, root bigint")
    found = stored(compared, "cap-links")

    linked = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return rows.select("vec_id").join(counts, "vec_id", "left").join(
        linked, F.col("vec_id") == F.col("id"), "left"
    ).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
