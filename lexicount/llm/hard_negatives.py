"""Hard negatives: rows of another label that come nearly as close to an anchor as its own kind.

All anchors are scored against all rows, exactly, by the method of the Four
Russians. An anchor's components are cut into groups of eight, and a table holds
the sum of every subset of a group. A row's components are cut into bit planes,
so one byte tells for eight components which of them have a bit set. That byte
looks up the anchor's subset sum; shifted by the place of the bit and added up
over planes and groups, the sums are the inner product. Nothing is multiplied.

Rows of the anchor's label are scored first and give its positives; then the
others, since how close a negative must be depends on the positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.storage import stored
from lexicount.llm.vector_blocks import SCALE, as_table, best_per_query, exact_type, matrix, paired, whole_vectors

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many hundredths of the positive, and at most as much.
LEAST_PERCENT = 80
# Anchors looked up at once; their tables then fit a processor's cache.
AT_ONCE = 256
_POSITIVE = ["anchor", "positive_id", "positive_score"]
_NEGATIVE = ["anchor", "place", "negative_id", "negative_score"]


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sum of every subset of eight neighbouring components: groups x 256 x anchors."""
    width = -(-anchors.shape[1] // 8) * 8
    grouped = np.pad(anchors, ((0, 0), (0, width - anchors.shape[1]))).T.reshape(width // 8, 8, -1)
    sums = np.zeros((len(grouped), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + grouped[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bits of all components, eight to a byte, the sign's plane first: planes x groups x rows."""
    planes = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    bits = [np.packbits((rows >> at) & 1, axis=1, bitorder="little").T for at in reversed(range(planes))]
    return np.stack(bits)


def looked_up(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of each anchor (first axis) with each row."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(scores)
    for place, plane in enumerate(planes):
        scores += scores
        for table, byte in zip(sums, plane, strict=True):
            np.take(table, byte, axis=0, out=found, mode="clip")
            scores += found
        if place == 0:  # the sign's plane counts negative
            np.negative(scores, out=scores)
    return np.ascontiguousarray(scores.T)


def _read(rows: pa.Table, anchors: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Rows by id, their planes, the anchors' components, and one code for each label of both."""
    rows = rows.sort_by([("vec_id", "ascending"), ("number", "ascending")])
    values, asked = matrix(rows), matrix(anchors)
    small = exact_type(values, asked) is np.float32
    labels = np.unique(np.concatenate([rows["label"].to_numpy(), anchors["label"].to_numpy()]), return_inverse=True)[1]
    return rows, bit_planes(values), asked.astype(np.int32 if small else np.int64), labels


def _parts(places: np.ndarray) -> Iterator[np.ndarray]:
    return (places[at:at + AT_ONCE] for at in range(0, len(places), AT_ONCE))


def _positives(k: int):
    """The k best rows of a block with the label of each anchor."""

    def positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            rows, planes, asked, labels = _read(rows, anchors)
            ids, numbers, own = rows["vec_id"].to_numpy(), rows["number"].to_numpy(), anchors["number"].to_numpy()
            kinds, anchor_kinds = labels[:len(ids)], labels[len(ids):]
            for kind in np.intersect1d(kinds, anchor_kinds):
                alike = np.flatnonzero(kinds == kind)
                for part in _parts(np.flatnonzero(anchor_kinds == kind)):
                    for anchor, scores in zip(part, looked_up(subset_sums(asked[part]), planes[:, :, alike]), strict=True):
                        near = np.flatnonzero(numbers[alike] != own[anchor])
                        if len(near) > k:
                            near = near[scores[near] >= np.partition(scores[near], -k)[-k]]
                        near = near[np.argsort(-scores[near], kind="stable")[:k]]
                        found.append((np.full(len(near), own[anchor]), ids[alike[near]], scores[near]))
        return as_table(found, _POSITIVE)

    return positives


def _negatives(k: int, least: int):
    """The k best rows of a block with another label, within reach of each positive of each anchor."""

    def negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            rows, planes, asked, labels = _read(rows, anchors)
            ids, own, positives = rows["vec_id"].to_numpy(), anchors["number"].to_numpy(), anchors["positives"].to_pylist()
            kinds, anchor_kinds = labels[:len(ids)], labels[len(ids):]
            for part in _parts(np.arange(len(own))):
                for anchor, scores in zip(part, looked_up(subset_sums(asked[part]), planes), strict=True):
                    wanted = positives[anchor]
                    reach = (scores <= max(wanted)) & (100 * scores.astype(np.int64) >= least * min(wanted))
                    near = np.flatnonzero(reach & (kinds != anchor_kinds[anchor]))
                    near = near[np.argsort(-scores[near], kind="stable")]
                    close = scores[near].astype(np.int64)
                    for place, score in enumerate(wanted):
                        fit = np.flatnonzero((close <= score) & (100 * close >= least * score))[:k]
                        found.append((np.full(len(fit), own[anchor]), np.full(len(fit), place), ids[near[fit]], close[fit]))
        return as_table(found, _NEGATIVE)

    return negatives


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, vec_id: str = "vec_id", embedding: str = "embedding",
                   label: str = "label", scale: int = SCALE) -> DataFrame:
    """Negatives for every anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A score is the inner product of components floor(scale * x); ties go to the
    smaller id. Positives are the best other rows of the anchor's label. Their
    negatives are the best rows of other labels that score at most as much as the
    positive and at least `least_percent` hundredths of it. Rows without an id or
    label take no part, nor do vectors that are null, empty or hold null or
    non-finite numbers, or differ in size from most. Rows that share an id stay
    rows of their own.
    """
    rows = whole_vectors(vectors, is_anchor, vec_id, embedding, label, scale).select("number", "vec_id", "asks", "label", "vector")
    anchors = rows.where("asks").select("number", "label", "vector")
    found = paired(rows, anchors).applyInArrow(_positives(positives), ", ".join(f"{c} bigint" for c in _POSITIVE))
    best = best_per_query(found, ["anchor"], "positive_score", "positive_id", positives)
    chosen = stored(best.groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("chosen")
    ), "positives")
    asking = stored(anchors.join(chosen, anchors["number"] == chosen["anchor"]).select(
        "number", "label", "vector", F.col("chosen.positive_score").alias("positives")
    ), "anchors")
    found = paired(rows, asking).applyInArrow(
        _negatives(negatives, least_percent), ", ".join(f"{c} bigint" for c in _NEGATIVE)
    )
    best = best_per_query(found, ["anchor", "place"], "negative_score", "negative_id", negatives)
    named = chosen.join(rows.select("number", F.col("vec_id").alias("anchor_id")), chosen["anchor"] == F.col("number"))
    positive = F.get("chosen", F.col("place").cast("int"))
    return best.join(named.select("anchor", "anchor_id", "chosen"), "anchor").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", "negative_id",
        positive["positive_score"].alias("positive_score"), "negative_score",
    )
