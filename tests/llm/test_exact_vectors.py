"""Exact search and hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicount.llm import exact_search, hard_negatives, vector_blocks

SCHEMA = "vec_id long, embedding array<double>, label int, number string, score int"


@pytest.fixture(scope="module")
def rows():
    """Clusters, copies, ties, one long vector and rows that take no part."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 19)) / 4
    made = [(i, (centres[i % 6] + random.normal(size=19) / 12).tolist(), i % 4, "x", 1) for i in range(400)]
    made += [(i, made[7][1], i % 5, None, None) for i in range(400, 520)]
    made += [(600, [90.0] * 19, 1, "x", 1), (601, [0.0] * 19, 2, "x", 1), (10, made[11][1], 2, "x", 1), made[20], made[20]]
    return made + [
        (700, None, 1, "x", 1), (710, [None] * 19, 1, "x", 1), (720, [float("nan")] * 19, 1, "x", 1), (730, [], 1, "x", 1),
        (740, [float("-inf")] * 19, 1, "x", 1), (750, [1.0], 1, "x", 1), (None, [1.0] * 19, 1, "x", 1), (760, [0.3] * 19, None, "x", 1),
    ]


def _usable(rows):
    kept = [r for r in rows if r[0] is not None and r[1] and len(r[1]) == 19 and None not in r[1] and np.isfinite(r[1]).all()]
    return kept, np.floor(256 * np.array([r[1] for r in kept])).astype(np.int64)


def _small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "ROWS", 150)
    monkeypatch.setattr(vector_blocks, "QUERIES", 40)


def _plain(found):
    return sorted(tuple(r) for r in found.collect())


def test_exact_search_matches_brute_force(spark, rows, monkeypatch):
    _small_blocks(monkeypatch)
    found = exact_search.exact_search(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    kept, values = _usable(rows)
    expected = []
    for at, row in enumerate(kept):
        if row[0] % 10 == 0:
            scores = values @ values[at]
            order = sorted((-s, kept[i][0]) for i, s in enumerate(scores.tolist()) if i != at)
            expected += [(row[0], rank, vec_id, -s) for rank, (s, vec_id) in enumerate(order[:5], 1)]
    assert _plain(found) == sorted(expected)


def test_hard_negatives_match_brute_force(spark, rows, monkeypatch):
    _small_blocks(monkeypatch)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    kept, values = _usable([r for r in rows if r[2] is not None])
    expected = []
    for at, row in enumerate(kept):
        if row[0] % 10 == 0:
            scores = (values @ values[at]).tolist()
            alike = sorted((-s, kept[i][0]) for i, s in enumerate(scores) if i != at and kept[i][2] == row[2])[:5]
            others = sorted((-s, kept[i][0]) for i, s in enumerate(scores) if kept[i][2] != row[2])
            for positive, positive_id in alike:
                fit = [o for o in others if 80 * -positive <= 100 * -o[0] <= 100 * -positive][:5]
                expected += [(row[0], positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(fit, 1)]
    assert _plain(found) == sorted(expected) and len(expected) > 500


def test_few_and_no_rows(spark, rows):
    all_ask = F.lit(True)
    two = spark.createDataFrame(rows[:1] + rows[4:5], SCHEMA)
    assert [r[:3] for r in _plain(exact_search.exact_search(two, all_ask))] == [(0, 1, 4), (4, 1, 0)]
    assert _plain(hard_negatives.hard_negatives(two, all_ask)) == []
    for empty in (spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows[-8:-2], SCHEMA).where("vec_id = 700")):
        assert _plain(exact_search.exact_search(empty, all_ask)) == []
        assert _plain(hard_negatives.hard_negatives(empty, all_ask)) == []


def test_lookups_give_inner_products():
    random = np.random.default_rng(5)
    anchors, rows = random.integers(-300, 300, (5, 21)), random.integers(-1000, 900, (40, 21))
    found = hard_negatives.looked_up(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
    assert (found == anchors @ rows.T).all()


def test_few_exact_vectors_are_read():
    random = np.random.default_rng(6)
    vectors = np.floor(256 * random.normal(size=(5000, 64)) / 8).astype(np.int64)
    query, width = vectors[0], 2 ** 3
    corner = (vectors // width * width) @ query
    upper, lower = corner + (width - 1) * query[query > 0].sum(), corner + (width - 1) * query[query < 0].sum()

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            Counted.read += len(at)
            return np.asarray(super().__getitem__(at))

    best, _ = exact_search._certain(vectors.view(Counted), query, lower, upper, 5)
    assert best.tolist() == np.lexsort((np.arange(5000), -(vectors @ query)))[:5].tolist()
    assert Counted.read < 500
