"""Vector groups and nearest neighbours against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lexicount.llm import nearest_vectors, similar_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, unit string"
ODD = [(9001, None, 1, ""), (9002, [0.0] * 16, 1, ""), (9003, [float("nan")] + [1.0] * 15, 1, ""),
       (9004, [None] + [1.0] * 15, 1, ""), (9005, [], 1, ""), (9006, [float("inf")] * 16, 1, "")]


def clustered(spark, n=600, size=16, noise=0.03):
    random = np.random.default_rng(4)
    centres = random.standard_normal((40, size))
    rows = centres[random.integers(0, 40, n)] + noise * random.standard_normal((n, size))
    labels = [None if k == 3 else int(k) for k in random.integers(0, 4, n)]
    data = [(i, [float(x) for x in v], label, "") for i, (v, label) in enumerate(zip(rows, labels, strict=True))]
    return rows, labels, spark.createDataFrame(data + ODD, SCHEMA)


def check_groups(spark):
    rows, labels, df = clustered(spark)
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(df).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.array([np.nan if x is None else x for x in labels])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert linked.any()
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.minimum(root, np.where(linked, root[None], len(rows)).min(axis=1))
        if (new == root).all():
            break
        root = new
    assert [got[i].component_id for i in range(len(rows))] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in ODD)


def test_similar_vectors_match_all_pairs(spark):
    check_groups(spark)


def test_similar_vectors_in_crowded_caps(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "SLICE", 4)
    check_groups(spark)


def test_nearest_vectors_find_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "ROWS", 300)
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 40)
    random = np.random.default_rng(5)
    rows = random.standard_normal((3000, 16))
    data = [(i, [float(x) for x in v], 0, "") for i, v in enumerate(rows)]
    df = spark.createDataFrame(data + ODD, SCHEMA)
    got = nearest_vectors.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        assert np.isclose(r.score, rows[r.query_id] @ rows[r.vec_id], rtol=1e-12)
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q, near in found.items():
        assert [v for _, v in near] == [v for _, v in sorted(near, key=lambda x: (-x[0], x[1]))]
        score = rows @ rows[q]
        score[q] = -np.inf
        hits += len({v for _, v in near} & set(np.argsort(-score)[:10].tolist()))
    assert len(found) == 150
    assert hits >= 0.9 * 1500


def test_nearest_vectors_of_unequal_lengths(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "ROWS", 300)
    random = np.random.default_rng(6)
    rows = random.standard_normal((3000, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[1000:2000] *= random.uniform(0.5, 1, (1000, 1))
    rows[7] *= 10
    df = spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in enumerate(rows)], SCHEMA)
    found = {}
    for r in nearest_vectors.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, near in found.items():
        score = rows @ rows[q]
        score[q] = -np.inf
        hits += len(near & set(np.argsort(-score)[:10].tolist()))
    assert len(found) == 150
    assert hits >= 0.9 * 1500


def test_clustered_queries_visit_few_vectors():
    random = np.random.default_rng(8)
    centres = random.standard_normal((200, 64))
    rows = centres[np.arange(8000) % 200] + 0.5 * random.standard_normal((8000, 64))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    cosine = unit[:100] @ unit.T
    cosine[np.arange(100), np.arange(100)] = -1
    near = np.argsort(-cosine, axis=1)[:, :20]
    nearness = np.sort(np.take_along_axis(cosine, near, 1).ravel())
    tables = nearest_vectors.Tables(64, {0: nearness}, {0: 0})
    visited = np.zeros((100, 8000), bool)
    for table in range(nearest_vectors.TABLES):
        cells = tables.cells(table, rows)
        chances = tables.chances(table, 0, rows[:100])
        for at, least in enumerate(tables.least(table, 0, rows[:100], chances)):
            visited[at] |= chances[at][np.arange(cells.shape[1]), cells].sum(axis=1) >= least
    assert visited.mean() < 0.25
    assert np.take_along_axis(visited, near, 1).mean() >= 0.9


def test_repeated_ids_count_once(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (2, [1.0, 1.0], 0, ""), (2, [1.0, 1.0], 0, ""), (3, [0.5, 0.0], 0, "")], SCHEMA)
    got = nearest_vectors.nearest_vectors(df, F.lit(True), k=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]


def test_queries_far_from_all_buckets_still_get_k_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SHARE", 0.3)
    rows = np.random.default_rng(7).standard_normal((21, 16))
    df = spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in enumerate(rows)], SCHEMA)
    got = nearest_vectors.nearest_vectors(df, F.lit(True)).groupBy("query_id").count().collect()
    assert [r["count"] for r in got] == [20] * 21


def test_nearest_vectors_ties_few_rows_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, "") for i in (4, 2, 9)], SCHEMA)
    got = nearest_vectors.nearest_vectors(same, F.col("vec_id") == 4).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(4, 1, 2, 5.0), (4, 2, 9, 5.0)]
    for rows in ([], ODD):
        df = spark.createDataFrame(rows, SCHEMA)
        assert nearest_vectors.nearest_vectors(df, F.lit(True)).count() == 0
        assert similar_vectors.similar_vectors(df).count() == len(rows)
