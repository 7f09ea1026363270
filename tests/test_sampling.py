"""Seeded sample, split points and key ranges."""

from __future__ import annotations

import hashlib
import random

import pytest

from lexicount.operators.sampling import assign_ranges, sample_keys, split_points


def h_of(seed, i):
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16)


def test_split_points_of_ten_keys_into_four_ranges(spark):
    df = spark.createDataFrame([(k,) for k in "abcdefghij"], "key string")
    points = split_points(df, "key", 4)
    assert [(r.boundary_no, r.lower_bound) for r in points.orderBy("boundary_no").collect()] == [
        (1, "d"), (2, "f"), (3, "i")
    ]
    ranged = assign_ranges(df, "key", points)
    groups = {}
    for r in ranged.collect():
        groups.setdefault(r.range_id, []).append(r.key)
    assert {k: sorted(v) for k, v in groups.items()} == {
        0: ["a", "b", "c"], 1: ["d", "e"], 2: ["f", "g", "h"], 3: ["i", "j"]
    }


def test_hot_key_takes_several_choices(spark):
    df = spark.createDataFrame([("a",)] * 8 + [("b",), ("c",)], "key string")
    assert [r.lower_bound for r in split_points(df, "key", 10).orderBy("boundary_no").collect()] == ["a", "b", "c"]


@pytest.mark.parametrize("ranges", [1, 2, 7, 10, 300])
def test_split_points_match_a_sorted_list(spark, ranges):
    rnd = random.Random(ranges)
    for size in (1, 3, 9, 200):
        keys = [rnd.choice(["hot", "", f"k{rnd.randint(0, 99)}", "é"]) for _ in range(size)]
        points = split_points(spark.createDataFrame([(k,) for k in keys], "key string").repartition(3), "key", ranges)
        ordered = sorted(keys, key=str.encode)
        chosen = {ordered[min(size - 1, (2 * size * i + ranges) // (2 * ranges))] for i in range(1, ranges)}
        assert [tuple(r) for r in points.orderBy("boundary_no").collect()] == list(enumerate(sorted(chosen, key=str.encode), 1))


def test_the_sample_scans_records_at_most_twice(spark, tmp_out):
    spark.range(3000).selectExpr("id", "concat('k', id % 37) as key").write.parquet(tmp_out)
    for cap in (10, 10_000):
        plan = sample_keys(spark.read.parquet(tmp_out), "key", "id", 0.3, cap)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Scan parquet") == 1  # the other one has counted the ids


def test_empty_sample_gives_no_points(spark):
    df = spark.createDataFrame([], "key string")
    assert split_points(df, "key", 10).count() == 0


def test_sample_matches_brute_force_with_a_cut(spark):
    rows = [(i, f"k{i % 37}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, key string").repartition(5)
    drawn = sorted((h_of(9, i), i) for i, _ in rows if h_of(9, i) < 0.3 * 2**32)
    for cap in [10, 150, 10_000]:
        got = sorted((r.h, r.id) for r in sample_keys(df, "key", "id", 0.3, cap, 9).collect())
        assert got == drawn[:cap]


def test_boundary_key_goes_to_upper_range(spark):
    df = spark.createDataFrame([("m",), ("l",), ("n",)], "key string")
    points = spark.createDataFrame([(1, "m")], "boundary_no int, lower_bound string")
    got = {r.key: r.range_id for r in assign_ranges(df, "key", points).collect()}
    assert got == {"l": 0, "m": 1, "n": 1}


def test_draw_threshold_is_not_rounded_down(spark):
    # A fraction whose threshold lies half-way above one row's h must draw it.
    h5 = h_of(9, 5)
    fraction = (h5 + 0.5) / 2**32
    df = spark.createDataFrame([(i, "k") for i in range(20)], "id long, key string")
    got = {r.id for r in sample_keys(df, "key", "id", fraction, 100, 9).collect()}
    assert 5 in got
    assert got == {i for i in range(20) if h_of(9, i) < fraction * 2**32}
