"""Top-k and position numbering against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lexicount.operators.ranking import by_count_desc, number_rows, top_k, top_k_per_group


def test_top_k_breaks_ties_by_term(spark):
    rows = [("b", 5), ("a", 5), ("c", 5), ("d", 9), ("e", 1)]
    df = spark.createDataFrame(rows, "term string, count long")
    got = [(r.position, r.term) for r in top_k(df, by_count_desc("count", "term"), 3).collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]
    assert top_k(df, by_count_desc("count", "term"), 10).count() == 5


def test_top_k_per_group_matches_python(spark):
    rnd = random.Random(3)
    rows = [(f"g{rnd.randint(0, 4)}", f"t{rnd.randint(0, 40)}", rnd.randint(1, 6)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, term string, count long").groupBy("g", "term").agg(
        F.sum("count").alias("count")
    )
    got = {(r.g, r.position): r.term for r in top_k_per_group(df, "g", by_count_desc("count", "term"), 3).collect()}
    merged = {}
    for g, t, c in rows:
        merged[(g, t)] = merged.get((g, t), 0) + c
    for g in {g for g, _ in merged}:
        ranked = sorted(((-c, t) for (gg, t), c in merged.items() if gg == g))[:3]
        for i, (_, t) in enumerate(ranked, 1):
            assert got[(g, i)] == t


def test_number_rows_is_a_global_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["x", "y", "", "Z", "é"]) + str(rnd.randint(0, 30)), rnd.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, key string, v long").repartition(7)
    got = {r.id: r.position for r in number_rows(df, ["key", "v", "id"]).collect()}
    want = {row[0]: i for i, row in enumerate(sorted(rows, key=lambda r: (r[1].encode(), r[2], r[0])), 1)}
    assert got == want


def test_number_rows_within_groups(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(-1, 3), rnd.randint(0, 1000)) for i in range(600)]
    # One hot group holding most rows.
    rows += [(1000 + i, 2, rnd.randint(0, 1000)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, g int, h long")
    got = {r.id: r.position for r in number_rows(df, ["h", "id"], within="g").collect()}
    for g in {r[1] for r in rows}:
        members = sorted((h, i) for i, gg, h in rows if gg == g)
        for pos, (_, i) in enumerate(members, 1):
            assert got[i] == pos


def test_a_group_over_many_files_is_numbered_without_gathering_it(spark):
    rows = [(i, None if i % 5 == 0 else "hot" if i % 5 < 4 else f"g{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_rows(df, ["id"], within="g")
        got = {r.id: r.position for r in numbered.collect()}
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    seen = {}
    for i, g in rows:
        seen[g] = seen.get(g, 0) + 1
        assert got[i] == seen[g]
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and all("_part" in k or "_in" in k for k in keys)


def test_number_rows_does_not_depend_on_input_partitioning(spark):
    rows = [(i, (i * 7919) % 101) for i in range(300)]
    a = spark.createDataFrame(rows, "id long, k long").repartition(1)
    b = spark.createDataFrame(rows, "id long, k long").repartition(9, "k")
    pa = {r.id: r.position for r in number_rows(a, ["k", "id"]).collect()}
    pb = {r.id: r.position for r in number_rows(b, ["k", "id"]).collect()}
    assert pa == pb


def test_top_k_is_a_prefix_of_the_full_ranking(spark):
    rnd = random.Random(13)
    rows = [(f"w{rnd.randint(0, 60)}", rnd.randint(1, 9)) for _ in range(300)]
    df = spark.createDataFrame(rows, "term string, n long").groupBy("term").agg(F.sum("n").alias("count"))
    order = by_count_desc("count", "term")
    full = [(r.position, r.term) for r in number_rows(df, order).orderBy("position").collect()]
    top = [(r.position, r.term) for r in top_k(df, order, 10).collect()]
    assert top == full[:10]


def test_seeded_shuffle_does_not_depend_on_partitioning(spark, tmp_out):
    from lexicount.plans.jobs import shuffle_records

    rows = [(i, f"k{i % 17}", "v") for i in range(500)]
    a = spark.createDataFrame(rows, "id long, key string, value string").repartition(1)
    b = spark.createDataFrame(rows, "id long, key string, value string").repartition(7, "key")
    ra = {(r.shard, r.position): r.key for r in shuffle_records(a, "id", f"{tmp_out}-a", seed=3).collect()}
    rb = {(r.shard, r.position): r.key for r in shuffle_records(b, "id", f"{tmp_out}-b", seed=3).collect()}
    assert ra == rb and len(ra) == 500
