"""Values at the edge: totals near 64 bits, byte-order marks, empty keys, flat counts, many ranges."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from lexicount.operators.approx import approx_distinct, approx_top_items
from lexicount.operators.counts import total_count
from lexicount.operators.sampling import assign_ranges
from lexicount.operators.saved_counts import merge_counts
from lexicount.operators.upsert import upsert_counts
from lexicount.sources.sinks import write_delimited
from lexicount.sources.text_files import read_lines
from lexicount.streaming.feed import read_parquet_stream, run_until_caught_up

LARGE = [2**63 - 1, 5, -10]


def test_sums_whose_parts_leave_64_bits(spark, tmp_out):
    rows = spark.createDataFrame([("a", n, f"f{n % 2}") for n in LARGE], "term string, count long, file_path string")
    want = 2**63 - 6
    assert merge_counts(rows).collect()[0]["count"] == want
    assert merge_counts(rows, with_files=False).collect()[0]["count"] == want
    assert total_count(rows).collect()[0].total == want
    upsert_counts(spark, tmp_out, rows.limit(1), "term", "one")
    rest = spark.createDataFrame([("a", 5), ("a", -10)], "term string, count long")
    assert upsert_counts(spark, tmp_out, rest, "term", "two").collect()[0]["count"] == want


def test_a_byte_order_mark_that_is_text_survives_writing(spark, tmp_out):
    lines = ["﻿foo bar", "﻿baz", "plain"]
    write_delimited(spark.createDataFrame([(t,) for t in lines], "t string").coalesce(1), tmp_out, ["t"])
    assert [r.line for r in read_lines(spark, tmp_out).collect()] == lines


def test_distinct_count_includes_the_empty_string(spark):
    keys = spark.createDataFrame([("",), ("a",), ("",), (None,)], "key string")
    assert approx_distinct(keys, "key").collect()[0].distinct == 2


def test_top_items_without_frequent_ones(spark):
    flat = spark.range(300_000).select(F.col("id").cast("string").alias("word"))
    rows = approx_top_items(flat, "word", 10).collect()
    assert len({r.word for r in rows}) == 10
    assert {r.count_estimate for r in rows} == {1}


def test_more_ranges_than_a_plan_could_list(spark):
    bounds = [f"{i:06d}" for i in range(0, 60_000, 5)]
    keys = ["", "0", "000000", "000004", "000005", "0299999", "059995", "zz", None]
    points = spark.createDataFrame([(b,) for b in bounds], "lower_bound string")
    got = assign_ranges(spark.createDataFrame([(k,) for k in keys], "key string"), "key", points).collect()
    assert {r.key: r.range_id for r in got} == {k: None if k is None else bisect.bisect_right(bounds, k) for k in keys}
    none = assign_ranges(spark.createDataFrame([("a",)], "key string"), "key", points.limit(0)).collect()
    assert none[0].range_id == 0


def test_a_stream_reads_only_its_own_table(spark, tmp_out):
    spark.range(3).coalesce(1).write.parquet(f"{tmp_out}/feed.parquet")
    spark.range(10, 15).coalesce(1).write.parquet(f"{tmp_out}/feed_old.parquet")
    seen = []
    stream = read_parquet_stream(spark, f"{tmp_out}/feed.parquet", "id long")
    run_until_caught_up(stream, lambda batch, _: seen.extend(r.id for r in batch.collect()), f"{tmp_out}/state")
    assert sorted(seen) == [0, 1, 2]
