"""Key/value parsing, first two fields and first-character buckets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lexicount.functions.buckets import first_char_bucket
from lexicount.plans.records import first_two_fields_of
from lexicount.sources.tables import parse_record_lines
from lexicount.sources.text_files import read_key_values


def test_key_value_file_with_mixed_line_ends_and_bom(spark, tmp_out):
    os.makedirs(tmp_out)
    body = "﻿a\t1\nb\tx\ty\r\nnotab\r\n\r\tv\nk\t"
    with open(f"{tmp_out}/part.txt", "w", encoding="utf-8", newline="") as f:
        f.write(body)
    got = sorted(tuple(r) for r in read_key_values(spark, tmp_out).collect())
    assert got == sorted([("a", "1"), ("b", "x\ty"), ("notab", ""), ("", ""), ("", "v"), ("k", "")])


def test_parse_record_lines_drops_bom_of_line_one_only(spark):
    rows = [(1, "﻿a\tb"), (2, "﻿c\td"), (1, "e"), (3, "")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = [(r.key, r.value) for r in parse_record_lines(df).collect()]
    assert got == [("a", "b"), ("﻿c", "d"), ("e", ""), ("", "")]


FIELDS = [
    (("k", "v"), ("k", "v")),
    (("k", "x y"), ("k", "x")),
    (("a b", "v"), ("a", "b")),
    (("k", " x"), ("k", "")),
    (("", "v"), ("", "v")),
    (("k", "x\ty"), ("k", "x\ty")),
    (("hello big world", ""), ("hello", "big")),
]
REJECTED = [("k", ""), ("k", "  "), ("", "")]


def test_first_two_fields_and_rejects(spark, tmp_out):
    rows = [(i, k, v) for i, ((k, v), _) in enumerate(FIELDS)]
    rows += [(100 + i, k, v) for i, (k, v) in enumerate(REJECTED)]
    df = spark.createDataFrame(rows, "record_id long, key string, value string")
    got = {r.record_id: (r.field0, r.field1) for r in first_two_fields_of(df, tmp_out).collect()}
    assert got == {i: want for i, (_, want) in enumerate(FIELDS)}
    rejected = sorted(r.value.split("\t")[0] for r in spark.read.text(tmp_out).collect())
    assert rejected == ["100", "101", "102"]


@pytest.mark.parametrize(
    "key,bucket",
    [("0", 0), ("3", 0), ("4", 1), ("6", 1), ("7", 2), ("9", 2), ("a", 3), ("C", 3), ("d", 4),
     ("g", 4), ("h", 5), ("k", 5), ("l", 6), ("p", 6), ("q", 7), ("t", 7), ("u", 8), ("x", 8),
     ("y", 9), ("Z", 9), ("_x", -1), ("é", -1), ("", -1), ("İz", 5), ("Dog", 4)],
)
def test_first_char_bucket(spark, key, bucket):
    df = spark.createDataFrame([(key,)], "key string")
    assert df.select(first_char_bucket("key")).collect()[0][0] == bucket


def test_bucket_sort_keeps_bytewise_order_inside_a_bucket(spark):
    words = ["apple", "Cat", "Dog", "bee", "dig"]
    df = spark.createDataFrame([(w,) for w in words], "key string").withColumn("b", first_char_bucket("key"))
    got = {}
    for r in df.orderBy("b", "key").collect():
        got.setdefault(r.b, []).append(r.key)
    assert got == {3: ["Cat", "apple", "bee"], 4: ["Dog", "dig"]}
    assert df.where(F.col("b") == -1).count() == 0


def test_first_char_bucket_can_refuse_unbucketed_keys(spark):
    ok = spark.createDataFrame([("apple",), ("9",)], "key string")
    assert [r[0] for r in ok.select(first_char_bucket("key", on_other="error")).collect()] == [3, 2]
    bad = spark.createDataFrame([("apple",), ("_x",)], "key string")
    with pytest.raises(Exception, match="no first-character bucket"):
        bad.select(first_char_bucket("key", on_other="error")).collect()
