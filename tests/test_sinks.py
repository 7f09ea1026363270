"""Delimited text output: no quoting, nulls as empty fields, existing folders refused."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import AnalysisException

from lexicount.sources.sinks import write_delimited
from lexicount.sources.text_files import read_key_values


def test_write_delimited_keeps_every_field(spark, tmp_out):
    rows = [("a", "1"), ("", "x\ty"), (None, "v"), ("k", None), ('"q"', "sp ace")]
    df = spark.createDataFrame(rows, "key string, value string").coalesce(1)
    write_delimited(df, tmp_out, ["key", "value"])
    (part,) = glob.glob(f"{tmp_out}/part-*")
    with open(part, encoding="utf-8") as f:
        assert f.read().split("\n")[:-1] == ["a\t1", "\tx\ty", "\tv", "k\t", '"q"\tsp ace']
    back = sorted(tuple(r) for r in read_key_values(spark, tmp_out).collect())
    assert back == sorted([("a", "1"), ("", "x\ty"), ("", "v"), ("k", ""), ('"q"', "sp ace")])


def test_write_delimited_refuses_an_existing_folder(spark, tmp_out):
    df = spark.createDataFrame([("a", "1")], "key string, value string")
    write_delimited(df, tmp_out, ["key", "value"])
    with pytest.raises(AnalysisException):
        write_delimited(df, tmp_out, ["key", "value"])
