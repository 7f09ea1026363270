"""Property tests: tokens, normalization and bigrams agree with a plain Python model."""

from __future__ import annotations

import glob
import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexicount.functions.text import normalize, tokens
from lexicount.operators.counts import explode_bigrams, explode_tokens
from lexicount.operators.ranking import number_rows

DELIMS = " \t\n\r\f"
ALPHABET = st.sampled_from(list("aZé İΣσ-'.,!«»\x0b\xa0　") + list(DELIMS))


def py_tokens(line: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


def py_normalize(line: str) -> str:
    # Python's str.lower applies the same full mapping for these characters,
    # including the final-sigma rule.
    return "".join(c for c in line if c not in string.punctuation).lower()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=12))
def test_tokens_and_bigrams_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, line string")
    got_tokens = sorted((r.id, r.n, r.word) for r in explode_tokens(df, keep="id", position="n").collect())
    want_tokens = sorted((i, n, t) for i, s in enumerate(lines) for n, t in enumerate(py_tokens(s), 1))
    assert got_tokens == want_tokens

    got_pairs = sorted((r.id, r.n, r.bigram) for r in explode_bigrams(df, keep="id", position="n").collect())
    want_pairs = []
    for i, s in enumerate(lines):
        t = py_tokens(py_normalize(s))
        want_pairs += [(i, n, f"{a} {b}") for n, (a, b) in enumerate(zip(t, t[1:]), 1)]
    assert got_pairs == sorted(want_pairs)

    got_norm = [r.n for r in df.orderBy("id").select(normalize("line").alias("n")).collect()]
    assert got_norm == [py_normalize(s) for s in lines]
    sizes = [r.n for r in df.orderBy("id").select(F.size(tokens("line")).alias("n")).collect()]
    assert sizes == [len(py_tokens(s)) for s in lines]


def test_hot_key_is_numbered_by_many_tasks(spark, scratch):
    # A third of the rows share one key and one value.
    df = spark.range(0, 300_000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"),
        F.lit("v").alias("value"),
    )
    # Keep every shuffle partition: the input is too small for adaptive
    # execution to leave several partitions otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, ["key", "value"], name="hot-key-test")
        stats = numbered.agg(F.min("position"), F.max("position"), F.count_distinct("position")).collect()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tuple(stats) == (1, 300_000, 300_000)
    written = glob.glob(f"{scratch}/shared/lexicount-runs/hot-key-test-*/part-*")
    hot_files = [
        f for f in written
        if spark.read.parquet(f).where(F.col("key") == "hot").limit(1).count()
    ]
    assert len(hot_files) > 1
