"""Corpus analysis jobs: stored results, look-ups, and small cases worked out by hand."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.errors import AnalysisException

from lexicount.plans import analysis
from lexicount.sources.tables import text_lines


def test_collocations_of_a_small_table(spark):
    rows = [("new york", 50), ("new car", 10), ("old car", 50), ("old york", 1)]
    got = {r.bigram: r for r in analysis.collocations(spark.createDataFrame(rows, "bigram string, count long")).collect()}
    assert set(got) == {"new york", "old car"}
    row = got["new york"]
    assert (row["count"], row.first_count, row.second_count) == (50, 60, 51)
    cells = [(50, 60, 51), (10, 60, 60), (1, 51, 51), (50, 51, 60)]
    assert row.score == pytest.approx(2 * sum(o * math.log(o * 111 / (r * c)) for o, r, c in cells))


def test_words_are_found_in_a_written_index(spark, data_dir, tmp_out):
    analysis.inverted_index_job(spark, f"{data_dir}/sf0.001", tmp_out)
    found = analysis.find_words(spark, tmp_out, "Ta,", "EN", "no such word")
    assert {r.word for r in found.collect()} == {"ta", "en"}
    assert "PushedFilters: [In(word" in found._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(AnalysisException):
        analysis.inverted_index_job(spark, f"{data_dir}/sf0.001", tmp_out)


def test_an_index_shuffles_lines_once_and_joins_the_parts_of_a_file(spark, tmp_out):
    """Made-up loads: a file of several parts, one line of it twice, and a file that was read again."""
    far = 5 * analysis.PART_BYTES
    rows = [(1, "a", 0, "Old words", 1), (2, "a", 0, "new words", 2), (3, "a", 10, None, 2), (4, "b", 0, "x y x", 1), (5, "b", far, "gone", 1),
            (6, "b", far, "X!", 1), (7, "b", 2 * far, "y", 1)]
    spark.createDataFrame(rows, "line_id long, file_path string, byte_offset long, line string, at int").selectExpr(
        "line_id", "file_path", "byte_offset", "line", "timestamp_seconds(at) AS loaded_at").write.parquet(f"{tmp_out}/text_lines.parquet")
    got = analysis.inverted_index_job(spark, tmp_out, f"{tmp_out}/index").collect()
    assert sorted(map(tuple, got)) == [("new", "a", 1, [0]), ("words", "a", 1, [0]), ("x", "b", 3, [0, far]), ("y", "b", 2, [0, 2 * far])]
    parts = analysis.inverted_index(analysis.latest_lines(text_lines(spark, tmp_out)))
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Exchange (?:hashpartitioning|SinglePartition)", plan)) == 1


def test_an_unordered_run_is_found_across_parts(spark):
    """Made-up runs: one sorted file over many written parts, one with a term that comes too late."""
    good = [("runs/a/part-00000", i, f"t{i:05}\t1") for i in range(3000)]
    bad = [("runs/b/part-00000", i, f"t{i:05}\t-1") for i in range(3000) if i != 1500] + [("runs/b/part-00000", 9000, "t01500\t1")]
    lines = spark.createDataFrame(good + bad, "file_path string, line_no long, line string").repartition(7)
    got = {r.run: r for r in analysis.audit_runs(lines, ("00000",)).collect()}
    assert got["runs/a"].sound and not got["runs/b"].sound
    assert (got["runs/b"].unordered_lines, got["runs/b"].negative_lines, got["runs/b"].missing_files) == (1, 2999, 0)


def test_spelling_corrections_need_one_slip(spark):
    counts = spark.createDataFrame([
        ("letter", 500), ("better", 900), ("lettre", 5), ("leter", 5), ("lettter", 5), ("lotter", 5), ("etterl", 5),
        ("ltetre", 5), ("getter", 6), ("latter", 4), ("letters", 50), ("cat", 1), ("cart", 800), ("слвоо", 1), ("слово", 100),
        ("x" * 5000, 1),
    ], "word string, count long")
    got = {r.word: (r.correction, r.correction_count) for r in analysis.spelling_corrections(counts).collect()}
    letter = ("letter", 500)
    assert got == {"lettre": letter, "leter": letter, "lettter": letter, "lotter": letter, "latter": letter,
                   "getter": ("better", 900), "слвоо": ("слово", 100)}


def test_no_frequent_words_no_corrections(spark):
    for rows in ([], [("word", 3), ("wrod", 1)]):
        assert analysis.spelling_corrections(spark.createDataFrame(rows, "word string, count long")).count() == 0
