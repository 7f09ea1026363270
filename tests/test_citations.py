"""Ranks and related records of citation files, against SQL and small cases."""

from __future__ import annotations

import math
import random
from itertools import combinations

import duckdb
import pytest
from pyspark.errors import AnalysisException

from lexicount.plans import citations as c
from lexicount.sources.tables import record_lines


@pytest.fixture(params=["sf0.001", "odd"])
def table(request, spark, data_dir):
    """The citations of a record table, and a database that holds the table."""
    folder = f"{data_dir}/{request.param}"
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW record_lines AS SELECT * FROM read_parquet('{folder}/record_lines.parquet')")
    return c.citations(record_lines(spark, folder)), duck


def test_ranks_match_reference_sql(table):
    cited, duck = table
    got = {r.record: (r.cited_by, r.rank) for r in c.citation_ranks(cited).collect()}
    want = {r[0]: r[1:] for r in duck.execute(c.CITATION_RANKS_SQL).fetchall()}
    assert got.keys() == want.keys() and got
    assert all(got[r][0] == want[r][0] and got[r][1] == pytest.approx(want[r][1], rel=1e-3) for r in want)
    assert sum(rank for _, rank in got.values()) == pytest.approx(1, rel=1e-3)


def test_ranks_on_a_circle_and_of_a_record_that_cites_itself(spark):
    cited = spark.createDataFrame([("a", "b"), ("b", "a"), ("x", "x"), ("y", "x")], "key string, value string")
    got = {r.record: r.rank for r in c.citation_ranks(cited).collect()}
    base = 0.15 / 4
    x = (base + 0.85 * base) / 0.15
    assert got == pytest.approx({"a": 0.25, "b": 0.25, "y": base, "x": x}, rel=1e-3)
    assert c.citation_ranks(cited.limit(0)).count() == 0


@pytest.mark.parametrize("listed", [c.LISTED, 3])
def test_related_records_match_reference_sql(table, listed):
    cited, duck = table
    got = c.related_records(cited, listed=listed).collect()
    assert sorted(map(tuple, got)) == sorted(duck.execute(c.RELATED_RECORDS_SQL).fetchall())


@pytest.mark.parametrize("listed", [0, 4, 12, 100])
def test_long_lists_lose_no_related_record(spark, listed):
    """Made-up lists of all lengths, some of them on the same records."""
    draw = random.Random(5)
    lists = {f"k{i}": set(draw.sample(range(40), draw.choice([2, 4, 12, 30]))) for i in range(25)}
    rows = [(key, f"r{v:02}") for key, values in lists.items() for v in values]
    times, together = {}, {}
    for values in lists.values():
        for v in values:
            times[v] = times.get(v, 0) + 1
        for pair in combinations(sorted(values), 2):
            together[pair] = together.get(pair, 0) + 1
    want = set()
    for v in times:
        near = [(-round(n / math.sqrt(times[a] * times[b]), 6), a + b - v, n) for (a, b), n in together.items() if v in (a, b) and n > 1]
        want |= {(f"r{v:02}", at, f"r{w:02}", n, -s) for at, (s, w, n) in enumerate(sorted(near)[:10], 1)}
    got = c.related_records(spark.createDataFrame(rows, "key string, value string"), listed=listed)
    assert set(map(tuple, got.collect())) == want


def test_classes_of_crowded_lists_are_compared_in_shares(table, monkeypatch):
    monkeypatch.setattr(c, "SHARE", 2)
    monkeypatch.setattr(c, "TASK_ROWS", 50)
    cited, duck = table
    got = c.related_records(cited, listed=2)
    assert sorted(map(tuple, got.collect())) == sorted(duck.execute(c.RELATED_RECORDS_SQL).fetchall())


def test_longer_lists_are_listed_while_their_pairs_stay_few(spark):
    sizes = spark.createDataFrame([(f"s{i}", 2) for i in range(300)] + [("a", 40), ("b", 60), ("hot", 5000)], "key string, cites long")
    assert c._longest_listed(sizes) == c.LISTED
    many = spark.range(100_000).selectExpr("string(id) AS key", "2L AS cites")
    assert c._longest_listed(many.unionByName(sizes.where("key <> 'hot'")).unionByName(spark.sql("SELECT 'c' AS key, 900L AS cites"))) == 900


def test_jobs_read_files_and_never_overwrite(spark, tmp_out):
    spark.createDataFrame([("a\tx",), ("a\tx",), ("a\ty",), ("b\tx",), ("b\ty",), ("no value",), ("\tz",)], "value string").write.text(f"{tmp_out}/in")
    assert {(r.record, r.related, r.together, r.strength) for r in c.related_records_job(spark, f"{tmp_out}/in", f"{tmp_out}/related").collect()} == {
        ("x", "y", 2, 1.0), ("y", "x", 2, 1.0)}
    assert {r.record for r in c.citation_rank_job(spark, f"{tmp_out}/in", f"{tmp_out}/ranks").collect()} == {"a", "b", "x", "y"}
    with pytest.raises(AnalysisException):
        c.related_records_job(spark, f"{tmp_out}/in", f"{tmp_out}/ranks")
