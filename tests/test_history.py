"""The history of text files: against SQL, in one go or read by read, and as of any time."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from lexicount.plans import history
from lexicount.sources.tables import read_table


def times(rows):
    """Rows with times as UTC without a zone."""
    return Counter(tuple(v.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_reference_sql(spark, data_dir, tmp_out, folder):
    duck = duckdb.connect()
    duck.execute("SET TimeZone = 'UTC'")
    duck.execute(f"CREATE VIEW text_lines AS SELECT * FROM read_parquet('{data_dir}/{folder}/text_lines.parquet')")
    got = times(history.corpus_history_job(spark, f"{data_dir}/{folder}", tmp_out).collect())
    assert got == Counter(duck.execute(history.CORPUS_HISTORY_SQL).fetchall()) and got
    with pytest.raises(FileExistsError):
        history.corpus_history_job(spark, f"{data_dir}/{folder}", tmp_out)
    history.add_reads(spark, tmp_out, read_table(spark, f"{data_dir}/{folder}", "text_lines"))
    assert times(history.read_history(spark, tmp_out).collect()) == got


def test_reads_added_one_by_one(spark, tmp_out):
    """Made-up reads of two files: lines change, vanish, come back, are null, and stand at one place twice."""
    day = [datetime(2026, 1, d, tzinfo=timezone.utc) for d in range(1, 6)]
    reads = [
        ("a", 0, {0: "one", 4: "two", 8: None}), ("b", 0, {0: "other"}), ("a", 1, {0: "one", 4: "TWO", 8: None}),
        ("a", 2, {0: "one", 8: None}), ("a", 3, {0: "one", 4: "TWO"}), ("b", 4, {0: "other"}),
    ]
    rows = [(i * 10 + at, f, at, line, day[d]) for i, (f, d, lines) in enumerate(reads) for at, line in lines.items()]
    rows.append((-1, "a", 0, "an older row of the same place", day[0]))
    lines = spark.createDataFrame(rows, "line_id long, file_path string, byte_offset long, line string, loaded_at timestamp")
    for d in day:
        history.add_reads(spark, f"{tmp_out}/steps", lines.where(lines.loaded_at == d))
    history.add_reads(spark, f"{tmp_out}/whole", lines)
    plain = [d.replace(tzinfo=None) for d in day]
    want = Counter([
        ("a", 0, plain[0], None, "one"), ("a", 4, plain[0], plain[1], "two"), ("a", 4, plain[1], plain[2], "TWO"),
        ("a", 4, plain[3], None, "TWO"), ("a", 8, plain[0], plain[3], None), ("b", 0, plain[0], None, "other"),
    ])
    for store in ("steps", "whole"):
        assert times(history.read_history(spark, f"{tmp_out}/{store}").collect()) == want
        for d in range(5):
            last = {f: lines_ for f, at, lines_ in reads if at <= d}
            got = history.corpus_as_of(spark, f"{tmp_out}/{store}", day[d]).collect()
            assert {tuple(r) for r in got} == {(f, at, line) for f, held in last.items() for at, line in held.items()}
