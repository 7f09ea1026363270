"""The cumulative count store applies each batch exactly once."""

from __future__ import annotations

import glob
import os

from lexicount.operators import upsert
from lexicount.operators.counts import word_count
from lexicount.operators.upsert import create_store, fold_rows, read_store, upsert_counts


def test_upsert_adds_inserts_and_ignores_replays(spark, tmp_out):
    initial = spark.createDataFrame([("a", 5), ("b", 1)], "word string, count long")
    create_store(spark, tmp_out, initial, "word")
    batch = spark.createDataFrame([("b", 2), ("c", 3), ("c", 1)], "word string, count long")
    after = dict(upsert_counts(spark, tmp_out, batch, "word", "batch-1").collect())
    assert after == {"a": 5, "b": 3, "c": 4}
    again = dict(upsert_counts(spark, tmp_out, batch, "word", "batch-1").collect())
    assert again == after
    create_store(spark, tmp_out, initial, "word")
    assert dict(read_store(spark, tmp_out).collect()) == after
    more = spark.createDataFrame([("a", -5)], "word string, count long")
    assert dict(upsert_counts(spark, tmp_out, more, "word", "batch-2").collect()) == {"a": 0, "b": 3, "c": 4}


def test_a_batch_writes_only_its_own_rows(spark, tmp_out):
    initial = spark.range(5000).selectExpr("concat('w', id) as word", "id as count")
    create_store(spark, tmp_out, initial, "word")
    before = set(glob.glob(f"{tmp_out}/data-*"))
    upsert_counts(spark, tmp_out, spark.createDataFrame([("w1", 1)], "word string, count long"), "word", "next")
    (new,) = set(glob.glob(f"{tmp_out}/data-*")) - before
    assert spark.read.parquet(f"{new}/counts").count() == 1


def test_many_batches_are_merged(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(upsert, "MERGE_AFTER", 3)
    for at in range(8):
        batch = spark.createDataFrame([("a", 1), (f"b{at}", at)], "word string, count long")
        after = dict(upsert_counts(spark, tmp_out, batch, "word", f"batch-{at}").collect())
        assert after == {"a": at + 1} | {f"b{i}": i for i in range(at + 1)}
        assert len(upsert._live(spark, tmp_out)) <= 3
    assert dict(upsert_counts(spark, tmp_out, batch, "word", "batch-2").collect()) == after


def test_rows_added_to_a_table_are_counted_once(spark, tmp_out):
    table, store = f"{tmp_out}/table", f"{tmp_out}/store"
    lines = spark.createDataFrame([(i, f"f{i % 3}", i // 20, f"w{i % 7} all") for i in range(60)],
                                  "line_id long, file_path string, loaded_at int, line string")

    def fold(since=None):
        if since is not None:
            lines.where(since).write.mode("append").parquet(table)
        return dict(fold_rows(spark, store, spark.read.parquet(table), word_count, "lines", ["file_path", "loaded_at"], "line_id").collect())

    def want(upto):
        return dict(word_count(lines.where(upto)).collect())

    assert fold("line_id % 2 = 0") == want("line_id % 2 = 0")
    folders = glob.glob(f"{store}/data-*")
    assert fold() == want("line_id % 2 = 0") and glob.glob(f"{store}/data-*") == folders
    assert fold("line_id = 7") == want("line_id % 2 = 0 or line_id = 7")  # a load that had been counted in part
    assert fold("line_id % 2 = 1 and line_id <> 7") == want("true")
    assert fold() == want("true")


def test_a_run_that_stopped_half_way_counts_nothing(spark, tmp_out, monkeypatch):
    rows = spark.createDataFrame([(1, "f", "a b"), (2, "f", "a")], "line_id long, file_path string, line string")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(upsert, "_digest", stop)  # after the counts, before the marker
        try:
            fold_rows(spark, tmp_out, rows, word_count, "lines", ["file_path"], "line_id")
        except RuntimeError:
            pass
    assert os.listdir(tmp_out)
    for _ in range(2):
        assert dict(fold_rows(spark, tmp_out, rows, word_count, "lines", ["file_path"], "line_id").collect()) == {"a": 2, "b": 1}
