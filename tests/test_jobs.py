"""End-to-end file jobs on small text files written by the tests."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pytest

from lexicount.plans import jobs


def write_files(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder)
    for name, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    return folder


def part_lines(folder: str) -> list[list[str]]:
    """Lines of each part file, files in name order (skipping empty files)."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as f:
            text = f.read()
        if text:
            out.append(text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"))
    return out


CORPUS = {"a.txt": "The cat, the CAT!\nthe cat sat\n\nsolo\n", "b.txt": "\ufeffdon't  stop\tme-now\r\n... ---\ra - b\n«É» é"}


def test_top_bigrams_job(spark, tmp_out):
    src = write_files(f"{tmp_out}/in", CORPUS)
    got = jobs.top_bigrams_job(spark, src, f"{tmp_out}/top", f"{tmp_out}/counts", k=2)
    assert [(r.position, r["count"], r.bigram) for r in got.collect()] == [(1, 3, "the cat"), (2, 1, "a b")]
    assert part_lines(f"{tmp_out}/top") == [["3\tthe cat", "1\ta b"]]
    table = sorted(line for f in part_lines(f"{tmp_out}/counts") for line in f)
    assert table == sorted(["the cat\t3", "a b\t1", "cat sat\t1", "cat the\t1", "dont stop\t1",
                            "stop menow\t1", "«é» é\t1"])
    with pytest.raises(FileExistsError):
        jobs.top_bigrams_job(spark, src, f"{tmp_out}/top", f"{tmp_out}/other", k=2)


def test_word_count_job_shards_and_total(spark, tmp_out):
    src = write_files(f"{tmp_out}/in", CORPUS)
    got = dict(jobs.word_count_job(spark, src, f"{tmp_out}/counts", f"{tmp_out}/total").collect())
    assert sum(got.values()) == 18 and len(got) == 17
    files = part_lines(f"{tmp_out}/counts")
    assert 1 <= len(files) <= 2
    words = [line.split("\t")[0] for f in files for line in f]
    assert len(words) == len(set(words)) == 17
    for f in files:
        keys = [line.split("\t")[0].encode() for line in f]
        assert keys == sorted(keys)
    assert part_lines(f"{tmp_out}/total") == [["18"]]


def test_word_count_job_on_empty_input(spark, tmp_out):
    src = write_files(f"{tmp_out}/in", {"empty.txt": ""})
    assert jobs.word_count_job(spark, src, f"{tmp_out}/counts", f"{tmp_out}/total").count() == 0
    assert part_lines(f"{tmp_out}/total") == [["0"]]


KEYS = ["", "10", "9", "B", "a", "ab", "b", "é", "～", "\U0001f600"]


def test_total_order_sort_job(spark, tmp_out):
    rnd = random.Random(11)
    rows = [f"{rnd.choice(KEYS)}\t{rnd.randint(0, 5)}" for _ in range(300)] + ["a\t1"] * 5
    src = write_files(f"{tmp_out}/in", {"r1.tsv": "\n".join(rows[:150]), "r2.tsv": "\n".join(rows[150:])})
    got = jobs.total_order_sort_job(spark, src, f"{tmp_out}/out", shards=4).orderBy("position").collect()
    want = sorted((tuple(r.split("\t", 1)) for r in rows), key=lambda kv: (kv[0].encode(), kv[1].encode()))
    assert [(r.key, r.value) for r in got] == want
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    files = part_lines(f"{tmp_out}/out")
    assert len(files) <= 4
    assert [tuple(line.split("\t", 1)) for f in files for line in f] == want
    owners = {}
    for i, f in enumerate(files):
        for line in f:
            owners.setdefault(line.split("\t")[0], set()).add(i)
    assert all(len(v) == 1 for v in owners.values())


def test_shuffle_job_keeps_the_multiset(spark, tmp_out):
    rows = [(i, f"k{i % 13}", f"v{i % 5}") for i in range(400)] + [(1000, "k1", "v1")]
    df = spark.createDataFrame(rows, "id long, key string, value string")
    got = jobs.shuffle_job(spark, df, f"{tmp_out}/out", shards=10, seed=42, id_col="id").collect()
    assert Counter((r.key, r.value) for r in got) == Counter((k, v) for _, k, v in rows)
    files = part_lines(f"{tmp_out}/out")
    assert len(files) <= 10
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append((r.position, f"{r.key}\t{r.value}"))
    assert sorted(files) == sorted([[x for _, x in sorted(v)] for v in by_shard.values()])


def test_bucket_sort_job(spark, tmp_out):
    rows = ["apple\t1", "Cat\t2", "Dog\t3", "bee\t4", "dig\t5", "_x\t6", "é\t7", "\t8", "0\t9"]
    src = write_files(f"{tmp_out}/in", {"r.tsv": "\n".join(rows)})
    got = jobs.bucket_sort_job(spark, src, f"{tmp_out}/buckets", f"{tmp_out}/rejects").collect()
    buckets = {}
    for r in sorted(got, key=lambda r: (r.bucket, r.position)):
        buckets.setdefault(r.bucket, []).append(r.key)
    assert buckets == {-1: ["", "_x", "é"], 0: ["0"], 3: ["Cat", "apple", "bee"], 4: ["Dog", "dig"]}
    assert [x for f in part_lines(f"{tmp_out}/buckets/bucket=3") for x in f] == ["Cat\t2", "apple\t1", "bee\t4"]
    assert sorted(line for f in part_lines(f"{tmp_out}/rejects") for line in f) == ["\t8", "_x\t6", "é\t7"]


def test_shuffle_two_fields_job_rejects(spark, tmp_out):
    rows = [(1, "k", " x"), (2, "a b", "v"), (3, "k", "  "), (4, "k", "x\ty")]
    df = spark.createDataFrame(rows, "id long, key string, value string")
    got = jobs.shuffle_two_fields_job(spark, df, f"{tmp_out}/out", f"{tmp_out}/rej", id_col="id").collect()
    assert sorted((r.field0, r.field1) for r in got) == sorted([("k", ""), ("a", "b"), ("k", "x\ty")])
    assert [line for f in part_lines(f"{tmp_out}/rej") for line in f] == ["3\tk\t  "]


def test_saved_count_jobs_read_text_files(spark, tmp_out):
    # Made-up saved runs with a broken line.
    src = write_files(f"{tmp_out}/in", {
        "run-1/part-r-00000": "a b\t5\nc d\t2\n",
        "run-2/part-r-00000": "a b\t1\nbroken line\nc d\t9\n",
    })
    top = jobs.top_bigrams_from_saved_counts(spark, [f"{src}/run-1", f"{src}/run-2"], f"{tmp_out}/top",
                                             f"{tmp_out}/q1", k=1).collect()
    assert [(r.position, r["count"], r.bigram) for r in top] == [(1, 11, "c d")]
    quarantined = spark.read.parquet(f"{tmp_out}/q1").collect()
    assert [(r.line_no, r.problem) for r in quarantined] == [(2, "no_tab")]
    total = jobs.word_total_from_saved_counts(spark, [f"{src}/run-1", f"{src}/run-2"], f"{tmp_out}/total",
                                              f"{tmp_out}/q2").collect()
    assert total[0].total == 17
    assert part_lines(f"{tmp_out}/total") == [["17"]]


def test_text_shuffle_repeats_whatever_the_split_size(spark, tmp_out):
    rows = [f"k{i % 7}\tv{i}" for i in range(3000)]
    src = write_files(f"{tmp_out}/in", {"a.tsv": "\n".join(rows[:1500]) + "\n", "b.tsv": "\n".join(rows[1500:]) + "\n"})
    first = {(r.shard, r.position): (r.key, r.value)
             for r in jobs.shuffle_job(spark, src, f"{tmp_out}/o1", seed=5).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        second = {(r.shard, r.position): (r.key, r.value)
                  for r in jobs.shuffle_job(spark, src, f"{tmp_out}/o2", seed=5).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == second
    assert sorted(first.values()) == sorted(tuple(r.split("\t")) for r in rows)


def test_top_bigrams_job_without_the_full_table(spark, tmp_out):
    src = write_files(f"{tmp_out}/in", CORPUS)
    got = jobs.top_bigrams_job(spark, src, f"{tmp_out}/top", k=1).collect()
    assert [(r.position, r["count"], r.bigram) for r in got] == [(1, 3, "the cat")]
    assert part_lines(f"{tmp_out}/top") == [["3\tthe cat"]]


def test_a_hot_bucket_is_written_by_many_tasks(spark, tmp_out):
    rows = [(f"k{i % 3}" if i % 3 else "hot", f"v{i % 50:02}") for i in range(6000)] + [("1", ""), ("é", "x"), (None, "x")]
    df = spark.createDataFrame(rows, "key string, value string").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = jobs.bucket_sort_records(df, f"{tmp_out}/buckets", f"{tmp_out}/rejects").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = part_lines(f"{tmp_out}/buckets/bucket=5")
    assert len(files) > 4 and max(map(len, files)) < 3000
    want = sorted(r for r in rows if r[0] and r[0][0] in "hk")
    assert [(r.key, r.value) for r in sorted(got, key=lambda r: r.position) if r.bucket == 5] == want
    assert [line for f in files for line in f] == ["\t".join(r) for r in want]
    assert sorted((r.position, r.key) for r in got if r.bucket == -1) == [(1, ""), (2, "é")]


def test_sorted_records_that_no_line_can_hold_are_refused(spark, tmp_out):
    for at, row in enumerate([("a\tb", "x"), ("a", "x\ny"), ("a\r", "x")]):
        df = spark.createDataFrame([row], "key string, value string")
        with pytest.raises(Exception, match="does not fit a line of text"):
            jobs.sort_records(df, f"{tmp_out}-{at}")


def test_words_that_begin_with_a_mark_keep_it(spark, tmp_out):
    """A reader takes a U+FEFF that opens a file for a byte-order mark."""
    from lexicount.plans.corpus import word_bucket_sort

    lines = [(1, "a.txt", 10, "\ufeffab \ufeff \ufeff\ufeffz apple Bee 7up"), (2, "a.txt", 0, "\ufeffmarked \ufeffab")]
    spark.createDataFrame(lines, "line_id long, file_path string, byte_offset long, line string").write.parquet(
        f"{tmp_out}/text_lines.parquet"
    )
    got = {(r.bucket, r.position): r.word for r in word_bucket_sort(spark, tmp_out, f"{tmp_out}-words").collect()}
    assert got == {(2, 1): "7up", (3, 1): "Bee", (3, 2): "apple", (6, 1): "marked",
                   (-1, 1): "\ufeff", (-1, 2): "\ufeffab", (-1, 3): "\ufeff\ufeffz"}


def test_top_bigrams_are_read_from_the_written_rows(spark, tmp_out):
    spark.createDataFrame([("a b c a b",)], "value string").write.text(f"{tmp_out}/in")
    top = jobs.top_bigrams_job(spark, f"{tmp_out}/in", f"{tmp_out}/top", f"{tmp_out}/counts", k=2)
    assert [tuple(r) for r in top.collect()] == [(1, 2, "a b"), (2, 1, "b c")]
    assert top.inputFiles() and all("/top/" in f for f in top.inputFiles())
