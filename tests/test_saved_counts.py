"""Validation, loading and merging of saved count lines."""

from __future__ import annotations

from lexicount.operators.saved_counts import check_count_lines, invalid_counts, merge_counts, valid_counts


def lines(spark, rows):
    return spark.createDataFrame(
        [(f"run-{i % 2}/part", i + 1, r) for i, r in enumerate(rows)], "file_path string, line_no long, line string"
    )


def test_merge_sums_per_term_and_counts_files(spark):
    df = lines(spark, ["the cat\t3", "a b\t1", "x\t1", "the cat\t2"])
    got = {r.term: (r["count"], r.files) for r in merge_counts(valid_counts(df)).collect()}
    assert got == {"the cat": (5, 2), "a b": (1, 1), "x": (1, 1)}


def test_sums_do_not_wrap_at_32_bits(spark):
    df = lines(spark, ["a\t2147483647", "a\t1", "b\t-2147483648", "b\t-5"])
    got = {r.term: r["count"] for r in merge_counts(valid_counts(df), with_files=False).collect()}
    assert got == {"a": 2147483648, "b": -2147483653}


def test_problems_are_classified(spark):
    rows = ["a\tx", "notab", "w\t", "w\t12x", "w\t1.5e3", "w\t1,204", "w\t 12", "w\t+5",
            "w\t99999999999999999999", "w\t-9223372036854775808", "w\t9223372036854775807", "\t7", "w\t007",
            "w\t1\t2"]
    got = {r.line: r.problem for r in check_count_lines(lines(spark, rows)).collect()}
    assert got["a\tx"] == "not_integer"
    assert got["notab"] == "no_tab"
    assert got["w\t"] == "not_integer"
    assert got["w\t12x"] == "not_integer"
    assert got["w\t1.5e3"] == "not_integer"
    assert got["w\t1,204"] == "not_integer"
    assert got["w\t 12"] == "not_integer"
    assert got["w\t+5"] == "not_integer"
    assert got["w\t99999999999999999999"] == "out_of_range"
    assert got["w\t-9223372036854775808"] is None
    assert got["w\t9223372036854775807"] is None
    assert got["\t7"] is None
    assert got["w\t007"] is None
    assert got["w\t1\t2"] == "not_integer"


def test_invalid_lines_keep_file_and_line_number(spark):
    df = lines(spark, ["ok\t1", "bad"])
    bad = invalid_counts(df).collect()
    assert [(r.file_path, r.line_no, r.problem) for r in bad] == [("run-1/part", 2, "no_tab")]
    good = valid_counts(df, term="word").collect()
    assert [(r.word, r["count"], r.line_no) for r in good] == [("ok", 1, 1)]


def test_read_saved_count_files(spark, tmp_out):
    import os

    from lexicount.sources.text_files import read_saved_counts

    os.makedirs(tmp_out)
    # Made-up saved runs, one with hand-edited lines.
    with open(f"{tmp_out}/part-r-00000", "w", encoding="utf-8") as f:
        f.write("a\t2147483647\nb\t-3\nbroken\n")
    with open(f"{tmp_out}/part-r-00001", "w", encoding="utf-8") as f:
        f.write("a\t1\nc\t12x\nd\t99999999999999999999\n")
    counts, rejects = read_saved_counts(spark, tmp_out, term="word")
    merged = dict(merge_counts(counts, "word", with_files=False).collect())
    assert merged == {"a": 2147483648, "b": -3}
    assert sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.problem) for r in rejects.collect()) == [
        ("part-r-00000", 3, "no_tab"), ("part-r-00001", 2, "not_integer"), ("part-r-00001", 3, "out_of_range")
    ]


def test_numbered_lines_across_many_splits(spark, tmp_out):
    import os

    from lexicount.sources.text_files import read_numbered_lines

    os.makedirs(tmp_out)
    files = {
        "big.txt": [f"line {i} " + "x" * (i % 50) for i in range(4000)],
        "small.txt": ["only", "", "three"],
        "crlf.txt": ["a", "b", "c"],
    }
    for name, lines in files.items():
        sep = "\r\n" if name == "crlf.txt" else "\n"
        with open(f"{tmp_out}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(sep.join(lines) + sep)
    # Small splits force every file over several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        got = {(os.path.basename(r.file_path), r.line_no): r.line for r in read_numbered_lines(spark, tmp_out).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {(name, i): line for name, lines in files.items() for i, line in enumerate(lines, 1)}
    assert got == want
