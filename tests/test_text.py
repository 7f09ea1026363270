"""Normalization, tokens, bigrams and line splitting on small hand-made rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lexicount.functions.text import lines_of, normalize, strip_bom, tokens
from lexicount.operators.counts import (
    bigram_count,
    explode_bigrams,
    explode_tokens,
    normalized_word_count,
    total_count,
    word_count,
)
from lexicount.operators.ranking import by_count_desc, top_k

CORPUS = ["The cat, the CAT!", "the cat sat", "", "solo", "don't  stop\tme-now", "... ---", "a - b", "«É» é"]


def lines_df(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_word_counts_keep_case_and_punctuation(spark):
    counts = dict(word_count(lines_df(spark, CORPUS)).collect())
    assert sum(counts.values()) == 18
    assert len(counts) == 17
    assert counts["the"] == 2
    for w in ["-", "---", "...", "CAT!", "The", "a", "b", "cat", "cat,", "don't", "me-now",
              "sat", "solo", "stop", "«É»", "é"]:
        assert counts[w] == 1


def test_bigram_counts_in_frequency_order(spark):
    counts = bigram_count(lines_df(spark, CORPUS))
    got = [(r.bigram, r["count"]) for r in counts.orderBy(*by_count_desc("count", "bigram")).collect()]
    assert got == [("the cat", 3), ("a b", 1), ("cat sat", 1), ("cat the", 1), ("dont stop", 1),
                   ("stop menow", 1), ("«é» é", 1)]
    top2 = top_k(counts, by_count_desc("count", "bigram"), 2).collect()
    assert [(r.position, r.bigram) for r in top2] == [(1, "the cat"), (2, "a b")]


def test_token_delimiters(spark):
    # Form feed splits; vertical tab and no-break space belong to tokens.
    rows = ["a\fb", "a\x0bb", "a\xa0b", " \t ", None, "a\u3000b"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, line string")
    got = {r.id: r.n for r in df.select("id", F.size(tokens("line")).alias("n")).collect()}
    assert got[0] == 2 and got[1] == 1 and got[2] == 1 and got[3] == 0 and got[5] == 1
    assert got[4] == -1 or got[4] is None  # null line: no token array
    assert explode_tokens(df).where(F.col("id") == 4).count() == 0


def test_normalize_deletes_ascii_punctuation_and_lowercases_fully(spark):
    rows = ["don't me-now", "«Hola» ¿Qué?", "İz", "ΟΔΟΣ ΣΑΣ", None, "A_B`C~D"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [r.n for r in df.select(normalize("line").alias("n")).collect()]
    assert got[0] == "dont menow"
    assert got[1] == "«hola» ¿qué"
    assert got[2] == "i\u0307z"
    assert got[3] == "οδος σας"
    assert got[4] is None
    assert got[5] == "abcd"


def test_bigrams_stay_inside_a_line_and_skip_vanished_tokens(spark):
    df = spark.createDataFrame([(1, "a - b"), (2, "x"), (3, "p q r"), (4, None)], "id int, line string")
    got = sorted((r.id, r.n, r.bigram) for r in explode_bigrams(df, keep="id", position="n").collect())
    assert got == [(1, 1, "a b"), (3, 1, "p q"), (3, 2, "q r")]


def test_bigram_law_counts_add_up(spark):
    df = lines_df(spark, CORPUS + ["one two three four", "  lead trail  "])
    total = total_count(bigram_count(df)).collect()[0].total
    expected = sum(max(len(r.t or []) - 1, 0) for r in df.select(tokens(normalize("line")).alias("t")).collect())
    assert total == expected


def test_normalized_word_count_merges_case_and_punctuation(spark):
    counts = dict(normalized_word_count(lines_df(spark, ["Cat, CAT cat!", "... --"])).collect())
    assert counts == {"cat": 3}


def test_empty_corpus_gives_empty_counts_and_zero_total(spark):
    empty = spark.createDataFrame([], "line string")
    assert word_count(empty).count() == 0
    assert total_count(word_count(empty)).collect()[0].total == 0


def test_strip_bom_only_at_file_start(spark):
    df = spark.createDataFrame([(0, "\ufeffhead"), (5, "\ufeffmid"), (0, "plain")], "off long, line string")
    got = [r.l for r in df.select(strip_bom("line", F.col("off") == 0).alias("l")).collect()]
    assert got == ["head", "\ufeffmid", "plain"]


def test_lines_of_splits_like_a_line_reader(spark):
    rows = [(1, "a\r\nb\rc\nd"), (2, "x\n"), (3, ""), (4, None), (5, "p\n\nq"), (6, "\n")]
    df = spark.createDataFrame(rows, "id int, text string")
    got = {r.id: r.l for r in df.select("id", lines_of("text").alias("l")).collect()}
    assert got[1] == ["a", "b", "c", "d"]
    assert got[2] == ["x"]
    assert got[3] == []
    assert got[4] is None
    assert got[5] == ["p", "", "q"]
    assert got[6] == [""]


def test_word_count_matches_python(spark):
    rows = ["Zeta zeta  ZETA", "zeta\tα α", "", "x y x"]
    expected = Counter(t for r in rows for t in r.replace("\t", " ").split(" ") if t)
    assert dict(word_count(lines_df(spark, rows)).collect()) == dict(expected)
