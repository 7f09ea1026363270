"""Queries over the text corpus (`text_lines`): counts, rankings, summaries.

Every function takes a Spark session and the folder holding the Parquet
tables, reads whole tables, and returns a lazy DataFrame. Lines are read as a
line reader yields them: each file's byte-order mark is dropped and null lines
(failed extracts) give no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.buckets import first_char_bucket
from lexicount.functions.text import bigram_count_of, normalize, tokens
from lexicount.operators.approx import approx_distinct, approx_top_items
from lexicount.operators.counts import (
    bigram_count,
    explode_bigrams,
    explode_tokens,
    normalized_word_count,
    word_count,
)
from lexicount.operators.ranking import by_count_desc, number_rows, top_k, top_k_per_group
from lexicount.plans.jobs import write_buckets
from lexicount.plans.reference_sql import CLEAN_TEXT_LINES as _CLEAN
from lexicount.plans.reference_sql import NORMALIZED_BIGRAMS as _BIGRAMS
from lexicount.plans.reference_sql import RAW_WORDS as _WORDS
from lexicount.plans.reference_sql import first_char_bucket_sql as _bucket
from lexicount.plans.reference_sql import normalize_sql as _normalize
from lexicount.plans.reference_sql import tokens_sql as _tokens
from lexicount.session import new_output_dir
from lexicount.sources.tables import text_lines

TOP_K = 10


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return text_lines(spark, folder)


# ---------------------------------------------------------------- per line


def normalized_lines(spark: SparkSession, folder: str) -> DataFrame:
    """line_id and the line with ASCII punctuation deleted and lower-cased (null stays null)."""
    return _lines(spark, folder).select("line_id", normalize("line").alias("normalized"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw token: line_id, token_no (1-based), token."""
    return explode_tokens(_lines(spark, folder), "line", "token", keep="line_id", position="token_no")


def line_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bigram occurrence of each normalized line: line_id, bigram_no, bigram."""
    return explode_bigrams(_lines(spark, folder), "line", "bigram", keep="line_id", position="bigram_no")


# ------------------------------------------------------------------ counts


def word_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw word counts per source file: file_path, word, count."""
    return word_count(_lines(spark, folder), "line", by="file_path")


def bigram_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized bigram counts per source file: file_path, bigram, count."""
    return bigram_count(_lines(spark, folder), "line", by="file_path")


def normalized_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of normalized words ("Cat," and "CAT" are one word): word, count."""
    return normalized_word_count(_lines(spark, folder), "line")


# Single-scan summaries. Every line emits tagged items -- its raw words, its
# bigrams, its file, and one item carrying the line's own measures. One
# aggregation keyed by (group, tag, item) removes repeated items map-side and
# in a single shuffle while summing the measures; a second, tiny aggregation
# counts distinct items per tag. The corpus is read and tokenized once however
# many measures are asked for.
_WORD, _BIGRAM, _FILE, _LINE = 0, 1, 2, 3
_MEASURES = ["lines", "null_lines", "empty_lines", "tokens", "bigrams"]
_ITEM_TYPE = "array<struct<tag:int,item:string," + ",".join(f"{m}:bigint" for m in _MEASURES) + ">>"


def _item(tag: int, item, **measures):
    """One tagged item; measures not given are 0."""
    vals = [measures.get(m, F.lit(0)).cast("bigint").alias(m) for m in _MEASURES]
    return F.struct(F.lit(tag).alias("tag"), item.cast("string").alias("item"), *vals)


def _tag_totals(lines: DataFrame, by: list[str], words: bool, bigrams: bool, files: bool) -> DataFrame:
    """by..., _tag, distinct items of the tag, and the summed line measures (tag _LINE)."""
    raw = tokens("line")
    normed = tokens(normalize("line"))
    n_raw = F.coalesce(F.size(raw), F.lit(0))
    n_pairs = bigram_count_of(normed)
    parts = [F.array(_item(
        _LINE, F.lit(None),
        lines=F.lit(1), null_lines=F.col("line").isNull().cast("int"),
        empty_lines=(F.col("line").isNotNull() & (n_raw == 0)).cast("int"),
        tokens=n_raw, bigrams=n_pairs,
    ))]
    if words:
        parts.append(F.transform(raw, lambda t: _item(_WORD, t)))
    if bigrams:
        parts.append(F.zip_with(
            F.slice(normed, 1, n_pairs), F.slice(normed, 2, n_pairs),
            lambda a, b: _item(_BIGRAM, F.concat(a, F.lit(" "), b)),
        ))
    if files:
        parts.append(F.array(_item(_FILE, F.col("file_path"))))
    items = F.concat(*[F.coalesce(p, F.array().cast(_ITEM_TYPE)) for p in parts])
    exploded = lines.select(*by, F.explode(items).alias("_it")).select(*by, "_it.*")
    per_item = exploded.groupBy(*by, "tag", "item").agg(*[F.sum(m).alias(m) for m in _MEASURES])
    return per_item.groupBy(*by, F.col("tag").alias("_tag")).agg(
        F.count(F.lit(1)).alias("_distinct"), *[F.sum(m).alias(m) for m in _MEASURES]
    )


def _fold_tags(totals: DataFrame, by: list[str]) -> DataFrame:
    """One row per group with the distinct counts and measures side by side."""
    def pick(tag: int, col: str):
        return F.coalesce(F.max(F.when(F.col("_tag") == tag, F.col(col))), F.lit(0)).cast("bigint")

    return totals.groupBy(*by).agg(
        *[pick(_LINE, m).alias(m) for m in _MEASURES],
        pick(_WORD, "_distinct").alias("distinct_words"),
        pick(_BIGRAM, "_distinct").alias("distinct_bigrams"),
        pick(_FILE, "_distinct").alias("files"),
    )


def bigram_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row: bigram occurrences and distinct bigram texts over the corpus."""
    totals = _tag_totals(_lines(spark, folder), [], words=False, bigrams=True, files=False)
    return _fold_tags(totals, []).select("bigrams", "distinct_bigrams")


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row size summary: files, lines, null and empty lines, tokens, words, bigrams."""
    totals = _tag_totals(_lines(spark, folder), [], words=True, bigrams=True, files=True)
    return _fold_tags(totals, []).select(
        "files", "lines", "null_lines", "empty_lines", "tokens", "distinct_words", "bigrams",
        "distinct_bigrams",
    )


def token_totals_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, null lines, raw tokens, distinct raw words and bigram occurrences."""
    totals = _tag_totals(_lines(spark, folder), ["file_path"], words=True, bigrams=False, files=False)
    return _fold_tags(totals, ["file_path"]).select(
        "file_path", "lines", "null_lines", "tokens", "distinct_words", "bigrams"
    )


# ----------------------------------------------------------------- rankings


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw words: position, word, count."""
    counts = word_count(_lines(spark, folder))
    return top_k(counts, by_count_desc("count", "word"), TOP_K).select("position", "word", "count")


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw words of each file: file_path, position, word, count."""
    counts = word_count(_lines(spark, folder), by="file_path")
    return top_k_per_group(counts, "file_path", by_count_desc("count", "word"), TOP_K).select(
        "file_path", "position", "word", "count"
    )


def top_bigrams_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent normalized bigrams of each file: file_path, position, bigram, count."""
    counts = bigram_count(_lines(spark, folder), by="file_path")
    return top_k_per_group(counts, "file_path", by_count_desc("count", "bigram"), TOP_K).select(
        "file_path", "position", "bigram", "count"
    )


def words_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw word with its rank: position, word, count."""
    counts = word_count(_lines(spark, folder))
    ranked = number_rows(counts, by_count_desc("count", "word"), name="words-ranked")
    return ranked.select("position", "word", "count")


def bigrams_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct normalized bigram with its rank: position, bigram, count."""
    counts = bigram_count(_lines(spark, folder))
    ranked = number_rows(counts, by_count_desc("count", "bigram"), name="bigrams-ranked")
    return ranked.select("position", "bigram", "count")


def word_bucket_sort(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The vocabulary in ten first-character buckets, each ordered bytewise.

    Returns bucket, position, word, and writes every bucket to its own folder
    `bucket=<b>` under `out`; its files read in name order give position order.
    """
    words = explode_tokens(_lines(spark, folder)).select("word").distinct()
    bucketed = words.withColumn("bucket", first_char_bucket("word"))
    out = out or new_output_dir(spark, "word-bucket-sort")
    return write_buckets(bucketed, out, f"{out}/bucket=-1", ["word"])


def word_frequency_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of frequencies: for each occurrence count n, how many raw words occur n times.

    The spectrum shows how the vocabulary is spread between a few very common
    words and many rare ones (words seen once dominate a growing corpus).
    Returns occurrences, words.
    """
    counts = word_count(_lines(spark, folder))
    return counts.groupBy(F.col("count").alias("occurrences")).agg(F.count(F.lit(1)).alias("words"))


def bigram_successors(spark: SparkSession, folder: str) -> DataFrame:
    """For each normalized word, the ten words that most often follow it.

    Returns word, position (1..10), next_word, count; ties by next word
    ascending bytewise. This is the next-word table of a bigram model.
    """
    pairs = explode_bigrams(_lines(spark, folder), "line", "bigram")
    split = pairs.select(
        F.substring_index("bigram", " ", 1).alias("word"),
        F.substring_index("bigram", " ", -1).alias("next_word"),
    )
    counts = split.groupBy("word", "next_word").count()
    return top_k_per_group(counts, "word", by_count_desc("count", "next_word"), TOP_K).select(
        "word", "position", "next_word", "count"
    )


# ------------------------------------------------------------- approximate


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct raw words (HyperLogLog++)."""
    words = explode_tokens(_lines(spark, folder))
    return approx_distinct(words, "word", out="distinct_words")


def approx_distinct_words_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct raw words of each file with at least one word."""
    words = explode_tokens(_lines(spark, folder), keep="file_path")
    return approx_distinct(words, "word", by=["file_path"], out="distinct_words")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw words estimated with a frequent-items sketch."""
    words = explode_tokens(_lines(spark, folder))
    return approx_top_items(words, "word", TOP_K)


def approx_top_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent normalized bigrams estimated with a frequent-items sketch."""
    pairs = explode_bigrams(_lines(spark, folder))
    return approx_top_items(pairs, "bigram", TOP_K)


# ------------------------------------------------------ DuckDB reference SQL
# Each constant restates one query's result over the same tables, for tests.

NORMALIZED_LINES_SQL = f"WITH {_CLEAN} SELECT line_id, {_normalize('line')} AS normalized FROM clean"

LINE_TOKENS_SQL = f"""WITH {_CLEAN},
toks AS (SELECT line_id, {_tokens('line')} AS t FROM clean)
SELECT line_id, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS token_no, unnest(t) AS token FROM toks"""

LINE_BIGRAMS_SQL = f"WITH {_BIGRAMS} SELECT line_id, CAST(bigram_no AS INTEGER) AS bigram_no, bigram FROM bigrams"

WORD_COUNTS_BY_FILE_SQL = f"WITH {_WORDS} SELECT file_path, word, count(*) AS count FROM words GROUP BY 1, 2"

BIGRAM_COUNTS_BY_FILE_SQL = f"WITH {_BIGRAMS} SELECT file_path, bigram, count(*) AS count FROM bigrams GROUP BY 1, 2"

NORMALIZED_WORD_COUNTS_SQL = f"""WITH {_CLEAN},
toks AS (SELECT {_tokens(_normalize('line'))} AS t FROM clean)
SELECT word, count(*) AS count FROM (SELECT unnest(t) AS word FROM toks) GROUP BY 1"""

BIGRAM_TOTAL_SQL = f"""WITH {_BIGRAMS}
SELECT count(*) AS bigrams, count(DISTINCT bigram) AS distinct_bigrams FROM bigrams"""

CORPUS_SUMMARY_SQL = f"""WITH {_CLEAN},
per_line AS (
  SELECT file_path, line, coalesce(len({_tokens('line')}), 0) AS n,
         greatest(coalesce(len({_tokens(_normalize('line'))}), 0) - 1, 0) AS pairs
  FROM clean
),
w AS (SELECT count(DISTINCT word) AS d FROM (SELECT unnest({_tokens('line')}) AS word FROM clean)),
b AS (
  SELECT count(DISTINCT t[i] || ' ' || t[i + 1]) AS d
  FROM (SELECT t, unnest(range(1, len(t))) AS i FROM (SELECT {_tokens(_normalize('line'))} AS t FROM clean))
)
SELECT count(DISTINCT file_path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND n = 0) AS empty_lines,
       CAST(sum(n) AS BIGINT) AS tokens, (SELECT d FROM w) AS distinct_words,
       CAST(sum(pairs) AS BIGINT) AS bigrams, (SELECT d FROM b) AS distinct_bigrams
FROM per_line"""

TOKEN_TOTALS_BY_FILE_SQL = f"""WITH {_CLEAN},
per_line AS (
  SELECT file_path, line, {_tokens('line')} AS t,
         greatest(coalesce(len({_tokens(_normalize('line'))}), 0) - 1, 0) AS pairs
  FROM clean
),
d AS (SELECT file_path, count(DISTINCT word) AS distinct_words
      FROM (SELECT file_path, unnest(t) AS word FROM per_line) GROUP BY 1)
SELECT p.file_path, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
       CAST(sum(coalesce(len(t), 0)) AS BIGINT) AS tokens,
       coalesce(any_value(d.distinct_words), 0) AS distinct_words,
       CAST(sum(pairs) AS BIGINT) AS bigrams
FROM per_line p LEFT JOIN d USING (file_path) GROUP BY p.file_path"""

TOP_WORDS_SQL = f"""WITH {_WORDS},
c AS (SELECT word, count(*) AS count FROM words GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM c ORDER BY count DESC, word LIMIT 10"""

TOP_WORDS_PER_FILE_SQL = f"""WITH {_WORDS},
c AS (SELECT file_path, word, count(*) AS count FROM words GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY count DESC, word) AS position FROM c)
SELECT file_path, CAST(position AS INTEGER) AS position, word, count FROM r WHERE position <= 10"""

TOP_BIGRAMS_PER_FILE_SQL = f"""WITH {_BIGRAMS},
c AS (SELECT file_path, bigram, count(*) AS count FROM bigrams GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY count DESC, bigram) AS position FROM c)
SELECT file_path, CAST(position AS INTEGER) AS position, bigram, count FROM r WHERE position <= 10"""

WORDS_RANKED_SQL = f"""WITH {_WORDS},
c AS (SELECT word, count(*) AS count FROM words GROUP BY 1)
SELECT row_number() OVER (ORDER BY count DESC, word) AS position, word, count FROM c"""

BIGRAMS_RANKED_SQL = f"""WITH {_BIGRAMS},
c AS (SELECT bigram, count(*) AS count FROM bigrams GROUP BY 1)
SELECT row_number() OVER (ORDER BY count DESC, bigram) AS position, bigram, count FROM c"""

WORD_BUCKET_SORT_SQL = f"""WITH {_WORDS},
v AS (SELECT DISTINCT word FROM words),
b AS (SELECT {_bucket('word')} AS bucket, word FROM v)
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY word) AS position, word FROM b"""

WORD_FREQUENCY_SPECTRUM_SQL = f"""WITH {_WORDS},
c AS (SELECT word, count(*) AS n FROM words GROUP BY 1)
SELECT n AS occurrences, count(*) AS words FROM c GROUP BY 1"""

BIGRAM_SUCCESSORS_SQL = f"""WITH {_BIGRAMS},
c AS (SELECT split_part(bigram, ' ', 1) AS word, split_part(bigram, ' ', 2) AS next_word, count(*) AS count
      FROM bigrams GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY count DESC, next_word) AS position FROM c)
SELECT word, CAST(position AS INTEGER) AS position, next_word, count FROM r WHERE position <= 10"""
