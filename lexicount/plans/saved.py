"""Queries over saved word and bigram count files from earlier runs.

The saved files are given as line tables (`file_path, line_no, line`), which
is what a line reader over those files yields. Invalid lines are quarantined
with their file and line number; valid counts are summed exactly in 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.layout import hash_shard_layout, total_order_layout
from lexicount.operators.saved_counts import invalid_counts, merge_counts, valid_counts
from lexicount.session import new_output_dir
from lexicount.sources.sinks import write_delimited
from lexicount.sources.tables import saved_count_lines, text_lines
from lexicount.operators.counts import bigram_count, word_count
from lexicount.operators.upsert import fold_rows
from lexicount.plans.reference_sql import NORMALIZED_BIGRAMS as _BIGRAMS
from lexicount.plans.reference_sql import RAW_WORDS as _WORDS
from lexicount.plans.reference_sql import saved_lines_sql

_TERM = {"word": "word", "bigram": "bigram"}


def load_saved_counts(lines: DataFrame, kind: str, quarantine: str | None = None) -> DataFrame:
    """Valid saved lines as file_path, line_no, <term>, count; invalid ones quarantined.

    `kind` is 'word' or 'bigram'. The quarantine (when a folder is given) is a
    Parquet table of file_path, line_no, line and problem.
    """
    if quarantine is not None:
        invalid_counts(lines).write.mode("errorifexists").parquet(quarantine)
    return valid_counts(lines, term=_TERM[kind])


def merged_saved_counts(spark: SparkSession, folder: str, kind: str,
                        with_files: bool = True) -> DataFrame:
    lines = saved_count_lines(spark, folder, kind)
    quarantine = new_output_dir(spark, f"{kind}-count-quarantine")
    return merge_counts(load_saved_counts(lines, kind, quarantine), _TERM[kind], with_files)


def merge_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """word, count, files: saved word counts of all runs merged per word."""
    return merged_saved_counts(spark, folder, "word").select("word", "count", "files")


def merge_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """bigram, count, files: saved bigram counts of all runs merged per bigram."""
    return merged_saved_counts(spark, folder, "bigram").select("bigram", "count", "files")


def saved_counts_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every unreadable saved count line: source, file_path, line_no, line, problem.

    The same rows are written to a quarantine table under `out`.
    """
    frames = [
        invalid_counts(saved_count_lines(spark, folder, kind)).withColumn("source", F.lit(kind))
        for kind in ("word", "bigram")
    ]
    invalid = frames[0].unionByName(frames[1]).select(
        "source", "file_path", "line_no", "line", "problem"
    )
    out = out or new_output_dir(spark, "saved-count-quarantine")
    invalid.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def saved_word_counts_load(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, line_no, word, count of every valid saved word-count line."""
    lines = saved_count_lines(spark, folder, "word")
    quarantine = new_output_dir(spark, "word-count-quarantine")
    return load_saved_counts(lines, "word", quarantine).select("file_path", "line_no", "word", "count")


def compact_saved_word_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """word, count: all saved runs merged and rewritten in the saved format.

    Writes `word<TAB>count` lines into at most two files, each word in one
    file and each file sorted bytewise by word, like the original runs.
    """
    merged = merged_saved_counts(spark, folder, "word", with_files=False)
    out = out or new_output_dir(spark, "compact-word-counts")
    write_delimited(hash_shard_layout(merged, "word", 2), out, ["word", "count"])
    return merged.select("word", "count")


def compact_saved_bigram_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """bigram, count: all saved runs merged and rewritten sorted bytewise by bigram.

    The part files, read in name order, are one bytewise-sorted count set.
    """
    merged = merged_saved_counts(spark, folder, "bigram", with_files=False)
    out = out or new_output_dir(spark, "compact-bigram-counts")
    shards = max(1, spark.sparkContext.defaultParallelism)
    write_delimited(total_order_layout(merged, "bigram", shards=shards), out, ["bigram", "count"])
    return merged.select("bigram", "count")


# --------------------------------------------------------- cumulative tables


def _cumulative_counts(spark: SparkSession, folder: str, kind: str, store: str | None,
                       count: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fold saved counts and text lines that a store hasn't counted yet into it."""
    store = store or new_output_dir(spark, f"cumulative-{kind}-counts")

    def saved(lines: DataFrame) -> DataFrame:
        return load_saved_counts(lines, kind, new_output_dir(spark, f"{kind}-count-quarantine")).select(_TERM[kind], "count")

    fold_rows(spark, store, saved_count_lines(spark, folder, kind), saved, "saved-runs", ["file_path"], "line_no")
    return fold_rows(spark, store, text_lines(spark, folder), count, "text-lines", ["file_path", "loaded_at"], "line_id")


def cumulative_word_counts_upsert(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """word, count after folding the corpus word counts into the stored merged counts.

    The store holds the saved runs and the corpus. A later run with the same
    `store` adds the lines that have come since, each once, and nothing else.
    """
    return _cumulative_counts(spark, folder, "word", store, word_count)


def cumulative_bigram_counts_upsert(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """bigram, count after folding the corpus bigram counts into the stored merged counts."""
    return _cumulative_counts(spark, folder, "bigram", store, bigram_count)


# ------------------------------------------------------------- restart jobs


def top_bigrams_from_saved_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """position, count, bigram: the ten largest merged saved bigram counts."""
    from lexicount.plans import jobs
    from lexicount.sources.tables import table_path

    out = out or new_output_dir(spark, "top-bigrams-from-saved")
    return jobs.top_bigrams_from_saved_counts(
        spark, table_path(folder, "bigram_count_lines"), f"{out}/top", f"{out}/quarantine"
    )


def word_total_from_saved_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """total: the sum of all valid saved word counts."""
    from lexicount.plans import jobs
    from lexicount.sources.tables import table_path

    out = out or new_output_dir(spark, "word-total-from-saved")
    return jobs.word_total_from_saved_counts(
        spark, table_path(folder, "word_count_lines"), f"{out}/total", f"{out}/quarantine"
    )


# ------------------------------------------------------ DuckDB reference SQL

MERGE_WORD_COUNTS_SQL = f"""WITH {saved_lines_sql('word_count_lines')}
SELECT term AS word, CAST(sum(count) AS BIGINT) AS count, count(DISTINCT file_path) AS files
FROM valid GROUP BY 1"""

MERGE_BIGRAM_COUNTS_SQL = f"""WITH {saved_lines_sql('bigram_count_lines')}
SELECT term AS bigram, CAST(sum(count) AS BIGINT) AS count, count(DISTINCT file_path) AS files
FROM valid GROUP BY 1"""

SAVED_COUNTS_VALIDATION_SQL = f"""WITH w AS (WITH {saved_lines_sql('word_count_lines')}
                SELECT 'word' AS source, file_path, line_no, line, problem FROM checked WHERE problem IS NOT NULL),
b AS (WITH {saved_lines_sql('bigram_count_lines')}
      SELECT 'bigram' AS source, file_path, line_no, line, problem FROM checked WHERE problem IS NOT NULL)
SELECT * FROM w UNION ALL SELECT * FROM b"""

SAVED_WORD_COUNTS_LOAD_SQL = f"""WITH {saved_lines_sql('word_count_lines')}
SELECT file_path, line_no, term AS word, count FROM valid"""

COMPACT_SAVED_WORD_COUNTS_SQL = f"""WITH {saved_lines_sql('word_count_lines')}
SELECT term AS word, CAST(sum(count) AS BIGINT) AS count FROM valid GROUP BY 1"""

COMPACT_SAVED_BIGRAM_COUNTS_SQL = f"""WITH {saved_lines_sql('bigram_count_lines')}
SELECT term AS bigram, CAST(sum(count) AS BIGINT) AS count FROM valid GROUP BY 1"""

TOP_BIGRAMS_FROM_SAVED_COUNTS_SQL = f"""WITH {saved_lines_sql('bigram_count_lines')},
c AS (SELECT term AS bigram, CAST(sum(count) AS BIGINT) AS count FROM valid GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, bigram) AS INTEGER) AS position, count, bigram
FROM c ORDER BY count DESC, bigram LIMIT 10"""

WORD_TOTAL_FROM_SAVED_COUNTS_SQL = f"""WITH {saved_lines_sql('word_count_lines')}
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total FROM valid"""

CUMULATIVE_WORD_COUNTS_UPSERT_SQL = f"""WITH {saved_lines_sql('word_count_lines')},
stored AS (SELECT term AS word, sum(count) AS count FROM valid GROUP BY 1),
{_WORDS.strip()},
batch AS (SELECT word, count(*) AS count FROM words GROUP BY 1)
SELECT word, CAST(coalesce(s.count, 0) + coalesce(b.count, 0) AS BIGINT) AS count
FROM stored s FULL OUTER JOIN batch b USING (word)"""

CUMULATIVE_BIGRAM_COUNTS_UPSERT_SQL = f"""WITH {saved_lines_sql('bigram_count_lines')},
stored AS (SELECT term AS bigram, sum(count) AS count FROM valid GROUP BY 1),
{_BIGRAMS.strip()},
batch AS (SELECT bigram, count(*) AS count FROM bigrams GROUP BY 1)
SELECT bigram, CAST(coalesce(s.count, 0) + coalesce(b.count, 0) AS BIGINT) AS count
FROM stored s FULL OUTER JOIN batch b USING (bigram)"""
