"""Parquet tables of the corpus, records, saved counts and the message feed.

Each loader reads one table from a folder and applies the reading rules that
belong to the table itself (dropping a file's byte-order mark, splitting a
record line at its first tab). Column pruning and filter pushdown reach the
Parquet scan because everything stays a plain DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.records import key_of, value_of
from lexicount.functions.text import strip_bom


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """`text_lines` with the byte-order mark removed from each file's first line.

    Columns: line_id, file_path, byte_offset, line (may be null), loaded_at.
    """
    df = read_table(spark, folder, "text_lines")
    return clean_text_lines(spread(df))


def clean_text_lines(df: DataFrame) -> DataFrame:
    """Remove a U+FEFF that opens the line at byte offset 0 of its file."""
    return df.withColumn("line", strip_bom("line", F.col("byte_offset") == 0))


def record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """`record_lines` parsed into key and value.

    Columns: record_id, file_path, line_no, key, value.
    """
    return parse_record_lines(read_table(spark, folder, "record_lines"))


def parse_record_lines(df: DataFrame, line_no_col: str = "line_no") -> DataFrame:
    """Split raw record lines at the first tab after removing line 1's byte-order mark.

    With no tab the whole line is the key and the value is "". Later tabs stay
    in the value; nothing is trimmed or case-folded.
    """
    line = strip_bom("line", F.col(line_no_col) == 1)
    return df.withColumn("line", line).select(
        *[c for c in df.columns if c != "line"],
        key_of("line").alias("key"),
        value_of("line").alias("value"),
    )


def saved_count_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Raw lines of saved count files: kind is 'word' or 'bigram'.

    Columns: file_path, line_no, line.
    """
    if kind not in ("word", "bigram"):
        raise ValueError(f"kind must be 'word' or 'bigram', not {kind!r}")
    return read_table(spark, folder, f"{kind}_count_lines")


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The message feed as a batch table: msg_id, channel, event_ts, arrival_ts, line."""
    return read_table(spark, folder, "line_feed")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shared documents table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan over `spark.lexicount.scan.partitions` tasks, where the session sets it.

    A small table stored as one Parquet row group is read by one task, which
    then tokenizes everything alone. The setting helps there; it costs a shuffle
    of the texts, so leave it unset for tables of many files.
    """
    partitions = df.sparkSession.conf.get("spark.lexicount.scan.partitions", None)
    return df.repartition(int(partitions)) if partitions else df
