"""End-to-end jobs: read files, compute, write delimited text output.

Each job takes its input and output paths as arguments and returns the result
as a DataFrame. Output folders are never overwritten: every write uses Spark's
`errorifexists` mode, and `require_absent` checks all outputs before any work
starts, so a job fails early instead of half-replacing earlier results.

Inputs are plain text files read with Spark's line reader (LF, CR and CRLF
breaks; a UTF-8 byte-order mark opening a file is dropped), or, for record
jobs, an already parsed DataFrame of `key, value` (plus an id column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.buckets import NO_BUCKET, first_char_bucket
from lexicount.functions.records import key_of, value_of
from lexicount.operators.counts import bigram_count, total_count, word_count
from lexicount.operators.layout import (
    add_shuffle_order,
    group_ordered_layout,
    hash_shard_layout,
    shard_layout,
    total_order_layout,
)
from lexicount.operators.ranking import by_count_desc, top_k
from lexicount.operators.saved_counts import invalid_counts, merge_counts, valid_counts
from lexicount.plans.records import first_two_fields_of
from lexicount.session import path_exists
from lexicount.sources.sinks import readable_fields, write_delimited, write_partitioned_delimited
from lexicount.sources.text_files import read_key_values, read_lines, read_numbered_lines


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail if any output path already exists (checked on the cluster's file system).

    Without a file-system handle the check is skipped; the writes themselves
    still refuse existing folders.
    """
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def _read_back_counts(spark: SparkSession, path: str, term: str) -> DataFrame:
    """Read `term<TAB>count` files this job wrote itself."""
    kv = read_key_values(spark, path)
    return kv.select(F.col("key").alias(term), F.col("value").cast("bigint").alias("count"))


def _records(spark: SparkSession, src: str | Sequence[str] | DataFrame) -> DataFrame:
    return src if isinstance(src, DataFrame) else read_key_values(spark, src)


# ------------------------------------------------------------------- text


def top_bigrams_job(spark: SparkSession, src: str | Sequence[str], dst: str,
                    counts_dst: str | None = None, k: int = 10) -> DataFrame:
    """Count normalized bigrams of text files; write the k most frequent and the full table.

    `dst` gets `count<TAB>bigram` lines in position order; `counts_dst`, when
    given, gets a `bigram<TAB>count` line per distinct bigram. The full table
    is written first and the top rows are taken from it, so the text is
    tokenized once. Returns position, count, bigram.
    """
    require_absent(spark, dst, *([counts_dst] if counts_dst else []))
    counts = bigram_count(read_lines(spark, src), "line")
    if counts_dst is not None:
        write_delimited(counts, counts_dst, ["bigram", "count"])
        counts = _read_back_counts(spark, counts_dst, "bigram")
    top = top_k(counts, by_count_desc("count", "bigram"), k)
    write_delimited(top.coalesce(1).sortWithinPartitions("position"), dst, ["count", "bigram"])
    # Read back, so that whoever uses the rows doesn't count or rank everything again.
    written = read_key_values(spark, dst).select(F.col("key").cast("bigint").alias("count"), F.col("value").alias("bigram"))
    return top_k(written, by_count_desc("count", "bigram"), k).select("position", "count", "bigram")


def word_count_job(spark: SparkSession, src: str | Sequence[str] | DataFrame, counts_dst: str,
                   total_dst: str, shards: int = 2, line: str = "line") -> DataFrame:
    """Count raw words; write key-sharded sorted count files and the token total.

    `counts_dst` gets `word<TAB>count` lines in at most `shards` files, each
    word in exactly one file and each file sorted bytewise; `total_dst` gets
    one line holding the number of tokens (0 for empty input), without a
    trailing tab. Returns word, count as written.
    """
    require_absent(spark, counts_dst, total_dst)
    lines = src if isinstance(src, DataFrame) else read_lines(spark, src)
    counts = word_count(lines, line)
    write_delimited(hash_shard_layout(counts, "word", shards), counts_dst, ["word", "count"])
    written = _read_back_counts(spark, counts_dst, "word")
    total = total_count(written).select(F.col("total").cast("string").alias("value"))
    total.coalesce(1).write.mode("errorifexists").text(total_dst)
    return written


# ---------------------------------------------------------------- records


def _written(spark: SparkSession, path: str, cols: Sequence[str], through_folder: bool = False) -> DataFrame:
    """Rows of `c1<TAB>c2` files this job wrote itself, with `position` from their place in the files."""
    lines = read_numbered_lines(spark, path, through_folder)
    fields = [key_of("line"), value_of("line")] if len(cols) > 1 else [F.col("line")]
    return lines.select("file_path", F.col("line_no").alias("position"), *[f.alias(c) for f, c in zip(fields, cols, strict=True)])


def sort_records(records: DataFrame, dst: str, shards: int = 10,
                 ties: Sequence[str] = ("value",)) -> DataFrame:
    """Globally sort records by key (bytewise), then `ties`; write ordered shards.

    The output is at most `shards` `key<TAB>value` files: key ranges are cut so
    that all rows of a key share a file, and the files read in name order give
    the global order. Records are sorted once; their positions are read from the
    files. Returns position, key, value; a null is an empty field.
    """
    fields = readable_fields(["key", "value"])
    layout = total_order_layout(records, "key", ties, shards)
    write_delimited(layout.select(*fields), dst, ["key", "value"])
    return _written(records.sparkSession, dst, ["key", "value"], through_folder=True).drop("file_path")


def total_order_sort_job(spark: SparkSession, src: str | Sequence[str] | DataFrame, dst: str,
                         shards: int = 10) -> DataFrame:
    """Parse `key<TAB>value` files and write them globally sorted into ordered files.

    Returns position, key, value (key ascending bytewise, then value).
    """
    require_absent(spark, dst)
    return sort_records(_records(spark, src), dst, shards)


def shuffle_records(records: DataFrame, id_col: str, dst: str, shards: int = 10, seed: int = 42,
                    cols: Sequence[str] = ("key", "value")) -> DataFrame:
    """Reproducibly shuffle records into `shards` files.

    Each row draws h from the seed and its unique id; shard = h mod shards and
    rows of a shard are ordered by (h, id). Nothing is dropped, duplicated or
    changed, but for nulls, which are empty fields. Writes one `c1<TAB>c2` file per
    shard and returns shard, position and `cols` as they stand in the files.
    """
    drawn = add_shuffle_order(records, id_col, shards, seed)
    layout = shard_layout(drawn, "shard", ["h", id_col], shards)
    write_delimited(layout.select(*readable_fields(cols)), dst, list(cols))
    return shards_written(records.sparkSession, dst, cols)


def shards_written(spark: SparkSession, path: str, cols: Sequence[str] = ("key", "value"), shard: str = "shard") -> DataFrame:
    """Rows of the files of `shard_layout`, where part file i holds shard i: shard, position, `cols`."""
    part = F.regexp_extract("file_path", r"/part-(\d+)[^/]*$", 1).cast("int")
    return _written(spark, path, cols).select(part.alias(shard), "position", *cols)


def _with_row_id(spark: SparkSession, src: str | Sequence[str] | DataFrame,
                 id_col: str | None) -> tuple[DataFrame, str]:
    """Records with a unique id for the seeded draw.

    Text files are identified by file and line number ("<file>:<line>"), so
    the draw repeats for the same files however they are split. A DataFrame
    without an id column is numbered in scan order, which repeats for the same
    input partitioning.
    """
    if isinstance(src, DataFrame):
        if id_col is not None:
            return src, id_col
        return src.withColumn("_row_id", F.monotonically_increasing_id()), "_row_id"
    lines = read_numbered_lines(spark, src)
    records = lines.select(
        F.concat_ws(":", "file_path", F.col("line_no").cast("string")).alias("_row_id"),
        key_of("line").alias("key"),
        value_of("line").alias("value"),
    )
    return records, "_row_id"


def shuffle_job(spark: SparkSession, src: str | Sequence[str] | DataFrame, dst: str,
                shards: int = 10, seed: int = 42, id_col: str | None = None) -> DataFrame:
    """Parse records and write them in a reproducible random order over `shards` files.

    Returns shard, position, key, value.
    """
    require_absent(spark, dst)
    records, id_col = _with_row_id(spark, src, id_col)
    return shuffle_records(records, id_col, dst, shards, seed)


def shuffle_two_fields_job(spark: SparkSession, src: str | Sequence[str] | DataFrame, dst: str,
                           rejects_dst: str, shards: int = 10, seed: int = 42,
                           id_col: str | None = None) -> DataFrame:
    """Shuffle records cut to the first two space-separated fields of key plus value.

    Records with fewer than two fields go to `rejects_dst`. Returns shard,
    position, field0, field1 and writes one `field0<TAB>field1` file per shard.
    """
    require_absent(spark, dst, rejects_dst)
    records, id_col = _with_row_id(spark, src, id_col)
    fields = first_two_fields_of(records, rejects_dst, id_col=id_col)
    return shuffle_records(fields, id_col, dst, shards, seed, cols=("field0", "field1"))


def write_buckets(rows: DataFrame, dst: str, no_bucket_dst: str, cols: Sequence[str]) -> DataFrame:
    """Write every first-character bucket in order of `cols`, and return bucket, position, `cols`.

    `rows` has a column `bucket` that fits the first of `cols`. Buckets 0-9 go to
    folders `bucket=<b>` under `dst`, the others to `no_bucket_dst`. Each row is
    sorted once; large buckets are sorted and written by many tasks. Positions are
    read from the files.
    """
    spark = rows.sparkSession
    fields = readable_fields(cols)
    bucket = F.coalesce("bucket", F.lit(NO_BUCKET))  # a null has no bucket either
    in_bucket, none = rows.where(bucket != NO_BUCKET), rows.where(bucket == NO_BUCKET)
    write_partitioned_delimited(group_ordered_layout(in_bucket, "bucket", cols).select("bucket", *fields), dst, "bucket", cols)
    of_folder = F.regexp_extract("file_path", r"/bucket=(\d+)/[^/]*$", 1).cast("int")
    # The files are listed here, before others may be added under the same folder.
    found = _written(spark, dst, cols, through_folder=True).withColumn("bucket", of_folder)
    write_delimited(group_ordered_layout(none, "bucket", cols).select(*fields), no_bucket_dst, cols)
    others = _written(spark, no_bucket_dst, cols, through_folder=True).withColumn("bucket", F.lit(NO_BUCKET))
    return found.unionByName(others).select("bucket", "position", *cols)


def bucket_sort_records(records: DataFrame, dst: str, rejects_dst: str) -> DataFrame:
    """Put records in ten first-character buckets and write each bucket sorted by key.

    Buckets 0-9 go to folders `bucket=<b>` under `dst` as `key<TAB>value`
    lines in position order (key bytewise, then value); records without a
    bucket (-1) go to `rejects_dst`. Returns bucket, position, key, value.
    """
    return write_buckets(records.withColumn("bucket", first_char_bucket("key")), dst, rejects_dst, ["key", "value"])


def bucket_sort_job(spark: SparkSession, src: str | Sequence[str] | DataFrame, dst: str,
                    rejects_dst: str) -> DataFrame:
    """Parse `key<TAB>value` files and write every first-character bucket sorted by key."""
    require_absent(spark, dst, rejects_dst)
    return bucket_sort_records(_records(spark, src), dst, rejects_dst)


# ----------------------------------------------------------- saved counts


def _saved_lines(spark: SparkSession, src: str | Sequence[str] | DataFrame) -> DataFrame:
    """Saved count lines as `file_path, line_no, line`.

    `src` is a line table (a DataFrame, or a Parquet path ending in
    `.parquet`) or saved count text files, which are read with line numbers.
    """
    if isinstance(src, DataFrame):
        return src
    if isinstance(src, str) and src.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(src)
    return read_numbered_lines(spark, src)


def top_bigrams_from_saved_counts(spark: SparkSession, src: str | Sequence[str] | DataFrame, dst: str,
                                  quarantine_dst: str, k: int = 10) -> DataFrame:
    """Restart the top-bigram job from saved bigram count files.

    `src` is the saved files themselves or a line table of them (see
    `_saved_lines`). Invalid lines go to `quarantine_dst` with file and line number;
    valid counts are summed per bigram and the k largest are written to `dst`
    as `count<TAB>bigram` lines. Returns position, count, bigram.
    """
    require_absent(spark, dst, quarantine_dst)
    lines = _saved_lines(spark, src)
    invalid_counts(lines).write.mode("errorifexists").parquet(quarantine_dst)
    merged = merge_counts(valid_counts(lines, term="bigram"), "bigram", with_files=False)
    top = top_k(merged, by_count_desc("count", "bigram"), k)
    write_delimited(top.coalesce(1).sortWithinPartitions("position"), dst, ["count", "bigram"])
    return top.select("position", "count", "bigram")


def word_total_from_saved_counts(spark: SparkSession, src: str | Sequence[str] | DataFrame, dst: str,
                                 quarantine_dst: str) -> DataFrame:
    """Total the counts of saved word-count lines (the second round of the word count).

    Invalid lines go to `quarantine_dst`; the 64-bit total of the valid counts
    (0 when none) is written to `dst` as one line without a trailing tab.
    Returns one row: total.
    """
    require_absent(spark, dst, quarantine_dst)
    lines = _saved_lines(spark, src)
    invalid_counts(lines).write.mode("errorifexists").parquet(quarantine_dst)
    total = total_count(valid_counts(lines, term="word"))
    total.select(F.col("total").cast("string").alias("value")).coalesce(1).write.mode(
        "errorifexists"
    ).text(dst)
    return spark.read.text(dst).select(F.col("value").cast("bigint").alias("total"))
