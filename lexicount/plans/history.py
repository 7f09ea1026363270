"""Every version of the lines of text files, with the time that it held.

A file is read again and again, and each read holds all of its lines. A version
is a line at one place of a file over successive reads that found it unchanged.
It ends with the first read that finds another line there, or none.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.session import new_output_dir, path_exists
from lexicount.sources.tables import read_table
from lexicount.streaming.batch_log import BatchLog

_VERSION = ["file_path", "byte_offset", "valid_from", "valid_to", "line"]
# `read_at` is the file's latest read when the row was written.
_SCHEMA = "file_path string, byte_offset bigint, valid_from timestamp, valid_to timestamp, line string, read_at timestamp"


def _log(spark: SparkSession, store: str) -> BatchLog:
    return BatchLog(spark, store, _SCHEMA)


def _current(rows: DataFrame) -> DataFrame:
    """Versions that still hold. Each batch writes those of its own files anew, so a file's last batch counts."""
    still = rows.where("valid_to IS NULL")
    last = still.groupBy("file_path").agg(F.max("batch_id").alias("batch_id"))
    return still.join(last, ["file_path", "batch_id"], "left_semi")


def line_versions(reads: DataFrame, known: DataFrame) -> DataFrame:
    """The versions that `reads` (file_path, byte_offset, loaded_at, line) end, continue or begin after the `known` ones.

    `known` holds the current versions of the same files. Only the times of a
    file's reads are put in order as a whole; lines are compared place by place.
    """
    lines = known.select("file_path", "byte_offset", F.col("read_at").alias("at"), "valid_from", "line").unionByName(
        reads.select("file_path", "byte_offset", F.col("loaded_at").alias("at"), F.col("loaded_at").alias("valid_from"), "line")
    )
    in_file = Window.partitionBy("file_path")
    times = lines.select("file_path", "at").distinct().select(
        "file_path", "at", F.lead("at").over(in_file.orderBy("at")).alias("next"), F.max("at").over(in_file).alias("read_at")
    )
    place = Window.partitionBy("file_path", "byte_offset").orderBy("at")
    goes_on = F.lag("next").over(place).eqNullSafe(F.col("at")) & F.lag("line").over(place).eqNullSafe(F.col("line"))
    runs = lines.join(times, ["file_path", "at"]).withColumn("_new", (~goes_on).cast("int")).withColumn("_run", F.sum("_new").over(place))
    return runs.groupBy("file_path", "byte_offset", "_run").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("next", "at").alias("valid_to"), F.first("line").alias("line"),
        F.first("read_at").alias("read_at"),
    ).select(*_VERSION, "read_at")


def add_reads(spark: SparkSession, store: str, lines: DataFrame) -> None:
    """Add reads of files to a stored history, which starts with the first call.

    `lines` has line_id, file_path, byte_offset, line and loaded_at; all rows of a
    file with one loaded_at are a read, and of rows at one place the highest
    line_id counts. Only reads later than the last known one of their file are
    added, so adding a read again changes nothing. Stored versions are never
    rewritten: a batch writes the ones that it ended, and the current ones of the
    files that it read. The store expects one writer at a time.
    """
    log = _log(spark, store)
    stored = log.read()
    current = _current(stored)
    last = current.groupBy("file_path").agg(F.max("read_at").alias("read_at"))
    later = lines.join(last, "file_path", "left").where("read_at IS NULL OR loaded_at > read_at")
    if later.isEmpty():
        return
    reads = later.groupBy("file_path", "byte_offset", "loaded_at").agg(F.max(F.struct("line_id", "line")).alias("row")).select(
        "file_path", "byte_offset", "loaded_at", "row.line"
    )
    known = current.join(reads.select("file_path").distinct(), "file_path", "left_semi")
    batch = stored.agg(F.max("batch_id")).first()[0]
    log.append(0 if batch is None else batch + 1, line_versions(reads, known))


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All versions: file_path, byte_offset, valid_from, valid_to (null while it holds), line."""
    rows = _log(spark, store).read()
    return rows.where("valid_to IS NOT NULL").select(*_VERSION).unionByName(_current(rows).select(*_VERSION))


def corpus_as_of(spark: SparkSession, store: str, time: datetime) -> DataFrame:
    """The files as last read up to `time`: file_path, byte_offset, line."""
    at = F.lit(time)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return read_history(spark, store).where(held).select("file_path", "byte_offset", "line")


def corpus_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Start a history at `out`, which must not exist, with all reads in the text line table of `folder`.

    Without `out`, the history gets a fresh folder of its own.
    """
    out = out or new_output_dir(spark, "corpus-history")
    if path_exists(spark, out):
        raise FileExistsError(out)
    add_reads(spark, out, read_table(spark, folder, "text_lines"))
    return read_history(spark, out)


# A version starts where the read before has another line at the place, or none, and ends before the next such read.
CORPUS_HISTORY_SQL = """WITH
reads AS (SELECT file_path, loaded_at, row_number() OVER (PARTITION BY file_path ORDER BY loaded_at) AS n
          FROM (SELECT DISTINCT file_path, loaded_at FROM text_lines)),
l AS (SELECT file_path, byte_offset, n, loaded_at, line FROM text_lines JOIN reads USING (file_path, loaded_at)
      QUALIFY row_number() OVER (PARTITION BY file_path, byte_offset, loaded_at ORDER BY line_id DESC) = 1),
starts AS (SELECT * FROM l WHERE NOT EXISTS (
    SELECT 1 FROM l AS b WHERE b.file_path = l.file_path AND b.byte_offset = l.byte_offset AND b.n = l.n - 1
    AND b.line IS NOT DISTINCT FROM l.line)),
ends AS (SELECT * FROM l WHERE NOT EXISTS (
    SELECT 1 FROM l AS b WHERE b.file_path = l.file_path AND b.byte_offset = l.byte_offset AND b.n = l.n + 1
    AND b.line IS NOT DISTINCT FROM l.line)),
versions AS (SELECT s.file_path, s.byte_offset, s.loaded_at AS valid_from, min(e.n) AS n, s.line
             FROM starts AS s JOIN ends AS e ON s.file_path = e.file_path AND s.byte_offset = e.byte_offset AND e.n >= s.n GROUP BY ALL)
SELECT v.file_path, byte_offset, timezone('UTC', valid_from) AS valid_from, timezone('UTC', r.loaded_at) AS valid_to, line
FROM versions AS v LEFT JOIN reads AS r ON r.file_path = v.file_path AND r.n = v.n + 1"""
