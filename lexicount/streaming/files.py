"""Word counts kept up to date as text files arrive.

The source is a folder of line tables (`line_id, file_path, byte_offset,
line, loaded_at`) that grows as files are loaded. Spark's file source keeps
the list of files it has processed in the checkpoint, so each arrived file is
counted once, and each micro-batch's counts go to an exactly-once `BatchLog`.
The published table is the sum of the logged batch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.counts import explode_tokens
from lexicount.sources.tables import clean_text_lines
from lexicount.streaming.batch_log import BatchLog
from lexicount.streaming.feed import read_parquet_stream, run_until_caught_up

LINE_TABLE_SCHEMA = (
    "line_id bigint, file_path string, byte_offset bigint, line string, loaded_at timestamp"
)


def text_file_word_counts(spark: SparkSession, source: str, out: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Raw word counts over every arrived file (a file loaded twice counts twice).

    Returns word, count after catching up with the source; the same numbers
    are published under `out/counts` batch by batch.
    """
    counts = BatchLog(spark, f"{out}/counts", "word string, count bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = explode_tokens(clean_text_lines(batch), "line", "word")
        counts.append(batch_id, words.groupBy("word").count())

    stream = read_parquet_stream(spark, source, LINE_TABLE_SCHEMA, files_per_trigger)
    run_until_caught_up(stream, handle, f"{out}/_checkpoint")
    return counts.read().groupBy("word").agg(F.sum("count").alias("count"))
