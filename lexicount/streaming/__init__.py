"""Structured Streaming jobs over a message feed and over arriving text files."""

from lexicount.streaming.batch_log import BatchLog
from lexicount.streaming.feed import (
    FEED_SCHEMA,
    channel_token_totals,
    feed_dedup,
    feed_top_bigrams,
    feed_word_counts,
    hourly_top_bigrams,
    hourly_word_counts,
    late_messages,
    read_parquet_stream,
    run_until_caught_up,
)
from lexicount.streaming.files import text_file_word_counts

__all__ = [
    "BatchLog",
    "FEED_SCHEMA",
    "channel_token_totals",
    "feed_dedup",
    "feed_top_bigrams",
    "feed_word_counts",
    "hourly_top_bigrams",
    "hourly_word_counts",
    "late_messages",
    "read_parquet_stream",
    "run_until_caught_up",
    "text_file_word_counts",
]
