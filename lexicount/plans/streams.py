"""The streaming jobs run over the tables in a folder, each into a fresh output folder.

The message feed table and the text line table are read as streams; each call
catches up with everything they hold and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount.plans.reference_sql import FEED_FIRST as _FIRST
from lexicount.plans.reference_sql import RAW_WORDS as _WORDS
from lexicount.plans.reference_sql import normalize_sql as _normalize
from lexicount.plans.reference_sql import tokens_sql as _tokens
from lexicount.session import new_output_dir
from lexicount.sources.tables import table_path
from lexicount.streaming import feed
from lexicount.streaming.files import text_file_word_counts


def _feed(folder: str) -> str:
    return table_path(folder, "line_feed")


def stream_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each message once: msg_id, channel, event_ts, first_arrival_ts, copies, line."""
    return feed.feed_dedup(spark, _feed(folder), new_output_dir(spark, "feed-dedup"))


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw word counts over distinct messages: word, count."""
    return feed.feed_word_counts(spark, _feed(folder), new_output_dir(spark, "feed-word-counts"))


def stream_top_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent normalized bigrams over distinct messages: position, bigram, count."""
    return feed.feed_top_bigrams(spark, _feed(folder), new_output_dir(spark, "feed-top-bigrams"))


def stream_hourly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw word counts per event hour, late messages left out: window_start, word, count."""
    return feed.hourly_word_counts(spark, _feed(folder), new_output_dir(spark, "feed-hourly-words"))


def stream_hourly_top_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent bigrams per event hour: window_start, position, bigram, count."""
    return feed.hourly_top_bigrams(spark, _feed(folder), new_output_dir(spark, "feed-hourly-bigrams"))


def stream_channel_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, tokens and empty messages per channel and event hour."""
    return feed.channel_token_totals(spark, _feed(folder), new_output_dir(spark, "feed-channel-totals"))


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages first delivered more than two hours after they were written."""
    return feed.late_messages(spark, _feed(folder), new_output_dir(spark, "feed-late"))


def stream_text_files_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw word counts over the text line table read as a stream of arriving files."""
    return text_file_word_counts(
        spark, table_path(folder, "text_lines"), new_output_dir(spark, "text-file-word-counts")
    )


# ------------------------------------------------------ DuckDB reference SQL
# Final results once the whole feed has been read. Times are UTC.

STREAM_FEED_DEDUP_SQL = f"""WITH {_FIRST}
SELECT msg_id, channel, timezone('UTC', event_ts) AS event_ts,
       timezone('UTC', arrival_ts) AS first_arrival_ts, copies, line
FROM firsts"""

STREAM_WORD_COUNTS_SQL = f"""WITH {_FIRST}
SELECT word, count(*) AS count FROM (SELECT unnest({_tokens('line')}) AS word FROM firsts) GROUP BY 1"""

STREAM_TOP_BIGRAMS_SQL = f"""WITH {_FIRST},
t AS (SELECT {_tokens(_normalize('line'))} AS t FROM firsts),
p AS (SELECT t[i] || ' ' || t[i + 1] AS bigram FROM (SELECT t, unnest(range(1, len(t))) AS i FROM t)),
c AS (SELECT bigram, count(*) AS count FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, bigram) AS INTEGER) AS position, bigram, count
FROM c ORDER BY count DESC, bigram LIMIT 10"""

STREAM_HOURLY_WORD_COUNTS_SQL = f"""WITH {_FIRST}
SELECT window_start, word, count(*) AS count
FROM (SELECT window_start, unnest({_tokens('line')}) AS word FROM on_time) GROUP BY 1, 2"""

STREAM_HOURLY_TOP_BIGRAMS_SQL = f"""WITH {_FIRST},
t AS (SELECT window_start, {_tokens(_normalize('line'))} AS t FROM on_time),
p AS (SELECT window_start, t[i] || ' ' || t[i + 1] AS bigram
      FROM (SELECT window_start, t, unnest(range(1, len(t))) AS i FROM t)),
c AS (SELECT window_start, bigram, count(*) AS count FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, bigram) AS position FROM c)
SELECT window_start, CAST(position AS INTEGER) AS position, bigram, count FROM r WHERE position <= 10"""

STREAM_CHANNEL_TOKEN_TOTALS_SQL = f"""WITH {_FIRST},
n AS (SELECT channel, window_start, coalesce(len({_tokens('line')}), 0) AS n FROM on_time)
SELECT channel, window_start, count(*) AS messages, CAST(sum(n) AS BIGINT) AS tokens,
       count(*) FILTER (WHERE n = 0) AS empty_messages
FROM n GROUP BY 1, 2"""

STREAM_LATE_MESSAGES_SQL = f"""WITH {_FIRST}
SELECT msg_id, channel, timezone('UTC', event_ts) AS event_ts, timezone('UTC', arrival_ts) AS arrival_ts,
       CAST(floor(delay_us / 1000000) AS BIGINT) AS delay_seconds
FROM firsts WHERE delay_us > 7200000000"""

STREAM_TEXT_FILES_WORD_COUNTS_SQL = f"WITH {_WORDS} SELECT word, count(*) AS count FROM words GROUP BY 1"
