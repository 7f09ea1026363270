"""Every library query that has reference SQL returns the same rows as DuckDB.

The SQL restates each result independently over the same Parquet tables. Both
the small scale factor and the table copy with nulls, repeated rows and
repeated keys are checked.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from lexicount.plans import analysis, corpus, documents, records, saved, streams

TABLES = ["text_lines", "record_lines", "word_count_lines", "bigram_count_lines", "line_feed", "documents"]

CASES = [
    (corpus.word_counts_by_file, corpus.WORD_COUNTS_BY_FILE_SQL),
    (corpus.bigram_counts_by_file, corpus.BIGRAM_COUNTS_BY_FILE_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.top_words_per_file, corpus.TOP_WORDS_PER_FILE_SQL),
    (corpus.top_bigrams_per_file, corpus.TOP_BIGRAMS_PER_FILE_SQL),
    (corpus.token_totals_by_file, corpus.TOKEN_TOTALS_BY_FILE_SQL),
    (corpus.normalized_word_counts, corpus.NORMALIZED_WORD_COUNTS_SQL),
    (corpus.bigram_total, corpus.BIGRAM_TOTAL_SQL),
    (corpus.corpus_summary, corpus.CORPUS_SUMMARY_SQL),
    (corpus.word_bucket_sort, corpus.WORD_BUCKET_SORT_SQL),
    (corpus.words_ranked, corpus.WORDS_RANKED_SQL),
    (corpus.bigrams_ranked, corpus.BIGRAMS_RANKED_SQL),
    (corpus.normalized_lines, corpus.NORMALIZED_LINES_SQL),
    (corpus.line_tokens, corpus.LINE_TOKENS_SQL),
    (corpus.line_bigrams, corpus.LINE_BIGRAMS_SQL),
    (records.record_key_values, records.RECORD_KEY_VALUES_SQL),
    (records.first_two_fields, records.FIRST_TWO_FIELDS_SQL),
    (records.first_char_buckets, records.FIRST_CHAR_BUCKETS_SQL),
    (records.bucket_sizes, records.BUCKET_SIZES_SQL),
    (records.key_sample, records.KEY_SAMPLE_SQL),
    (records.split_points, records.SPLIT_POINTS_SQL),
    (records.key_ranges, records.KEY_RANGES_SQL),
    (records.range_sizes, records.RANGE_SIZES_SQL),
    (records.range_partitioned_sort, records.RANGE_PARTITIONED_SORT_SQL),
    (records.record_text_roundtrip, records.RECORD_TEXT_ROUNDTRIP_SQL),
    (records.shuffle_job, records.SHUFFLE_JOB_SQL),
    (records.shuffle_two_fields_job, records.SHUFFLE_TWO_FIELDS_JOB_SQL),
    (saved.merge_word_counts, saved.MERGE_WORD_COUNTS_SQL),
    (saved.merge_bigram_counts, saved.MERGE_BIGRAM_COUNTS_SQL),
    (saved.saved_counts_validation, saved.SAVED_COUNTS_VALIDATION_SQL),
    (saved.saved_word_counts_load, saved.SAVED_WORD_COUNTS_LOAD_SQL),
    (saved.compact_saved_word_counts, saved.COMPACT_SAVED_WORD_COUNTS_SQL),
    (saved.compact_saved_bigram_counts, saved.COMPACT_SAVED_BIGRAM_COUNTS_SQL),
    (saved.top_bigrams_from_saved_counts, saved.TOP_BIGRAMS_FROM_SAVED_COUNTS_SQL),
    (saved.word_total_from_saved_counts, saved.WORD_TOTAL_FROM_SAVED_COUNTS_SQL),
    (saved.cumulative_word_counts_upsert, saved.CUMULATIVE_WORD_COUNTS_UPSERT_SQL),
    (saved.cumulative_bigram_counts_upsert, saved.CUMULATIVE_BIGRAM_COUNTS_UPSERT_SQL),
    (documents.document_lines, documents.DOCUMENT_LINES_SQL),
    (documents.document_word_counts, documents.DOCUMENT_WORD_COUNTS_SQL),
    (documents.document_bigram_counts, documents.DOCUMENT_BIGRAM_COUNTS_SQL),
    (documents.document_top_bigrams, documents.DOCUMENT_TOP_BIGRAMS_SQL),
    (streams.stream_text_files_word_counts, streams.STREAM_TEXT_FILES_WORD_COUNTS_SQL),
    (streams.stream_word_counts, streams.STREAM_WORD_COUNTS_SQL),
    (streams.stream_top_bigrams, streams.STREAM_TOP_BIGRAMS_SQL),
    (streams.stream_hourly_word_counts, streams.STREAM_HOURLY_WORD_COUNTS_SQL),
    (streams.stream_hourly_top_bigrams, streams.STREAM_HOURLY_TOP_BIGRAMS_SQL),
    (streams.stream_channel_token_totals, streams.STREAM_CHANNEL_TOKEN_TOTALS_SQL),
    (streams.stream_late_messages, streams.STREAM_LATE_MESSAGES_SQL),
    (streams.stream_feed_dedup, streams.STREAM_FEED_DEDUP_SQL),
    (corpus.word_frequency_spectrum, corpus.WORD_FREQUENCY_SPECTRUM_SQL),
    (corpus.bigram_successors, corpus.BIGRAM_SUCCESSORS_SQL),
    (records.record_key_fanout, records.RECORD_KEY_FANOUT_SQL),
    (analysis.bigram_collocations_job, analysis.BIGRAM_COLLOCATIONS_SQL),
    (analysis.file_keywords_job, analysis.FILE_KEYWORDS_SQL),
    (analysis.top_words_per_load_day, analysis.TOP_WORDS_PER_LOAD_DAY_SQL),
    (analysis.inverted_index_job, analysis.INVERTED_INDEX_SQL),
    (analysis.spelling_corrections_job, analysis.SPELLING_CORRECTIONS_SQL),
    (analysis.saved_runs_audit_job, analysis.SAVED_RUNS_AUDIT_SQL),
]

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(data_dir, folder, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, duck, data_dir, folder, query, sql):
    got = query(spark, os.path.join(data_dir, folder)).collect()
    want = duck[folder].execute(sql).fetchall()
    assert _bag(got) == _bag(want)
