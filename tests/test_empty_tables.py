"""Every query runs on tables with no rows; one-row summaries report zeros."""

from __future__ import annotations

import os
import tempfile

import pytest

from lexicount.plans import corpus, documents, records, saved, streams

TABLES = ["text_lines", "record_lines", "word_count_lines", "bigram_count_lines", "line_feed", "documents"]

QUERIES = [
    corpus.word_counts_by_file, corpus.top_words, corpus.top_bigrams_per_file, corpus.words_ranked,
    corpus.word_bucket_sort, corpus.line_bigrams, corpus.approx_top_words, corpus.approx_distinct_words_by_file,
    corpus.bigram_successors, corpus.word_frequency_spectrum, corpus.token_totals_by_file,
    records.key_sample, records.split_points, records.key_ranges, records.range_partitioned_sort,
    records.shuffle_job, records.shuffle_two_fields_job, records.record_key_fanout, records.bucket_sizes,
    saved.merge_word_counts, saved.compact_saved_bigram_counts, saved.top_bigrams_from_saved_counts,
    saved.cumulative_word_counts_upsert, documents.document_word_counts, documents.document_top_bigrams,
    streams.stream_hourly_top_bigrams, streams.stream_feed_dedup, streams.stream_text_files_word_counts,
]

ZERO_ROWS = {
    corpus.corpus_summary: (0, 0, 0, 0, 0, 0, 0, 0),
    corpus.bigram_total: (0, 0),
    corpus.approx_distinct_words: (0,),
    records.approx_distinct_record_keys: (0,),
    saved.word_total_from_saved_counts: (0,),
}


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    for t in TABLES:
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{t}.parquet")).limit(0).write.parquet(
            os.path.join(folder, f"{t}.parquet")
        )
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_rows_in_no_rows_out(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", list(ZERO_ROWS), ids=[q.__name__ for q in ZERO_ROWS])
def test_summaries_report_zero(spark, empty_dir, query):
    rows = query(spark, empty_dir).collect()
    assert [tuple(r) for r in rows] == [ZERO_ROWS[query]]
