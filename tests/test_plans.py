"""Plan shape: pruned scans, no Python in the plan, bounded top-k operators."""

from __future__ import annotations

import os

from lexicount.operators.layout import group_ordered_layout, total_order_layout
from lexicount.plans import corpus, documents, records
from lexicount.sources.text_files import read_numbered_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_query_plan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for fn in [corpus.top_words, corpus.bigram_counts_by_file, corpus.corpus_summary,
               corpus.top_bigrams_per_file, records.key_ranges, records.bucket_sizes,
               documents.document_top_bigrams, corpus.approx_top_words, corpus.approx_distinct_words]:
        plan = plan_of(fn(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, fn.__name__


def test_global_top_k_is_a_bounded_merge(spark, data_dir):
    plan = plan_of(corpus.top_words(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_file_limits_before_the_shuffle(spark, data_dir):
    df = corpus.top_words_per_file(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = corpus.top_words(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<byte_offset:bigint,line:string>" in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, data_dir):
    plan = plan_of(corpus.word_counts_by_file(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in plan


def test_numbering_lines_shuffles_no_text(spark, tmp_out):
    spark.range(1000).selectExpr("concat('line ', id)").write.text(tmp_out)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(read_numbered_lines(spark, tmp_out, through_folder=True))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_records_are_sorted_by_one_exchange(spark):
    records = spark.range(100).selectExpr("cast(id as string) as key", "'x' as value", "cast(id % 3 as int) as bucket")
    for layout in (total_order_layout(records, "key", ["value"]), group_ordered_layout(records, "bucket", ["key", "value"])):
        assert plan_of(layout).count("Exchange rangepartitioning") == 1
