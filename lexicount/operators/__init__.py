"""DataFrame-to-DataFrame operators: counting, ranking, sampling, layouts, sketches."""

from lexicount.operators.approx import approx_distinct, approx_top_items
from lexicount.operators.counts import (
    bigram_count,
    explode_bigrams,
    explode_lines,
    explode_tokens,
    normalized_word_count,
    token_count,
    total_count,
    word_count,
)
from lexicount.operators.layout import (
    add_shuffle_order,
    group_ordered_layout,
    hash_shard_layout,
    shard_layout,
    total_order_layout,
)
from lexicount.operators.ranking import (
    by_count_desc,
    number_rows,
    top_k,
    top_k_per_group,
)
from lexicount.operators.sampling import (
    assign_ranges,
    sample_keys,
    split_points,
)
from lexicount.operators.saved_counts import (
    check_count_lines,
    invalid_counts,
    merge_counts,
    valid_counts,
)
from lexicount.operators.upsert import create_store, fold_rows, read_store, upsert_counts

__all__ = [
    "add_shuffle_order",
    "approx_distinct",
    "approx_top_items",
    "assign_ranges",
    "bigram_count",
    "by_count_desc",
    "check_count_lines",
    "create_store",
    "fold_rows",
    "explode_bigrams",
    "explode_lines",
    "explode_tokens",
    "group_ordered_layout",
    "hash_shard_layout",
    "invalid_counts",
    "merge_counts",
    "normalized_word_count",
    "number_rows",
    "read_store",
    "sample_keys",
    "shard_layout",
    "split_points",
    "token_count",
    "top_k",
    "top_k_per_group",
    "total_count",
    "total_order_layout",
    "upsert_counts",
    "valid_counts",
    "word_count",
]
