"""Built-in Spark column expressions used by the operators."""

from lexicount.functions.buckets import FIRST_CHAR_RANGES, NO_BUCKET, first_char_bucket
from lexicount.functions.hashing import seeded_hash
from lexicount.functions.records import (
    COUNT_PATTERN,
    count_problem,
    count_value,
    first_two_pieces,
    key_of,
    value_of,
)
from lexicount.functions.text import (
    ASCII_PUNCTUATION_PATTERN,
    TOKEN_PATTERN,
    bigram_count_of,
    lines_of,
    normalize,
    strip_bom,
    tokens,
)

__all__ = [
    "ASCII_PUNCTUATION_PATTERN",
    "COUNT_PATTERN",
    "FIRST_CHAR_RANGES",
    "NO_BUCKET",
    "TOKEN_PATTERN",
    "bigram_count_of",
    "count_problem",
    "count_value",
    "first_char_bucket",
    "first_two_pieces",
    "key_of",
    "lines_of",
    "normalize",
    "seeded_hash",
    "strip_bom",
    "tokens",
    "value_of",
]
