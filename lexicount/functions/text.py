"""Column expressions for text: byte-order marks, normalization, tokens, bigrams, lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.util import col_of

# A token is a maximal run of characters other than these five: space, tab,
# line feed, carriage return and form feed. Vertical tab, no-break space and
# ideographic space are ordinary token characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ .
# Java's POSIX class \p{Punct} is exactly this set (ASCII only).
ASCII_PUNCTUATION_PATTERN = r"\p{Punct}"

# Line breaks of a line reader: CRLF, CR or LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"

BYTE_ORDER_MARK = "\ufeff"


def strip_bom(line, at_file_start) -> Column:
    """Drop one U+FEFF that opens `line` when `at_file_start` is true.

    A file's byte-order mark shows up as the first character of its first
    line; anywhere else the character is kept.
    """
    line = col_of(line)
    return F.when(
        col_of(at_file_start) & line.startswith(BYTE_ORDER_MARK),
        F.substring(line, 2, 2147483647),
    ).otherwise(line)


def normalize(line) -> Column:
    """Delete ASCII punctuation, then lower-case with full Unicode case mapping.

    Characters are deleted, not replaced ("don't" -> "dont"). Spark's `lower`
    applies the full mapping (dotted capital I gives i plus U+0307, a
    word-final capital sigma gives final sigma). Null stays null.
    """
    return F.lower(F.regexp_replace(col_of(line), ASCII_PUNCTUATION_PATTERN, ""))


def tokens(line) -> Column:
    """Array of the tokens of `line`, in order; null for a null line."""
    return F.regexp_extract_all(col_of(line), F.lit(TOKEN_PATTERN), 0)


def bigram_count_of(token_array) -> Column:
    """Number of adjacent pairs in a token array: max(n - 1, 0); 0 for null."""
    return F.greatest(F.coalesce(F.size(col_of(token_array)), F.lit(0)) - 1, F.lit(0))


def lines_of(text) -> Column:
    """Split a text cell into lines at CRLF, CR and LF, as a line reader would.

    A break at the very end starts no further line; an empty text gives no
    lines and a null text gives null (no lines once exploded).
    """
    text = col_of(text)
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK_PATTERN, -1)
    )
