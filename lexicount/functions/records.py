"""Column expressions for key/value records and saved count lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.util import col_of

# A count is an optional minus sign and ASCII decimal digits, nothing else.
# `\z` anchors at the true end: Java's `$` would also accept a final newline.
COUNT_PATTERN = r"^-?[0-9]+\z"


def key_of(line, sep: str = "\t") -> Column:
    """Text before the first `sep`; the whole line when there is none."""
    return F.substring_index(col_of(line), sep, 1)


def value_of(line, sep: str = "\t") -> Column:
    """Text after the first `sep` (later separators kept); "" when there is none.

    `substring_index` and `instr` work on the string as it is, so no regular
    expression is involved and the separator needs no quoting.
    """
    line = col_of(line)
    at = F.instr(line, sep)
    return F.when(at > 0, line.substr(at + len(sep), F.lit(2147483647))).otherwise(F.lit(""))


def first_two_pieces(key, value) -> Column:
    """Pieces of `key + " " + value` after stripping trailing spaces, split at every space."""
    joined = F.rtrim(F.concat(col_of(key), F.lit(" "), col_of(value)))
    return F.split(joined, " ", -1)


def count_problem(line) -> Column:
    """Why a saved `term<TAB>count` line cannot be read, or null when it can.

    'no_tab' when there is no tab; 'out_of_range' when the text after the first
    tab is an optional minus and digits that do not fit a signed 64-bit
    integer; 'not_integer' for anything else that is not such a digit string.
    """
    line = col_of(line)
    rest = value_of(line)
    digits = rest.rlike(COUNT_PATTERN)
    return (
        F.when(F.instr(line, "\t") == 0, F.lit("no_tab"))
        .when(~digits, F.lit("not_integer"))
        .when(rest.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )


def count_value(line) -> Column:
    """The count of a valid saved line as BIGINT (null when invalid)."""
    rest = value_of(col_of(line))
    return F.when(rest.rlike(COUNT_PATTERN), rest.try_cast("bigint"))
