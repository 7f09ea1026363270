"""Tokens, bigrams and their counts.

Counting is `groupBy(...).count()` / `sum(...)`: Spark aggregates partially on
the map side before the shuffle, so a word that holds a third of all tokens
costs one row per map task in the exchange, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import lines_of, normalize, tokens
from lexicount.functions.util import col_of


def _names(cols: Sequence[str] | str | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def explode_tokens(
    df: DataFrame,
    line: str = "line",
    out: str = "word",
    keep: Sequence[str] | str | None = None,
    position: str | None = None,
) -> DataFrame:
    """One row per token of `line`, with the `keep` columns carried along.

    A null, empty or blank line gives no rows; no token is empty. With
    `position`, the token's 1-based number in its line is added as INT.
    """
    keep = _names(keep)
    toks = tokens(line)
    if position is None:
        return df.select(*keep, F.explode(toks).alias(out))
    return df.select(*keep, F.posexplode(toks).alias("_pos", out)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position), out
    )


def explode_bigrams(
    df: DataFrame,
    line: str = "line",
    out: str = "bigram",
    keep: Sequence[str] | str | None = None,
    position: str | None = None,
    normalized: bool = True,
) -> DataFrame:
    """One row per adjacent token pair of `line`, joined by one space.

    The line is normalized first (ASCII punctuation deleted, then lower-cased)
    unless `normalized=False`. Pairs never cross rows, so a line with n tokens
    gives max(n - 1, 0) rows. With `position`, the pair's 1-based number in the
    line is added as INT.

    Each token is exploded with its index and paired with the next element of
    the same array, which keeps the work inside generated code.
    """
    keep = _names(keep)
    text = normalize(line) if normalized else col_of(line)
    pairs = (
        df.select(*keep, tokens(text).alias("_t"))
        .select(*keep, "_t", F.posexplode("_t").alias("_pos", "_first"))
        .select(*keep, "_pos", "_first", F.get(F.col("_t"), F.col("_pos") + 1).alias("_second"))
        .where(F.col("_second").isNotNull())
    )
    bigram = F.concat(F.col("_first"), F.lit(" "), F.col("_second")).alias(out)
    if position is None:
        return pairs.select(*keep, bigram)
    return pairs.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), bigram)


def explode_lines(df: DataFrame, text: str = "text", keep: Sequence[str] | str | None = None,
                  out: str = "line", position: str | None = None) -> DataFrame:
    """Split a text column into one row per line (CRLF, CR and LF breaks).

    A break at the very end starts no further line, empty or null text gives
    no rows, and an empty line between two breaks is a row. With `position`,
    the 1-based line number is added as INT.
    """
    keep = _names(keep)
    parts = lines_of(text)
    if position is None:
        return df.select(*keep, F.explode(parts).alias(out))
    return df.select(*keep, F.posexplode(parts).alias("_pos", out)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position), out
    )


def word_count(df: DataFrame, line: str = "line", by: Sequence[str] | str | None = None,
               word: str = "word") -> DataFrame:
    """Raw word counts: tokens unchanged (case and punctuation kept).

    Returns `by..., word, count BIGINT`, one row per distinct (by..., word).
    """
    by = _names(by)
    return explode_tokens(df, line, word, keep=by).groupBy(*by, word).count()


def normalized_word_count(df: DataFrame, line: str = "line", word: str = "word") -> DataFrame:
    """Counts of the tokens of normalized lines: "Cat," and "CAT" are one word."""
    normed = df.select(normalize(line).alias("_n"))
    return explode_tokens(normed, "_n", word).groupBy(word).count()


def bigram_count(df: DataFrame, line: str = "line", by: Sequence[str] | str | None = None,
                 bigram: str = "bigram") -> DataFrame:
    """Normalized bigram counts: `by..., bigram, count BIGINT`."""
    by = _names(by)
    return explode_bigrams(df, line, bigram, keep=by).groupBy(*by, bigram).count()


def exact_sum(value: str) -> Column:
    """The sum of a whole-number column as a decimal: partial sums may leave 64 bits. Cast totals to BIGINT."""
    return F.sum(F.col(value).cast("decimal(38,0)"))


def total_count(df: DataFrame, value: str = "count", out: str = "total") -> DataFrame:
    """One row with the sum of `value`, 0 when `df` is empty."""
    return df.agg(F.coalesce(exact_sum(value), F.lit(0)).cast("bigint").alias(out))


def token_count(line: str | Column = "line") -> Column:
    """Number of raw tokens of a line as BIGINT, 0 for null."""
    return F.coalesce(F.size(tokens(line)), F.lit(0)).cast("bigint")
