"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the text as a whole has,
and their counts don't add up. Here a text is encoded once, every token is
mapped to the characters it covers, and the token intervals are joined with the
section intervals. A token that crosses a boundary is counted once, by rule:

* `first`: in the section that holds its first character,
* `last`: in the section that holds its last character.

A token that covers only a part of a character counts as covering it. The
counts of all sections therefore add up to the tokens of the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.byte_bpe import SPLIT, default_vocabulary, read_ranks

RULES = ("first", "last")


@lru_cache(maxsize=4)
def encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, and the number of bytes of each token."""
    ranks = read_ranks(path)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def count_in_sections(text: str, ends: np.ndarray, path: str, rule: str = "first") -> np.ndarray:
    """Tokens in each section of `text`; `ends` are the sections' ends in characters, ascending.

    Text behind the last end belongs to the last section.
    """
    encoder, lengths = encoding(path)
    byte_ends = np.cumsum(lengths[encoder.encode_ordinary(text)])
    if not len(ends) or not len(byte_ends):
        return np.zeros(len(ends), np.int64)
    # Number of the character that each byte belongs to.
    character = np.cumsum((np.frombuffer(text.encode("utf-8"), np.uint8) & 0xC0) != 0x80) - 1
    covered = np.r_[0, byte_ends[:-1]] if rule == "first" else byte_ends - 1
    section = np.searchsorted(ends, character[covered], side="right")
    return np.bincount(np.minimum(section, len(ends) - 1), minlength=len(ends))


def section_tokens(text: str | Column, lengths: str | Column, vocabulary: str | None = None,
                   rule: str = "first") -> Column:
    """Array of token counts for consecutive sections of the given lengths in characters.

    Null where the text or the lengths are null; sections without characters
    hold no token.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("array<bigint>")
    def counts(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([
            None if text is None or size is None
            else count_in_sections(text, np.cumsum([n or 0 for n in size], dtype=np.int64), path, rule)
            for text, size in zip(texts.to_pylist(), sizes.to_pylist(), strict=True)
        ], pa.list_(pa.int64()))

    return counts(text, lengths)


def line_tokens(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                rule: str = "first") -> DataFrame:
    """Tokens of every line of every text, a line's break included.

    doc_id, line_no (from 1), n_chars, n_tokens. An empty text is one empty
    line without tokens, and so is a null text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text")).withColumn(
        "sizes", F.expr(r"transform(split(text, '(?<=\\n)(?!\\z)'), x -> char_length(x))")
    )
    counted = lines.select("doc_id", "sizes", section_tokens("text", "sizes", vocabulary, rule).alias("counts"))
    return counted.select("doc_id", F.posexplode(F.arrays_zip("sizes", "counts"))).select(
        "doc_id",
        (F.col("pos") + 1).alias("line_no"),
        F.col("col.sizes").cast("bigint").alias("n_chars"),
        F.col("col.counts").alias("n_tokens"),
    )
