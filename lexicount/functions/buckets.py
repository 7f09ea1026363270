"""First-character buckets of keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.util import col_of

# The ten buckets, as inclusive ranges of the first character of the
# lower-cased key: 0-3, 4-6, 7-9, a-c, d-g, h-k, l-p, q-t, u-x, y-z.
FIRST_CHAR_RANGES = [
    ("0", "3"),
    ("4", "6"),
    ("7", "9"),
    ("a", "c"),
    ("d", "g"),
    ("h", "k"),
    ("l", "p"),
    ("q", "t"),
    ("u", "x"),
    ("y", "z"),
]

NO_BUCKET = -1


def first_char_bucket(key, on_other: str = "keep") -> Column:
    """Bucket 0-9 of the first character of the lower-cased key, or -1.

    The key is lower-cased with full Unicode case mapping before its first
    character is taken, so "İz" lands with "i". An empty key or a first
    character outside the ten ASCII ranges gives -1 (`on_other="keep"`) or
    fails the query (`on_other="error"`); a null key gives null.
    """
    if on_other not in ("keep", "error"):
        raise ValueError("on_other must be 'keep' or 'error'")
    key = col_of(key)
    first = F.substring(F.lower(key), 1, 1)
    expr = None
    for bucket, (lo, hi) in enumerate(FIRST_CHAR_RANGES):
        test = first.between(F.lit(lo), F.lit(hi))
        expr = F.when(test, F.lit(bucket)) if expr is None else expr.when(test, F.lit(bucket))
    other = F.lit(NO_BUCKET)
    if on_other == "error":
        other = F.raise_error(F.concat(F.lit("key has no first-character bucket: "), key)).cast("int")
    return F.when(key.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(other))
