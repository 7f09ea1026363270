"""Queries over tab-separated key/value records (`record_lines`).

Records are parsed at the first tab after dropping a file's byte-order mark.
The seeded sample, its split points and the key ranges they fix are tables of
their own, so a range-partitioned sort can be inspected and reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.buckets import first_char_bucket
from lexicount.functions.records import first_two_pieces
from lexicount.operators.approx import approx_distinct
from lexicount.operators.layout import shard_layout
from lexicount.operators.ranking import number_rows
from lexicount.operators.sampling import assign_ranges, sample_keys
from lexicount.operators.sampling import split_points as choose_split_points
from lexicount.plans.reference_sql import PARSED_RECORDS as _RECORDS
from lexicount.plans.reference_sql import SAMPLE_AND_RANGES as _RANGES
from lexicount.plans.reference_sql import first_char_bucket_sql as _bucket
from lexicount.session import new_output_dir
from lexicount.sources.sinks import readable_fields, write_delimited
from lexicount.sources.tables import record_lines
from lexicount.sources.text_files import read_key_values

# Parameters of the key sample that fixes the sort ranges.
SAMPLE_FRACTION = 0.15
SAMPLE_CAP = 5_600_000
SAMPLE_SEED = 7
RANGES = 10


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return record_lines(spark, folder)


def record_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, key and value of every record line."""
    return _records(spark, folder).select("record_id", "key", "value")


def first_two_fields_of(records: DataFrame, rejects_out: str | None = None,
                        id_col: str = "record_id") -> DataFrame:
    """Cut records to the first two space-separated fields of `key + " " + value`.

    Trailing spaces are stripped and the text is split at every single space;
    either field may be empty. Records with fewer than two pieces are written
    to `rejects_out` (when given) as `id<TAB>key<TAB>value` lines and are not
    returned. Returns id, field0, field1.
    """
    pieces = records.withColumn("_p", first_two_pieces("key", "value"))
    ok = F.size("_p") >= 2
    if rejects_out is not None:
        write_delimited(pieces.where(~ok), rejects_out, [id_col, "key", "value"])
    return pieces.where(ok).select(
        id_col, F.get("_p", 0).alias("field0"), F.get("_p", 1).alias("field1")
    )


def first_two_fields(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, field0, field1; records with fewer than two fields go to a rejects folder."""
    rejects = new_output_dir(spark, "first-two-fields-rejects")
    return first_two_fields_of(_records(spark, folder), rejects)


def first_char_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, key and the first-character bucket of the lower-cased key (-1 if none)."""
    return _records(spark, folder).select("record_id", "key", first_char_bucket("key").alias("bucket"))


def bucket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct keys per first-character bucket."""
    keyed = _records(spark, folder).select(first_char_bucket("key").alias("bucket"), "key")
    per_key = keyed.groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("bucket").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")
    )


def approx_distinct_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct record keys, the empty key included."""
    return approx_distinct(_records(spark, folder), "key", out="distinct_keys")


def record_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: records and distinct values, hottest keys first, with their rank.

    Shows which keys dominate before choosing range splits for a sort.
    Returns position (rows descending, then key bytewise), key, rows,
    distinct_values.
    """
    per_value = _records(spark, folder).groupBy("key", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy("key").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_values")
    )
    ranked = number_rows(per_key, [F.col("rows").desc(), F.col("key")], name="key-fanout")
    return ranked.select("position", "key", "rows", "distinct_values")


# ------------------------------------------------------- sample and ranges


def key_sample_of(records: DataFrame) -> DataFrame:
    """The seeded, capped key sample: record_id, key, h."""
    return sample_keys(records, "key", "record_id", SAMPLE_FRACTION, SAMPLE_CAP, SAMPLE_SEED)


def key_sample(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, key, h of each sampled record (fraction 0.15, cap 5,600,000, seed 7)."""
    return key_sample_of(_records(spark, folder))


def split_points(spark: SparkSession, folder: str) -> DataFrame:
    """boundary_no, lower_bound: up to nine keys cutting the key sample into ten ranges."""
    return choose_split_points(key_sample(spark, folder), "key", RANGES)


def _ranged(spark: SparkSession, folder: str) -> DataFrame:
    records = _records(spark, folder)
    points = choose_split_points(key_sample_of(records), "key", RANGES)
    return assign_ranges(records, "key", points)


def key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, key, range_id = number of split points <= key."""
    return _ranged(spark, folder).select("record_id", "key", "range_id")


def range_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per range: rows, distinct keys, smallest and largest key."""
    per_key = _ranged(spark, folder).groupBy("range_id", "key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("range_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )


def range_partitioned_sort(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """range_id, position, key, value: records sorted inside the sampled key ranges.

    Writes one `key<TAB>value` file per range, rows in position order, under
    `out`; reading the files in name order gives the global bytewise order.
    """
    from lexicount.plans import jobs

    out = out or new_output_dir(spark, "range-partitioned-sort")
    layout = shard_layout(_ranged(spark, folder), "range_id", ["key", "value"], RANGES)
    write_delimited(layout.select(*readable_fields(["key", "value"])), out, ["key", "value"])
    return jobs.shards_written(spark, out, shard="range_id")


# ------------------------------------------------------------- round trip


def record_text_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the parsed records as `key<TAB>value` text and read them back: key, value."""
    out = out or new_output_dir(spark, "record-roundtrip")
    write_delimited(_records(spark, folder), out, ["key", "value"])
    return read_key_values(spark, out)


# ------------------------------------------------------------------ shuffles
# The seeded draw is keyed by the ingest id of each record line, so these run
# on the parsed record table, which carries that id.

SHUFFLE_SHARDS = 10
SHUFFLE_SEED = 42


def shuffle_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """shard, position, key, value: records shuffled reproducibly into ten shard files."""
    from lexicount.plans import jobs

    out = out or new_output_dir(spark, "shuffle-job")
    records = _records(spark, folder).select("record_id", "key", "value")
    return jobs.shuffle_job(spark, records, out, SHUFFLE_SHARDS, SHUFFLE_SEED, id_col="record_id")


def shuffle_two_fields_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """shard, position, field0, field1: the shuffle of records cut to their first two fields."""
    from lexicount.plans import jobs

    out = out or new_output_dir(spark, "shuffle-two-fields-job")
    records = _records(spark, folder).select("record_id", "key", "value")
    return jobs.shuffle_two_fields_job(
        spark, records, f"{out}/shards", f"{out}/rejects", SHUFFLE_SHARDS, SHUFFLE_SEED,
        id_col="record_id",
    )


# ------------------------------------------------------ DuckDB reference SQL

RECORD_KEY_VALUES_SQL = f"WITH {_RECORDS} SELECT record_id, key, value FROM records"

FIRST_TWO_FIELDS_SQL = f"""WITH {_RECORDS},
p AS (SELECT record_id, string_split(rtrim(key || ' ' || value, ' '), ' ') AS parts FROM records)
SELECT record_id, parts[1] AS field0, parts[2] AS field1 FROM p WHERE len(parts) >= 2"""

FIRST_CHAR_BUCKETS_SQL = f"WITH {_RECORDS} SELECT record_id, key, {_bucket('key')} AS bucket FROM records"

BUCKET_SIZES_SQL = f"""WITH {_RECORDS}
SELECT {_bucket('key')} AS bucket, count(*) AS rows, count(DISTINCT key) AS distinct_keys
FROM records GROUP BY 1"""

KEY_SAMPLE_SQL = f"WITH {_RANGES} SELECT record_id, key, h FROM sample"

SPLIT_POINTS_SQL = f"WITH {_RANGES} SELECT boundary_no, lower_bound FROM split_points"

KEY_RANGES_SQL = f"WITH {_RANGES} SELECT record_id, key, range_id FROM ranged"

RANGE_SIZES_SQL = f"""WITH {_RANGES}
SELECT range_id, count(*) AS rows, count(DISTINCT key) AS distinct_keys, min(key) AS min_key, max(key) AS max_key
FROM ranged GROUP BY 1"""

RANGE_PARTITIONED_SORT_SQL = f"""WITH {_RANGES}
SELECT range_id, row_number() OVER (PARTITION BY range_id ORDER BY key, value) AS position, key, value
FROM ranged"""

RECORD_TEXT_ROUNDTRIP_SQL = f"WITH {_RECORDS} SELECT key, value FROM records"

SHUFFLE_JOB_SQL = f"""WITH {_RECORDS},
hashed AS (SELECT *, ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT AS h FROM records)
SELECT CAST(h % 10 AS INTEGER) AS shard,
       row_number() OVER (PARTITION BY h % 10 ORDER BY h, record_id) AS position, key, value
FROM hashed"""

SHUFFLE_TWO_FIELDS_JOB_SQL = f"""WITH {_RECORDS},
p AS (SELECT record_id, string_split(rtrim(key || ' ' || value, ' '), ' ') AS parts FROM records),
kept AS (SELECT record_id, parts[1] AS field0, parts[2] AS field1,
                ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT AS h
         FROM p WHERE len(parts) >= 2)
SELECT CAST(h % 10 AS INTEGER) AS shard,
       row_number() OVER (PARTITION BY h % 10 ORDER BY h, record_id) AS position, field0, field1
FROM kept"""

RECORD_KEY_FANOUT_SQL = f"""WITH {_RECORDS},
k AS (SELECT key, count(*) AS rows, count(DISTINCT value) AS distinct_values FROM records GROUP BY 1)
SELECT row_number() OVER (ORDER BY rows DESC, key) AS position, key, rows, distinct_values FROM k"""
