"""A stored cumulative count table that rows are folded into exactly once.

A store only grows: each batch writes its own counts and, where it knows them,
the rows that it has counted, then commits both with a marker. The current table
is the sum of all committed batches.

* `data-<uuid>/counts`: the batch's key and count;
* `data-<uuid>/rows`: part and row of everything that the batch counted;
* `_applied/<digest>-<uuid>/`: the marker, a row with the batch id, its sequence
  number, its data folder and the source of its rows. Spark's commit protocol publishes a marker only when
  its write succeeds, so a run that stops half-way leaves an unreferenced folder.

After every `MERGE_AFTER` batches the counts are merged into one folder, so that
readers never sum up more than that. Merged folders may be deleted once nobody reads
them. One process at a time may write to a store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.counts import exact_sum

_MARKERS = "_applied"
_MARKER = "batch_id string, seq bigint, data_dir string, merged boolean, source string"
MERGE_AFTER = 16


def _digest(batch_id: str) -> str:
    return hashlib.sha1(batch_id.encode("utf-8")).hexdigest()


def _markers(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(_MARKER).option("recursiveFileLookup", "true").parquet(f"{store}/{_MARKERS}")
    except AnalysisException:
        return spark.createDataFrame([], _MARKER)


def _live(spark: SparkSession, store: str) -> list[Row]:
    """Markers of the batches that make up the table: the last merge and what came later."""
    markers = _markers(spark, store)
    last = markers.where("merged").agg(F.max("seq")).first()[0]
    return markers.where(F.col("seq") >= F.lit(-1 if last is None else last)).orderBy("seq").collect()


def applied(spark: SparkSession, store: str, batch_id: str) -> bool:
    """Whether `batch_id` has been committed to the store."""
    return not _markers(spark, store).where(F.col("batch_id") == batch_id).isEmpty()


def _append(spark: SparkSession, store: str, counts: DataFrame, batch_id: str, merged: bool = False,
            source: str | None = None, rows: DataFrame | None = None) -> None:
    """Write and commit a batch of summed counts."""
    data_dir = f"{store}/data-{uuid.uuid4().hex}"
    counts.write.mode("errorifexists").parquet(f"{data_dir}/counts")
    if rows is not None:
        rows.write.mode("errorifexists").parquet(f"{data_dir}/rows")
    seq = 1 + (_markers(spark, store).agg(F.max("seq")).first()[0] or 0)
    marker = spark.createDataFrame([(batch_id, seq, data_dir, merged, source)], _MARKER)
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{store}/{_MARKERS}/{_digest(batch_id)}-{uuid.uuid4().hex}")
    live = _live(spark, store)
    if len(live) > MERGE_AFTER:
        # Partial sums may leave 64 bits, so they stay decimals.
        _append(spark, store, _summed(spark, live), f"merged-{seq}", merged=True)


def _summed(spark: SparkSession, live: Sequence[Row]) -> DataFrame:
    counts = spark.read.parquet(*[f"{marker.data_dir}/counts" for marker in live])
    return counts.groupBy(counts.columns[0]).agg(exact_sum("count").cast("decimal(38,0)").alias("count"))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current table: one row per key with the sum of its counts."""
    live = _live(spark, store)
    if not live:
        raise FileNotFoundError(f"no committed batch in {store}")
    return _summed(spark, live).withColumn("count", F.col("count").cast("bigint"))


def create_store(spark: SparkSession, store: str, initial: DataFrame, key: str,
                 batch_id: str = "initial") -> DataFrame:
    """Start a store from `initial` (key, count); a no-op when already created."""
    return upsert_counts(spark, store, initial, key, batch_id)


def upsert_counts(spark: SparkSession, store: str, batch: DataFrame, key: str,
                  batch_id: str) -> DataFrame:
    """Fold `batch` (key, count) into the store once and return the current table.

    After the run the table has one row per key present in either side with
    count = stored count (0 if absent) + batch count. Applying the same
    `batch_id` again changes nothing.
    """
    if not applied(spark, store, batch_id):
        _append(spark, store, batch.groupBy(key).agg(exact_sum("count").alias("count")), batch_id)
    return read_store(spark, store)


def _counted_rows(spark: SparkSession, store: str, source: str) -> DataFrame | None:
    """part and row of everything counted from `source`, if anything was."""
    batches = _markers(spark, store).where(F.col("source") == source).select("data_dir").collect()
    return spark.read.parquet(*[f"{batch.data_dir}/rows" for batch in batches]) if batches else None


def new_rows(spark: SparkSession, store: str, rows: DataFrame, source: str, part: Sequence[str], row: str) -> DataFrame:
    """The rows of a growing table that no batch has counted yet, with their `_part` and `_row`.

    `part` names the columns that tell loads or files apart, and `row` is an id
    within one. Row numbers of the parts are compared first, so a part that is
    counted in full costs no more than that, and only texts of other parts move.
    """
    named = rows.withColumn("_part", F.to_json(F.struct(*part))).withColumn("_row", F.col(row).cast("string"))
    counted = _counted_rows(spark, store, source)
    if counted is None:
        return named
    before = counted.groupBy("part").agg(F.count(F.lit(1)).alias("_before"))
    sizes = named.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    grown = sizes.join(before, F.col("_part") == F.col("part"), "left").where(F.col("_n") > F.coalesce("_before", F.lit(0)))
    fresh = named.join(grown.select("_part"), "_part", "left_semi")
    same = (fresh["_part"] == counted["part"]) & (fresh["_row"] == counted["row"])
    return fresh.join(counted, same, "left_anti")


def fold_rows(spark: SparkSession, store: str, rows: DataFrame, count: Callable[[DataFrame], DataFrame], source: str,
              part: Sequence[str], row: str) -> DataFrame:
    """Count the rows that the store hasn't counted yet, add them, and return the current table.

    `count` turns rows into key and count. Rows added to the table later are
    counted by the next call, and a call without new rows changes nothing. Rows
    must not change or vanish once they are counted.
    """
    fresh = new_rows(spark, store, rows, source, part, row)
    if applied(spark, store, source) and fresh.isEmpty():
        return read_store(spark, store)
    counts = count(fresh)
    summed = counts.groupBy(counts.columns[0]).agg(exact_sum("count").alias("count"))
    _append(spark, store, summed, source, source=source, rows=fresh.select(F.col("_part").alias("part"), F.col("_row").alias("row")))
    return read_store(spark, store)
