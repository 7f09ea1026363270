"""An append-only Parquet table written by micro-batches, exactly once per batch.

Structured Streaming may replay the last micro-batch after a restart. Each
batch therefore writes its rows to a fresh attempt folder and then commits a
small marker naming that attempt; a batch whose marker exists is skipped, and
readers only see committed attempts. Nothing is ever deleted or overwritten,
so a stop at any point loses nothing and counts nothing twice.

Layout under the log's root:

* `data/batch_id=<n>/attempt=<uuid>/` — the rows of one attempt;
* `commits/batch_id=<n>/attempt=<uuid>/` — a marker naming an attempt whose
  rows are complete. Spark's commit protocol publishes a marker's file only
  when its write job succeeds, so a stop mid-write leaves no marker.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.session import matches_exist


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> DataFrame | None:
        """One row per committed batch: batch_id and the attempt that counts."""
        try:
            markers = self.spark.read.schema("marked string, batch_id int, attempt string").parquet(
                f"{self.root}/commits"
            )
        except AnalysisException:
            return None
        # Normally one marker per batch; should a batch ever hold two, the
        # smallest attempt name counts, the same one for every reader.
        return markers.groupBy("batch_id").agg(F.min("marked").alias("attempt"))

    def committed(self, batch_id: int) -> bool:
        # A committed marker is a published part file under the batch's folder.
        found = matches_exist(self.spark, f"{self.root}/commits/batch_id={batch_id}/attempt=*/part-*")
        if found is not None:
            return found
        commits = self._commits()
        return commits is not None and bool(commits.where(F.col("batch_id") == batch_id).take(1))

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write `rows` as batch `batch_id` unless that batch is already committed."""
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        rows.write.mode("errorifexists").parquet(
            f"{self.root}/data/batch_id={batch_id}/attempt={attempt}"
        )
        marker = self.spark.createDataFrame([(attempt,)], "marked string")
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/commits/batch_id={batch_id}/attempt={attempt}"
        )

    def read(self) -> DataFrame:
        """All committed rows, with their `batch_id`."""
        commits = self._commits()
        empty = self.spark.createDataFrame([], f"batch_id int, {self.schema}")
        if commits is None:
            return empty
        try:
            data = self.spark.read.schema(f"{self.schema}, batch_id int, attempt string").parquet(
                f"{self.root}/data"
            )
        except AnalysisException:
            return empty
        cols = [c.strip().split(" ")[0] for c in self.schema.split(",")]
        # One commit row per batch; adaptive execution broadcasts it while small.
        return data.join(commits, ["batch_id", "attempt"], "left_semi").select(
            "batch_id", *cols
        )
