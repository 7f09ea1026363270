"""Where jobs put intermediate and output data.

On a cluster the shared folder is the one the session names in
`spark.checkpoint.dir` (the same folder `DataFrame.checkpoint()` uses), so
every executor can read what another wrote and a lost executor loses nothing.
This module only reads that setting; whoever builds the session sets it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session, without a trailing slash."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder "
            "that every executor can read and write"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lexicount-runs/{name}-{uuid.uuid4().hex}"


def matches_exist(spark: SparkSession, pattern: str) -> bool | None:
    """Whether any path matches `pattern` (a Hadoop glob) on the cluster's file system.

    A metadata call, not a Spark job. Returns None when the session gives no
    file-system handle, so callers can fall back to reading.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return None
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether `path` exists on the cluster's file system (None without a handle)."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return None
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))
