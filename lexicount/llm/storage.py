"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexicount.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder that all executors share, and read it back.

    This cuts the lineage: a lost executor costs no earlier step, steps that
    read the table several times compute it once, and Spark knows its size.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
