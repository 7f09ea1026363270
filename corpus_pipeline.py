"""Turn a table of documents into training data, stage by stage.

Each stage takes (spark, docs, tables folder) and returns what it keeps; its
result is written and read again before the next one starts. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm import byte_bpe, mixing, near_copies, queries, repeated_passages
from lexicount.llm.storage import stored
from lexicount.sources.tables import documents


def _beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of `docs` after a step that adds some of its own, whatever names the input's columns have."""
    names = [c if c in ("doc_id", "source", "text") else f"column_{at}" for at, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network doesn't reject."""
    return _beside(docs, lambda rows: queries.rated(spark, rows, folder).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row with the smallest id of each group of near copies.

    Rows are told apart by numbers of their own, since ids may repeat or be
    null. Numbers are written, so that they can't change between two reads.
    """
    row = F.struct(*docs.columns).alias("row")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), row), "numbered")
    groups = near_copies.near_copies(rows, "number", "row.text").select(F.col("doc_id").alias("number"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "number")
    first = rows.select("number", order.alias("order")).join(groups, "number").groupBy("component_id").agg(
        F.min("order").getField("number").alias("number")
    )
    return rows.join(first, "number", "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that earlier documents hold; n_chars follows."""
    left = repeated_passages.remove_repeats(docs).select(
        "row.*", repeated_passages.whole_characters("kept").alias("text")
    )
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated towards the target share of their source, in random order."""
    return _beside(docs, mixing.mix)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ids = docs.withColumn("token_ids", byte_bpe.encode_text("text"))
    return ids.select(
        "doc_id", "lang", "source",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids",
        (byte_bpe.decode_ids("token_ids") == F.coalesce("text", F.lit(""))).alias("exact"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace("_", "-"))
    return docs
