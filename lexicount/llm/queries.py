"""The operations of this package applied to whole tables of a folder.

Each function takes (spark, tables folder) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm import (
    byte_bpe,
    exact_search,
    id_files,
    masked_lm,
    mixing,
    near_copies,
    nearest_vectors,
    repeated_passages,
    similar_vectors,
    token_counts,
    toxicity,
)
from lexicount.session import new_output_dir
from lexicount.sources.tables import documents, read_table


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    doc_id, n_tokens, ids_sha256 (of the packed ids), decoded_sha256 (of the
    decoded UTF-8 bytes). A null text counts as empty.
    """
    ids = documents(spark, folder).select("doc_id", byte_bpe.encode_text("text").alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids("ids").cast("binary"), 256).alias("decoded_sha256"),
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.line_tokens(documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated towards smoothed source shares, in random order."""
    return mixing.mix(documents(spark, folder))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to compact files, and describe what the files hold.

    doc_id, start (ids of all documents before it), n_tokens, ids_crc32.
    """
    path = new_output_dir(spark, "token-ids")
    id_files.write_ids(documents(spark, folder), path)
    return id_files.read_ids(spark, path).select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_copies.near_copies(documents(spark, folder), words=4)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones.

    doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining bytes).
    """
    docs = documents(spark, folder).select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of the same label at a cosine of at least 0.98."""
    return similar_vectors.similar_vectors(read_table(spark, folder, "embeddings"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector id."""
    return nearest_vectors.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows with the largest whole-number inner product for every fiftieth vector id."""
    return exact_search.exact_search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


# DuckDB reference SQL of the exact neighbours.
EXACT_NEIGHBOURS_SQL = """WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS vector FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(list_inner_product(CAST(q.vector AS DOUBLE[]), CAST(v.vector AS DOUBLE[])) AS BIGINT) AS score
    FROM v AS q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""


def rated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with held_out, score and predicted.

    A quarter of the ids, by checksum, never teaches the network and can test it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    sample = toxicity.labelled_sample(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = docs.withColumn("held_out", held_out).withColumn(
        "score", toxicity.score_text("text", toxicity.train_on(sample))
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = documents(spark, folder).select("doc_id", "text")
    return rated(spark, docs, folder).select("doc_id", "held_out", "score", "predicted")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a network trained on all of them."""
    return masked_lm.score_texts(documents(spark, folder))
