"""Queries over the shared `documents` table, whose text cells hold many lines.

Each document's text is split into lines at CRLF, CR and LF first, so bigrams
never cross a line break, exactly as if the documents were text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount.operators.counts import bigram_count, explode_lines
from lexicount.operators.ranking import by_count_desc, top_k
from lexicount.plans.jobs import word_count_job
from lexicount.plans.reference_sql import normalize_sql as _normalize
from lexicount.plans.reference_sql import tokens_sql as _tokens
from lexicount.session import new_output_dir
from lexicount.sources.sinks import write_delimited
from lexicount.sources.tables import documents, spread

TOP_K = 10


def _doc_lines(spark: SparkSession, folder: str) -> DataFrame:
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    return explode_lines(docs, "text", keep="doc_id", out="line", position="line_no")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, line_no (from 1), line: each document split as a line reader would."""
    return _doc_lines(spark, folder).select("doc_id", "line_no", "line")


def document_word_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """word, count over all documents; writes two sorted count shards and the token total.

    Line breaks separate tokens like any other break character, so the text
    cells are tokenized whole.
    """
    out = out or new_output_dir(spark, "document-word-counts")
    docs = spread(documents(spark, folder).select("text"))
    return word_count_job(spark, docs, f"{out}/counts", f"{out}/total", line="text")


def document_bigram_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """bigram, count: the full normalized bigram table, written as `bigram<TAB>count` lines."""
    counts = bigram_count(_doc_lines(spark, folder), "line")
    out = out or new_output_dir(spark, "document-bigram-counts")
    write_delimited(counts, out, ["bigram", "count"])
    return spark.read.text(out).selectExpr(
        "substring_index(value, '\t', 1) AS bigram",
        "CAST(substring_index(value, '\t', -1) AS BIGINT) AS count",
    )


def document_top_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """position, count, bigram: the ten most frequent normalized bigrams of the documents."""
    counts = bigram_count(_doc_lines(spark, folder), "line")
    return top_k(counts, by_count_desc("count", "bigram"), TOP_K).select("position", "count", "bigram")


# ------------------------------------------------------ DuckDB reference SQL

_DOC_LINES = r"""
parts AS (
  SELECT doc_id, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS l
  FROM documents WHERE text IS NOT NULL AND text <> ''
),
doc_lines AS (SELECT doc_id, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS line_no, unnest(l) AS line FROM parts)"""

_DOC_BIGRAMS = _DOC_LINES + f""",
dt AS (SELECT {_tokens(_normalize('line'))} AS t FROM doc_lines),
dp AS (SELECT t, unnest(range(1, len(t))) AS i FROM dt),
doc_bigrams AS (SELECT t[i] || ' ' || t[i + 1] AS bigram FROM dp)"""

DOCUMENT_LINES_SQL = f"WITH {_DOC_LINES} SELECT doc_id, line_no, line FROM doc_lines"

DOCUMENT_WORD_COUNTS_SQL = f"""SELECT word, count(*) AS count
FROM (SELECT unnest({_tokens('text')}) AS word FROM documents) GROUP BY 1"""

DOCUMENT_BIGRAM_COUNTS_SQL = f"WITH {_DOC_BIGRAMS} SELECT bigram, count(*) AS count FROM doc_bigrams GROUP BY 1"

DOCUMENT_TOP_BIGRAMS_SQL = f"""WITH {_DOC_BIGRAMS},
c AS (SELECT bigram, count(*) AS count FROM doc_bigrams GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, bigram) AS INTEGER) AS position, count, bigram
FROM c ORDER BY count DESC, bigram LIMIT 10"""
