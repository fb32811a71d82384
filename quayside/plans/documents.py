"""The ingest's cleaning and quote-aware split applied to free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import text as T
from quayside.sources import tables


def clean_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with runs of control characters and spaces made one
    space; null text stays null."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text")
    return docs.select("doc_id", T.clean_line("text").alias("text"))


CLEANED_DOCUMENTS_SQL = r"SELECT doc_id, regexp_replace(text, '[\p{Cc} ]+', ' ', 'g') AS text FROM documents"


def split_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated field of each cleaned document."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text").filter(F.col("text").isNotNull())
    fields = docs.select("doc_id", T.split_fields(T.clean_line("text")).alias("fields"))
    return fields.select("doc_id", F.posexplode("fields").alias("pos", "field"))


DOCUMENT_FIELDS_SQL = r"""
SELECT doc_id, CAST(pos - 1 AS INTEGER) AS pos, fields[pos] AS field
FROM (SELECT doc_id,
             regexp_extract_all(',' || regexp_replace(text, '[\p{Cc} ]+', ' ', 'g'), ',((?:[^,"]+|"[^"]*"?)*)', 1) AS fields
      FROM documents WHERE text IS NOT NULL) s,
     range(1, len(fields) + 1) r(pos)
"""
