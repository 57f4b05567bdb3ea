"""Corpus table definitions and column helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Return the join key for per-document results. It is never null and distinguishes texts that share an id."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def is_held_out() -> Column:
    """Return true for the quarter of the documents that is held out from model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` so that ``temp_columns`` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unnest_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``nest_columns`` and append ``results``, which replace columns of the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    restored = (F.col("row")[name].alias(name) for name in retained_names)
    return rows.select(
        *restored, *(value.alias(name) for name, value in results.items())
    )
