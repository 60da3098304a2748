"""Shared helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from voltledger.operators.lookup import Lookup

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions in operators."""
    return docs.select(doc_id(), sanitized_text().alias("text"))


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with duplicate or null ids."""
    return struct(doc_id(), xxhash64(sanitized_text()).alias("text_hash")).alias("key")


def wrap_with_keys(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add its ``key``; ``select("row.*")`` unwraps it."""
    return docs.select(struct("*").alias("row"), document_key())


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the documents against ``keys``. Texts are shuffled only if ``keys`` is large."""
    key_lookup = Lookup(keys.select("key"))
    return key_lookup.join_to(
        wrap_with_keys(docs), ["key"], "left_anti", even_keys=True
    ).select("row.*")
