"""Helpers for reading document text and joining operator results back to rows by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from buyerlens.operators.joins import Lookup

# The key includes a text hash to distinguish documents with null or duplicate ids.
ROW_KEY = ["doc_id", "version"]
ROW_KEY_SCHEMA = "doc_id bigint, version int"


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row key and sanitized ``text`` of each document."""
    return documents.select(*_row_key(), sanitize_text("text").alias("text"))


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the row key and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*_row_key(), struct("*").alias("row"))


def drop_rows_by_key(documents: DataFrame, keys: Lookup) -> DataFrame:
    """Drop the documents whose row key is in ``keys``."""
    return keys.join(select_keyed_rows(documents), ROW_KEY, "left_anti").select("row.*")


def downsample_by_hash(df: DataFrame, target_rows: int) -> DataFrame:
    """Sample roughly 1-2x ``target_rows`` by ``doc_id`` hash, keeping all rows if there are fewer.

    Used as a pre-filter for training samples, so that each task need not contribute a full sample.
    """
    return df.where(pmod(xxhash64("doc_id"), max(1, df.count() // target_rows)) == 0)


def _row_key() -> list[Column]:
    text_hash = F.hash(coalesce(col("text").cast("string"), lit("")))
    return [col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("version")]
