"""Column expressions for document text. Whitespace is ASCII only: space, and tab through carriage return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (null as empty) to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with one space. The pattern skips single spaces, by far the most common case."""
    return F.regexp_replace(null_to_empty(text), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^ \t-\r]+")).cast("long")
