"""Export people as JSON documents that round-trip to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import with_computed_column
from lorehouse.functions.json_text import decode_object, encode_object
from lorehouse.functions.urls import object_key
from lorehouse.schema import API_ID, PERSON_ATTRIBUTES, TableSpec, fields
from lorehouse.sources.table import TableStore

EXPORT = TableSpec("exports/people", fields(document="string"), format="text")
_DOCUMENT_SPEC = TableSpec("person", (API_ID, *PERSON_ATTRIBUTES))


def export_people(people: DataFrame, target: TableStore) -> int:
    """Write people as JSON Lines, overwriting the previous export, and return the number of documents written."""
    return target.table(EXPORT).replace(
        people.select(encode_object(*_DOCUMENT_SPEC.columns).alias("document"))
    )


def read_export(target: TableStore) -> DataFrame:
    """Return each exported document with its object key and parsed fields. A malformed line fails the read."""
    decoded = with_computed_column(
        target.read(EXPORT), "person", decode_object("document", _DOCUMENT_SPEC.ddl)
    )
    return decoded.select(
        object_key(F.lit("people"), "person.api_id").alias("object_key"),
        "document",
        "person.*",
    )
