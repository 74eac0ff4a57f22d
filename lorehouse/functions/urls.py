"""Record ids and lake keys, both derived from the last path segment of a record's URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName, as_column
from lorehouse.functions.numbers import digits_to_long


def last_segment(url: ColumnOrName) -> Column:
    """Return the text after the last slash, ignoring trailing slashes."""
    return F.substring_index(F.rtrim(url, F.lit("/")), "/", -1)


def url_id(url: ColumnOrName) -> Column:
    """Extract the id from a URL. Return null if the URL is null or empty, or its last segment is not 1 to 18 digits."""
    return digits_to_long(last_segment(url))


def is_broken_link(url: ColumnOrName) -> Column:
    """Return true for an optional link that is non-empty but has no valid id."""
    return (as_column(url) != "") & url_id(url).isNull()


def object_key(entity: Column, segment: ColumnOrName) -> Column:
    """Build the lake key ``<entity>/<segment>.json``. Return null if the segment is null."""
    return F.concat(entity, F.lit("/"), segment, F.lit(".json"))


def key_folder(key: ColumnOrName) -> Column:
    """Return the folder for a lake key: its first segment if that is a plain lowercase name, otherwise ``other``."""
    prefix = F.regexp_extract(key, r"\A([a-z][a-z_]{0,49})/", 1)
    return F.when(prefix == "", "other").otherwise(prefix)
