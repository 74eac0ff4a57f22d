"""Load stories from the lake, along with the person-to-story links omitted from the flattened people table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import first_matching_condition
from lorehouse.functions.json_text import string_elements, with_parsed_json
from lorehouse.functions.urls import url_id
from lorehouse.operators.joins import lookup_join
from lorehouse.plans.ingest.quarantine import rejected_objects, screen_objects
from lorehouse.plans.ingest.records import normalize_people, with_json_fields
from lorehouse.plans.loading.from_lake import deduplicate_by_listing_order
from lorehouse.schema import TableSpec, fields
from lorehouse.session import run_concurrently
from lorehouse.sources.lake import Lake
from lorehouse.sources.scratch import scratch_scope
from lorehouse.sources.warehouse import Warehouse

STORIES = TableSpec(
    "stories", fields(story_id="bigint", title="string", chapters="string")
)
STORY_LINKS = TableSpec(
    "story_links", fields(api_id="bigint", story_id="bigint", position="int")
)


@scratch_scope()
def load_stories(
    stories: DataFrame, people: DataFrame, lake: Lake, warehouse: Warehouse
) -> None:
    """Overwrite ``STORIES`` and ``STORY_LINKS`` from story and person objects. Invalid objects are quarantined.

    A person is linked to each story whose URL is in their ``stories`` array; ``position`` is its first occurrence.
    """
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(STORIES).replace(_parse_stories(stories, lake)),
        lambda: warehouse.table(STORY_LINKS).replace(_parse_story_links(people, lake)),
    )


def read_story_links(warehouse: Warehouse) -> DataFrame:
    """Return every link with its story's title and chapters, which are null if there is no matching story."""
    joined = lookup_join(
        warehouse.read(STORY_LINKS), warehouse.read(STORIES), ["story_id"]
    )
    return joined.select(*STORY_LINKS.columns, "title", "chapters")


def _parse_stories(objects: DataFrame, lake: Lake) -> DataFrame:
    rejection_reason = first_matching_condition(
        {
            "not_object": ~F.col("is_object"),
            "no_url": F.isnull("url"),
            "bad_url": F.isnull("api_id"),
            "no_title": F.isnull("title"),
        }
    )
    parsed = with_json_fields(objects, "body", ["url", "title", "chapters"]).withColumn(
        "api_id", url_id("url")
    )
    deduplicated = _validate_and_deduplicate(
        parsed.withColumn("reason", rejection_reason),
        lake,
        "stories",
        "title",
        "chapters",
    )
    return deduplicated.withColumnRenamed("api_id", "story_id")


def _parse_story_links(objects: DataFrame, lake: Lake) -> DataFrame:
    # Parse stories separately, so that a non-array value does not invalidate the person record.
    parsed = with_parsed_json(
        normalize_people(objects), "listed", "body", "stories array<string>"
    )
    urls = string_elements(F.col("body"), "stories", F.col("listed.stories"))
    deduplicated = _validate_and_deduplicate(
        parsed.withColumn("story_ids", F.transform(urls, url_id)),
        lake,
        "people",
        "story_ids",
    )
    links = deduplicated.select(
        "api_id", F.posexplode("story_ids").alias("index", "story_id")
    ).dropna()
    return links.groupBy("api_id", "story_id").agg(
        (F.min("index") + 1).alias("position")
    )


def _validate_and_deduplicate(
    records: DataFrame, lake: Lake, entity: str, *value_columns: str
) -> DataFrame:
    validation = screen_objects(records, "api_id", *value_columns)
    lake.table(rejected_objects(entity)).replace(validation.rejected)
    return deduplicate_by_listing_order(validation.accepted)
