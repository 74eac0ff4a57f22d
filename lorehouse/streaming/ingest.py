"""Streaming ingestion: landing pages, validating staged payloads, upserting people and enriching the feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import first_matching_condition
from lorehouse.functions.times import timestamp_literal
from lorehouse.functions.urls import url_id
from lorehouse.operators.constraints import violates_constraints
from lorehouse.operators.joins import lookup_join, prefilter_by_keys
from lorehouse.operators.upsert import upsert
from lorehouse.plans.ingest.extract import RECORDS_WITHOUT_URL, assign_object_keys
from lorehouse.plans.ingest.pages import (
    explode_page_records,
    with_parsed_page,
    with_record_fields,
)
from lorehouse.plans.ingest.quarantine import quarantine_spec
from lorehouse.plans.ingest.records import with_json_fields
from lorehouse.plans.loading.feed import loadable_rows, set_aside
from lorehouse.plans.marts.planets import with_homeworld
from lorehouse.schema import (
    API_PAGES,
    PEOPLE,
    PEOPLE_FEED,
    PERSON_TEXT_FIELDS,
    PLANETS,
    RAW_RECORDS,
    TIMESTAMP_TYPE,
    TableSpec,
    fields,
)
from lorehouse.session import run_concurrently
from lorehouse.sources.lake import Lake
from lorehouse.sources.scratch import materialize, materialize_measured
from lorehouse.sources.table import CommitMetadata
from lorehouse.streaming.job import StreamJob, append_once
from lorehouse.streaming.newest import LatestRowState

RECENCY_COLUMNS = ("extracted_at", "row_id")

QUARANTINED_RESPONSES = quarantine_spec("responses", API_PAGES.fields, "fetch_id")
ACCEPTED_RECORDS = replace(RAW_RECORDS, name="raw_records_accepted")
DEAD_LETTERS = TableSpec(
    "raw_records_dead_letters", RAW_RECORDS.fields + fields(outcome="string")
)
ENRICHED_FEED = TableSpec(
    "people_feed_enriched",
    PEOPLE_FEED.fields + fields(planet_name="string", climate="string"),
)


class LandPages(StreamJob):
    """Land the records from incoming pages in the lake, keeping the most recently fetched record per key."""

    name = "land_pages"
    source = API_PAGES
    _ORIGINS = TableSpec(
        "origins",
        fields(
            object_key="string",
            fetched_at=TIMESTAMP_TYPE,
            fetch_id="bigint",
            position="int",
        ),
        key=("object_key",),
        sorted_by="object_key",
    )

    def __init__(
        self, lake: Lake, runs: DataFrame, run_time: datetime | None = None
    ) -> None:
        super().__init__(lake, run_time)
        self._lake = lake
        self._runs = runs.select("run_id", "entity_type")

    def apply(self, rows: DataFrame, receipt: CommitMetadata) -> None:
        reason = first_matching_condition(
            {
                "failed": F.expr("status IS DISTINCT FROM 200"),
                "unknown_run": F.isnull("entity_type"),
                "no_page": F.isnull("page"),
            }
        )
        responses_df = with_parsed_page(
            lookup_join(rows, self._runs, ["run_id"])
        ).withColumn("reason", reason)
        exploded_df = explode_page_records(
            responses_df.where("reason IS NULL"),
            "entity_type",
            "run_id",
            "fetch_id",
            "fetched_at",
        )
        records = assign_object_keys(exploded_df, F.col("entity_type"))
        run_concurrently(
            self.spark,
            lambda: self._land(records.accepted),
            lambda: self._quarantine(RECORDS_WITHOUT_URL, records.rejected),
            lambda: self._quarantine(
                QUARANTINED_RESPONSES, responses_df.where("reason IS NOT NULL")
            ),
        )

    def result(self) -> DataFrame:
        objects_df = with_record_fields(
            self._lake.objects.read().withColumnRenamed("body", "record"), "name"
        )
        return objects_df.selectExpr(
            "object_key", "fetch_id", "position", "fetched_at", "name", "record AS body"
        )

    def _quarantine(self, spec: TableSpec, rejected_df: DataFrame) -> None:
        self._lake.table(spec).upsert(rejected_df.dropDuplicates(list(spec.key)))

    def _land(self, records_df: DataFrame) -> None:
        latest_state = LatestRowState(
            self.state.table(self._ORIGINS), ["fetched_at", "fetch_id", "position"]
        )
        changes = latest_state.compare(records_df)
        self._lake.put(
            changes.after.withColumn("written_at", timestamp_literal(self.now()))
        )
        latest_state.remember(changes)


class ValidateStaging(StreamJob):
    """Route valid staged rows to the accepted table and the rest, with payload and ``outcome``, to the dead-letter table."""

    name = "validate_staging"
    source = RAW_RECORDS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        outcome = first_matching_condition(
            {
                "other_entity": ~F.col("entity_type").isin("people", "planets"),
                "not_object": ~F.col("is_object"),
                "bad_url": url_id("url").isNull(),
                "id_mismatch": url_id("url") != F.col("api_id"),
                "no_name": F.isnull("name"),
                "accepted": F.lit(True),
            }
        )
        return with_json_fields(stream_df, "raw_json", ["url", "name"]).select(
            *stream_df.columns, outcome.alias("outcome")
        )

    def apply(self, rows: DataFrame, receipt: CommitMetadata) -> None:
        validated_df = materialize(rows)
        routes = {
            ACCEPTED_RECORDS: "outcome = 'accepted'",
            DEAD_LETTERS: "outcome != 'accepted'",
        }
        writes = [
            partial(
                append_once,
                self.target.table(spec),
                validated_df.where(predicate),
                receipt,
            )
            for spec, predicate in routes.items()
        ]
        run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        accepted_df = self.target.read(ACCEPTED_RECORDS).withColumn(
            "outcome", F.lit("accepted")
        )
        return accepted_df.unionByName(self.target.read(DEAD_LETTERS)).select(
            "id", "entity_type", "api_id", "outcome"
        )


class UpsertPeople(StreamJob):
    """Upsert incoming rows into ``people``. A late-arriving row never overwrites a more recently extracted one."""

    name = "upsert_people"
    source = PEOPLE_FEED
    _APPLIED = TableSpec(
        "applied",
        fields(api_id="bigint", extracted_at=TIMESTAMP_TYPE, row_id="bigint"),
        key=("api_id",),
        sorted_by="api_id",
    )
    _PEOPLE = replace(PEOPLE, sorted_by="api_id")

    def apply(self, rows: DataFrame, receipt: CommitMetadata) -> None:
        run_concurrently(
            self.spark,
            lambda: self._load(loadable_rows(rows), receipt),
            lambda: set_aside(
                rows.where(violates_constraints(PERSON_TEXT_FIELDS)), self.target
            ),
        )

    def result(self) -> DataFrame:
        return self.target.read(PEOPLE)

    def _load(self, valid_df: DataFrame, receipt: CommitMetadata) -> None:
        latest_state = LatestRowState(self.state.table(self._APPLIED), RECENCY_COLUMNS)
        people_table = self.target.table(self._PEOPLE)
        changes = latest_state.compare(valid_df)
        if changes.count and not people_table.carries(receipt):
            upsert(people_table, changes.after, self.now(), receipt)
        latest_state.remember(changes)


class EnrichFeed(StreamJob):
    """Enrich each feed row with its home planet and append it exactly once, however late a duplicate arrives."""

    name = "enrich_feed"
    source = PEOPLE_FEED

    def apply(self, rows: DataFrame, receipt: CommitMetadata) -> None:
        output_table = self.target.table(ENRICHED_FEED)
        deduplicated_df = rows.dropDuplicates(["row_id"])
        batch_df, id_range = materialize_measured(
            deduplicated_df, low=F.min("row_id"), high=F.max("row_id")
        )
        # Deduplicate against the output table. Row ids mostly increase, so the range filter prunes older files.
        existing_ids_df = (
            output_table.read()
            .where(F.col("row_id").between(id_range["low"], id_range["high"]))
            .select("row_id")
        )
        new_df = batch_df.join(
            prefilter_by_keys(existing_ids_df, batch_df, ["row_id"]),
            "row_id",
            "left_anti",
        )
        append_once(
            output_table,
            with_homeworld(new_df, self.target.read(PLANETS), "climate"),
            receipt,
        )

    def result(self) -> DataFrame:
        return self.target.read(ENRICHED_FEED)
