"""The standard marts, maintained incrementally as people are inserted, updated and moved between groups."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.times import timestamp_literal
from lorehouse.operators.keyed import upsert
from lorehouse.plans.ingest.records import with_json_fields
from lorehouse.plans.loading.feed import loadable_rows
from lorehouse.plans.marts.summaries import (
    EyeColorSummary,
    GenderSummary,
    TopKSummary,
    MartSummary,
)
from lorehouse.schema import (
    EYE_COLOR_STATS,
    GENDER_STATS,
    PEOPLE_FEED,
    RAW_RECORDS,
    TIMESTAMP_TYPE,
    TOP_CHARACTERS,
    Field,
    TableSpec,
    fields,
    names,
)
from lorehouse.session import run_concurrently
from lorehouse.sources.table import CommitMetadata
from lorehouse.streaming.job import StreamJob
from lorehouse.streaming.newest import LatestRowState

_FEED_ORDER_FIELDS = fields(extracted_at=TIMESTAMP_TYPE, row_id="bigint")


class LiveMart(StreamJob):
    """A mart maintained incrementally from each person's latest row.

    The job's state holds that row's ``tracked`` and ``order`` columns. Each micro-batch updates the ``summary`` from
    the before and after values, and the mart is derived from the summary without re-aggregating all people.
    """

    mart: TableSpec
    summary: MartSummary
    tracked: tuple[str, ...]
    order: tuple[Field, ...]

    def seed(self, people_df: DataFrame) -> None:
        """Initialize the state from stored people unless it already exists. Any incoming row supersedes a seeded row."""
        latest_table = self._newest().table
        summary_table = self.state.table(self.summary.spec)

        def seed_latest_rows() -> None:
            if not latest_table.exists():
                latest_table.replace(
                    people_df.withColumns(
                        {name: F.lit(None) for name in names(self.order)}
                    )
                )

        def seed_summary() -> None:
            if not summary_table.exists():
                summary_table.replace(self.summary.build(people_df))
            self._publish()

        run_concurrently(self.spark, seed_latest_rows, seed_summary)

    def apply(self, rows: DataFrame, receipt: CommitMetadata) -> None:
        latest_state = self._newest()
        summary_table = self.state.table(self.summary.spec)
        changes = latest_state.compare(rows)
        if not summary_table.carries(receipt):
            all_people_df = upsert(latest_state.table.read(), changes.after, ["api_id"])
            summary_table.replace(
                self.summary.update(
                    summary_table.read(), changes.before, changes.after, all_people_df
                ),
                receipt,
            )
        run_concurrently(
            self.spark, self._publish, lambda: latest_state.remember(changes)
        )

    def result(self) -> DataFrame:
        return self.target.read(self.mart).drop("updated_at")

    def _publish(self) -> None:
        mart_table = self.target.table(self.mart)
        summary_table = self.state.table(self.summary.spec)
        commit_metadata = {"summary_version": summary_table.version().number}
        if not mart_table.carries(commit_metadata):
            mart_table.replace(
                self.summary.mart(summary_table.read()).withColumn(
                    "updated_at", timestamp_literal(self.now())
                ),
                commit_metadata,
            )

    def _narrow(self, df: DataFrame) -> DataFrame:
        return df.select("api_id", *self.tracked, *names(self.order))

    def _newest(self) -> LatestRowState:
        columns = (
            fields(api_id="bigint", **dict.fromkeys(self.tracked, "string"))
            + self.order
        )
        spec = TableSpec("newest", columns, key=("api_id",), sorted_by="api_id")
        return LatestRowState(self.state.table(spec), names(self.order))


class LiveGenderStats(LiveMart):
    """Maintain the gender mart from the people feed."""

    name = "gender_stats"
    source = PEOPLE_FEED
    mart = replace(GENDER_STATS, name="live_gender_stats")
    summary = GenderSummary()
    tracked = ("gender", "height", "mass")
    order = _FEED_ORDER_FIELDS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._narrow(loadable_rows(stream_df))


class LiveTopCharacters(LiveMart):
    """Maintain the three top-five rankings from the people feed, even when a ranked value is corrected or removed."""

    name = "top_characters"
    source = PEOPLE_FEED
    mart = TableSpec(
        "live_top_characters", TOP_CHARACTERS.fields + fields(api_id="bigint")
    )
    summary = TopKSummary()
    tracked = ("name", "gender", "height", "mass")
    order = _FEED_ORDER_FIELDS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._narrow(loadable_rows(stream_df))


class LiveEyeColorStats(LiveMart):
    """Maintain the eye color mart directly from staged JSON."""

    name = "eye_color_stats"
    source = RAW_RECORDS
    mart = replace(EYE_COLOR_STATS, name="live_eye_color_stats")
    summary = EyeColorSummary()
    tracked = ("eye_color",)
    order = fields(loaded_at=TIMESTAMP_TYPE, id="bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        people_df = with_json_fields(
            stream_df.where("entity_type = 'people'"), "raw_json", ["name", "eye_color"]
        )
        return self._narrow(people_df.where("name IS NOT NULL"))
