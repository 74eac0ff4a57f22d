"""Replay saved crawls by following ``next`` pagination links to find the reachable pages and their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.operators.chains import traverse_linked_lists
from lorehouse.operators.joins import prefilter_by_keys
from lorehouse.plans.ingest.pages import (
    explode_page_records,
    with_parsed_page,
    with_record_fields,
)
from lorehouse.sources.scratch import materialize_measured


class Crawls:
    """A set of crawl ``runs`` and their saved ``responses``.

    Each response is parsed once, without a shuffle, and assigned a ``response`` id that is unique even for duplicates.
    Link traversal uses a narrow summary that excludes the records. If ``keep_records`` is false, records are not
    materialized.
    """

    def __init__(
        self, runs: DataFrame, responses: DataFrame, keep_records: bool = True
    ) -> None:
        self.runs = runs
        parsed_df = _parse_responses(responses, keep_records)
        self._parsed, metrics = materialize_measured(
            parsed_df, responses=F.count_if("opens_response")
        )
        self._response_count = metrics["responses"]

    @classmethod
    def of_entity(
        cls, entity_type: str, runs: DataFrame, responses: DataFrame
    ) -> Crawls:
        """Create an instance filtered to the crawls of one entity type."""
        runs = runs.where(F.col("entity_type") == entity_type)
        return cls(runs, prefilter_by_keys(responses, runs, ["run_id"]))

    def requests(self) -> DataFrame:
        """Return the failure count and the last successful fetch's next link and counts, if any, per run and URL."""
        grouped_by_url = self._parsed.where("opens_response").groupBy(
            "run_id", F.col("page_url").alias("url")
        )
        failed_count = F.expr(
            "count(DISTINCT if(good IS NULL, fetch_id, NULL)) AS failed_fetches"
        )
        summary_df = grouped_by_url.agg(F.max("good").alias("last_good"), failed_count)
        return summary_df.select("run_id", "url", "last_good.*", "failed_fetches")

    def pages(self) -> DataFrame:
        """Return the latest successfully fetched page for each run and URL."""
        return self.requests().where("fetch_id IS NOT NULL").drop("failed_fetches")

    def chain(self) -> DataFrame:
        """Return ``run_id``, ``response``, ``page_position`` and ``records_before`` for each run's reachable pages."""
        links_df = self.pages().selectExpr(
            "run_id AS list_id",
            "url AS address",
            "response AS node",
            "next",
            "records AS weight",
        )
        heads_df = self.runs.selectExpr("run_id AS list_id", "start_url AS address")
        return traverse_linked_lists(
            links_df, heads_df, link_count=self._response_count
        ).selectExpr(
            "list_id AS run_id",
            "node AS response",
            "position AS page_position",
            "weight_before AS records_before",
        )

    def reached_pages(self) -> DataFrame:
        """Return :meth:`chain` joined with the columns of :meth:`pages`."""
        return self.chain().join(self.pages().drop("run_id"), "response")

    def outcomes(self, reached_df: DataFrame) -> DataFrame:
        """Return each run with totals over its reached pages, the ``url`` where it stopped and its ``outcome``."""
        chain_stats_df = reached_df.groupBy("run_id").agg(
            F.count("*").alias("pages"),
            F.sum("records").alias("records"),
            F.min_by("announced", "page_position").alias("announced"),
            F.max_by("next", "page_position").alias("last_link"),
        )
        run_stats_df = self.runs.join(chain_stats_df, "run_id", "left").withColumn(
            "url", F.expr("if(pages > 0, last_link, start_url)")
        )
        # Traversal only stops at a URL with a saved page if it already visited that page, which indicates a cycle.
        saved_pages_df = self.pages().selectExpr("run_id", "url", "true AS has_page")
        outcome = F.expr(
            "CASE WHEN url IS NULL THEN 'complete' WHEN has_page THEN 'cycle' ELSE 'broken' END"
        )
        outcomes_df = run_stats_df.join(
            saved_pages_df, ["run_id", "url"], "left"
        ).withColumn("outcome", outcome)
        return outcomes_df.withColumn(
            "resume_url", F.expr("if(outcome = 'broken', url, NULL)")
        )

    def records(self, selection_df: DataFrame | None = None) -> DataFrame:
        """Join ``fetch_id``, ``fetched_at``, ``position``, ``record`` and the record's ``url`` onto ``selection_df``.

        The join key is ``response``, which selects all of a response's records, plus ``position`` if that column is
        present. ``selection_df`` defaults to :meth:`chain`.
        """
        selection_df = self.chain() if selection_df is None else selection_df
        records_df = self._parsed.where("position IS NOT NULL")
        records_df = records_df.select(
            "response", "fetch_id", "fetched_at", "position", "url", "record"
        )
        return records_df.join(
            selection_df,
            [name for name in ("response", "position") if name in selection_df.columns],
        )


def _parse_responses(responses: DataFrame, keep_records: bool) -> DataFrame:
    """Return a row per record if ``keep_records``, and at least one per response. ``good`` summarizes a valid page."""
    page_summary = F.struct(
        "fetch_id",
        "response",
        F.expr("nullif(page.next, '') AS next"),
        F.expr("bigint(size(page.results)) AS records"),
        F.expr(
            "if(schema_of_variant(page.count) = 'BIGINT', try_cast(page.count AS bigint), NULL) AS announced"
        ),
    )
    with_ids_df = responses.withColumnRenamed("url", "page_url").withColumn(
        "response", F.monotonically_increasing_id()
    )
    pages_df = with_parsed_page(with_ids_df).withColumn(
        "good", F.when(F.isnotnull("page"), page_summary)
    )
    response_cols = ["run_id", "page_url", "response", "fetch_id", "fetched_at", "good"]
    if not keep_records:
        return pages_df.select(*response_cols, F.lit(True).alias("opens_response"))
    records_df = with_record_fields(
        explode_page_records(pages_df, *response_cols, keep_empty=True), "url"
    )
    return records_df.withColumn("opens_response", F.expr("coalesce(position, 1) = 1"))
