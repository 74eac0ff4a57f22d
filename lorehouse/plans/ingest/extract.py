"""Extract stage: write the full JSON of each crawled record to the lake."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.errors import DataQualityError
from lorehouse.functions.times import timestamp_literal
from lorehouse.functions.urls import last_segment, object_key
from lorehouse.operators.keyed import latest_per_key
from lorehouse.plans.ingest.crawls import Crawls
from lorehouse.plans.ingest.pages import with_record_fields
from lorehouse.plans.ingest.quarantine import Screened, quarantine_spec, screen
from lorehouse.schema import fields
from lorehouse.session import meanwhile
from lorehouse.sources.lake import Lake
from lorehouse.sources.scratch import materialize_measured, scratch_scope
from lorehouse.sources.table import CommitMetadata

log = logging.getLogger(__name__)

RECORDS_WITHOUT_URL = quarantine_spec(
    "records",
    fields(run_id="bigint", fetch_id="bigint", position="int", body="string"),
    "fetch_id",
    "position",
)


def assign_object_keys(records: DataFrame, entity: Column) -> Screened:
    """Add ``object_key`` and rename ``record`` to ``body``. Records without a URL have no key and are rejected."""
    keyed = with_record_fields(records, "url").withColumns(
        {
            "object_key": object_key(entity, last_segment("url")),
            "reason": F.expr("if(url IS NULL, 'no_url', NULL)"),
        }
    )
    return screen(keyed.drop("url").withColumnRenamed("record", "body"))


@scratch_scope()
def extract(
    runs: DataFrame,
    responses: DataFrame,
    lake: Lake,
    run_time: datetime,
    entity: str = "people",
    strict: bool = False,
    run_name: str | None = None,
) -> int:
    """Upsert the entity's crawled records into the lake and return the record count before deduplication.

    For each key, the last record of the latest crawl is kept. Existing objects that appear in no crawl are retained.
    The write is idempotent for the same pages and run time, and is skipped if the previous extract had the same
    ``run_name``. With ``strict``, an incomplete crawl fails the job before anything is written.
    """
    last_run_name, extracted_count = lake.objects.mark(
        metadata_key := f"extract/{entity}"
    ) or (None, None)
    if run_name and run_name == last_run_name:
        return extracted_count
    crawls = Crawls.of_entity(entity, runs, responses)
    if strict:
        require_complete(crawls.outcomes(crawls.reached_pages()))
    plan = plan_landing(crawls, crawls.chain(), entity)
    plan.write(lake, run_time, {metadata_key: [run_name, plan.extracted]})
    return plan.extracted


def require_complete(outcomes: DataFrame) -> None:
    """Raise :class:`DataQualityError` if any crawl in :meth:`Crawls.outcomes` is incomplete."""
    first_failure = F.min(F.struct("run_id", "outcome", "url"))
    count, example = (
        outcomes.where("outcome != 'complete'").agg(F.count("*"), first_failure).first()
    )
    if count:
        raise DataQualityError(
            f"{count} crawls did not reach their end, such as {tuple(example)}; nothing was landed"
        )


@dataclass(frozen=True)
class LandingPlan:
    """The deduplicated records to write to the lake.

    ``chosen`` identifies each record by ``run_id``, ``response`` and ``position`` and holds its ``object_key``, which
    is null for records without a URL. ``extracted`` is the record count before deduplication.
    """

    crawls: Crawls
    chosen: DataFrame
    extracted: int
    without_url: int

    def write(
        self, lake: Lake, run_time: datetime, marks: CommitMetadata | None = None
    ) -> None:
        """Write the record bodies to the lake, shuffling them at most once. The quarantine is committed first."""

        def read_bodies(condition: str) -> DataFrame:
            return self.crawls.records(self.chosen.where(condition)).withColumnRenamed(
                "record", "body"
            )

        def write_quarantine() -> None:
            if self.without_url:
                rejected = (
                    read_bodies("object_key IS NULL")
                    .where("url IS NULL")
                    .withColumn("reason", F.lit("no_url"))
                )
                lake.table(RECORDS_WITHOUT_URL).upsert(rejected)

        with meanwhile(lake.spark, write_quarantine) as quarantine_future:
            objects = read_bodies("object_key IS NOT NULL").withColumn(
                "written_at", timestamp_literal(run_time)
            )
            lake.put(objects, marks, check=lambda _: quarantine_future.result())
        log.info(
            "extracted %d records, %d of them without a url",
            self.extracted,
            self.without_url,
        )


def plan_landing(crawls: Crawls, page_chain: DataFrame, entity: str) -> LandingPlan:
    """Select the latest record per key from the pages in ``page_chain``, without reading record bodies."""
    records = crawls.records(
        page_chain.select("run_id", "response", "page_position")
    ).select(
        object_key(F.lit(entity), last_segment("url")).alias("object_key"),
        F.when(F.isnull("url"), F.struct("response", "position")).alias("keyless"),
        *("run_id", "page_position", "response", "position"),
    )
    order_by = ["run_id", "page_position", "position"]
    deduplicated, counts = materialize_measured(
        latest_per_key(
            records, ["object_key", "keyless"], order_by, rivals=F.count("*")
        ).drop("keyless", "page_position"),
        extracted=F.zeroifnull(F.sum("rivals")),
        without_url=F.count_if(F.isnull("object_key")),
    )
    return LandingPlan(crawls, deduplicated.drop("rivals"), **counts)
