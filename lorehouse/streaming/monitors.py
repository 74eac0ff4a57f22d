"""Pipeline monitoring jobs: staging volume, retry loops and unrecovered request failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.times import truncate_to_hour, timestamp_literal
from lorehouse.operators.joins import as_of_join, lookup_join, prefilter_by_keys
from lorehouse.schema import API_PAGES, RAW_RECORDS, TIMESTAMP_TYPE, TableSpec, fields
from lorehouse.sources.scratch import materialize, materialize_measured
from lorehouse.sources.table import CommitMetadata
from lorehouse.streaming.job import StreamJob, append_once

_HOUR_FIELDS = fields(entity_type="string", hour_start=TIMESTAMP_TYPE)
_FETCH_FIELDS = fields(
    fetch_id="bigint",
    run_id="bigint",
    url="string",
    status="int",
    fetched_at=TIMESTAMP_TYPE,
)

HOURLY_COUNTS = TableSpec(
    "monitoring/hourly_counts",
    _HOUR_FIELDS + fields(row_count="bigint", records="bigint", payload_bytes="bigint"),
    key=("entity_type", "hour_start"),
)
FAILED_FETCHES = TableSpec(
    "monitoring/failed_fetches",
    _FETCH_FIELDS + fields(recovery_id="bigint", recovered_at=TIMESTAMP_TYPE),
    key=("fetch_id",),
)
# Keyed by record rather than by burst, so an upsert replaces all of a record's bursts at once.
STAGING_BURSTS = TableSpec(
    "monitoring/staging_bursts",
    fields(
        entity_type="string",
        api_id="bigint",
        first_at=TIMESTAMP_TYPE,
        last_at=TIMESTAMP_TYPE,
        row_count="bigint",
    ),
    key=("entity_type", "api_id"),
    sorted_by="api_id",
)


class IngestCounts(StreamJob):
    """Count rows, exact distinct records and payload bytes per entity and hour. Late rows update their event-time hour."""

    name = "ingest_counts"
    source = RAW_RECORDS
    _SEEN = TableSpec("seen", _HOUR_FIELDS + fields(api_id="bigint"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("loaded_at IS NOT NULL").select(
            "entity_type",
            truncate_to_hour("loaded_at").alias("hour_start"),
            "api_id",
            F.octet_length("raw_json").alias("bytes"),
        )

    def apply(self, batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        counts_table = self.target.table(HOURLY_COUNTS)
        seen_table = self.state.table(self._SEEN)
        per_record = batch_df.groupBy(*self._SEEN.columns)
        records_df, bounds = materialize_measured(
            per_record.agg(
                F.count("*").alias("row_count"), F.sum("bytes").alias("payload_bytes")
            ),
            first=F.min("hour_start").cast("string"),
            last=F.max("hour_start").cast("string"),
        )
        # The range filter enables data skipping: file statistics prune files outside the batch's hours.
        in_range = F.col("hour_start").between(
            F.lit(bounds["first"]).cast(TIMESTAMP_TYPE),
            F.lit(bounds["last"]).cast(TIMESTAMP_TYPE),
        )
        seen_df = prefilter_by_keys(
            seen_table.read().where(in_range), records_df, self._SEEN.columns
        ).withColumn("records", F.lit(0))
        increments_df = records_df.join(seen_df, self._SEEN.columns, "left").fillna(
            1, "records"
        )
        if not counts_table.carries(commit_metadata):
            keys = list(HOURLY_COUNTS.key)
            existing_df = (
                counts_table.read()
                .where(in_range)
                .join(records_df.select(*keys).distinct(), keys, "left_semi")
            )
            sums = [
                F.sum(name).alias(name)
                for name in HOURLY_COUNTS.columns
                if name not in keys
            ]
            counts_table.upsert(
                existing_df.unionByName(increments_df.drop("api_id"))
                .groupBy(*keys)
                .agg(*sums),
                commit_metadata,
            )
        append_once(seen_table, increments_df.where("records = 1"), commit_metadata)

    def result(self) -> DataFrame:
        return self.target.read(HOURLY_COUNTS)


class FetchRecovery(StreamJob):
    """Match each failed request to the first success, if any, for the same run and URL within ten minutes."""

    name = "fetch_recovery"
    source = API_PAGES
    _FETCHES = TableSpec("fetches", _FETCH_FIELDS)
    _PATIENCE = "INTERVAL 10 MINUTES"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._FETCHES.columns)

    def apply(self, batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        fetches_table = self.state.table(self._FETCHES)
        join_keys = ["run_id", "url"]
        order_by = ("fetched_at", "fetch_id")
        append_once(fetches_table, batch_df.distinct(), commit_metadata)
        min_ts, max_ts = batch_df.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        if min_ts is None:
            return
        # A failure and its recovery can arrive out of order, so rematch nearby attempts for each request in the batch.
        tolerance = F.expr(self._PATIENCE)
        fetched_at = F.col("fetched_at")
        nearby_df = fetches_table.read().where(
            fetched_at.between(
                timestamp_literal(min_ts) - tolerance,
                timestamp_literal(max_ts) + tolerance,
            )
        )
        attempts_df = materialize(
            lookup_join(
                nearby_df,
                batch_df.select(*join_keys).distinct(),
                join_keys,
                "left_semi",
            ).distinct()
        )
        succeeded = F.expr("status <=> 200")
        failures_df = attempts_df.where(
            ~succeeded & (fetched_at <= timestamp_literal(max_ts))
        )
        matched_df = as_of_join(
            failures_df,
            attempts_df.where(succeeded),
            join_keys,
            order_by,
            order_by,
            forward=True,
        )
        recovery = F.when(
            F.col("match.fetched_at") <= fetched_at + tolerance, F.col("match")
        )
        updates_df = matched_df.withColumns(
            {"recovery_id": recovery.fetch_id, "recovered_at": recovery.fetched_at}
        )
        self.target.table(FAILED_FETCHES).upsert(updates_df)

    def result(self) -> DataFrame:
        return self.target.read(FAILED_FETCHES)


class StagingBursts(StreamJob):
    """Sessionize each record's staged rows into bursts, with at most 30 minutes between consecutive rows.

    Single-row bursts are stored too, because a late row can extend them or merge them with others.
    """

    name = "staging_bursts"
    source = RAW_RECORDS
    _GAP_MINUTES = 30

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("loaded_at IS NOT NULL").select(
            *STAGING_BURSTS.key, "loaded_at"
        )

    def apply(self, batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        bursts_table = self.target.table(STAGING_BURSTS)
        keys = list(STAGING_BURSTS.key)
        if bursts_table.carries(commit_metadata):
            return
        # Rows in a 30-minute bucket always share a burst. Pre-aggregating caps even a hot key at two rows per hour.
        buckets_df = batch_df.groupBy(
            *keys,
            truncate_to_hour("loaded_at"),
            F.expr(f"minute(loaded_at) div {self._GAP_MINUTES}"),
        ).agg(
            F.min("loaded_at").alias("first_at"),
            F.max("loaded_at").alias("last_at"),
            F.count("*").alias("row_count"),
        )
        existing_df = bursts_table.read(wanted=batch_df).join(
            batch_df.select(*keys).distinct(), keys, "left_semi"
        )
        bursts_table.upsert(
            self._merge(
                existing_df.unionByName(buckets_df.select(*existing_df.columns))
            ),
            commit_metadata,
        )

    def result(self) -> DataFrame:
        return self.target.read(STAGING_BURSTS).where("row_count > 1")

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*STAGING_BURSTS.key).orderBy("first_at")
        prev_max_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = F.col("first_at") > prev_max_end + F.expr(
            f"INTERVAL {self._GAP_MINUTES} MINUTES"
        )
        sessionized_df = intervals_df.withColumn("opens", is_new_burst).withColumn(
            "burst", F.count_if("opens").over(window)
        )
        return sessionized_df.groupBy(*STAGING_BURSTS.key, "burst").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
        )
