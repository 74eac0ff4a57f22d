"""Load data from a paginated JSON API into a data lake, a warehouse and data marts with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lorehouse.errors import ConfigurationError, LorehouseError
from lorehouse.functions.times import utc_now
from lorehouse.plans.estimates import queries as estimate_queries
from lorehouse.plans.history import queries as history_queries
from lorehouse.plans.history.staging import stage_objects
from lorehouse.plans.ingest import live
from lorehouse.plans.ingest import queries as ingest_queries
from lorehouse.plans.ingest.takeover import import_bucket
from lorehouse.plans.learning import queries as learning_queries
from lorehouse.plans.loading import from_lake
from lorehouse.plans.loading import queries as loading_queries
from lorehouse.plans.loading.backlog import load_backlog
from lorehouse.plans.loading.etl import ingest_complete_crawls, run_people_etl
from lorehouse.plans.loading.relational import copy_to_database
from lorehouse.plans.loading.stories import load_stories
from lorehouse.plans.marts import queries as mart_queries
from lorehouse.plans.marts.refresh import refresh_marts
from lorehouse.plans.quality import queries as quality_queries
from lorehouse.plans.quality.repair import repair_people
from lorehouse.schema import API_PAGES, EXTRACT_RUNS, PEOPLE, PEOPLE_FEED, RAW_RECORDS
from lorehouse.session import build_session
from lorehouse.sources.bucket import write_bucket
from lorehouse.sources.database import Database
from lorehouse.sources.dataset import Dataset
from lorehouse.sources.lake import Lake, read_json_lines
from lorehouse.sources.warehouse import Warehouse
from lorehouse.streaming import ingest, marts, monitors
from lorehouse.streaming import queries as stream_queries

log = logging.getLogger(__name__)

_QUERY_MODULES = (
    ingest_queries,
    loading_queries,
    mart_queries,
    history_queries,
    quality_queries,
    estimate_queries,
    learning_queries,
    stream_queries,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: value
    for module in _QUERY_MODULES
    for name, value in vars(module).items()
    if inspect.isfunction(value)
    and value.__module__ == module.__name__
    and not name.startswith("_")
}
STREAMS = {
    job.name: job
    for job in (
        ingest.UpsertPeople,
        ingest.ValidateStaging,
        ingest.EnrichFeed,
        marts.LiveGenderStats,
        marts.LiveTopCharacters,
        marts.LiveEyeColorStats,
        monitors.IngestCounts,
        monitors.FetchRecovery,
        monitors.StagingBursts,
    )
}


def _init(spark: SparkSession, given: argparse.Namespace) -> None:
    """Create any missing warehouse tables."""
    _get_warehouse(spark, given).create_tables()


def _etl(spark: SparkSession, given: argparse.Namespace) -> None:
    """Ingest people into the lake from a live API or saved crawls, then upsert from the lake into the warehouse."""
    lake = Lake(spark, given.lake)
    if bool(given.url) == bool(given.crawls):
        raise ConfigurationError("give either --url or --crawls")
    if given.url:
        runs_df = live.register_runs(lake, given.url, given.run_time)
        live.crawl(runs_df, lake)
        responses_df = lake.read(live.SAVED_RESPONSES)
    else:
        runs_df, responses_df = map(
            Dataset(spark, given.crawls).read, (EXTRACT_RUNS, API_PAGES)
        )
    job = ingest_complete_crawls if given.complete_only else run_people_etl
    job(
        runs_df,
        responses_df,
        lake,
        _get_warehouse(spark, given),
        given.run_time,
        given.strict,
    )


def _marts(spark: SparkSession, given: argparse.Namespace) -> None:
    """Rebuild the gender, top-characters and eye-colour marts."""
    refresh_marts(_get_warehouse(spark, given), given.run_time, strict=given.strict)


def _load_feed(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load the people feed batches that follow the last batch recorded in the ledger."""
    feed_df = spark.read.schema(PEOPLE_FEED.ddl).parquet(given.path)
    load_backlog(
        feed_df, _get_warehouse(spark, given), given.run_time, strict=given.strict
    )


def _load_new(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load the person objects written to the lake since the last incremental load."""
    from_lake.load_new_people(
        Lake(spark, given.lake),
        _get_warehouse(spark, given),
        given.run_time,
        given.strict,
    )


def _load_planets(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load planet objects from the lake into the warehouse."""
    lake = Lake(spark, given.lake)
    warehouse = _get_warehouse(spark, given)
    from_lake.load_planets(
        lake.layers("planets"), lake, warehouse, given.run_time, given.strict
    )


def _load_stories(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load stories and person-to-story links from the lake into the warehouse."""
    lake = Lake(spark, given.lake)
    load_stories(
        lake.layers("stories"),
        lake.layers("people"),
        lake,
        _get_warehouse(spark, given),
    )


def _stage(spark: SparkSession, given: argparse.Namespace) -> None:
    """Append the lake's records to the staging history."""
    stage_objects(
        Lake(spark, given.lake).objects.read(),
        _get_warehouse(spark, given),
        given.run_time,
    )


def _import(spark: SparkSession, given: argparse.Namespace) -> None:
    """Import a directory of JSON files, such as people/17.json, into the lake."""
    lake = Lake(spark, given.lake)
    if given.per_line:
        lake.put(read_json_lines(spark, given.path))
    else:
        import_bucket(given.path, lake, given.strict)


def _export(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export the lake to a directory with one file per object, for tools that expect that layout."""
    write_bucket(Lake(spark, given.lake).objects.read(), given.folder)


def _repair(spark: SparkSession, given: argparse.Namespace) -> None:
    """Restore corrupt person objects in the lake from the staging history, or quarantine them."""
    _write_or_show(
        repair_people(
            Lake(spark, given.lake),
            _get_warehouse(spark, given).read(RAW_RECORDS),
            given.run_time,
        ),
        given,
    )


def _compact(spark: SparkSession, given: argparse.Namespace) -> None:
    """Compact the lake into a few large files."""
    Lake(spark, given.lake).compact()


def _to_database(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export people, planets and the marts to the database configured by the spark.lorehouse.jdbc settings."""
    copy_to_database(_get_warehouse(spark, given), Database.from_settings(spark))


def _sql(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    _write_or_show(_get_warehouse(spark, given).sql(given.statement), given)


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables, using a temporary lake and warehouse."""
    _write_or_show(QUERIES[given.query](spark, given.path), given)


def _stream(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    warehouse = _get_warehouse(spark, given)
    job = STREAMS[given.job](warehouse)
    if isinstance(job, marts.LiveMart) and job.source is PEOPLE_FEED:
        job.seed(warehouse.read(PEOPLE))
    job.start(given.path, given.every).awaitTermination()


def _land_pages(spark: SparkSession, given: argparse.Namespace) -> None:
    """Stream records into the lake from API responses as they arrive in a directory."""
    runs_df = spark.read.schema(EXTRACT_RUNS.ddl).parquet(given.runs)
    ingest.LandPages(Lake(spark, given.lake), runs_df).start(
        given.path, given.every
    ).awaitTermination()


def _get_warehouse(spark: SparkSession, given: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, given.warehouse, given.database)


def _write_or_show(df: DataFrame, given: argparse.Namespace) -> None:
    if given.output:
        df.write.parquet(given.output)
    else:
        df.show(given.show, truncate=False)


_ARGUMENTS = {
    "statement": {"help": "a Spark SQL statement"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that the list command prints",
    },
    "job": {"choices": STREAMS, "metavar": "job", "help": "one of: %(choices)s"},
    "path": {"help": "the input"},
    "folder": {"help": "the output"},
    "--lake": {"required": True, "help": "the lake's folder"},
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--database": {
        "help": "also offer the warehouse's tables by name in this database of Spark's catalog"
    },
    "--url": {
        "action": "append",
        "help": "the first page of a listing to crawl; may be repeated",
    },
    "--crawls": {"help": "a folder with extract_runs.parquet and api_pages.parquet"},
    "--runs": {
        "required": True,
        "help": "the Parquet table of crawls that the responses belong to",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC, default now; give a stopped run's time to resume it",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad data or a broken crawl instead of going on",
    },
    "--complete-only": {
        "action": "store_true",
        "help": "land nothing of a crawl that did not reach its end",
    },
    "--per-line": {
        "action": "store_true",
        "help": "each line is a document, not each file",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when done"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {"type": int, "default": 20, "help": "rows to print without --output"},
}
_COMMANDS = {
    "init": (_init, "--warehouse"),
    "etl": (
        _etl,
        "--url --crawls --lake --warehouse --run-time --strict --complete-only",
    ),
    "marts": (_marts, "--warehouse --run-time --strict"),
    "load-feed": (_load_feed, "path --warehouse --run-time --strict"),
    "load-new": (_load_new, "--lake --warehouse --run-time --strict"),
    "load-planets": (_load_planets, "--lake --warehouse --run-time --strict"),
    "load-stories": (_load_stories, "--lake --warehouse"),
    "stage": (_stage, "--lake --warehouse --run-time"),
    "import": (_import, "path --lake --per-line --strict"),
    "export": (_export, "folder --lake"),
    "repair": (_repair, "--lake --warehouse --run-time --output --show"),
    "compact": (_compact, "--lake"),
    "to-database": (_to_database, "--warehouse"),
    "sql": (_sql, "statement --warehouse --output --show"),
    "query": (_query, "query path --output --show"),
    "stream": (_stream, "job path --warehouse --every"),
    "land-pages": (_land_pages, "path --runs --lake --every"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="lorehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names.replace(
            "--warehouse", "--warehouse --database"
        ).split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(run=handler, run_time=utc_now())
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    args = parser.parse_args(argv)
    if args.run is None:
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lorehouse").setLevel(logging.INFO)
    log.info("run time %s", args.run_time.isoformat())
    try:
        args.run(build_session(), args)
    except LorehouseError as error:
        log.error("%s", error)
        return 1
    return 0
