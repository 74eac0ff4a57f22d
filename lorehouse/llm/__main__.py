"""Run a predefined corpus query on a directory of Parquet tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lorehouse.llm import queries
from lorehouse.session import build_session

QUERIES = (
    queries.substring_dedup,
    queries.exact_dedup,
    queries.near_dedup,
    queries.decontamination,
    queries.toxicity,
    queries.personal_data,
    queries.source_mix,
    queries.token_counts,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="lorehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "tables", help="the folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
