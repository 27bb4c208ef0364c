"""Command-line interface for corpus queries: ``python -m cohortflow.llm QUERY DATA OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cohortflow.llm import queries
from cohortflow.session import build_session

QUERIES = (
    queries.shuffled_shards,
    queries.quality_verdicts,
    queries.source_mix,
    queries.target_likeness,
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.pages_without_boilerplate,
    queries.personal_data,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cohortflow.llm", description="Run a corpus query."
    )
    commands = parser.add_subparsers(required=True)
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(query.__name__, help=summary)
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument("output", help="new folder for the result, as Parquet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
