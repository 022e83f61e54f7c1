"""Run one operator on a folder of tables: ``python -m dayledger.llm JOB TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from dayledger.llm import queries
from dayledger.session import build_session

JOBS = (
    queries.secret_report,
    queries.personal_data_report,
    queries.backoff_scores,
    queries.quality_scores,
    queries.nearest_neighbours,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.contamination_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m dayledger.llm",
        description="Write one operator's report as Parquet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "tables", help="folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the report")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
