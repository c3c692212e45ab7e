"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from graftline.llm import queries
from graftline.session import get_session

JOBS = (
    queries.archived_pages,
    queries.toxicity_scores,
    queries.rendered_conversations,
    queries.repeated_passages,
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.nearest_neighbours,
    queries.source_mix,
    queries.near_duplicate_embeddings,
    queries.packed_sequences,
    queries.packed_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m graftline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        command.add_argument("data_dir", help="the folder of <table>.parquet")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(get_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
