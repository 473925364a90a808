"""Run a text processing job on a data directory: ``python -m tallyhouse.llm <job> <data_dir> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session

JOBS = (
    queries.simhash_groups,
    queries.secret_spans,
    queries.token_file_index,
    queries.document_fingerprints,
    queries.formatted_conversations,
    queries.contamination_report,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.packed_pieces,
    queries.token_counts,
    queries.conversation_repairs,
    queries.predicted_languages,
    queries.ranked_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result to a new directory as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Prepare text for training on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder with documents.parquet and the other input tables",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
