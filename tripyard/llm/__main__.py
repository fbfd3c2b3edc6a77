"""Apply one corpus operator to a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tripyard.llm import queries
from tripyard.session import get_or_create_session

RUNS = (
    queries.bpe_round_trip,
    queries.url_verdicts,
    queries.packed_sequences,
    queries.token_length_histogram,
    queries.document_languages,
    queries.substring_dedup,
    queries.document_fingerprints,
    queries.nearest_vectors,
    queries.near_duplicate_components,
    queries.token_shard_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected by ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="tripyard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="RUN")
    for query in RUNS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder with documents, pages or embeddings as Parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="folder to create for the result"
        )
        subparser.set_defaults(run=query)
    args = parser.parse_args(argv)
    args.run(
        get_or_create_session(f"tripyard {args.run.__name__}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
