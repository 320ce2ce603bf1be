"""Run one corpus query: `python -m wardline.llm <query> --data <folder> --out <folder>`."""

import argparse
from collections.abc import Sequence

from wardline.llm import queries
from wardline.session import start_session

_QUERIES = (
    queries.predicted_languages,
    queries.nearest_embeddings,
    queries.quality_verdicts,
    queries.shard_manifest,
    queries.packing_manifest,
    queries.token_length_histogram,
    queries.duplicate_classes,
    queries.piece_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m wardline.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of documents.parquet and embeddings.parquet",
        )
        subparser.add_argument("--out", required=True, help="new folder for the result")
        subparser.set_defaults(run=query)
    args = parser.parse_args(argv)
    args.run(start_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
