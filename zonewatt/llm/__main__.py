"""Run a corpus query on a folder of tables, and write its result as Parquet."""

import argparse

from zonewatt.llm import queries
from zonewatt.session import create_session

_QUERIES = [
    queries.page_main_texts,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.license_labels,
    queries.pseudonymized_texts,
    queries.token_counts,
    queries.piece_round_trip,
    queries.shard_manifest,
]


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m zonewatt.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("inputs", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    arguments.query(create_session(), arguments.inputs).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
