"""Command-line interface: ``python -m topicloom.llm QUERY DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from topicloom.llm import queries
from topicloom.session import build_session

QUERIES = {
    "top-k": queries.nearest_vectors,
    "pack": queries.packed_documents,
    "leaks": queries.benchmark_leaks,
    "secrets": queries.document_secrets,
    "licenses": queries.document_licenses,
    "lm-scores": queries.document_lm_scores,
    "languages": queries.document_languages,
    "archive": queries.archived_pages,
    "near-duplicates": queries.near_duplicate_classes,
    "dedup-lines": queries.deduplicated_lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one corpus operator to a folder of tables, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m topicloom.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data", help="the folder of tables")
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"topicloom {args.query}")
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
