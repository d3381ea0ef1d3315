"""CLI for the corpus jobs: ``python -m landfall.llm``."""

import argparse
import sys
from collections.abc import Sequence

from landfall.llm.bpe import run_bpe_round_trip
from landfall.llm.embedding_dedup import run_embedding_duplicates
from landfall.llm.fixity import audit_replica
from landfall.llm.licenses import run_scan_licenses
from landfall.llm.nearest_neighbours import run_nearest_neighbours
from landfall.llm.ngram_join import run_ngram_components
from landfall.llm.packing import run_pack_documents
from landfall.llm.substring_dedup import run_remove_repeated_passages
from landfall.llm.toxicity import run_score_toxicity
from landfall.llm.url_filter import run_filter_urls
from landfall.session import session_builder

_JOBS = (
    run_filter_urls,
    run_scan_licenses,
    run_score_toxicity,
    run_ngram_components,
    run_remove_repeated_passages,
    run_embedding_duplicates,
    run_nearest_neighbours,
    run_bpe_round_trip,
    run_pack_documents,
)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", help="new Parquet folder (default: print the first rows)"
    )
    parser = argparse.ArgumentParser(prog="landfall.llm")
    subparsers = parser.add_subparsers(required=True)
    for job in _JOBS:
        name = job.__name__.removeprefix("run_")
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, parents=[output_parser]
        )
        job_parser.add_argument(
            "folders", nargs=1, metavar="data", help="folder of the corpus tables"
        )
        job_parser.set_defaults(job=job)
    audit_parser = subparsers.add_parser(
        "audit", help="Compare two WARC replicas.", parents=[output_parser]
    )
    audit_parser.add_argument(
        "folders", nargs=2, metavar="folder", help="the trusted one, then the other"
    )
    audit_parser.set_defaults(job=audit_replica)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if an audit has findings."""
    args = _build_parser().parse_args(argv)
    result_df = args.job(session_builder().getOrCreate(), *args.folders)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()
    return int(args.job is audit_replica and not result_df.isEmpty())


if __name__ == "__main__":
    sys.exit(main())
