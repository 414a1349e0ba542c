"""Command-line interface for the corpus jobs: ``python -m shelfcast.llm <job>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shelfcast.llm import jobs
from shelfcast.session import build_session

JOBS = {
    "extract": jobs.page_texts,
    "languages": jobs.document_languages,
    "quality": jobs.quality_scores,
    "rules": jobs.quality_verdicts,
    "toxicity": jobs.toxicity_scores,
    "likelihood": jobs.likelihood_scores,
    "duplicates": jobs.near_duplicates,
    "repeats": jobs.texts_without_repeats,
    "contamination": jobs.benchmark_contamination,
    "tokens": jobs.token_digests,
}
_TOKENIZER_JOBS = (jobs.document_languages, jobs.token_digests)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "shelfcast.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--corpus", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the Parquet result"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        if job in _TOKENIZER_JOBS:
            help_text = (
                "folder of tokenizer files (default: the one that TOKENIZER_DIR names)"
            )
            subparser.add_argument("--tokenizers", help=help_text)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result. An output that already exists is refused, not replaced."""
    args = build_parser().parse_args(argv)
    tokenizer_args = [args.tokenizers] if args.job in _TOKENIZER_JOBS else []
    result = args.job(build_session(args.master), args.corpus, *tokenizer_args)
    result.write.parquet(args.output)
