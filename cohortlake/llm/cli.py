"""Run a corpus job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from cohortlake.llm import jobs
from cohortlake.session import build_session

JOBS = (
    jobs.main_texts,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.exact_copies,
    jobs.near_copy_classes,
    jobs.near_copy_embeddings,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.filter_interactions,
    jobs.top_collocations,
    jobs.varied_segmentations,
    jobs.training_sequences,
    jobs.curve_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="cohortlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--source", required=True, help="folder of <name>.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new path for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.source).write.parquet(args.output)
