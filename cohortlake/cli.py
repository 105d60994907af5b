"""Run a cohortlake job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from cohortlake.plans.catalog import Job, all_jobs, summary
from cohortlake.session import build_session
from cohortlake.sources.catalog import default_locations
from cohortlake.streaming.runner import TriggerConfig


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter, inferring its type from the default value."""
    parser.add_argument(
        "--source", metavar="FOLDER", help="folder of <name>.parquet sources"
    )
    parser.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="location of one source; may be repeated",
    )
    parser.add_argument(
        "--output", metavar="PATH", help="write the result here as Parquet"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "lake":
            parser.add_argument(
                flag, metavar="ROOT", required=True, help="root of the lake"
            )
        elif isinstance(default, TriggerConfig):
            parser.add_argument(
                "--interval", help="keep running, with a batch this often"
            )
            parser.add_argument(
                "--max-bytes-per-batch", type=int, default=default.max_bytes_per_batch
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif name == "types":
            parser.add_argument(
                flag,
                type=_parse_key_value,
                nargs="+",
                default=[],
                metavar="COLUMN=TYPE",
            )
        elif default is None:
            parser.add_argument(flag, nargs="+")
        else:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line, then write or preview its result."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="cohortlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        _add_job_options(subparser, job)

    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    source_dir = options.pop("source")
    output = options.pop("output")
    table_paths: dict[str, list[str]] = {}
    for name, path in options.pop("table"):
        table_paths.setdefault(name, []).append(path)
    locations = (default_locations(source_dir) if source_dir else {}) | table_paths
    if "types" in options:
        options["types"] = dict(options["types"])
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("max_bytes_per_batch")
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortlake").setLevel(logging.INFO)
    result = job(build_session(), locations, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
