"""Command-line interface: ``python -m vouchguard JOB --input-dir FOLDER [options]``.

Each job is exposed as a subcommand, with options generated from its function signature.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from vouchguard.operators.joins import DuplicateKeyError
from vouchguard.registry import Job, all_jobs
from vouchguard.session import build_session
from vouchguard.sources.csv_files import UnsupportedStorageError
from vouchguard.sources.csv_records import MalformedFileError
from vouchguard.sources.loading import MissingSourceError
from vouchguard.workspace import temporary_stages

log = logging.getLogger("vouchguard")

_PREVIEW_ROWS = 20

_OPTION_KINDS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}


def _add_options(subparser: argparse.ArgumentParser, job_func: Job) -> None:
    for parameter in list(inspect.signature(job_func).parameters.values())[1:]:
        # Require directory options: library calls can default to the shared folder, but CLI users wouldn't find it.
        is_required = parameter.default is parameter.empty or parameter.name.endswith(
            "_dir"
        )
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=argparse.SUPPRESS,
            help=(
                None
                if is_required or parameter.default in (None, ())
                else f"default: {parameter.default}"
            ),
            **_OPTION_KINDS.get(parameter.annotation, {}),
        )
    subparser.add_argument(
        "--save-result",
        metavar="NEW_FOLDER",
        help="write the job's result as Parquet, not a preview",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="vouchguard",
        description="Profile and audit a referral programme on Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job_func in all_jobs().items():
        description = inspect.getdoc(job_func).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job_func)
        _add_options(subparser, job_func)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_func = options.pop("job")
    result_folder = options.pop("save_result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    with temporary_stages(spark):
        try:
            result_df = job_func(spark, **options)
        except (
            MissingSourceError,
            DuplicateKeyError,
            MalformedFileError,
            UnsupportedStorageError,
        ) as error:
            log.error("%s", error)
            return 1
        if result_folder:
            result_df.write.parquet(result_folder)
        else:
            result_df.show(_PREVIEW_ROWS, truncate=40)
    return 0
