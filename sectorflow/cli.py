"""Command-line interface: ``sectorflow JOB INPUT_DIR [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from sectorflow.catalog import JOBS
from sectorflow.plans.csv_import import import_csv, import_summaries
from sectorflow.plans.daily import RunFailed
from sectorflow.session import start_session
from sectorflow.streaming.runner import Pace

FAILURE_EXIT_CODE = 2
MARKET_JOBS = (import_csv, import_summaries, *JOBS)


def _get_job_parameters(
    job: Callable[..., DataFrame],
) -> tuple[str, list[inspect.Parameter]]:
    """Return the name of the job's input directory parameter and the parameters to expose as options."""
    _, input_param, *options = inspect.signature(job).parameters.values()
    return input_param.name, options


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    option_type, *_ = get_args(option.annotation) or [option.annotation]
    if option_type is Pace:
        parser.add_argument(
            "--max-files",
            type=int,
            help="feed files per step; default: all that have landed",
        )
        parser.add_argument(
            "--every", help='keep running at an interval such as "5 minutes"'
        )
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif option.default is option.empty:
        parser.add_argument(flag, type=option_type, required=True)
    else:
        converter = date.fromisoformat if option_type is date else option_type
        parser.add_argument(
            flag, type=converter, default=option.default, help="default: %(default)s"
        )


def build_parser(
    program: str = "sectorflow",
    description: str = "Where money is moving between stock-market sectors.",
    jobs: Sequence[Callable[..., DataFrame]] = MARKET_JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        input_param_name, options = _get_job_parameters(job)
        subparser.add_argument(input_param_name, help="the input folder")
        for option in options:
            _add_option(subparser, option)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet to a new folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sectorflow").setLevel(logging.INFO)
    if "every" in args:
        args.pace = Pace(args.max_files, args.every)
    input_param_name, options = _get_job_parameters(args.job)
    job_kwargs = {option.name: getattr(args, option.name) for option in options}
    try:
        result_df = args.job(
            start_session(), getattr(args, input_param_name), **job_kwargs
        )
    except RunFailed as error:
        print(error, file=sys.stderr)
        return FAILURE_EXIT_CODE
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)
    return 0
