"""Command-line interface: ``python -m touchline JOB INPUT [options]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from touchline import plans, streaming
from touchline.operators.columns import MissingColumnError
from touchline.operators.cooccurrence import pivot_matrix
from touchline.registry import JOBS
from touchline.session import build_session
from touchline.sources.catalog import MissingTableError
from touchline.sources.csv_tables import WRITE_OPTIONS, MalformedCsvError
from touchline.sources.vector_files import BadLineError

Jobs = Mapping[str, Callable[..., DataFrame]]

# Input errors are reported as a one-line message, without a traceback.
INPUT_ERRORS = (
    MissingTableError,
    MissingColumnError,
    MalformedCsvError,
    BadLineError,
    FileExistsError,
)
OPTION_HELP = {
    "output": "the folder for what the job writes; without it, a new one in the shared folder",
    "model": "the folder of a saved model to use instead of fitting one",
    "seed": "the seed of the random draws",
    "tables": "the tables to work on",
    "strict": "fail on an absent table or a bad line instead of warning",
    "dedupe": "count repeated rows once",
    "n": "the length of the top list, or the size of the sample",
    "k": "the number of clusters or neighbours",
    "width": "the number of values in a vector; 0 takes the commonest in the file",
    "keyed": "each line starts with an integer id",
    "first_season": "the first season to count, named by the year in which it ends",
    "last_season": "the last season to count",
    "rules": "cleaning rules by table name, or under * for every table",
    "date_layouts": "further layouts of dates, such as dd/MM/yyyy",
    "min_gain": "stop merging once a level adds less than this to modularity",
    "cell_size": "the number of vectors in a cell of the neighbour search",
    "tolerance": "stop once every centre moves less than this",
    "reach": "the share of the search radius to explore; 1 is exact",
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def _job_options(job_fn: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job_fn).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Derive the ``add_argument`` keyword arguments from a parameter's type annotation."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is tuple:
        return {"type": typing.get_args(annotation)[0], "nargs": "+"}
    for scalar_type in (int, float, str):
        if annotation in (scalar_type, scalar_type | None):
            return {"type": scalar_type}
    return {"type": json.loads, "metavar": "JSON"}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "input", help="the folder of the raw tables, or the vector file"
    )
    group = parser.add_argument_group("options of every job")
    group.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    group.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    group.add_argument(
        "--save", metavar="FOLDER", help="write the result into this new folder"
    )
    group.add_argument("--save-format", choices=("parquet", "csv"), default="parquet")
    group.add_argument(
        "--show", type=int, default=30, metavar="N", help="or print this many rows"
    )
    group.add_argument(
        "--pivot",
        nargs=3,
        metavar=("ROW", "COLUMN", "VALUE"),
        help="make a matrix of the result",
    )
    return parser


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to :func:`all_jobs`."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    common_parser = _build_common_parser()
    for name, job_fn in (jobs or all_jobs()).items():
        description = inspect.getdoc(job_fn).replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in _job_options(job_fn):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=f"{OPTION_HELP.get(parameter.name, '')} (default: %(default)s)",
                **_get_argparse_kwargs(parameter),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, and save its result or print the first rows."""
    jobs = jobs or all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)

    job_fn = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _job_options(job_fn)
    }
    spark = build_session(args.master, dict(args.conf or ()))
    try:
        result_df = job_fn(spark, args.input, **options)
    except INPUT_ERRORS as error:
        raise SystemExit(f"{args.job}: {error}") from error
    if args.pivot:
        result_df = pivot_matrix(result_df, *args.pivot)
    if args.save is None:
        result_df.show(args.show, truncate=40)
    else:
        write_options = WRITE_OPTIONS if args.save_format == "csv" else {}
        result_df.write.format(args.save_format).options(**write_options).save(
            args.save
        )
