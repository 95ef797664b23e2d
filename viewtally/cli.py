"""Command-line interface: ``python -m viewtally JOB DATA_DIR [--out-dir DIR] [options]``.

Options are generated from each job's keyword arguments, so they stay in sync with the library.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from viewtally.jobs import Job, all_jobs
from viewtally.operators.loyalty import Loyalty
from viewtally.operators.packages import Addon, PackageRules
from viewtally.periods import Period
from viewtally.plans.serving import Lookup
from viewtally.session import build_session
from viewtally.sources.exports import import_exports
from viewtally.sources.tables import StoredTable


def parse_period(text: str) -> Period:
    """Parse ``START..END`` into a period with an exclusive end. Either bound may be omitted."""
    start, end = text.split("..")
    return Period(
        date.fromisoformat(start) if start else date.min,
        date.fromisoformat(end) if end else date.max,
    )


def parse_loyalty(text: str) -> Loyalty:
    """Parse ``VIEWS,SECONDS`` as exclusive lower bounds on view count and per-view duration."""
    views, seconds = text.split(",")
    return Loyalty(int(views), int(seconds))


def parse_rules(text: str) -> PackageRules:
    """Parse ``TIERS;ADDONS`` into package rules, e.g. ``T1,T2=_T2;FILM,SPORT!SPORT_B``.

    Tiers are ordered from lowest to highest, each with an optional package code marker after
    ``=``. An add-on can specify codes to exclude after ``!``.
    """
    tiers, addons = (list(filter(None, part.split(","))) for part in text.split(";"))
    return PackageRules(
        tuple(tier.partition("=")[0] for tier in tiers),
        tuple(Addon(*addon.split("!", 1)) for addon in addons),
        dict(tier.split("=", 1) for tier in tiers if "=" in tier),
    )


def lookup(
    spark: SparkSession,
    table: str,
    *,
    days: Period | None = None,
    where: str = "true",
    having_fields: Sequence[str] = (),
    count: bool = False,
) -> DataFrame:
    """Show or count the rows of a stored table; with --save, export them as plain Parquet."""
    query = Lookup(fields=having_fields, days=days, predicate=where)
    stored_table = StoredTable.open(spark, table)
    return query.count(stored_table) if count else query.rows(stored_table)


_PATH_ARG_HELP = {
    "data_dir": "folder of the input tables",
    "table": "folder of the stored table",
}

# argparse options by parameter type. Parameters of other types can only be set from Python.
_ARG_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Fraction: {"type": Fraction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Period: {"type": parse_period, "metavar": "START..END"},
    Loyalty: {"type": parse_loyalty, "metavar": "VIEWS,SECONDS"},
    PackageRules: {"type": parse_rules, "metavar": "TIERS;ADDONS"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the audience jobs."""
    parser = argparse.ArgumentParser("viewtally", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    jobs = jobs or {**all_jobs(), "lookup": lookup, "import_exports": import_exports}
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("viewtally").setLevel(logging.INFO)
    spark = build_session(master)
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if num_rows:
        result_df.show(num_rows, truncate=60)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    _, (path_arg, _), *options = inspect.signature(job).parameters.items()
    parser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
    for name, parameter in options:
        for arg_type, arg_options in _ARG_OPTIONS_BY_TYPE.items():
            if hints[name] in (arg_type, arg_type | None):
                help_text = (
                    None
                    if parameter.default is None
                    else f"default: {parameter.default}"
                )
                flag = f"--{name.replace('_', '-')}"
                parser.add_argument(
                    flag, default=argparse.SUPPRESS, help=help_text, **arg_options
                )
