"""Command-line interface. Each job is exposed as a subcommand, with its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import cache
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.reconcile import MismatchError
from tillwise.operators.rfm import get_last_purchase_date
from tillwise.plans import (
    audits,
    classifiers,
    clustering,
    customers,
    ingest,
    nightly,
    reporting,
    segments,
    spend,
    upkeep,
)
from tillwise.runtime import get_session
from tillwise.sources.tables import PURCHASES, InputError
from tillwise.streaming import (
    daily_spend,
    exports,
    lapses,
    live_customers,
    online_kmeans,
)

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    ingest,
    nightly,
    audits,
    customers,
    clustering,
    segments,
    spend,
    classifiers,
    reporting,
    upkeep,
)
_STREAMING_MODULES = (exports, live_customers, daily_spend, lapses, online_kmeans)

# Help text for options shared across jobs. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "out_dir": "folder for the job's tables and reports; by default a new one in spark.checkpoint.dir",
    "text_ids": "keep customer ids as text instead of requiring digits",
    "multiline": "allow line breaks inside quoted fields; each file is then read by one task",
    "files_per_batch": "most new files in one micro-batch",
    "interval": "keep running and look for new files this often, such as '1 minute'",
    "k": "number of segments",
    "trees": "number of boosted trees",
    "seed": "seed of all random choices",
}
_DATE_HELP = "yyyy-mm-dd, 'latest' for the last purchase date, or 'latest-DAYS'"


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Customer analytics for retail, on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _, dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", metavar=dir_param.name.upper())
        for param in option_params:
            _add_option(subparser, param, get_type_hints(job)[param.name])
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if it isn't saved",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a job from ``offered`` (default: the customer analytics jobs) and return the exit code."""
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    name, data_dir, output_path, n_rows = map(
        options.pop, ("job", "folder", "save", "show")
    )
    job = offered[name]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = get_session()
    try:
        result_df = job(
            spark, data_dir, **_resolve_date_options(spark, job, data_dir, options)
        )
    except (InputError, MismatchError) as error:
        print(f"{name} failed: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)
    return 0


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, type_hint: Any
) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    arg_type = (get_args(type_hint) or [type_hint])[0]
    help_text = _DATE_HELP if arg_type is date else _OPTION_HELP.get(param.name, "")
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif get_origin(arg_type) is list:
        parser.add_argument(flag, nargs="+", help=help_text)
    elif param.default is param.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        help_text += "" if param.default is None else f" (default: {param.default})"
        parser.add_argument(
            flag,
            type=_date_or_offset if arg_type is date else arg_type,
            default=param.default,
            help=help_text,
        )


def _date_or_offset(text: str) -> date | timedelta:
    offset_match = re.fullmatch(r"latest(-\d+)?", text)
    return (
        timedelta(days=int(offset_match[1] or 0))
        if offset_match
        else date.fromisoformat(text)
    )


def _resolve_date_options(
    spark: SparkSession, job: Job, data_dir: str, options: dict[str, Any]
) -> dict[str, Any]:
    """Resolve offsets against the latest purchase date. Jobs that accept None resolve plain ``latest`` themselves."""
    get_latest_date = cache(
        lambda: get_last_purchase_date(PURCHASES.read(spark, data_dir, "purchase_date"))
    )
    type_hints = get_type_hints(job)
    resolved_dates = {
        name: (
            None
            if not offset and type_hints[name] == date | None
            else get_latest_date() + offset
        )
        for name, offset in options.items()
        if isinstance(offset, timedelta)
    }
    return {**options, **resolved_dates}
