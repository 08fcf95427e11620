"""Command-line interface with one subcommand per entry point and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from sitewarden.catalog import PACKAGES, discover_entry_points
from sitewarden.session import start_session
from sitewarden.sources.csv_files import write_csv
from sitewarden.sources.parquet import write_result


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


# Keyword arguments for `add_argument`, keyed by the parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "date": {"type": _parse_date, "metavar": "YYYY-MM-DD|today"},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[int]": {"nargs": "*", "type": int},
}


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    jobs = discover_entry_points(packages)
    parser = argparse.ArgumentParser(
        "sitewarden", description="Inspection analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("save")
    as_csv = options.pop("csv")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sitewarden").setLevel(logging.INFO)

    result = jobs[name](start_session(f"sitewarden {name}"), **options)
    if output_dir is None:
        result.show(50, truncate=60)
    elif as_csv:
        write_csv(result, output_dir, name)
    else:
        write_result(result, output_dir, name)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for param in list(inspect.signature(job).parameters.values())[1:]:
        is_required = param.default is param.empty
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            required=is_required,
            default=argparse.SUPPRESS,
            help=(
                None
                if is_required or not param.default
                else f"default: {param.default}"
            ),
            **_ARGPARSE_KWARGS_BY_TYPE[param.annotation.removesuffix(" | None")],
        )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there, not on screen"
    )
    parser.add_argument(
        "--csv", action="store_true", help="save as CSV instead of Parquet"
    )
