"""Run any job from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from leadrank.plans import (
    campaign,
    evaluation,
    exploration,
    feeds,
    ingest,
    modelling,
    preparation,
    profiling,
    selection,
    serving,
    study,
)
from leadrank.session import build_session
from leadrank.sources.database import Database
from leadrank.sources.output import Output

JOB_MODULES = (
    ingest,
    profiling,
    exploration,
    preparation,
    modelling,
    selection,
    evaluation,
    campaign,
    serving,
    feeds,
    study,
)
TEXT_OPTIONS = {
    "output_dir": "folder for the tables that the job writes",
    "model_dir": "folder of the saved model or feature state",
    "csv_dir": "folder of raw CSV files, to read instead of the table of lines",
    "every": "keep running, and look for new files at this interval, such as '1 minute'",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="leadrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("--save-in", help="folder to store the result table in")
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("save_in")
    spark = build_session(f"leadrank {name}")
    result = jobs()[name](spark, **options)
    if result_dir:
        result = Output(spark, result_dir).write(name, result)
    result.show(50, truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_text = "default: %(default)s"
    if parameter.name == "data_dir":
        parser.add_argument("data_dir", help="folder that holds the input tables")
    elif parameter.name in TEXT_OPTIONS:
        parser.add_argument(flag, help=TEXT_OPTIONS[parameter.name])
    elif parameter.name == "database":
        parser.add_argument(
            "database", type=_database, help="JSON file: url, user, password"
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, type=type(default[0]), nargs="+", default=default, help=help_text
        )
    elif isinstance(default, int | float):
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _database(path: str) -> Database:
    """Read connection details from a file, which keeps the password off the command line."""
    options = json.loads(Path(path).read_text())
    kwargs = {
        name: options.pop(name)
        for name in ("url", "connections", "tables")
        if name in options
    }
    return Database(options=options, **kwargs)


if __name__ == "__main__":
    main()
