"""Command-line arguments derived from job signatures.

A job is a function whose first parameter is a SparkSession. Its other parameters become options if
they have a default and positional arguments otherwise. A parameter name has the same meaning in
every job and is documented once here.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping
from datetime import date
from pathlib import Path

from bidloom.catalog import discover_queries
from bidloom.operators.summary import SummarySpec
from bidloom.sources.extra_fields import ExtraField
from bidloom.sources.jdbc import SAVE_MODES, Database


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="bidloom", description="Bid analytics on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="job_name", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=_docstring_summary(job)
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = dict(_PARAMETER_OPTIONS[parameter.name])
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
        return
    if type(parameter.default) in (int, str):
        kwargs["help"] += " (default: %(default)s)"
    option = "--" + parameter.name.replace("_", "-")
    parser.add_argument(option, default=parameter.default, **kwargs)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _read_text_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_extra_fields(**fields: dict) -> dict[str, ExtraField]:
    return {name: ExtraField(**field) for name, field in fields.items()}


def _json_file_reader(factory: Callable) -> Callable[[str], object]:
    def read(path: str) -> object:
        try:
            return factory(**json.loads(_read_text_file(path)))
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"{path}: {error}") from error

    return read


_PARAMETER_OPTIONS = {
    # Inputs
    "data_dir": {"help": "a data folder, with one <table>.parquet per table"},
    "records": {"help": "Parquet files of raw, clean or typed bid records"},
    "archive": {"help": "Parquet files of the old archive"},
    "json_folder": {"help": "files that each hold a JSON array of records"},
    "jsonl_folder": {"help": "files with one JSON record per line"},
    "xml_folder": {"help": "XML files with one <row> per record"},
    "csv_folder": {"help": "header-less CSV files of typed records"},
    "multi_line": {
        "action": "store_true",
        "help": "allow line breaks within quoted CSV fields",
    },
    "feed": {"help": "the folder in which the feed's Parquet files arrive"},
    # Outputs
    "target": {"help": "a Parquet folder that must not exist yet"},
    "path": {"help": "the folder of the table that a job keeps from run to run"},
    "warehouse": {"help": "the folder of the tables that the nightly load keeps"},
    "totals": {"help": "a new Parquet folder for the control totals"},
    "quarantine": {"help": "a new Parquet folder for the records that fail"},
    "set_aside": {"help": "a Parquet table for late records and those without a time"},
    # Databases
    "database": {
        "type": _json_file_reader(Database),
        "help": 'a JSON file with "url" and optionally "properties" and "max_writers"',
    },
    "table": {"help": "a table of the database"},
    "sql": {
        "type": _read_text_file,
        "help": "a file with a query in the database's dialect",
    },
    "view": {"help": "the name under which Spark SQL sees the result"},
    "column": {"help": "the column by which the rows are selected"},
    "slices": {"type": int, "help": "how many parts to read in parallel"},
    "mode": {"choices": SAVE_MODES, "help": "what to do if the table exists"},
    # Job options
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "spec": {
        "type": _json_file_reader(SummarySpec),
        "help": 'a JSON file with "time_column", "grain", "dimensions" and "measures"',
    },
    "fields": {
        "type": _json_file_reader(_parse_extra_fields),
        "help": 'a JSON file that gives each new column a "kind" and a "path" of names',
    },
    "target_bytes": {"type": int, "help": "the size that files should have"},
    "first_day": {"type": date.fromisoformat, "help": "yyyy-mm-dd"},
    "last_day": {"type": date.fromisoformat, "help": "yyyy-mm-dd, included"},
    "limit": {"type": int, "help": "how many places to report"},
    "rows": {"type": int, "help": "how many records to make"},
    "files": {"type": int, "help": "how many files to write at least"},
    "seed": {"type": int, "help": "the same seed gives the same records"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '10 seconds' or so; otherwise catch up and end",
    },
}
