"""Command-line interface. Each command runs one job and prints its report as JSON."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from buyerlens.clustering.studies import ALGORITHMS
from buyerlens.commands import COMMANDS
from buyerlens.errors import BuyerlensError
from buyerlens.model import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from buyerlens.plans.runs import Run
from buyerlens.queries import all_queries
from buyerlens.session import build_session
from buyerlens.sources.splitting import CSV, WORKBOOK_FORMAT


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not key=value")
    return key, value


def _parse_number_and_name(text: str) -> tuple[int, str]:
    number, name = _parse_key_value(text)
    return int(number), name


# Help text by parameter name. Each command has one option per parameter of its job.
_OPTION_HELP = {
    "algorithms": "algorithms to compare",
    "artefacts": "folder of the fitted preprocessing",
    "as_of": "time that recency counts up to; by default a day after the latest purchase",
    "catalog": "folder of named, versioned datasets",
    "cluster_counts": "numbers of clusters to try",
    "customer_features": "customer feature table",
    "data": "folder of the standard tables, or the output of a run",
    "date_forms": "further forms of dates, as Spark patterns such as yyyy-MM-dd",
    "delivery": "newly delivered transaction lines",
    "description": "note to keep with the version",
    "detailed": "also report alerts, frequent values and histograms",
    "file_format": "format that the files' names announce",
    "files": "folder of raw CSV and workbook extracts, or a .parquet table of them",
    "interval": "keep running and look for new files this often, such as '5 minutes'",
    "lines": "typed transaction lines",
    "matrix": "clustering matrix",
    "model": "folder of a model package",
    "model_name": "name of the model in the registry",
    "model_output": "where to save the model package",
    "model_version": "version of the model in the registry",
    "name": "name of the dataset or query",
    "names": "each cluster's name, as number=name",
    "new_version": "version to register the result under",
    "order_by": "columns to sort by, each optionally followed by :desc; nulls come last",
    "output": "where to write the result",
    "paid": "paid purchases",
    "paid_output": "where to write paid purchases",
    "parameters": "the query's optional parameters, such as version=2",
    "profile": "also write the business profile of the new segments",
    "reference_dates": "days to score as of; by default the first after each month with sales",
    "registry": "folder of registered models",
    "rejected_output": "where to list rejected files; by default beside the output",
    "requests": "feature rows sent in for scoring",
    "returns": "returns",
    "returns_output": "where to write returns",
    "rows": "number of rows to show",
    "segments": "table of each customer's segment",
    "segments_output": "where to write each customer's segment",
    "start_from": "table that the store starts as; read only while the store is empty",
    "store": "folder that keeps the job's tables from run to run",
    "strict": "fail on rejected files or sign mismatches instead of reporting them",
    "table": "Parquet table",
    "totals_output": "where to write each customer's totals, if wanted",
    "unreadable_output": "where to list unreadable files",
    "version": "version of the dataset",
    "zero_price_output": "where to write zero-price lines",
}
# Extra ``add_argument`` kwargs for options that are not plain strings.
_OPTION_KWARGS = {
    "algorithms": {"nargs": "+", "choices": list(ALGORITHMS)},
    "as_of": {"type": datetime.fromisoformat},
    "cluster_counts": {"nargs": "+", "type": int},
    "date_forms": {"nargs": "+"},
    "detailed": {"action": "store_true"},
    "file_format": {"choices": [CSV, WORKBOOK_FORMAT]},
    "names": {"nargs": "+", "type": _parse_number_and_name},
    "order_by": {"nargs": "+"},
    "parameters": {"nargs": "+", "type": _parse_key_value},
    "profile": {"action": "store_true"},
    "reference_dates": {"nargs": "+", "type": date.fromisoformat},
    "rows": {"type": int},
    "strict": {"action": argparse.BooleanOptionalAction},
}
# Options that are combined into the ``settings`` parameter.
_TRAINING_OPTIONS = {
    "clusters": "number of segments",
    "seed": "random seed",
    "starts": "k-means starts, of which the best is kept",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv``. Return exit status 1 if the job rejects its input."""
    arguments = vars(_build_parser().parse_args(argv))
    command, master, conf = (
        arguments.pop(name) for name in ("command", "master", "conf")
    )
    if command == "list-queries":
        for name, query in all_queries().items():
            print(f"{name:<34}{_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("buyerlens").setLevel(logging.INFO)
    try:
        if "clusters" in arguments:
            training_kwargs = {name: arguments.pop(name) for name in _TRAINING_OPTIONS}
            arguments["settings"] = TrainingSettings(**training_kwargs)
        spark = SparkSession.getActiveSession() or build_session(master, dict(conf))
        result = COMMANDS[command](spark, **arguments)
    except (BuyerlensError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    report = result.reports() if isinstance(result, Run) else result
    print(json.dumps(report, indent=2, default=str))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="buyerlens", description=__doc__)
    parser.add_argument("--master", help="where Spark runs, such as 'local[*]'")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        help="Spark setting: key=value",
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_options(subparser, parameter)
    subparsers.add_parser("list-queries", help="List the ready-made queries.")
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "settings":
        for name, help_text in _TRAINING_OPTIONS.items():
            default = getattr(DEFAULT_TRAINING_SETTINGS, name)
            help_text = f"{help_text} (default: {default})"
            parser.add_argument(f"--{name}", type=int, default=default, help=help_text)
        return
    is_required = parameter.default is parameter.empty
    help_text = _OPTION_HELP[parameter.name]
    if not is_required and parameter.default not in (None, "", ()):
        help_text = f"{help_text} (default: {parameter.default})"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=is_required,
        default=None if is_required else parameter.default,
        help=help_text,
        **_OPTION_KWARGS.get(parameter.name, {}),
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
