"""Command-line interface. Each query and command becomes a subcommand, with options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType, NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from pulseloom import commands
from pulseloom.jobs.monitoring import BudgetAlert
from pulseloom.queries import (
    analytics,
    costs,
    features,
    loading,
    measurements,
    models,
    streams,
    uploads,
)
from pulseloom.session import build_session, local_settings

log = logging.getLogger(__name__)

QUERY_MODULES = (
    uploads,
    loading,
    measurements,
    features,
    analytics,
    costs,
    streams,
    models,
)
MODULES = (commands, *QUERY_MODULES)
DESCRIPTION = "Wrist-sensor analytics on Apache Spark."


def public_functions(*modules) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def instant(text: str) -> datetime:
    """Parse ``now`` or an ISO date or datetime, assuming UTC if no offset is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_value_parser(annotation) -> Callable[[str], object]:
    """Return the option parser for a type annotation. Lists are comma-separated; "" means None for optional types."""
    arg_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    convert = {datetime: instant, Sequence[str]: lambda text: text.split(",")}.get(
        arg_types[0], arg_types[0]
    )

    def parse_value(text: str) -> object:
        return None if text == "" and NoneType in arg_types else convert(text)

    return parse_value


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            value_parser = _get_value_parser(parameter.annotation)
            parser.add_argument(
                option,
                type=value_parser,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(
    modules: Sequence[ModuleType] = MODULES, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function, using the first module's package as the program name."""
    parser = argparse.ArgumentParser(
        prog=modules[0].__package__, description=description
    )
    subcommands = parser.add_subparsers(metavar="command", required=True)
    for name, function in public_functions(*modules).items():
        summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
        subcommand = subcommands.add_parser(name, help=summary, description=summary)
        _add_parameters(subcommand, function)
        subcommand.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subcommand.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        subcommand.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subcommand.set_defaults(function=function)
    return parser


def _output_result(
    result: DataFrame | dict[str, DataFrame] | None,
    output_dir: str | None,
    num_rows: int,
) -> None:
    if isinstance(result, dict):
        for name, df in result.items():
            print(name)
            _output_result(df, output_dir and f"{output_dir}/{name}", num_rows)
    elif result is not None and output_dir:
        result.write.parquet(output_dir)
    elif result is not None:
        result.show(num_rows, truncate=80)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a budget alert."""
    options = vars((parser or build_parser()).parse_args(argv))
    function, output_dir, num_rows, cores = map(
        options.pop, ("function", "output", "show", "local")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pulseloom").setLevel(logging.INFO)
    spark = build_session(local_settings(cores) if cores else None)
    try:
        _output_result(function(spark, **options), output_dir, num_rows)
    except BudgetAlert as alert:
        log.error("%s", alert)
        return 1
    return 0
