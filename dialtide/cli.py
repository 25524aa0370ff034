"""Run a report, job, stream or model by name.

A source or warehouse is a folder, ``catalog:<schema>`` or ``connection:<name>``.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from dialtide.registry import TASKS, Task
from dialtide.session import build_session
from dialtide.settings import Market
from dialtide.sources.database import Database
from dialtide.sources.tables import TableReader
from dialtide.sources.warehouse import (
    CatalogSchema,
    Warehouse,
    append_stamped,
    open_warehouse,
)

_CONVERTERS = {
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
    Market: Market.from_json,
}


def _accepted_types(parameter: inspect.Parameter) -> tuple:
    return get_args(parameter.annotation) or (parameter.annotation,)


def _get_cli_parameters(task: Task) -> list[inspect.Parameter]:
    """Return the task parameters that can be parsed from command-line strings."""
    parameters = inspect.signature(task).parameters.values()
    return [p for p in parameters if _accepted_types(p)[0] in _CONVERTERS]


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    converter = _CONVERTERS[_accepted_types(parameter)[0]]
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name, type=converter)
    elif parameter.default is parameter.empty:
        subparser.add_argument(option, type=converter, required=True)
    else:
        subparser.add_argument(
            option, type=converter, default=parameter.default, help="(%(default)s)"
        )


def parse_arguments(
    argv: Sequence[str] | None = None, tasks: Mapping[str, Task] = TASKS
) -> argparse.Namespace:
    """Parse ``argv`` with one subcommand per task, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="dialtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="task", required=True, metavar="task")
    for name, task in tasks.items():
        doc = inspect.getdoc(task)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=task)
        for parameter in _get_cli_parameters(task):
            _add_parameter(subparser, parameter)
        group = subparser.add_argument_group("result")
        group.add_argument(
            "--show", type=int, default=20, help="rows to print (%(default)s)"
        )
        group.add_argument(
            "--append-to", metavar="WAREHOUSE", help="append there, do not print"
        )
        group.add_argument(
            "--table", default=name, help="the table to append to (%(default)s)"
        )
        group.add_argument(
            "--stamp", action="store_true", help="add the local time of the load"
        )
    return parser.parse_args(argv)


def _resolve_location(spark: SparkSession, location: str) -> str | Warehouse:
    scheme, _, name = location.partition(":")
    if scheme == "catalog":
        return CatalogSchema(spark, name)
    return Database.named(spark, name) if scheme == "connection" else location


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected task and print its result or append it to a warehouse table."""
    task = args.function
    kwargs = {}
    for parameter in _get_cli_parameters(task):
        value = getattr(args, parameter.name)
        is_location = {TableReader, Warehouse} & set(_accepted_types(parameter))
        kwargs[parameter.name] = (
            _resolve_location(spark, value) if is_location and value else value
        )
    result_df = task(spark, **kwargs)

    if args.append_to is None:
        result_df.show(args.show, truncate=False)
        return
    warehouse = open_warehouse(
        spark, _resolve_location(spark, args.append_to), args.task
    )
    if args.stamp:
        append_stamped(warehouse, args.table, result_df)
    else:
        warehouse.append(args.table, result_df)


def main(argv: Sequence[str] | None = None, tasks: Mapping[str, Task] = TASKS) -> None:
    """Run the ``dialtide`` CLI, optionally with a custom set of ``tasks``."""
    args = parse_arguments(argv, tasks)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dialtide").setLevel(logging.INFO)
    with build_session(f"dialtide {args.task}") as spark:
        run(spark, args)
