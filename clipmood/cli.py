"""Command-line interface: ``python -m clipmood COMMAND --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from clipmood.commands import COMMANDS
from clipmood.inputs import Inputs
from clipmood.sources.schemas import TABLES

_MODEL_TABLES = ("word_vectors", "saved_networks")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = vars(_build_parser().parse_args(argv))
    name, tables_dir, models_dir = (
        args.pop(key) for key in ("command", "tables", "models")
    )
    paths = {
        table: f"{models_dir}/{table}.parquet" for table in _MODEL_TABLES if models_dir
    }
    paths |= {table: path for table in TABLES if (path := args.pop(table))}

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"clipmood {name}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    result_df = COMMANDS[name](Inputs(spark, tables_dir, **paths), **args)
    if result_df is not None:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clipmood", description="Sentiment of short videos, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_function_arguments(subparser, function)
        _add_table_path_options(subparser)
    return parser


def _add_function_arguments(
    parser: argparse.ArgumentParser, function: Callable
) -> None:
    """Add each parameter after the first as an option if keyword-only, else as a positional."""
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = int if parameter.annotation in (int, int | None) else str
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )


def _add_table_path_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "tables", "A path may be Parquet or CSV, file or folder."
    )
    group.add_argument(
        "--tables", metavar="FOLDER", help="holds NAME.parquet for all other tables"
    )
    group.add_argument(
        "--models", metavar="FOLDER", help="the output of train or import-models"
    )
    for table in TABLES:
        group.add_argument("--" + table.replace("_", "-"), metavar="PATH")
