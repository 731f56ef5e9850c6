"""Command-line interface: ``python -m pennantry <query> --source <folder or JDBC URL> ...``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from pennantry.catalog import QUERIES
from pennantry.operators.recap import RecapTemplate
from pennantry.runtime import build_session
from pennantry.sources.database import Database
from pennantry.sources.season import Season
from pennantry.streaming import Pace


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# Parser and metavar for each option that isn't a plain JSON value.
OPTION_PARSERS = {
    "output": (str, "FOLDER"),
    "live": (str, "FOLDER"),
    "archive": (str, "FOLDER"),
    "text": (str, "SQL"),
    "league_ids": (lambda text: [int(part) for part in text.split(",")], "ID,ID"),
    "run_time": (datetime.fromisoformat, "ISO_TIME"),
    "opening_day": (datetime.fromisoformat, "ISO_TIME"),
    "cut_off": (datetime.fromisoformat, "ISO_TIME"),
    "as_of": (datetime.fromisoformat, "ISO_TIME"),
    "wait": (_parse_minutes, "MINUTES"),
    "gap": (_parse_minutes, "MINUTES"),
    "look_back": (_parse_minutes, "MINUTES"),
    "wording": (lambda text: RecapTemplate(**json.loads(text)), "JSON"),
    "pace": (lambda text: Pace(**json.loads(text)), "JSON"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per query parameter."""
    parser = argparse.ArgumentParser(
        prog="pennantry", description="Run a query or job."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the tables, or a JDBC URL"
        )
        subparser.add_argument(
            "--jdbc-options", type=Path, help="JSON file with user, password, ..."
        )
        subparser.add_argument(
            "--rules", type=json.loads, metavar="JSON", help="changed rules"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            parse_value, metavar = OPTION_PARSERS.get(
                parameter.name, (json.loads, "JSON")
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parse_value,
                metavar=metavar,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    _run_query(**vars(build_parser().parse_args(argv)))


def _run_query(
    query: str,
    source: str,
    jdbc_options: Path | None,
    rules: dict[str, Any] | None,
    save: str | None,
    show: int,
    **options: Any,
) -> None:
    spark = build_session()
    if source.startswith("jdbc:"):
        source = Database(
            source, json.loads(jdbc_options.read_text()) if jdbc_options else {}
        )
    if rules:
        source = Season.open(spark, source).with_rules(**rules)
    result_df = QUERIES[query](spark, source, **options)
    if save:
        result_df.write.parquet(save)
        result_df = spark.read.parquet(save)
    if show:
        result_df.show(show, truncate=60)
