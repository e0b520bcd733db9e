"""The arguments of each command."""

import argparse
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from farehouse.cli import catalog, commands
from farehouse.cli.request import Request
from farehouse.models.demand import DEFAULT_MAX_TREND
from farehouse.operators.rules import DEFAULT_POLICY, Rule
from farehouse.streaming.dedup import HORIZON_DAYS

ArgumentAdder = Callable[[argparse.ArgumentParser], object]
"""Adds some arguments to a command."""


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each is described by its function's docstring."""
    parser = argparse.ArgumentParser(
        prog="farehouse", description="Load and analyse taxi trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[Request], DataFrame | None], *argument_groups: ArgumentAdder
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    command(commands.manifest, _landing, _result)
    command(
        commands.inspect,
        _landing,
        _make_name_argument(catalog.INSPECTIONS),
        _policy,
        _result,
    )
    command(
        commands.compare,
        _loading,
        _make_name_argument(catalog.COMPARISONS),
        _months,
        _result,
    )
    command(commands.load, _loading, _result).add_argument(
        "--gold-history", action="store_true", help="build Gold from all stored months"
    )
    for monthly in (commands.load_month, commands.backfill):
        command(monthly, _loading).add_argument("month", type=_month, help="as yyyy-mm")
    command(commands.merge, _loading, _result).add_argument(
        "batch_id",
        help="names the batch's part of the quarantine; reuse it for a rerun",
    )
    command(commands.load_new, _loading, _result)
    command(commands.warehouse, _loading, _result)
    command(commands.withdraw, _loading, _result).add_argument(
        "month",
        type=_month,
        help="the month that the delivery is named for, as yyyy-mm",
    )
    stream = command(commands.stream, _loading, _make_name_argument(catalog.STREAMS))
    stream.add_argument(
        "--every", help="keep running and poll this often, such as '5 minutes'"
    )
    stream.add_argument(
        "--horizon-days",
        type=int,
        default=HORIZON_DAYS,
        help="for dedup: days of pickups kept before the latest delivery (default: %(default)s)",
    )
    command(commands.replay, _lake, _required_zones, _policy, _result)
    command(commands.ingest_zones, _lake, _required_zones, _result)
    zone_check = _make_name_argument(catalog.ZONE_CHECKS)
    command(commands.check_zones, _lake, zone_check, _required_zones, _months, _result)
    command(commands.restate, _lake, _required_zones, _result)
    command(commands.compact, _lake, _result).add_argument(
        "--target-mb",
        type=int,
        help="target file size (default: the one that loads aim for)",
    )
    command(commands.gold, _lake)
    command(commands.star, _lake, _required_zones, _months)
    command(
        commands.report, _lake, _make_name_argument(catalog.REPORTS), _months, _result
    )
    forecast = command(commands.forecast, _lake, _required_zones, _result)
    forecast.add_argument(
        "week", type=date.fromisoformat, help="its first day, as yyyy-mm-dd"
    )
    forecast.add_argument(
        "--max-trend",
        type=float,
        default=DEFAULT_MAX_TREND,
        help="how far the level may move from a mean week (default: %(default)s)",
    )
    command(commands.sql, _lake, _result).add_argument("query")
    return parser


def _landing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "landing", help="a folder of trip Parquet files, or one such file"
    )


def _lake(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("lake", help="the output folder")


def _loading(parser: argparse.ArgumentParser) -> None:
    _landing(parser)
    _lake(parser)
    parser.add_argument(
        "--zones", help="the zone CSV (default: the one in the landing folder)"
    )
    _policy(parser)


def _required_zones(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--zones", required=True, help="the zone CSV")


def _make_name_argument(names: Iterable[str]) -> ArgumentAdder:
    return lambda parser: parser.add_argument(
        "name", choices=list(names), metavar="NAME", help="one of %(choices)s"
    )


def _months(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--months",
        type=lambda text: f"{_month(text):%Y-%m}",
        nargs="+",
        help="read only these Silver months, as yyyy-mm",
    )


def _policy(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rule",
        type=_rule,
        action="append",
        default=[],
        metavar="NAME=CONDITION",
        help="add a rule, or change a standard rule together with its gate",
    )
    parser.add_argument(
        "--skip-rule",
        choices=[rule.name for rule in DEFAULT_POLICY.rules],
        action="append",
        default=[],
        metavar="NAME",
        help="switch a rule off and leave its gate on; one of %(choices)s",
    )


def _result(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: %(default)s)"
    )


def _month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month like 2024-04"
        ) from None


def _rule(text: str) -> Rule:
    name, _, demand = text.partition("=")
    if not (name.isidentifier() and demand):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=CONDITION")
    return Rule(name, demand)
