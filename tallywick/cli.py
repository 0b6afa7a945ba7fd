"""Command-line interface: ``python -m tallywick <command> ...``.

Each command is a function. Its positional parameters after ``spark`` become CLI arguments, and its
keyword-only parameters select the shared options it accepts.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallywick import commands
from tallywick.session import build_session
from tallywick.sources.properties import read_properties

COMMANDS: dict[str, Callable[..., None]] = {
    "word-count": commands.word_count,
    "word-lengths": commands.word_lengths,
    "generate": commands.generate,
    "multiply": commands.multiply,
    "check-product": commands.check_product,
    "candles": commands.candles,
    "load-trades": commands.load_trades,
    "update-candles": commands.update_candles,
    "restate-candles": commands.restate_candles,
    "zoom-candles": commands.zoom_candles,
    "update-vocabulary": commands.update_vocabulary,
    "export-terms": commands.export_terms,
    "export-transposes": commands.export_transposes,
    "load-matrices": commands.load_matrices,
    "refresh-product": commands.refresh_product,
    "generate-batch": commands.generate_batch,
    "solve": commands.solve,
    "power": commands.power,
    "watch-trades": commands.watch_trades,
    "watch-words": commands.watch_words,
    "stream-candles": commands.stream_candles,
    "publish-candles": commands.publish_candles,
    "price-board": commands.price_board,
    "stream-word-lengths": commands.stream_word_lengths,
    "stream-cells": commands.stream_cells,
    "stream-product": commands.stream_product,
    "export-totals": commands.export_totals,
    "report": commands.report,
}


def _parse_property(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _add_parameter(parser: argparse.ArgumentParser, name: str) -> None:
    if name == "properties":
        parser.add_argument(
            "-conf", "--conf", metavar="FILE", help="an XML file of named properties"
        )
        parser.add_argument(
            "-D",
            dest="properties",
            metavar="NAME=VALUE",
            type=_parse_property,
            action="append",
            default=[],
            help="a property; overrides the file",
        )
    elif name == "interval":
        parser.add_argument(
            "--interval",
            help="keep watching, with a batch this often, such as '1 minute'",
        )
    elif name == "final":
        parser.add_argument(
            "--final",
            action="store_true",
            help="the feed has ended: publish all that is left",
        )
    else:
        parser.add_argument(name)


def _format_report_list() -> str:
    return "reports:\n" + "\n".join(
        f"  {name:<26}{report.__doc__}" for name, report in commands.reports().items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="tallywick")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in list(inspect.signature(command).parameters)[1:]:
            _add_parameter(subparser, parameter)
    report_parser = subparsers.choices["report"]
    report_parser.epilog, report_parser.formatter_class = (
        _format_report_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if the command fails and 2 on a usage error."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(f"tallywick {command}")
    try:
        if "properties" in options:
            conf_path = options.pop("conf")
            options["properties"] = (
                read_properties(spark, conf_path) if conf_path else {}
            ) | dict(options["properties"])
        COMMANDS[command](spark, **options)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"tallywick {command}: {error}", file=sys.stderr)
        return 1
    return 0
