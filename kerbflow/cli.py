"""Command-line argument parsing and dispatch."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import date

from kerbflow import commands
from kerbflow.catalog import SIDE_STREAMS, discover_queries
from kerbflow.plans.reports.nightly import NoReadingsError
from kerbflow.session import build_session
from kerbflow.sources.kafka import KafkaTopic
from kerbflow.sources.tables import RetiredPartitionError


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_NAME_VALUE_OPTION = {
    "type": _name_and_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

_OPTIONS = {
    "data": {"metavar": "FOLDER", "help": "the data folder to read"},
    "out": {"metavar": "FOLDER", "help": "the folder to write tables to"},
    "kafka": {"metavar": "SERVERS", "help": "the Kafka bootstrap servers"},
    "topic": {
        "default": KafkaTopic.name,
        "help": "the Kafka topic (default: %(default)s)",
    },
    "kafka-option": {
        **_NAME_VALUE_OPTION,
        "help": "a setting of Spark's Kafka connector",
    },
    "bytes-per-batch": {
        "type": int,
        "help": "the most bytes of a recorded topic in one batch",
    },
    "drain": {"action": "store_true", "help": "process what has arrived, then end"},
    "jdbc-url": {
        "metavar": "URL",
        "help": "a database to copy rows to (migrate: from)",
    },
    "table": {
        **_NAME_VALUE_OPTION,
        "help": "a table's name in the database, such as traffic_raw=readings",
    },
    "reports": {"metavar": "FOLDER", "help": "a folder of CSV reports"},
    "archive": {
        "metavar": "FOLDER",
        "help": "compact the date into this folder and read it there",
    },
    "stream": {
        "choices": SIDE_STREAMS,
        "help": "the side stream whose table to work on",
    },
    "rule": {
        **_NAME_VALUE_OPTION,
        "help": "a changed threshold, such as critical_speed=12",
    },
    "date": {
        **_DATE_OPTION,
        "help": "the UTC date to work on (nightly: yesterday unless given)",
    },
    "today": {
        **_DATE_OPTION,
        "help": "the date from which retention counts (default: today in UTC)",
    },
    "first": {**_DATE_OPTION, "help": "the first date (default: the earliest)"},
    "last": {**_DATE_OPTION, "help": "the last date (default: the latest)"},
    "set": {
        **_NAME_VALUE_OPTION,
        "help": "an argument of the query, such as today=2025-03-18",
    },
    "save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new Parquet folder",
    },
    "rows": {
        "type": int,
        "default": 20,
        "help": "the rows to show (default: %(default)s)",
    },
}

_STREAMING_OPTIONS = (
    "data",
    "kafka",
    "topic",
    "kafka-option",
    "bytes-per-batch",
    "drain",
    "rule",
)
_OUTPUT_OPTIONS = ("save", "rows")

# Maps each command handler to its (required, optional) options.
_COMMANDS = {
    commands.live: (("out",), (*_STREAMING_OPTIONS, "jdbc-url")),
    commands.stream: (("out",), _STREAMING_OPTIONS),
    commands.batches: (("data",), _OUTPUT_OPTIONS),
    commands.nightly: (
        ("data", "out"),
        ("date", "today", "rule", "jdbc-url", "archive"),
    ),
    commands.catchup: (("data", "out"), ("today", "rule")),
    commands.backfill: (("data", "out"), ("first", "last", "rule")),
    commands.restate: (("data", "out"), ("first", "last", "rule")),
    commands.expire: (("out",), ("today", "rule")),
    commands.archive: (("data", "out"), ("date", "first", "last", "stream")),
    commands.migrate: (("out",), ("jdbc-url", "table", "reports")),
    commands.replay: (("data", "kafka"), ("topic", "kafka-option", "first", "last")),
    commands.query: (("data",), ("set", *_OUTPUT_OPTIONS)),
    commands.sql: (("data",), _OUTPUT_OPTIONS),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(
        prog="kerbflow", description="Road-traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for func, (required, optional) in _COMMANDS.items():
        command = subparsers.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        command.set_defaults(run=func)
        for name in (*required, *optional):
            command.add_argument(
                f"--{name}", required=name in required, **_OPTIONS[name]
            )
    subparsers.choices["stream"].add_argument("name", choices=SIDE_STREAMS)
    subparsers.choices["query"].add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    subparsers.choices["sql"].add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in sorted(discover_queries().items()):
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    try:
        args.run(build_session(f"kerbflow-{args.command}"), args)
    except commands.UsageError as error:
        parser.error(str(error))
    except (NoReadingsError, RetiredPartitionError) as error:
        print(f"kerbflow: {error}", file=sys.stderr)
        return 1
    return 0
