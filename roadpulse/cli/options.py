"""Command registration helpers and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Option = Callable[[ArgumentParser], Any]
Action = Callable[[SparkSession, Namespace], DataFrame | None]


class CommandGroup:
    """A registry of subcommands. Each uses its handler's name, with the docstring as help text."""

    def __init__(self) -> None:
        self._declared: dict[Action, tuple[Option, ...]] = {}

    def add(self, *options: Option) -> Callable[[Action], Action]:
        def register(handler: Action) -> Action:
            self._declared[handler] = options
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, options in self._declared.items():
            name = handler.__name__.replace("_", "-")
            summary = handler.__doc__
            parser = subparsers.add_parser(name, help=summary, description=summary)
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define a CLI argument. A numeric default also sets the argument's type."""
    default = kwargs.get("default")
    if isinstance(default, int | float):
        kwargs["type"] = type(default)
    help_text = (
        description if default is None else f"{description} (default: %(default)s)"
    )
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def utc_time(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp as a naive UTC datetime. A missing offset implies UTC."""
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


INPUT_OPTION = option("--input", "accident CSV file or folder", required=True)
WAREHOUSE_OPTION = option(
    "--warehouse", "folder of all tables, views and models", required=True
)
WEATHER_OPTION = option("--weather", "Parquet log of weather calls")
NOW_OPTION = option("--now", "the present time in UTC", type=utc_time, default="now")
