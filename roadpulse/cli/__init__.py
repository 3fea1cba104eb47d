"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from roadpulse.cli import batch, live, serving
from roadpulse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "roadpulse", description="Road-accident analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (batch, live, serving):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadpulse").setLevel(logging.INFO)
    result = args.run(build_session(args.command, args.master), args)
    if result is not None:
        result.show(args.rows, truncate=60)
