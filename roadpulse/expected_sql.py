"""DuckDB reference SQL that defines the expected result of each query.

Each query has a ``<query>.sql`` file next to its code, written for clarity rather than scale. The
tests compare the results of the two. Statements reference the tables in a data directory by name,
and a ``{{name}}`` placeholder expands to the subquery or expression in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_files())


def load(name: str) -> str:
    """Load the named SQL statement with all includes expanded."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load(match[1])})", statement)
