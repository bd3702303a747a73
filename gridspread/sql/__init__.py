"""Declarative SQL statements of the market queries, for DuckDB.

Each ``<query>.sql`` file holds the final ``SELECT`` of one query, written
over the landed tables as views named after them.  ``market_inputs.sql``
holds the shared chain (counting calls, staged tables, daily quotes,
dimension, wind share, fact) as common table expressions.  The statements
state the same rules as the Spark jobs, independently, so the two can be
compared row by row.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "market_inputs.sql"
    )


def statement(name: str) -> str:
    """The full DuckDB statement of query ``name``."""
    body = _read(name)
    if body.lstrip().upper().startswith("-- STANDALONE"):
        return body
    return "WITH " + _read("market_inputs").strip().rstrip(",") + "\n" + body
