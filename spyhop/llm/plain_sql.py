"""Reference implementations of the corpus queries in plain DuckDB SQL.

The statements use no sketches, banding or pruning: they count every string and compare every pair.
This makes them an independent check on sample tables, but far too slow for anything larger.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Load the statement in ``sql/NAME.sql``. Its input tables must have unique, non-null keys."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()
