"""DuckDB SQL reference implementations of the deterministic queries.

The statements share no code with the Spark jobs, so tests can compare the two. A file can declare
dependencies on other files in its first line, for example ``-- uses: observed_trades``.
"""

from __future__ import annotations

from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_plain_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_plain_sql(name: str) -> str:
    """Load ``sql/NAME.sql``, recursively inlining its dependencies as CTEs."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text()
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return sql
    dependencies = [
        dep.strip() for dep in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{dep} AS (\n{load_plain_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}) AS result\n"
