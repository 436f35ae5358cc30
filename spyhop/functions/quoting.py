"""Render identifiers and literals as Spark SQL.

Feature plans contain hundreds of expressions. Passing each to Spark as one string costs one JVM
call, whereas composing it from ``Column`` objects costs dozens.
"""

from __future__ import annotations


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float) -> str:
    """Render a value as a SQL literal.

    Strings are hex-encoded so that no escaping rule or session setting can alter them.
    """
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"a constant of type {type(value).__name__} is not supported")
