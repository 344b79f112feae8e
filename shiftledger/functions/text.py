"""Quoting helpers for identifiers and paths in catalog SQL statements."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote text as a SQL string literal. ``$`` is escaped so Spark does not expand ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
