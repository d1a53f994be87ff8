"""Identifier quoting and other helpers for building SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL, even if it is a keyword or contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Backtick-quote each name."""
    return [quote_identifier(name) for name in names]


def listed(names: Iterable[str]) -> str:
    """Return the quoted names as a comma-separated argument list."""
    return ", ".join(quote_identifiers(names))


def evaluate_once(expression: str) -> str:
    """Wrap an expensive select expression so Spark evaluates it once instead of inlining it into each filter on it."""
    return f"explode(array({expression}))"
