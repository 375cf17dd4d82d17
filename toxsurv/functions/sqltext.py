"""Build SQL expression text from rule data.

Rule chains over dozens of prefixes become one ``CASE`` expression parsed once by Spark, instead of thousands
of column-building calls from Python; the optimizer sees the same expression either way.
"""

from __future__ import annotations

from collections.abc import Sequence


def quote(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def starts_with_any(expr: str, prefixes: Sequence[str]) -> str:
    if not prefixes:
        return "false"
    return "(" + " OR ".join(f"startswith({expr}, {quote(p)})" for p in prefixes) + ")"


def in_list(expr: str, values: Sequence[str]) -> str:
    return f"({expr} IN (" + ", ".join(quote(v) for v in values) + "))"


def case(branches: Sequence[tuple[str, str]], otherwise: str = "NULL") -> str:
    """``CASE WHEN cond THEN value ... ELSE otherwise END`` from (condition, value expression) pairs."""
    if not branches:
        return otherwise
    return "CASE " + " ".join(f"WHEN {c} THEN {v}" for c, v in branches) + f" ELSE {otherwise} END"


def first_prefix_match(expr: str, rules: Sequence[tuple[str, Sequence[str]]], fallback: str | None) -> str:
    """The label of the first rule with a prefix that ``expr`` starts with, else the fallback."""
    branches = [(starts_with_any(expr, prefixes), quote(label)) for label, prefixes in rules if prefixes]
    return case(branches, quote(fallback) if fallback is not None else "CAST(NULL AS STRING)")
