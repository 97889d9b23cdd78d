"""Helpers for building SQL literals and common expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

NULL_TEXT = "CAST(NULL AS STRING)"
NULL_INT = "CAST(NULL AS INT)"


def literal(value: str | int) -> str:
    """Format `value` as an escaped SQL literal."""
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def case_when(
    expression: str, branches: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that selects the branch (a SQL expression) whose key equals `expression`."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {branch}" for key, branch in branches.items()
    )
    return f"CASE {expression} {when_clauses} ELSE {otherwise} END"


def translate(
    expression: str, mapping: Mapping[str, str | int], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps `expression` to a literal using `mapping`."""
    return case_when(
        expression, {key: literal(value) for key, value in mapping.items()}, otherwise
    )


def named_struct(**columns: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in columns.items())
        + ")"
    )


def explode_rows(*rows: str) -> str:
    """Explode each input row into the given rows, so a single scan can feed multiple groupings."""
    return f"inline(array({', '.join(rows)}))"
