"""Helpers for composing SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def literal(value: str | int | date | datetime | None) -> str:
    """Format a Python value as a SQL literal. Datetimes become `TIMESTAMP_NTZ` (no time zone)."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def literals(values: Iterable) -> str:
    """Format values as comma-separated literals for `IN (...)` and `array(...)`."""
    return ", ".join(literal(value) for value in values)


def named_pairs(fields: Mapping[str, str]) -> str:
    """Build the arguments of `named_struct(...)` or `map(...)` from the given names and expressions."""
    return ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())


def translate(value: str, mapping: Mapping) -> str:
    """Build a CASE expression that looks up `value` in a small mapping; null if there is no match."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} END"


def first_true_name(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return the name of the first true condition, falling back to `otherwise`."""
    fallback = f"CAST({literal(otherwise)} AS string)"
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {fallback} END" if conditions else fallback


def all_true_names(conditions: Mapping[str, str]) -> str:
    """Return an array with the names of all true conditions, in the given order."""
    names = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({names}))"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regex. Unlike `$`, this does not allow a trailing newline."""
    return f"{text} RLIKE " + literal(rf"\A(?:{pattern})\z")


def money(amount: str, scale: int = 2) -> str:
    """Cast a monetary amount to a maximum-precision decimal, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS decimal(38, {scale}))"
