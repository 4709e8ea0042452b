"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def rows_of(frame: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in frame.collect()]


def sorted_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in frame.selectExpr(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def select_columns(rows: Iterable[Mapping], *columns: str) -> list[dict]:
    return [{column: row.get(column) for column in columns} for row in rows]


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        first_extra, first_missing = (
            min(rows, key=repr, default=None) for rows in (extra, missing)
        )
        raise AssertionError(
            f"{len(extra)} surplus and {len(missing)} missing\n+ {first_extra}\n- {first_missing}"
        )


def _normalize_value(value: object) -> object:
    if isinstance(value, Mapping):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
