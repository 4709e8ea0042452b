"""Executor-side logic for event replay."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle

_ROWS_PER_BATCH = 10_000


class StateMachine(Protocol):
    """State machine for a single key, initialized from its state rows."""

    def apply(self, event: dict) -> dict:
        """Apply the event to the state and return its verdict."""

    def rows(self) -> Iterable[dict]:
        """Return the current state rows."""


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


pickle_module_by_value(__name__)


def walk_partition(
    machine: Callable, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replay a partition of (`key`, `state`, `event`) rows sorted by key, with state rows before events."""
    rows = (row for batch in batches for row in zip(*map(_to_pylist, batch.columns)))
    results = (
        result
        for key, group in groupby(rows, itemgetter(0))
        for result in _replay_key(machine, key, group)
    )
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _replay_key(machine: Callable, key: dict, rows: Iterable[tuple]) -> Iterator[dict]:
    state_rows, state_machine = [], None
    for _, state, event in rows:
        if event is None:
            state_rows.append(state)
        else:
            state_machine = state_machine or machine(state_rows)
            yield {"verdict": state_machine.apply(event)}
    yield from (
        {"state": row | key}
        for row in (state_machine.rows() if state_machine else state_rows)
    )


def _to_pylist(column: pa.Array) -> list:
    """Return the same result as `column.to_pylist()`, using a much faster columnar conversion through NumPy."""
    if column.null_count:
        non_null_values = iter(_to_pylist(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in _to_pylist(column.is_valid())
        ]
    if pa.types.is_struct(column.type):
        names = [field.name for field in column.type]
        return [
            dict(zip(names, row)) for row in zip(*map(_to_pylist, column.flatten()))
        ]
    if pa.types.is_list(column.type):
        elements = iter(_to_pylist(column.flatten()))
        return [
            list(islice(elements, length))
            for length in _to_pylist(column.value_lengths())
        ]
    return column.to_numpy(zero_copy_only=False).tolist()
