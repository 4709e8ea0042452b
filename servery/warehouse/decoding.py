"""Decode and validate change events."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from servery.functions.calendar import parse_time
from servery.functions.events import (
    ACTIONS,
    ENVELOPE,
    ENVELOPE_SHAPE,
    leaf_texts,
    read_leaf,
)
from servery.functions.json import object_type
from servery.functions.sql import first_true_name, literal, literals
from servery.model.dimensions import COLUMN_TYPES, DIMENSIONS, Dimension
from servery.operators.parsing import with_json


def decode_events(records: DataFrame) -> DataFrame:
    """Deduplicate feed records by `seq`, parse their event fields and add a validation `status`.

    The status is the first that applies: `unreadable` (not a JSON object), `bad_envelope` (unknown
    action or target, or invalid timestamp), `bad_key`, `bad_value`, otherwise `ok`. `key` and `patch`
    map field names to strings; explicit nulls are in the map, omitted fields are not.
    """
    seq_expr = "coalesce(seq, raise_error('A feed record has no seq.')) AS seq"
    deduplicated = records.selectExpr(seq_expr, "filename", "content").dropDuplicates(
        ["seq"]
    )
    events = (
        with_json(
            deduplicated, "content", "event", ENVELOPE_SHAPE, object_type(ENVELOPE)
        )
        .selectExpr(
            "*",
            "event.action AS action",
            "event.targetDimension AS target",
            f"{parse_time('event.timestamp', '.')} AS event_time",
            f"{leaf_texts('event.primaryKey')} AS key",
            f"IF(event.action = 'DELETE', map(), {leaf_texts('event.values')}) AS patch",
        )
        .selectExpr("*", f"{_status_expr()} AS status")
    )
    envelope_exprs = [
        f"IF(status IN ('unreadable', 'bad_envelope'), NULL, {column}) AS {column}"
        for column in ("action", "target", "event_time")
    ]
    return events.selectExpr(
        "seq", "filename", "content", "status", *envelope_exprs, "key", "patch"
    )


def typed_events(decoded: DataFrame, dimension: Dimension) -> DataFrame:
    """Return a dimension's valid events with one typed column per field.

    `key_<field>` is null when the event's key does not include that field. `named` lists the fields
    that an UPDATE sets, which distinguishes omitted fields from explicit nulls. An INSERT yields a full
    row, taking each field from its values, then its key, then the defaults.
    """
    keys = [
        f"{read_leaf(f'key[{literal(name)}]', COLUMN_TYPES[name])} AS key_{name}"
        for name in dimension.key_fields
    ]
    values = []
    for name in (*dimension.identity, *dimension.value_fields):
        field = literal(name)
        default = literal(dimension.defaults.get(name))
        raw_value = f"IF(map_contains_key(patch, {field}), patch[{field}], coalesce(key[{field}], {default}))"
        values.append(f"{read_leaf(raw_value, COLUMN_TYPES[name])} AS {name}")
    valid_events = decoded.filter(f"status = 'ok' AND target = '{dimension.name}'")
    return valid_events.selectExpr(
        "seq", "action", "event_time", *keys, *values, "map_keys(patch) AS named"
    )


def _status_expr() -> str:
    def to_sql_array(fields: Iterable[str]) -> str:
        return f"array({literals(sorted(fields))})"

    def case_by_target(build_expr: Callable[[Dimension], str]) -> str:
        return f"CASE target {' '.join(f'WHEN {literal(d.name)} THEN {build_expr(d)}' for d in DIMENSIONS)} END"

    key_shapes = case_by_target(
        lambda d: f"array({', '.join(to_sql_array(shape) for shape in d.key_shapes)})"
    )
    allowed_fields = case_by_target(lambda d: to_sql_array(d.value_fields))
    required_fields = case_by_target(lambda d: to_sql_array(d.required))
    required_on_insert = case_by_target(
        lambda d: to_sql_array({*d.natural_key, *d.required} - set(d.defaults))
    )
    rules = {
        "unreadable": ["event IS NOT NULL"],
        "bad_envelope": [
            f"action IN ({literals(ACTIONS)})",
            f"target IN ({literals(dimension.name for dimension in DIMENSIONS)})",
            "event_time IS NOT NULL",
        ],
        "bad_key": [
            f"array_contains({key_shapes}, sort_array(map_keys(key)))",
            "forall(map_values(key), text -> text IS NOT NULL)",
            _type_check_expr("event.primaryKey", "key"),
        ],
        "bad_value": [
            f"array_size(array_except(map_keys(patch), {allowed_fields})) = 0",
            _type_check_expr("event.values", "patch"),
            f"forall({required_fields}, name -> patch[name] IS NOT NULL OR NOT map_contains_key(patch, name))",
            "action <> 'INSERT'"
            f" OR array_size(array_except({required_on_insert}, concat(map_keys(key), map_keys(patch)))) = 0",
        ],
    }
    failure_exprs = {
        status: f"NOT coalesce(({') AND ('.join(checks)}), false)"
        for status, checks in rules.items()
    }
    return first_true_name(failure_exprs, otherwise="ok")


def _type_check_expr(variant_map: str, string_map: str) -> str:
    """Build a predicate checking that every non-null, non-empty leaf is a JSON string parsable as its field's type."""
    fields_by_type: dict[str, list[str]] = {}
    for name in sorted(
        {name for d in DIMENSIONS for name in (*d.key_fields, *d.value_fields)}
    ):
        fields_by_type.setdefault(COLUMN_TYPES[name], []).append(name)
    when_clauses = " ".join(
        f"WHEN leaf.key IN ({literals(names)}) THEN {read_leaf('leaf.value', sql_type)} IS NOT NULL"
        for sql_type, names in fields_by_type.items()
    )
    return (
        f"forall(map_entries({string_map}), leaf -> leaf.value IS NULL"
        f" OR (schema_of_variant({variant_map}[leaf.key]) = 'STRING' AND CASE {when_clauses} END))"
    )
