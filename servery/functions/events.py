"""The JSON format of a change event: `{action, targetDimension, primaryKey, values, timestamp}`.

All leaf values are strings, and an empty string encodes null. `values` is a partial update, omitted on DELETE.
"""

from collections.abc import Mapping
from datetime import datetime

from servery.functions.calendar import format_dotted_date, parse_dotted_date
from servery.functions.json import WILDCARD, json_object, object_type, parse_trusted
from servery.functions.sql import literal, matches, named_pairs
from servery.model.dimensions import COLUMN_TYPES

ACTIONS = ("INSERT", "UPDATE", "DELETE")

ENVELOPE = {
    "action": "string",
    "targetDimension": "string",
    "primaryKey": "map<string, variant>",
    "values": "map<string, variant>",
    "timestamp": "string",
}
ENVELOPE_SHAPE = ENVELOPE | dict.fromkeys(
    ("primaryKey", "values"), {WILDCARD: "variant"}
)

_INTEGER_PATTERN = "-?[0-9]+"
_PRICE_PATTERN = "-?([0-9]+|[0-9]*[.][0-9]{1,2})"


def read_envelope(payload: str) -> str:
    """Parse an event written by this library into a struct of the five envelope fields."""
    return parse_trusted(payload, object_type(ENVELOPE))


def leaf_texts(variant_map: str) -> str:
    """Convert an envelope's `primaryKey` or `values` to a string map, replacing empty strings with null."""
    return f"transform_values({variant_map}, (name, leaf) -> nullif(try_cast(leaf AS string), ''))"


def read_leaf(text: str, sql_type: str) -> str:
    """Parse a leaf string as `sql_type`; null if it is not valid for that type."""
    if sql_type == "string":
        return text
    if sql_type == "date":
        return parse_dotted_date(text)
    pattern = _PRICE_PATTERN if sql_type.startswith("decimal") else _INTEGER_PATTERN
    return f"IF({matches(text, pattern)}, try_cast({text} AS {sql_type}), NULL)"


def write_leaves(fields: Mapping[str, str]) -> str:
    """Serialize dimension fields to a string map in the change feed format."""

    def serialize_value(name: str, value: str) -> str:
        formatted = (
            format_dotted_date(value)
            if COLUMN_TYPES[name] == "date"
            else f"CAST({value} AS string)"
        )
        return f"coalesce({formatted}, '')"

    return f"map({named_pairs({name: serialize_value(name, value) for name, value in fields.items()})})"


def write_envelope(
    action: str,
    target: str,
    key: str,
    values: str = "NULL",
    published_at: datetime | None = None,
) -> str:
    """Serialize an event to JSON. The timestamp is included only when `published_at` is given."""
    fields = {
        "action": action,
        "targetDimension": target,
        "primaryKey": key,
        "values": f"IF({action} = 'DELETE', NULL, {values})",
    }
    if published_at:
        fields["timestamp"] = literal(f"{published_at:%Y.%m.%d %H:%M:%S}")
    return json_object(fields)
