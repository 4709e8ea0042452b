"""Parse and serialize semi-structured JSON.

Documents are parsed into Spark's `variant` type. Unlike `from_json` with a fixed schema, it distinguishes
numbers from numeric strings and allows a field to be an array in one document and an object in another.
"""

from collections.abc import Mapping

from servery.functions.sql import matches, named_pairs

# In a document schema, this matches every entry of an array or object.
WILDCARD = "*"

# Prefix for a field whose original name Spark cannot parse. The escaped field's value is [name, value].
ESCAPED_NAME_MARKER = "\x00"

_INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"
_NUMBER_PATTERN = _INTEGER_PATTERN + "([.][0-9]+)?([eE][+-]?[0-9]+)?"


def parse_trusted(text: str, sql_type: str = "variant") -> str:
    """Parse JSON written by this library; null if it cannot be cast to `sql_type`.

    Use `servery.operators.parsing.with_json` for external input.
    """
    wrapped = f"""concat('{{"document":', {text}, '}}')"""
    parsed = (
        f"from_json({wrapped}, 'document variant', map('maxStringLen', '{2**31 - 1}'))"
    )
    return f"try_cast({parsed}.document AS {sql_type})"


def object_type(fields: Mapping[str, str]) -> str:
    """Build the struct type used to read a JSON object's declared fields.

    Missing or null fields are read as null. Any other value in a `string` field is converted to a string.
    """
    return f"struct<{', '.join(f'`{name}`: {sql_type}' for name, sql_type in fields.items())}>"


def object_fields(value: str, fields: Mapping[str, str]) -> str:
    """Cast a variant to a struct of the declared fields; null if it is not an object."""
    return f"try_cast({value} AS {object_type(fields)})"


def is_object(value: str) -> str:
    """Check whether a variant is a JSON object."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def original_field(name: str, value: str) -> tuple[str, str]:
    """Return the original name and value of an object field, unescaping it if needed."""
    is_escaped = f"startswith({name}, char({ord(ESCAPED_NAME_MARKER)}))"
    return (
        f"IF({is_escaped}, try_variant_get({value}, '$[0]', 'string'), {name})",
        f"IF({is_escaped}, try_variant_get({value}, '$[1]'), {value})",
    )


def count_objects(collection: str) -> str:
    """Count the entries of a JSON array or object that are themselves objects; 0 for any other input."""
    fields = f"try_cast({collection} AS map<string, variant>)"
    values = f"map_values(transform_values({fields}, (field, content) -> {original_field('field', 'content')[1]}))"
    entries = f"coalesce(try_cast({collection} AS array<variant>), {values})"
    return f"coalesce(array_size(filter({entries}, entry -> {is_object('entry')})), 0)"


def parse_exact_number(text: str, precision: int | None = None, scale: int = 0) -> str:
    """Parse a JSON number as a bigint, or a decimal if `precision` is given; null unless it fits exactly.

    Casting rounds, so the result is accepted only if it has the same significant digits as the input.
    """

    def extract_significant_digits(number: str) -> str:
        return f"btrim(replace(substring_index(lower({number}), 'e', 1), '.'), '-0')"

    sql_type = f"decimal({precision}, {scale})" if precision else "bigint"
    fixed_point_pattern = _INTEGER_PATTERN + (
        f"([.][0-9]{{1,{scale}}})?" if scale else ""
    )
    rounded = f"try_cast(try_cast({text} AS decimal(38, {scale})) AS {sql_type})"
    # An exponent above the input length + 38 can never fit, and rounding with one would be very slow.
    exponent = f"try_cast(concat('0', regexp_extract({text}, '[eE][+-]?(.*)')) AS int)"
    return (
        f"CASE WHEN {matches(text, fixed_point_pattern)} THEN try_cast({text} AS {sql_type})"
        f" WHEN NOT {matches(text, _NUMBER_PATTERN)} THEN NULL"
        f" WHEN {extract_significant_digits(text)} = '' THEN CAST(0 AS {sql_type})"
        f" WHEN {exponent} <= length({text}) + 38 AND {extract_significant_digits(text)} = {extract_significant_digits(f'string({rounded})')}"
        f" THEN {rounded} END"
    )


def json_object(fields: Mapping[str, str]) -> str:
    """Serialize the given fields as a JSON object, omitting null fields at any depth."""
    return (
        f"to_json(named_struct({named_pairs(fields)}), map('ignoreNullFields', 'true'))"
    )
