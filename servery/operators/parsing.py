"""Parse untrusted JSON, accepting an input if and only if it is a single valid JSON value.

Spark's variant parser ignores trailing content, rounds long numbers, and rejects valid documents with duplicate
fields, deep nesting or very long field names, strings or numbers. This module checks for trailing content
and preprocesses the few inputs that Spark rejects or might round with `json_scanner`.
"""

from collections.abc import Mapping
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.json import ESCAPED_NAME_MARKER, parse_trusted
from servery.functions.sql import literal
from servery.operators.json_scanner import EXACT_DIGITS, project_json

# Appended after the input in a wrapper array. It is random, so an input cannot close the array early and forge it.
_END_SENTINEL = uuid4().hex

# Match numeric fields with an exponent or too many digits, and the only JSON encoding of the escaped-name marker.
_ROUNDED_NUMBER = literal(rf":\s*+-?(?:[0-9.]{{{EXACT_DIGITS + 1}}}|[0-9.]++[eE])")
_ESCAPED_NAME_PREFIX = literal(rf"\u{ord(ESCAPED_NAME_MARKER):04x}")


def with_json(
    rows: DataFrame, text: str, name: str, shape: Mapping, sql_type: str = "variant"
) -> DataFrame:
    """Parse the JSON in column `text` into column `name`, yielding null if it is invalid or not of type `sql_type`.

    `shape` maps each required field to a nested shape, or to any non-mapping value for a scalar.
    Other fields may be missing from the result. For duplicate field names, the last value is kept.
    """

    def project_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [text and project_json(text, shape) for text in batch.to_pylist()],
            pa.string(),
        )

    use_native_parser = (
        f"NOT ({text} RLIKE {_ROUNDED_NUMBER} OR contains({text}, {_ESCAPED_NAME_PREFIX}))"
        if shape
        else "true"
    )
    wrapped_expr = f"""try_parse_json(IF({use_native_parser}, concat('[', {text}, ',"{_END_SENTINEL}"]'), NULL)) AS _marked"""
    is_parsed = f"try_variant_get(_marked, '$[1]', 'string') = '{_END_SENTINEL}'"
    value_expr = f"IF({is_parsed}, try_variant_get(_marked, '$[0]', '{sql_type}'), NULL) AS _value"
    return (
        rows.selectExpr("*", wrapped_expr)
        .selectExpr(
            *rows.columns,
            value_expr,
            f"IF({is_parsed}, NULL, make_valid_utf8({text})) AS _refused",
        )
        .withColumn("_reduced", F.arrow_udf(project_batch, "string")("_refused"))
        .selectExpr(
            *rows.columns,
            f"coalesce(_value, {parse_trusted('_reduced', sql_type)}) AS {name}",
        )
    )
