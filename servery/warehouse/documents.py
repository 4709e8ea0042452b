"""Parse snapshots of the live session, order and payment documents into typed rows.

A session's documents are cumulative, so the same line or payment appears in many snapshots.
These functions keep the duplicates; the loader deduplicates them.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.calendar import parse_time
from servery.functions.json import (
    WILDCARD,
    parse_exact_number,
    is_object,
    object_fields,
    object_type,
    parse_trusted,
)
from servery.operators.nesting import explode_entries
from servery.operators.parsing import with_json

DOCUMENTS = ("session", "orders", "payments")

# The fields extracted from each object type. Numbers may arrive as strings, so they are cast later.
SESSION_FIELDS = {
    "Created": "string",
    "Expires": "string",
    "Active": "string",
    "ClosingTransmitted": "string",
}
LINE_FIELDS = {"ItemKey": "string", "PriceKey": "string", "Amount": "string"}
OPTION_LISTS = {"Selections": "variant", "Customizations": "variant"}
OPTION_FIELDS = {
    "GroupKey": "string",
    "SelectionKey": "string",
    "CustomItemKey": "string",
}
PAYMENT_FIELDS = {
    "TotalAmount": "string",
    "Discount": "string",
    "PaymentMethod": "string",
}

_LINE_SHAPE = (
    LINE_FIELDS
    | {"Transferred": "string"}
    | dict.fromkeys(OPTION_LISTS, {WILDCARD: OPTION_FIELDS})
)
_SHAPES = {
    "orders": {WILDCARD: {WILDCARD: _LINE_SHAPE}},
    "payments": {WILDCARD: PAYMENT_FIELDS},
}

# Payments are loaded from the snapshots in which a session has just finished.
PAYMENTS_DUE = "coalesce(unfinished AND NOT active, false)"


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by `seq` and extract the session fields, keeping the three raw documents.

    `session_guid` is upper-cased; `source_guid` preserves the source system's casing.
    `unfinished` is true if the source has not yet been notified that the session is closed.
    """
    deduplicated = snapshots.dropDuplicates(["seq"])
    return with_json(
        deduplicated,
        "session_json",
        "session",
        SESSION_FIELDS,
        object_type(SESSION_FIELDS),
    ).selectExpr(
        "seq",
        "read_at",
        "upper(session_guid) AS session_guid",
        "session_guid AS source_guid",
        "session IS NOT NULL AS readable",
        f"{parse_time('session.Created')} AS created",
        f"{parse_time('session.Expires')} AS expires",
        "CASE session.Active WHEN 'True' THEN true WHEN 'False' THEN false END AS active",
        "session IS NOT NULL AND session.ClosingTransmitted IS NULL AS unfinished",
        *(f"{document}_json" for document in DOCUMENTS),
    )


def with_parsed_documents(snapshots: DataFrame, documents: Iterable[str]) -> DataFrame:
    """Parse the `orders` or `payments` documents into columns of the same name, unless already present.

    Parsing is the expensive part of a load, so it is done once. The raw text is kept only if it is not a JSON object.
    """
    for name in documents:
        if name not in snapshots.columns:
            parsed = with_json(snapshots, f"{name}_json", name, _SHAPES[name])
            snapshots = parsed.withColumn(
                f"{name}_json", F.expr(f"IF({is_object(name)}, NULL, {name}_json)")
            )
    return snapshots


def unreadable_documents(
    snapshots: DataFrame, documents: Iterable[str] = DOCUMENTS
) -> DataFrame:
    """Return the documents that are not JSON objects. Null orders or payments are valid: there may be none yet."""
    structs = ", ".join(
        f"struct('{name}' AS document, {name}_json AS content)" for name in documents
    )
    raw_docs = snapshots.selectExpr(
        "seq", "session_guid", "readable", f"inline(array({structs}))"
    )
    candidates = raw_docs.filter(
        "IF(document = 'session', NOT readable, content IS NOT NULL)"
    ).drop("readable")
    return (
        with_json(candidates, "content", "parsed", {}, object_type({}))
        .filter("parsed IS NULL")
        .drop("parsed")
    )


def orders(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot's `orders_json` into one row per order, with its `time_key` and `lines`."""
    parsed = with_parsed_documents(snapshots, ["orders"]).drop("orders_json")
    return explode_entries(parsed, "orders", "time_key", "lines", arrays=False)


def explode_order_lines(orders_df: DataFrame) -> DataFrame:
    """Explode each order's `lines` into one typed row per line. `untransferred` reflects the source system's flag."""
    with_order_time = orders_df.selectExpr(
        "*", f"{parse_time('time_key')} AS order_time"
    )
    return (
        explode_entries(with_order_time, "lines", "line_key", "line")
        .filter(is_object("line"))
        .selectExpr("*", f"{object_fields('line', LINE_FIELDS)} AS fields")
        .selectExpr(
            "* EXCEPT (fields)",
            f"{parse_exact_number('fields.ItemKey')} AS item_key",
            f"{parse_exact_number('fields.PriceKey', 10, 2)} AS price",
            f"{parse_exact_number('fields.Amount')} AS quantity",
            "coalesce(try_variant_get(line, '$.Transferred', 'string'), 'False') = 'False' AS untransferred",
        )
    )


def explode_line_options(lines: DataFrame) -> DataFrame:
    """Explode each line's `source_json` into one row per selection or course choice.

    A selection is identified by `group_id` and `option_id`; a course choice has group 0.
    """
    line_columns = [column for column in lines.columns if column != "source_json"]
    kinds = (
        "array(struct('selection' AS kind, lists.Selections AS options),"
        " struct('custom' AS kind, lists.Customizations AS options))"
    )
    # This library serialized the JSON, so field names are canonical and lines without them can skip parsing.
    candidates = lines.filter(
        " OR ".join(f"contains(source_json, '{name}')" for name in OPTION_LISTS)
    )
    parsed = candidates.selectExpr(
        *line_columns,
        f"{parse_trusted('source_json', object_type(OPTION_LISTS))} AS lists",
    )
    entries = explode_entries(
        parsed.selectExpr(*line_columns, f"inline({kinds})"),
        "options",
        "option_key",
        "entry",
    )
    option_id = "IF(kind = 'custom', fields.CustomItemKey, fields.SelectionKey)"
    return entries.selectExpr(
        "*", f"{object_fields('entry', OPTION_FIELDS)} AS fields"
    ).selectExpr(
        *line_columns,
        "kind",
        "option_key",
        f"IF(kind = 'custom', 0, {parse_exact_number('fields.GroupKey')}) AS group_id",
        f"{parse_exact_number(option_id)} AS option_id",
    )


def payments(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot's `payments_json` into one typed row per payment."""
    parsed = with_parsed_documents(snapshots, ["payments"]).drop("payments_json")
    return (
        explode_entries(parsed, "payments", "time_key", "payment", arrays=False)
        .filter(is_object("payment"))
        .selectExpr("*", f"{object_fields('payment', PAYMENT_FIELDS)} AS fields")
        .selectExpr(
            "* EXCEPT (fields)",
            f"{parse_time('time_key')} AS paid_at",
            f"{parse_exact_number('fields.TotalAmount', 18, 2)} AS price_paid",
            f"{parse_exact_number('fields.Discount', 18, 2)} AS discount",
            "fields.PaymentMethod AS payment_method",
        )
    )
