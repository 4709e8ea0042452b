"""Validate order lines and payments against the dimensions and transform them into fact rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from servery.functions.calendar import (
    date_key,
    in_calendar,
    minute_start,
    month_start,
    time_key,
)
from servery.functions.sql import exprs, first_true_name, literal, translate
from servery.functions.text import stable_guid
from servery.model.dimensions import CUSTOM_ITEMS, ITEMS, SELECTIONS
from servery.model.members import NONE_CHOSEN, PAYMENT_METHODS, SELF_SERVICE, UNKNOWN
from servery.model.tables import Tables
from servery.operators.joins import lookup_null_safe, union_all
from servery.operators.periods import join_valid_at
from servery.warehouse import documents

LINE_KEY = ("session_guid", "time_key", "line_key")
PAYMENT_KEY = ("session_guid", "time_key")

# A guest earns this share of a bill as bonus points.
BONUS_RATE = "0.05"

# A fact's primary key and partition column, whether or not it can be loaded yet.
LINE_IDENTITY = (
    f"{stable_guid(*LINE_KEY)} AS isf_guid",
    f"{month_start('order_time')} AS sale_month",
)
PAYMENT_IDENTITY = (
    f"{stable_guid(*PAYMENT_KEY)} AS pf_guid",
    f"{month_start('paid_at')} AS sale_month",
)

_SESSION_COLUMNS = ("session_guid", "source_guid", "dim_sessions_id")


def with_session_keys(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `dim_sessions_id`, which is null unless the session is stored or registered as of the snapshot."""
    session_keys = sessions.select("session_guid", "dim_sessions_id", "registered_seq")
    return lookup_null_safe(snapshots, session_keys, ["session_guid"]).selectExpr(
        *snapshots.columns,
        "IF(registered_seq > seq, NULL, dim_sessions_id) AS dim_sessions_id",
    )


def lines_to_load(snapshots: DataFrame) -> DataFrame:
    """Return one row per distinct version of each pending order line in the parsed snapshots.

    Most lines reappear unchanged in every later snapshot, even as their order grows, so they are deduplicated.
    `seq` and `last_seq` are the first and last snapshots containing the version; `attempts` counts its occurrences.
    """
    orders = documents.orders(
        snapshots.filter("unfinished").select("seq", *_SESSION_COLUMNS, "orders")
    )
    lines = documents.explode_order_lines(orders).filter("untransferred")
    records = lines.selectExpr(
        "* EXCEPT (line, untransferred)", "to_json(line) AS source_json"
    )
    grouped = records.groupBy(
        *(column for column in records.columns if column != "seq")
    )
    return grouped.agg(
        *exprs("min(seq) AS seq", "max(seq) AS last_seq", "count(*) AS attempts")
    )


def payments_to_load(snapshots: DataFrame) -> DataFrame:
    """Return one row per pending payment in each parsed snapshot."""
    finished = snapshots.filter(documents.PAYMENTS_DUE).select(
        "seq", *_SESSION_COLUMNS, "payments"
    )
    return documents.payments(finished).selectExpr(
        "* EXCEPT (payment)",
        "seq AS last_seq",
        "1L AS attempts",
        "to_json(payment) AS source_json",
    )


def validate_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add each line's item key and a rejection `reason`, which is null for valid lines."""
    items = tables[ITEMS.versions_table].withColumnRenamed(
        "original_item_id", "item_key"
    )
    join_keys = ["item_key", "price", "order_time"]
    item_matches = _resolve_at_order_time(
        lines.select(*join_keys), items, ["item_key", "price"]
    ).withColumnsRenamed({"member_id": "prod_items_id", "from_date": "item_from_date"})
    rejection_rules = {
        "bad_time": f"NOT {in_calendar('order_time')}",
        "no_session": "dim_sessions_id IS NULL",
        "bad_quantity": "quantity IS NULL",
        "no_item": "prod_items_id IS NULL",
        "ambiguous_item": "ambiguous",
    }
    joined = lookup_null_safe(lines, item_matches, join_keys)
    return joined.selectExpr(
        "* EXCEPT (ambiguous)", f"{first_true_name(rejection_rules)} AS reason"
    )


def validate_payments(payments: DataFrame) -> DataFrame:
    """Add each payment's method key and a rejection `reason`, which is null for valid payments."""
    method = translate(
        "payment_method",
        {name: key for key, name in PAYMENT_METHODS.items() if key != UNKNOWN},
    )
    rejection_rules = {
        "bad_time": f"NOT {in_calendar('paid_at')}",
        "no_session": "dim_sessions_id IS NULL",
        "bad_amount": "price_paid IS NULL OR discount IS NULL",
        "unknown_method": f"{method} IS NULL",
    }
    return payments.selectExpr(
        "*",
        f"{method} AS dim_payment_methods_id",
        f"{first_true_name(rejection_rules)} AS reason",
    )


def deduplicate_records(
    validated: DataFrame, pending: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the earliest valid record for each line or payment, or the latest record if none is valid.

    `pending` holds records rejected in earlier batches; `attempts` counts occurrences across all batches.
    """
    incoming = validated.selectExpr(
        "* EXCEPT (seq, last_seq)", "IF(reason IS NULL, seq, last_seq) AS seq"
    )
    records = union_all([incoming, pending])
    payload = ", ".join(
        column for column in records.columns if column not in (*keys, "attempts")
    )
    sort_key = "struct(reason IS NOT NULL, IF(reason IS NULL, seq, ~seq))"
    deduplicated = records.groupBy(*keys).agg(
        *exprs(
            f"min_by(struct({payload}), {sort_key}) AS picked",
            "sum(attempts) AS attempts",
        )
    )
    return deduplicated.selectExpr(*keys, "picked.*", "attempts")


def line_facts(lines: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build sales facts from lines that passed validation."""
    return lines.selectExpr(
        "*", "quantity AS quantity_sold", *_common_keys("order_time", loaded_at)
    )


def detail_facts(facts: DataFrame, tables: Tables) -> DataFrame:
    """Build one detail fact per option on the given `line_facts`, skipping options with no matching version."""
    versions = union_all(
        [
            tables[SELECTIONS.versions_table].selectExpr(
                "*",
                "'selection' AS kind",
                "original_selg_id AS group_id",
                "original_sel_id AS option_id",
            ),
            tables[CUSTOM_ITEMS.versions_table].selectExpr(
                "*",
                "'custom' AS kind",
                "0L AS group_id",
                "original_item_id AS option_id",
            ),
        ]
    )
    lines = facts.drop(
        "source_guid",
        "item_key",
        "price",
        "quantity",
        "item_from_date",
        "reason",
        "attempts",
    )
    return _resolve_at_order_time(
        documents.explode_line_options(lines),
        versions,
        ["option_id", "group_id", "kind"],
    ).selectExpr(
        "*",
        f"{stable_guid(*LINE_KEY, 'kind', 'option_key')} AS disf_guid",
        f"IF(kind = 'selection', member_id, {NONE_CHOSEN}) AS dim_selections_id",
        f"IF(kind = 'custom', member_id, {NONE_CHOSEN}) AS prod_custom_items_id",
        f"{NONE_CHOSEN} AS dim_extra_items_id",
    )


def payment_facts(payments: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build payment facts from payments that passed validation. The discount is recorded, not subtracted."""
    return payments.selectExpr(
        "*",
        f"price_paid * {BONUS_RATE} AS bonus_points",
        *_common_keys("paid_at", loaded_at),
    )


def _common_keys(time_column: str, loaded_at: datetime) -> list[str]:
    """Return the shared fact columns. Guests order on a device at their table, so there is no waiter or known customer."""
    return [
        f"{date_key(time_column)} AS dim_date_id",
        f"{time_key(time_column)} AS dim_time_id",
        f"{SELF_SERVICE} AS dim_employees_id",
        f"{UNKNOWN} AS dim_customers_id",
        f"{literal(loaded_at)} AS load_timestamp",
    ]


def _resolve_at_order_time(
    df: DataFrame, versions: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows that match a version at order time, with its `member_id` and `from_date`.

    The views look up versions at the start of the order's minute, so that timestamp is tried first. The exact
    time is a fallback for versions that began within the minute. If several members match, the highest
    `member_id` is returned and flagged as `ambiguous`.
    """
    non_reserved = versions.filter("member_id >= 0").select(
        *join_keys, "member_id", "from_date", "end_date"
    )
    lookup_times = f"posexplode(array({minute_start('order_time')}, order_time)) AS (fallback, instant)"
    matches = join_valid_at(
        df.selectExpr("*", lookup_times), non_reserved, join_keys, "instant"
    )

    def with_fallback(aggregate: str) -> str:
        return f"coalesce({aggregate} FILTER (WHERE fallback = 0), {aggregate})"

    return matches.groupBy(*df.columns).agg(
        *exprs(
            f"{with_fallback('max(member_id)')} AS member_id",
            f"{with_fallback('max(from_date)')} AS from_date",
            f"{with_fallback('min(member_id)')} < {with_fallback('max(member_id)')} AS ambiguous",
        )
    )
