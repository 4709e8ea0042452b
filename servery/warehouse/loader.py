"""Load live documents into a store. Each step is idempotent and runs as a single commit.

A batch reads only the buckets for its sessions, items and options, and the fact partitions for its months.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from servery.concurrency import JobPool
from servery.functions.calendar import FACT_MONTH, in_calendar, parse_time
from servery.functions.sql import literal, literals
from servery.model.dimensions import CUSTOM_ITEMS, ITEMS, SELECTIONS
from servery.operators.joins import lookup_null_safe, filter_new_rows, union_all
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import Store, Transaction, months_in
from servery.warehouse import documents, facts, receipts
from servery.warehouse.change_feed import apply_feed
from servery.warehouse.sessions import (
    LAST_SESSION_KEY,
    compute_session_states,
    read_session_buckets,
    write_sessions,
)

FACT_DOCUMENTS = ("orders", "payments")

# Highest session key at the last full retry of pending lines.
_RETRY_WATERMARK_KEY = "pending_lines.retried_up_to_session"

# Failures that a dimension change can resolve. Any other error is in the line itself and needs a new reading.
_RETRYABLE_REASONS = ("no_session", "no_item", "ambiguous_item")


def run_load(
    store: Store, changes: DataFrame | None, snapshots: DataFrame | None
) -> None:
    """Run one load cycle. Dimensions load first so that sales in the same cycle can reference new members."""
    if changes is not None:
        apply_feed(store, changes)
    retry_after_changes(store)
    if snapshots is not None:
        load_documents(store, snapshots)


def load_documents(
    store: Store,
    snapshots: DataFrame,
    loaded_at: datetime | None = None,
    only: Collection[str] = FACT_DOCUMENTS,
) -> None:
    """Register and close sessions, and load each eligible line, option and payment exactly once.

    Records that fail validation are held in `pending_lines` and `rejected_payments` with a reason until
    a later reading corrects them. `only` restricts the run to `orders` or `payments` documents; a later
    run can backfill the other type.
    """
    loaded_at = loaded_at or datetime.now()
    loaders = {"orders": _load_orders, "payments": _load_payments}
    retry_after_changes(store, loaded_at)
    with scratch_scope(store.spark):
        processed = store["loaded_readings"].filter(
            " AND ".join(f"with_{doc_type}" for doc_type in only)
        )
        readings = stage(
            documents.with_parsed_documents(
                documents.parse_snapshots(filter_new_rows(snapshots, processed, "seq")),
                only,
            )
        )
        if readings.isEmpty():
            return
        session_buckets = read_session_buckets(store, readings)
        sessions = stage(compute_session_states(store, session_buckets, readings))
        keyed_readings = facts.with_session_keys(readings, sessions)

        with store.transaction() as transaction, JobPool(store.spark) as pool:
            futures = [
                pool.submit(
                    loaders[doc_type], transaction, store, keyed_readings, loaded_at
                )
                for doc_type in only
            ]
            write_sessions(transaction, session_buckets, sessions)
            quarantine_documents(transaction, store, readings, ["session", *only])
            flags = [
                f"{doc_type in only} AS with_{doc_type}" for doc_type in FACT_DOCUMENTS
            ]
            transaction.append("loaded_readings", readings.selectExpr("seq", *flags))
            receipt_dfs = [
                receipts.session_receipts(sessions),
                *(future.result() for future in futures),
            ]
            _write_receipts(transaction, union_all(receipt_dfs))


def retry_after_changes(store: Store, loaded_at: datetime | None = None) -> None:
    """Retry pending lines if a change event arrived or the items otherwise changed since the lines were written.

    Readings alone never trigger a retry, so their load results do not depend on batch boundaries.
    """
    if any(
        _changed_after_pending(store, table)
        for table in ("change_outcomes", ITEMS.versions_table)
    ):
        retry_pending_lines(store, loaded_at)


def retry_pending_lines(store: Store, loaded_at: datetime | None = None) -> None:
    """Retry pending lines if items have changed or new sessions were registered since the last attempt.

    A bucket is rewritten only if one of its lines loads or fails for a different reason.
    """
    last_session_key = store.commit.marks.get(LAST_SESSION_KEY, 0)
    has_new_sessions = last_session_key > store.commit.marks.get(
        _RETRY_WATERMARK_KEY, 0
    )
    should_retry = has_new_sessions or _changed_after_pending(
        store, ITEMS.versions_table
    )
    if not should_retry or store["pending_lines"].isEmpty():
        return
    retryable = (
        store["pending_lines"]
        .filter(f"reason IN ({literals(_RETRYABLE_REASONS)})")
        .withColumnRenamed("reason", "before")
    )
    lines = retryable.selectExpr("*", f"{parse_time('time_key')} AS order_time")
    guids = lines.select("session_guid").distinct()
    sessions = read_session_buckets(store, guids).rows.join(
        guids, "session_guid", "left_semi"
    )
    keyed_lines = lookup_null_safe(
        lines, sessions.select("session_guid", "dim_sessions_id"), ["session_guid"]
    )
    with scratch_scope(store.spark):
        validated = _validate_lines(
            store, keyed_lines.selectExpr("*", *facts.LINE_IDENTITY)
        )
        changed = stage(
            validated.filter("reason IS DISTINCT FROM before").drop("before")
        )
        pending_slice = store.near("pending_lines", changed.select("session_guid"))
        with store.transaction() as transaction:
            transaction.upsert(
                pending_slice,
                changed.select(*facts.LINE_KEY),
                changed.filter("reason IS NOT NULL"),
            )
            _write_receipts(
                transaction,
                _write_lines(transaction, store, changed, loaded_at or datetime.now()),
            )
            transaction.marks[_RETRY_WATERMARK_KEY] = last_session_key


def quarantine_documents(
    transaction: Transaction,
    store: Store,
    readings: DataFrame,
    doc_types: Collection[str],
) -> None:
    """Append malformed documents of the given types to `rejected_documents`, skipping those already recorded."""
    malformed = documents.unreadable_documents(readings, doc_types)
    new_rejects = malformed.join(
        store["rejected_documents"], ["seq", "document"], "left_anti"
    )
    transaction.append("rejected_documents", new_rejects)


def append_sales(
    store: Store, lines: DataFrame, details: DataFrame, batch_id: str
) -> None:
    """Append prebuilt line and detail facts, partitioned by sale month. Idempotent per `batch_id`."""
    if not store["sales_batches"].filter(f"batch = {literal(batch_id)}").isEmpty():
        return
    with store.transaction() as transaction:
        for table, df in (
            ("item_sales_fact", lines),
            ("detailed_item_sales_fact", details),
        ):
            transaction.append(
                table,
                df.drop("sale_month").selectExpr("*", f"{FACT_MONTH} AS sale_month"),
            )
        transaction.wait()
        transaction.append(
            "sales_batches", store.spark.sql(f"SELECT {literal(batch_id)} AS batch")
        )


def exclude_loaded_rows(
    store: Store, df: DataFrame, table: str, guid_column: str
) -> DataFrame:
    """Return the rows not yet loaded into `table`. Scans only their month partitions within the calendar range."""
    months = store.files(table).folders and months_in(
        df.filter(in_calendar("sale_month")), "sale_month"
    )
    if not months:
        return df
    return df.join(
        store.written(table).filter(f"sale_month IN ({literals(months)})"),
        guid_column,
        "left_anti",
    )


def _changed_after_pending(store: Store, table: str) -> bool:
    return 0 < store.files("pending_lines").changed_in < store.files(table).changed_in


def _load_orders(
    transaction: Transaction, store: Store, readings: DataFrame, loaded_at: datetime
) -> DataFrame:
    lines = stage(facts.lines_to_load(readings)).selectExpr("*", *facts.LINE_IDENTITY)
    pending_slice = store.near("pending_lines", lines.select("session_guid"))
    validated = _validate_lines(
        store, exclude_loaded_rows(store, lines, "item_sales_fact", "isf_guid")
    )
    deduplicated = stage(
        facts.deduplicate_records(validated, pending_slice.rows, facts.LINE_KEY)
    )
    transaction.replace_slice(pending_slice, deduplicated.filter("reason IS NOT NULL"))
    return _write_lines(transaction, store, deduplicated, loaded_at)


def _validate_lines(store: Store, lines: DataFrame) -> DataFrame:
    items = store.near(ITEMS.versions_table, lines.select("item_key"))
    return facts.validate_lines(lines, {items.name: items.rows})


def _write_lines(
    transaction: Transaction, store: Store, lines: DataFrame, loaded_at: datetime
) -> DataFrame:
    line_facts = facts.line_facts(lines.filter("reason IS NULL"), loaded_at)
    transaction.append("item_sales_fact", line_facts)
    options = documents.explode_line_options(line_facts.select("source_json"))
    dim_slices = (
        store.near(
            SELECTIONS.versions_table,
            options.filter("kind = 'selection'").select("group_id"),
        ),
        store.near(
            CUSTOM_ITEMS.versions_table,
            options.filter("kind = 'custom'").select("option_id"),
        ),
    )
    detail_facts = facts.detail_facts(
        line_facts, {dim_slice.name: dim_slice.rows for dim_slice in dim_slices}
    )
    transaction.append("detailed_item_sales_fact", detail_facts)
    return receipts.line_receipts(line_facts)


def _load_payments(
    transaction: Transaction, store: Store, readings: DataFrame, loaded_at: datetime
) -> DataFrame:
    payments = stage(facts.payments_to_load(readings)).selectExpr(
        "*", *facts.PAYMENT_IDENTITY
    )
    rejected_slice = store.near("rejected_payments", payments.select("session_guid"))
    validated = facts.validate_payments(
        exclude_loaded_rows(store, payments, "payment_fact", "pf_guid")
    )
    deduplicated = stage(
        facts.deduplicate_records(validated, rejected_slice.rows, facts.PAYMENT_KEY)
    )
    payment_facts = facts.payment_facts(
        deduplicated.filter("reason IS NULL"), loaded_at
    )
    transaction.append("payment_fact", payment_facts)
    transaction.replace_slice(rejected_slice, deduplicated.filter("reason IS NOT NULL"))
    return receipts.payment_receipts(payment_facts)


def _write_receipts(transaction: Transaction, new_receipts: DataFrame) -> None:
    """Write receipts after the data they acknowledge, in the same commit, so none is published early or lost."""
    transaction.wait()
    transaction.append("receipts", new_receipts)
