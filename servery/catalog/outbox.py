"""Transactional outbox that buffers change events until they are published to the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame

from servery.functions.calendar import format_time
from servery.functions.events import ACTIONS, ENVELOPE, ENVELOPE_SHAPE, write_envelope
from servery.functions.json import object_type
from servery.functions.sql import exprs, first_true_name, literals
from servery.model.tables import EVENT_LOGS
from servery.operators.joins import union_all
from servery.operators.ordering import high_water_mark, number_rows, running_by_seq
from servery.operators.parsing import with_json
from servery.sources.inbox import CHANGE_FILES, write_to_inbox
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import Store, Transaction

_NEXT_TO_FORWARD = "change_feed.next_to_forward"


def assign_sequence_numbers(
    store: Store, events: DataFrame, order_by: list[str], time_expr: str
) -> DataFrame:
    """Assign each event the next sequence number in the store's log and an 18-digit file name."""
    last_seq = high_water_mark(
        union_all(store[name].select("seq") for name in EVENT_LOGS), "seq"
    )
    filename = f"concat(translate({format_time(time_expr)}, '-: ', ''), lpad(CAST(seq % 10000 AS string), 4, '0'))"
    return number_rows(events, order_by, "seq", last_seq + 1).selectExpr(
        "*", f"{filename} AS filename"
    )


def log_events(transaction: Transaction, store: Store, events: DataFrame) -> None:
    """Append the events emitted by edit commands to the outbox, in command order."""
    transaction.append(
        "outbox",
        assign_sequence_numbers(store, events, ["command_seq", "part"], "called_at"),
    )


def publish(store: Store, published_at: datetime, coalesce: bool = True) -> None:
    """Move the outbox events to the change feed, timestamping them all with `published_at`.

    The feed is appended to and the outbox truncated in one commit. Invalid rows go to `rejected_outbox`.

    Coalescing emits a row's net change at the position of its first event. Disable it when order
    matters across rows, for example when a category moves to a menu that was inserted later.
    """
    if store["outbox"].isEmpty():
        return
    with scratch_scope(store.spark):
        entries = stage(_parse_outbox(store["outbox"].dropDuplicates(["seq"])))
        valid_entries = entries.filter("reason IS NULL")
        events = (
            compute_net_changes(valid_entries)
            if coalesce
            else valid_entries.selectExpr("*", "seq AS last_seq")
        )
        content = write_envelope("action", "target", "key", "patch", published_at)
        with store.transaction() as transaction:
            transaction.append(
                "change_feed",
                events.drop("content").selectExpr("*", f"{content} AS content"),
            )
            transaction.append("rejected_outbox", entries.filter("reason IS NOT NULL"))
            transaction.replace("outbox", store["outbox"].limit(0))


def forward(store: Store, inbox: str) -> None:
    """Deliver the events published since the last call to a loader's inbox.

    Delivery is at-least-once: a failure before the offset is committed resends the events, and the
    loader ignores the duplicates.
    """
    pending = store.written("change_feed").filter(
        f"seq >= {store.commit.marks.get(_NEXT_TO_FORWARD, -(2**63))}"
    )
    (last_seq,) = pending.selectExpr("max(seq)").collect()[0]
    if last_seq is not None:
        write_to_inbox(pending, CHANGE_FILES, inbox)
        with store.transaction() as transaction:
            transaction.marks[_NEXT_TO_FORWARD] = last_seq + 1


def compute_net_changes(entries: DataFrame) -> DataFrame:
    """Compact each source row's changes into one event per run, where each DELETE ends a run.

    A run keeps its first event's key and the latest value of every field. A run that starts with INSERT
    and ends with DELETE emits no event, and an INSERT in the middle of a run is ignored.
    """
    run_key = ["current_rowid", "run"]
    delete_count = ("sum", "IF(action = 'DELETE', 1, 0)")
    with_run_id = running_by_seq(
        entries, ["current_rowid"], run=delete_count, previous=("last", "action")
    )
    effective_events = with_run_id.filter(
        "action <> 'INSERT' OR coalesce(previous, 'DELETE') = 'DELETE'"
    )
    run_events = stage(
        effective_events.select(
            *run_key, "seq", "filename", "action", "target", "key", "patch"
        )
    )

    run_bounds = run_events.groupBy(*run_key).agg(
        *exprs(
            "min_by(struct(seq, action, target, key), seq) AS first",
            "max_by(struct(seq, action, filename), seq) AS last",
        )
    )
    patches = (
        run_events.selectExpr(*run_key, "seq", "explode(patch) AS (field, value)")
        .groupBy(*run_key, "field")
        .agg(*exprs("max_by(value, seq) AS value"))
        .groupBy(*run_key)
        .agg(*exprs("map_from_entries(collect_list(struct(field, value))) AS patch"))
    )
    return (
        run_bounds.filter("first.action <> 'INSERT' OR last.action <> 'DELETE'")
        .join(patches, run_key, "left")
        .selectExpr(
            "current_rowid",
            "first.seq AS seq",
            "last.seq AS last_seq",
            "last.filename AS filename",
            "IF(last.action = 'DELETE', 'DELETE', first.action) AS action",
            "first.target AS target",
            "first.key AS key",
            "coalesce(patch, map()) AS patch",
        )
    )


def _parse_outbox(outbox: DataFrame) -> DataFrame:
    """Parse the event envelopes and set a rejection `reason` on invalid rows.

    Leaf values stay as JSON so that they reach the feed reader's validation unchanged.
    """
    rejection_rules = {
        "no_source_row": "current_rowid IS NULL",
        "unreadable": "event IS NULL",
        "bad_action": f"NOT coalesce(event.action IN ({literals(ACTIONS)}), false)",
    }
    return with_json(
        outbox, "content", "event", ENVELOPE_SHAPE, object_type(ENVELOPE)
    ).selectExpr(
        *outbox.columns,
        "event.action AS action",
        "event.targetDimension AS target",
        "event.primaryKey AS key",
        "event.values AS patch",
        f"{first_true_name(rejection_rules)} AS reason",
    )
