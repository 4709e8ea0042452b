"""Session dimension: each session is registered as open (O) and later closed as paid (P) or expired (E)."""

from pyspark.sql import DataFrame

from servery.functions.calendar import OPEN_END
from servery.functions.sql import exprs, literal
from servery.operators.joins import lookup_null_safe, filter_new_rows
from servery.operators.ordering import high_water_mark, number_rows
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import TableSlice, Store, Transaction
from servery.warehouse.documents import DOCUMENTS, parse_snapshots

# Expiry is detected from readings only, never from wall-clock time. A session first seen inactive
# after its expiry matches neither case and stays open.
_CLOSING_STATUS_EXPR = """
    CASE WHEN unfinished AND active AND expires < read_at THEN 'E'
         WHEN unfinished AND NOT active AND expires >= read_at THEN 'P' END"""

# High-water mark for the session surrogate key. Unset until a job has registered a session.
LAST_SESSION_KEY = "last_key.dim_sessions"


def read_session_buckets(store: Store, df: DataFrame) -> TableSlice:
    """Read the session dimension buckets that contain the sessions of the given readings or line items."""
    return store.near("dim_sessions", df.select("session_guid"))


def compute_session_states(
    store: Store, session_buckets: TableSlice, readings: DataFrame
) -> DataFrame:
    """Return the updated state of each existing or newly registered session referenced by `readings`.

    A new session is registered by its first reading with a valid creation time and gets the next
    surrogate key. From then on, the first reading that shows it finished closes it. `registered_seq`
    and `closed_seq` identify those readings and are null if the transition did not occur in this batch.
    """
    valid_seq_expr = "IF(created IS NULL, NULL, seq)"
    batch_sessions = readings.groupBy("session_guid").agg(
        *exprs(
            f"min({valid_seq_expr}) AS first_seq",
            f"min_by(created, {valid_seq_expr}) AS created",
        )
    )
    # Semi-join first so that a small batch does not shuffle entire buckets.
    existing_sessions = session_buckets.rows.join(
        batch_sessions, "session_guid", "left_semi"
    )
    sessions = (
        batch_sessions.join(existing_sessions, "session_guid", "left")
        .filter("dim_sessions_id IS NOT NULL OR first_seq IS NOT NULL")
        .selectExpr(
            "session_guid",
            "dim_sessions_id",
            "IF(dim_sessions_id IS NULL, first_seq, NULL) AS registered_seq",
            "coalesce(session_start, created) AS session_start",
            f"coalesce(session_closed, {literal(OPEN_END)}) AS session_closed",
            "coalesce(session_status, 'O') AS session_status",
        )
    )
    order_by = ["registered_seq IS NULL", "registered_seq", "session_guid"]
    sessions = number_rows(sessions, order_by, "next_id", _last_key(store) + 1)

    statuses = readings.selectExpr(
        "session_guid",
        "seq",
        "read_at",
        "source_guid",
        f"{_CLOSING_STATUS_EXPR} AS status",
    )
    closing_readings = (
        lookup_null_safe(
            statuses, sessions.filter("session_status = 'O'"), ["session_guid"], "inner"
        )
        .filter("status IS NOT NULL AND seq >= coalesce(registered_seq, seq)")
        .groupBy("session_guid")
        .agg(*exprs("min(struct(seq, status, read_at, source_guid)) AS closing"))
    )
    return sessions.join(closing_readings, "session_guid", "left").selectExpr(
        "coalesce(dim_sessions_id, next_id) AS dim_sessions_id",
        "session_guid",
        "session_start",
        "coalesce(closing.read_at, session_closed) AS session_closed",
        "coalesce(closing.status, session_status) AS session_status",
        "registered_seq",
        "closing.seq AS closed_seq",
        "closing.source_guid AS source_guid",
    )


def write_sessions(
    transaction: Transaction, session_buckets: TableSlice, sessions: DataFrame
) -> None:
    """Upsert the result of `compute_session_states` and log its state transitions."""
    changed_sessions = sessions.filter(
        "registered_seq IS NOT NULL OR closed_seq IS NOT NULL"
    )
    transaction.upsert(
        session_buckets, changed_sessions.select("dim_sessions_id"), changed_sessions
    )
    if last_key := high_water_mark(
        sessions.filter("registered_seq IS NOT NULL"), "dim_sessions_id"
    ):
        transaction.marks[LAST_SESSION_KEY] = last_key

    transitions_expr = (
        "array(struct('O' AS status, registered_seq AS seq, session_start AS changed_at),"
        " struct(session_status AS status, closed_seq AS seq, session_closed AS changed_at))"
    )
    transitions = changed_sessions.selectExpr(
        "session_guid", f"inline({transitions_expr})"
    ).filter("seq IS NOT NULL")
    transaction.append("session_transitions", transitions)


def track_sessions(store: Store, snapshots: DataFrame) -> None:
    """Incrementally update only the session dimension from the snapshots it has not processed yet."""
    with scratch_scope(store.spark):
        new_snapshots = filter_new_rows(snapshots, store["tracked_readings"], "seq")
        readings = stage(
            parse_snapshots(new_snapshots).drop(
                *(f"{document}_json" for document in DOCUMENTS)
            )
        )
        if readings.isEmpty():
            return
        session_buckets = read_session_buckets(store, readings)
        sessions = stage(compute_session_states(store, session_buckets, readings))
        with store.transaction() as transaction:
            write_sessions(transaction, session_buckets, sessions)
            transaction.append("tracked_readings", readings)


def _last_key(store: Store) -> int:
    return store.commit.marks.get(LAST_SESSION_KEY) or high_water_mark(
        store["dim_sessions"], "dim_sessions_id"
    )
