"""Stream change files and session snapshots from input folders into a store.

These streams keep their state in the store: its dimensions, pending lines and logs of processed
input. There is no watermark, since sales must be loaded however late they arrive. Loading is
idempotent, so a batch replayed after a restart or duplicate rows from upstream have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from servery.operators.joins import union_all
from servery.sources.inbox import CHANGE_FILES, SNAPSHOT_FILES, stream_files
from servery.sources.store import Store
from servery.streaming.triggers import DEFAULT_INTERVAL, trigger
from servery.warehouse.loader import retry_after_changes, run_load
from servery.warehouse.sessions import track_sessions


def start_loader(
    store: Store,
    checkpoint: str,
    changes_path: str | None = None,
    snapshots_path: str | None = None,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Stream from one or both folders. Each micro-batch applies changes, retries pending lines and loads documents.

    Both inputs share one query, so the store has a single writer and changes are always applied first.
    """
    inboxes = {
        "changes": (CHANGE_FILES, changes_path),
        "snapshots": (SNAPSHOT_FILES, snapshots_path),
    }
    sources = {
        name: (layout, folder) for name, (layout, folder) in inboxes.items() if folder
    }
    if not sources:
        raise ValueError("Name a folder of changes, of snapshots, or both.")

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        inputs = {
            name: layout.conform(batch_df.filter(f"inbox = '{name}'"))
            for name, (layout, _) in sources.items()
        }
        store.refresh()
        run_load(store, inputs.get("changes"), inputs.get("snapshots"))

    # Another job may have changed the dimensions while the loader was down.
    store.refresh()
    retry_after_changes(store)
    stream = union_all(
        stream_files(store.spark, layout, folder).selectExpr("*", f"'{name}' AS inbox")
        for name, (layout, folder) in sources.items()
    )
    return (
        stream.writeStream.foreachBatch(load_batch)
        .trigger(**trigger(interval))
        .start(checkpointLocation=checkpoint)
    )


def start_session_tracker(
    store: Store,
    checkpoint: str,
    snapshots_path: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Track session state only, appending each state transition to `session_transitions` once."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.refresh()
        track_sessions(store, batch_df)

    stream = stream_files(store.spark, SNAPSHOT_FILES, snapshots_path)
    return (
        stream.writeStream.foreachBatch(load_batch)
        .trigger(**trigger(interval))
        .start(checkpointLocation=checkpoint)
    )
