"""Ingest a landing directory that contains one plain JSON file per change event."""

from pyspark.sql import functions as F

from servery.operators.ordering import high_water_mark, number_rows
from servery.sources.event_files import event_names, with_content
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import Store
from servery.warehouse.change_feed import apply_feed, next_seq


def process_event_files(store: Store, folder: str) -> None:
    """Apply the unprocessed `<name>.json` files to the store in filename order.

    Files are identified by name and left in place. Each is processed once, even if it fails, and a new
    file is picked up even if it sorts before processed ones. Its name, its `seq` in `change_outcomes` and
    the batch number (`delivery`) are logged to `handled_files` in the same commit as its changes.
    """
    filenames = event_names(store.spark, folder)
    processed = store["handled_files"]
    with scratch_scope(store.spark):
        # Materialize first: sorting scans its input twice, and the folder holds every file ever delivered.
        unprocessed = stage(filenames.join(processed, "filename", "left_anti"))
        if not unprocessed.isEmpty():
            batch = number_rows(unprocessed, ["filename"], "seq", next_seq(store))
            records = with_content(batch, folder).withColumn(
                "delivery", F.lit(high_water_mark(processed, "delivery") + 1)
            )
            apply_feed(store, stage(records), log_to="handled_files")
