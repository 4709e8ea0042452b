"""Table maintenance for stores that receive streaming appends."""

from servery.model.tables import TABLES
from servery.sources.files import Folder
from servery.sources.store import Store


def compact(store: Store) -> None:
    """Compact the files of every Parquet table that spans multiple runs."""
    fragmented_tables = [
        name
        for name, files in store.commit.tables.items()
        if TABLES[name].file_format == "parquet"
        and len({folder.partition("/")[0] for folder in files.folders}) > 1
    ]
    if fragmented_tables:
        with store.transaction() as transaction:
            for name in fragmented_tables:
                partition_cols = filter(None, [TABLES[name].month_column])
                transaction.rewrite(
                    name, store.written(name).hint("rebalance", *partition_cols)
                )


def superseded_folders(store: Store) -> list[str]:
    """List folders the latest commit does not reference: replaced runs and partitions, and output of aborted jobs.

    The store never deletes them. They are safe to delete once no job is running and no reader is
    still on an older commit.
    """
    unreferenced = []
    for name in TABLES:
        table_folder, referenced = Folder(store.spark, f"{store.location}/{name}"), set(
            store.folders(name)
        )
        live_runs = {folder.rpartition("/")[0] for folder in referenced}
        for run in (f"{table_folder.path}/{run}" for run in table_folder.names()):
            partitions = (
                [p for p in Folder(store.spark, run).names() if "=" in p]
                if run in live_runs
                else []
            )
            unreferenced += [
                folder
                for folder in [f"{run}/{p}" for p in partitions] or [run]
                if folder not in referenced
            ]
    return unreferenced
