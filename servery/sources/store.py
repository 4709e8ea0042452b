"""File-based table store with atomic multi-table commits.

A job writes only to new folders, `<table>/run=<id>/`, and then publishes a small numbered manifest
in `_commits/` that lists the folders of each table. Readers use the latest commit, so partial
output from a failed job is never visible. Files are never modified or deleted.

Fact tables are partitioned by month, and tables updated by key are bucketed by that key. A job
reads the partitions affected by its batch and writes replacements (copy-on-write).

A store can be initialized from an export. It reads the exported rows in place until a job replaces
them, so migrating a large warehouse does not copy any fact data.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from servery.concurrency import JobPool
from servery.functions.sql import literals
from servery.model.tables import TABLES, Tables
from servery.operators.joins import union_all
from servery.sources.buckets import buckets_for_keys, with_bucket
from servery.sources.export import Export
from servery.sources.files import Folder
from servery.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Target folder size. A table is rebucketed when its average bucket is larger; smaller appended folders are compacted.
FOLDER_BYTES = 64 * 2**20

# Number of small folders in a table or partition that triggers compaction on append.
FOLDERS_TO_MERGE = 16


@dataclass(frozen=True)
class TableFiles:
    """The file layout of one table as of a commit."""

    folders: list[str] = field(default_factory=list)
    reads_export: bool = True
    replaced_months: list[str] = field(default_factory=list)
    buckets: int = 1
    changed_in: int = 0


@dataclass(frozen=True)
class Commit:
    """A snapshot of the store. `marks` holds counters and flags that jobs commit along with their tables."""

    number: int = 0
    export: str | None = None
    tables: dict[str, TableFiles] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class TableSlice:
    """All `rows` in a subset of a table's buckets, plus the folders of the remaining buckets."""

    name: str
    rows: DataFrame
    other_folders: list[str]


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. None of this job's writes are visible; refresh the store and retry."""


class Store:
    """The tables at `location`, as of the latest commit this instance has loaded.

    `export` is the export that initializes a new store; an existing store uses the one in its commit.
    `location` defaults to a new folder under `spark.checkpoint.dir`. `buckets` is the initial bucket count
    for tables with a bucket key; a higher value avoids immediate rebucketing in a large warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        export: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.first_buckets = buckets
        self.location = (location or new_scratch_path(spark, "store")).rstrip("/")
        self._commits = Folder(spark, f"{self.location}/_commits")
        self._show(Commit(export=export))
        self.refresh()
        self._export = Export(spark, self.commit.export) if self.commit.export else None

    def refresh(self) -> None:
        """Load the latest commit to pick up changes made by other jobs."""
        number = self._last_commit_number()
        if number > self.commit.number:
            manifest = json.loads(self._commits.read_text(_commit_name(number)))
            tables = {
                name: TableFiles(**files)
                for name, files in manifest.pop("tables").items()
            }
            if unknown := [
                name
                for name, files in tables.items()
                if files.folders and name not in TABLES
            ]:
                raise ValueError(
                    f"{self.location} was written by another version; it holds {', '.join(unknown)}"
                )
            self._show(Commit(tables=tables, **manifest))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def files(self, name: str) -> TableFiles:
        return self.commit.tables.get(name, TableFiles())

    def folders(self, name: str) -> list[str]:
        """Return the full paths of a table's committed folders."""
        return [
            f"{self.location}/{name}/{folder}" for folder in self.files(name).folders
        ]

    def near(self, name: str, keys: DataFrame) -> TableSlice:
        """Read only the buckets that the values in `keys`, a single-column DataFrame, map to (bucket pruning)."""
        files = self.files(name)
        if files.buckets == 1:
            return TableSlice(name, self[name], [])
        bucket_ids = set(map(str, buckets_for_keys(TABLES[name], keys, files.buckets)))
        matching_folders, other_folders = _split_by_partitions(
            files.folders, bucket_ids
        )
        return TableSlice(
            name, self.read_folders(name, matching_folders), other_folders
        )

    def written(self, name: str) -> DataFrame:
        """Return the rows that jobs wrote to a table, excluding those still read from the export."""
        return self.read_folders(name, self.files(name).folders)

    def as_of(self, commit: Commit) -> "Store":
        """Return a view of this store as of `commit`."""
        snapshot = copy(self)
        snapshot._show(commit)
        return snapshot

    def as_exported(self, dataset: str) -> DataFrame | None:
        """Return an export dataset with its nested arrays, or None if there is no export or its tables changed."""
        if self._export is None or any(
            self.files(name).changed_in for name in Export.tables_in(dataset)
        ):
            return None
        return self._export.dataset(dataset)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits when the block exits without an error."""
        with JobPool(self.spark) as pool:
            transaction = Transaction(self, pool)
            yield transaction
            commit = transaction.finish()
        try:
            self._commits.publish_text(
                _commit_name(commit.number), json.dumps(asdict(commit), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"commit {commit.number} of {self.location} exists already"
            ) from error
        self._show(commit)
        changed = sorted(
            name
            for name, files in commit.tables.items()
            if files.changed_in == commit.number
        )
        logger.info(
            "Commit %d of %s changed %s",
            commit.number,
            self.location,
            ", ".join(changed) or "no table",
        )

    def write_run(self, name: str, df: DataFrame, buckets: int = 1) -> list[str]:
        """Write `df` to a new, uncommitted run folder and return the folders that contain its data."""
        table, run = TABLES[name], f"run=r{uuid4().hex}"
        path, df, partition_col = (
            f"{self.location}/{name}/{run}",
            table.conform(df),
            table.month_column,
        )
        if buckets > 1:
            df, partition_col = with_bucket(table, df, buckets), "bucket"
        df.write.save(path, format=table.file_format, partitionBy=partition_col)
        if partition_col is None:
            return [run]
        return [
            f"{run}/{entry}"
            for entry in Folder(self.spark, path).names()
            if entry.startswith(partition_col)
        ]

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        table = TABLES[name]
        base = f"{self.location}/{name}"
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl).format(table.file_format)
        paths = [f"{base}/{f}" for f in folders]
        return (
            reader.load(paths)
            if table.month_column is None
            else reader.load(paths, basePath=base).drop("run")
        )

    def _show(self, commit: Commit) -> None:
        self.commit = commit
        self._tables: dict[str, DataFrame] = {}

    def _last_commit_number(self) -> int:
        """Find the latest commit by exponential search. Commit numbers have no gaps, so no listing is needed."""
        number, step = self.commit.number, 1
        while step:
            if self._commits.holds(_commit_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _read(self, name: str) -> DataFrame:
        files = self.files(name)
        if not (self._export and files.reads_export and Export.holds(name)):
            return self.written(name)
        exported = self._export[name]
        if files.replaced_months:
            exported = exported.filter(
                f"{TABLES[name].month_column} NOT IN ({literals(files.replaced_months)})"
            )
        return exported.unionByName(self.written(name)) if files.folders else exported


class Transaction:
    """The writes of one job, at most one per table. Writes start immediately and run concurrently."""

    def __init__(self, store: Store, pool: JobPool):
        self._store = store
        self._pool = pool
        self._before = store.commit
        self._writes: dict[str, Future[TableFiles]] = {}
        self._unchanged: set[str] = set()
        self.marks = dict(store.commit.marks)

    def append(self, name: str, df: DataFrame) -> None:
        self._start(self._appended, name, df)

    def replace(self, name: str, df: DataFrame) -> None:
        self._start(self._replaced, name, df, [])

    def replace_slice(self, table_slice: TableSlice, df: DataFrame) -> None:
        """Overwrite the slice's buckets with `df`, leaving the other buckets unchanged."""
        self._start(self._replaced, table_slice.name, df, table_slice.other_folders)

    def upsert(self, table_slice: TableSlice, keys: DataFrame, df: DataFrame) -> None:
        """Delete the slice's rows that match `keys` and insert the rows of `df`."""
        self.replace_slice(
            table_slice,
            union_all([table_slice.rows.join(keys, keys.columns, "left_anti"), df]),
        )

    def replace_months(
        self, name: str, df: DataFrame, months: Collection[date] = ()
    ) -> None:
        """Overwrite the month partitions listed in `months` or present in `df`, leaving the others unchanged."""
        self._start(self._with_months_replaced, name, df, months)

    def clear(self, name: str) -> None:
        if name in self._before.tables:
            self._start(lambda _: TableFiles(reads_export=False), name)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Rewrite a table's non-export files with the same rows, without marking the table as changed."""
        self._start(self._rewritten, name, df)
        self._unchanged.add(name)

    def wait(self) -> None:
        """Block until the writes started so far are complete."""
        for future in self._writes.values():
            future.result()

    def finish(self) -> Commit:
        """Wait for the writes started so far and return the resulting commit without publishing it."""
        number = self._before.number + 1
        tables = dict(self._before.tables)
        for name, future in self._writes.items():
            tables[name] = (
                future.result()
                if name in self._unchanged
                else replace(future.result(), changed_in=number)
            )
        return Commit(number, self._before.export, tables, self.marks)

    def _start(
        self, write_fn: Callable[..., TableFiles], name: str, *args: object
    ) -> None:
        if name in self._writes:
            raise ValueError(f"{name} is written twice in one transaction")
        self._writes[name] = self._pool.submit(write_fn, name, *args)

    def _appended(self, name: str, df: DataFrame) -> TableFiles:
        store = self._store
        files = self._store.files(name)
        new_folders = store.write_run(name, df, files.buckets)
        folders = files.folders + new_folders
        for partition in set(map(_partition_value, new_folders)):
            partition_folders, _ = _split_by_partitions(folders, {partition})
            if len(partition_folders) < FOLDERS_TO_MERGE:
                continue
            undersized = [
                folder
                for folder in partition_folders
                if self._size(name, folder) < FOLDER_BYTES
            ]
            if len(undersized) >= FOLDERS_TO_MERGE:
                compacted = store.write_run(
                    name,
                    store.read_folders(name, undersized).hint("rebalance"),
                    files.buckets,
                )
                folders = [
                    folder for folder in folders if folder not in undersized
                ] + compacted
        return replace(files, folders=folders)

    def _replaced(
        self, name: str, df: DataFrame, retained_folders: list[str]
    ) -> TableFiles:
        store = self._store
        files = self._store.files(name)
        if TABLES[name].bucket_key is None:
            return TableFiles(store.write_run(name, df), reads_export=False)
        buckets = files.buckets if files.changed_in else store.first_buckets
        new_folders = store.write_run(name, df, buckets)
        folders = retained_folders + new_folders
        if any(self._size(name, folder) > FOLDER_BYTES for folder in new_folders):
            total_bytes = sum(self._size(name, folder) for folder in folders)
            if total_bytes > buckets * FOLDER_BYTES:
                buckets = 2 * total_bytes // FOLDER_BYTES
                folders = store.write_run(
                    name, store.read_folders(name, folders), buckets
                )
        return TableFiles(folders, reads_export=False, buckets=buckets)

    def _with_months_replaced(
        self, name: str, df: DataFrame, months: Collection[date]
    ) -> TableFiles:
        files = self._store.files(name)
        written = self._store.write_run(name, df)
        replaced = {*map(_partition_value, written), *map(date.isoformat, months)}
        _, retained = _split_by_partitions(files.folders, replaced)
        return replace(
            files,
            folders=retained + written,
            replaced_months=sorted(replaced.union(files.replaced_months)),
        )

    def _rewritten(self, name: str, df: DataFrame) -> TableFiles:
        files = self._store.files(name)
        return replace(files, folders=self._store.write_run(name, df, files.buckets))

    def _size(self, name: str, folder: str) -> int:
        return Folder(
            self._store.spark, f"{self._store.location}/{name}/{folder}"
        ).size()


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at `location` for reading, whether it contains a store or an export."""
    return Store(spark, location, export=location)


def months_in(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct values of a month column. The result is bounded by the date range, not the row count."""
    return [month for (month,) in df.select(column).distinct().collect()]


def _commit_name(number: int) -> str:
    return f"{number:012d}.json"


def _partition_value(folder: str) -> str:
    """Return a folder's month or bucket value, or an empty string if the table is unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _split_by_partitions(
    folders: list[str], partitions: Collection[str]
) -> tuple[list[str], list[str]]:
    """Split `folders` into those in the given partitions and the rest."""
    return (
        [folder for folder in folders if _partition_value(folder) in partitions],
        [folder for folder in folders if _partition_value(folder) not in partitions],
    )
