"""Helpers for reading test exports and running jobs on them concurrently."""

import inspect
from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from servery.sources.export import DATASETS
from servery.sources.scratch import new_scratch_path
from servery.sources.store import Store
from tests.support.rows import assert_same_rows, select_columns, rows_of


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    @cache
    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in DATASETS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def new_store(self) -> Store:
        return Store(self.spark, export=self.folder)


@dataclass(frozen=True)
class Run:
    """A job's output and the store it wrote to, if any."""

    frame: DataFrame
    rows: list[dict]
    store: Store | None

    def assert_returns(
        self, expected: Iterable[dict], ignoring: tuple[str, ...] = ()
    ) -> None:
        """Assert that rows match on the output columns not in `ignoring`. Expected rows may have extra columns."""
        columns = [column for column in self.frame.columns if column not in ignoring]
        assert_same_rows(
            select_columns(self.rows, *columns), select_columns(expected, *columns)
        )


class PlannedRun(NamedTuple):
    """Jobs to run sequentially against a shared store, using the named dataset fixture."""

    dataset: str
    jobs: tuple[Callable, ...]


def plan_runs(
    *jobs: Callable | tuple[Callable, ...], on: Iterable[str] = ("made_up", "given")
) -> list[PlannedRun]:
    """Build a test module's `RUNS` list. Jobs in a tuple share a store, so later jobs reuse earlier results."""
    return [
        PlannedRun(dataset, job if isinstance(job, tuple) else (job,))
        for job in jobs
        for dataset in on
    ]


class JobRunner:
    """Runs jobs concurrently in the background, since Spark query planning dominates runtime on small data."""

    def __init__(self, pool: Executor):
        self._pool = pool
        self._started: dict[tuple[Dataset, Callable], Future] = {}

    def start(self, dataset: Dataset, jobs: tuple[Callable, ...]) -> None:
        store_dir = new_scratch_path(dataset.spark, "store")
        future = self._pool.submit(
            lambda: {job: _run(dataset, job, store_dir) for job in jobs}
        )
        self._started |= {(dataset, job): future for job in jobs}

    def __getitem__(self, dataset_and_job: tuple[Dataset, Callable]) -> Run:
        return self._started[dataset_and_job].result()[dataset_and_job[1]]


def _run(dataset: Dataset, job: Callable, store_dir: str) -> Run:
    if "store_dir" not in inspect.signature(job).parameters:
        df = job(dataset.spark, dataset.folder)
        return Run(df, rows_of(df), None)
    df = job(dataset.spark, dataset.folder, store_dir)
    return Run(df, rows_of(df), Store(dataset.spark, store_dir))
