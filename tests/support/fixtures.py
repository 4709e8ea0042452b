"""Spark session and dataset fixtures. `TEST_DATA_DIR` is the directory containing sf0.001, sf0.01 and sf0.1.

`TEST_EXPORT` selects a different export in that directory, and `TEST_SEED` seeds the synthetic export.
"""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from servery import build_session
from servery.operators.sizing import HOT_KEY_SETTING
from tests.support.datasets import Dataset, JobRunner
from tests.support.made_up import generate_datasets, with_altered_holdout, write_export

CONCURRENT_JOBS = 8


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("tables")),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # The tests run thousands of tiny jobs, each with its own generated code.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def wary_spark(spark) -> SparkSession:
    """Return a session that treats most keys as hot and uses a time zone with daylight saving time."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "2")
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def given(spark, data_dir) -> Dataset:
    return Dataset(spark, f"{data_dir}/{os.environ.get('TEST_EXPORT', 'sf0.01')}")


@pytest.fixture(scope="session")
def made_up(wary_spark, tmp_path_factory) -> Dataset:
    datasets = generate_datasets(int(os.environ.get("TEST_SEED", "1")))
    return Dataset(
        wary_spark, write_export(tmp_path_factory.mktemp("made_up"), datasets)
    )


@pytest.fixture(scope="session")
def made_up_small(spark, made_up) -> Dataset:
    """Return the synthetic export in the default session, where none of its keys count as hot."""
    return Dataset(spark, made_up.folder)


@pytest.fixture(scope="session")
def other_future(made_up, tmp_path_factory) -> Dataset:
    return Dataset(
        made_up.spark,
        write_export(
            tmp_path_factory.mktemp("future"), with_altered_holdout(made_up.rows)
        ),
    )


@pytest.fixture(scope="session")
def smallest(spark, data_dir) -> Dataset:
    return Dataset(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="session")
def largest(spark, data_dir) -> Dataset:
    return Dataset(spark, f"{data_dir}/sf0.1")


@pytest.fixture(params=["given", "made_up"])
def dataset(request) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def runs(request, spark) -> Iterator[JobRunner]:
    """Start the `RUNS` of every module whose selected tests use this fixture."""
    modules = dict.fromkeys(
        item.module for item in request.session.items if _needs_runs(item)
    )
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    runner = JobRunner(pool)
    for planned_run in (
        planned_run for module in modules for planned_run in module.RUNS
    ):
        runner.start(request.getfixturevalue(planned_run.dataset), planned_run.jobs)
    yield runner
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def start_runs_early(request) -> None:
    request.getfixturevalue("runs")


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that do not use `runs` first, so they overlap with the background jobs."""
    items.sort(key=_needs_runs)


def _needs_runs(item: pytest.Item) -> bool:
    return "runs" in item.fixturenames
