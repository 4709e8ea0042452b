"""Stage intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from servery.sources.files import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single machine may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="servery-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and return a DataFrame that reads it back.

    This truncates lineage like `checkpoint()`. Parquet also enables downstream column pruning and
    predicate pushdown, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{_scope.get() or get_scratch_root(spark)}/stage-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the block on exit. Intended for jobs that commit their results."""
    with TemporaryFolder(spark, get_scratch_root(spark)) as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)
