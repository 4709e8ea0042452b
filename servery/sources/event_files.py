"""Distributed listing and reading of a folder with one `<name>.json` file per event.

Spark's built-in file sources list folders on the driver and skip empty files. This module keeps file
names on the executors, treats empty files as regular events, and opens only the requested files.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.sources.files import Folder
from servery.sources.task_files import file_names, open_folder

LISTING_TASKS = 8

_SUFFIX = ".json"
# By Spark convention, these prefixes mark files that are still being written.
_HIDDEN_PREFIXES = ("_", ".")
_NAMES_PER_BATCH = 10_000


def event_names(
    spark: SparkSession, folder: str, tasks: int = LISTING_TASKS
) -> DataFrame:
    """List every event's `filename`, without its suffix.

    Each task lists the whole folder and keeps its own shard. Names start with a date, so sharding by
    prefix would be skewed; a checksum distributes them evenly.
    """
    uri = Folder(spark, folder).uri

    def list_shard_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {shard for batch in batches for shard in batch["id"].to_pylist()}
        events = (
            name
            for name in file_names(uri)
            if name.endswith(_SUFFIX) and not name.startswith(_HIDDEN_PREFIXES)
        )
        assigned_names = (
            name.removesuffix(_SUFFIX)
            for name in events
            if crc32(name.encode()) % tasks in shards
        )
        for names in batched(assigned_names, _NAMES_PER_BATCH):
            yield pa.RecordBatch.from_pydict({"filename": names})

    return spark.range(tasks, numPartitions=tasks).mapInArrow(
        list_shard_files, "filename string"
    )


def with_content(df: DataFrame, folder: str) -> DataFrame:
    """Read each `filename` into `content`. Opening files is slow, so even small inputs are spread across all cores."""
    spark = df.sparkSession
    uri = Folder(spark, folder).uri

    def read_contents(filenames: pa.Array) -> pa.Array:
        (fs, path), contents = open_folder(uri), []
        for name in filenames.to_pylist():
            with fs.open_input_stream(f"{path}/{name}{_SUFFIX}") as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    repartitioned = df.repartition(spark.sparkContext.defaultParallelism, "filename")
    return repartitioned.withColumn(
        "content", F.arrow_udf(read_contents, "binary")("filename").cast("string")
    )
