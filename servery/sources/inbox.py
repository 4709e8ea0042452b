"""Inboxes: the landing folders from which the loader ingests change events and live document snapshots."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from servery.model.tables import SNAPSHOT_COLUMNS, Table, columns
from servery.sources.files import Folder

# Change files are JSON Lines. `content` is the raw event payload, so a malformed event does not
# affect other records. `seq` defines the order in which events are applied.
CHANGE_FILES = Table(
    columns("seq bigint, filename string, content string"), file_format="json"
)
SNAPSHOT_FILES = Table(SNAPSHOT_COLUMNS)

# Deliveries are atomic, so a malformed record means the inbox is corrupt. Fail fast to avoid data loss.
_READ_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}


def write_to_inbox(df: DataFrame, table: Table, folder: str) -> None:
    """Write `df` to an inbox atomically as one new subfolder, so readers see all of its rows or none.

    Sequence numbers order the rows within a delivery; deliveries must also be written in sequence order.
    """
    name = f"delivery-{uuid4().hex}"
    table.conform(df).write.save(f"{folder}/_{name}", format=table.file_format)
    Folder(df.sparkSession, folder).rename(f"_{name}", name)


def read_files(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read all files currently in an inbox, including its subfolders."""
    return spark.read.load(
        folder, format=table.file_format, schema=table.ddl, **_READ_OPTIONS
    )


def stream_files(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read an inbox as a stream. Each micro-batch contains all files that arrived since the previous one."""
    Folder(spark, folder).create()
    return spark.readStream.load(
        folder, format=table.file_format, schema=table.ddl, **_READ_OPTIONS
    )
