"""Builders for synthetic change events and session snapshots used in example-based tests."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from servery.sources.inbox import CHANGE_FILES, SNAPSHOT_FILES

ACTIVE_SESSION_JSON = '{"Created": "2024-06-01 12:00:00", "Active": "True"}'
LINE_JSON_FIELDS = '"ItemKey": 7, "PriceKey": 2.50, "Amount": 2'


def make_change_event(month: int, action: str, target: str, key: dict, **values) -> str:
    envelope = {
        "action": action,
        "targetDimension": target,
        "primaryKey": key,
        "values": values,
    }
    return json.dumps(envelope | {"timestamp": f"2024.{month:02}.01 00:00:00"})


NEW_ITEM_EVENT = make_change_event(
    1,
    "INSERT",
    "PROD_ITEMS",
    {"original_item_id": "7", "price": "2.5"},
    name="Tea",
    allergenes="0",
)


def make_feed_records(
    spark: SparkSession, payloads: list[str], first_seq: int = 1
) -> DataFrame:
    return spark.createDataFrame(
        [(seq, None, text) for seq, text in enumerate(payloads, first_seq)],
        CHANGE_FILES.ddl,
    )


def order(line: str = LINE_JSON_FIELDS, time: str = "2024-06-01 12:05:00") -> str:
    return f'{{"{time}": [{{{line}}}]}}'


def readings(
    spark: SparkSession,
    documents: list[tuple[str, str, str | None]],
    first_seq: int = 1,
) -> DataFrame:
    """Build a snapshot DataFrame from (session GUID, session JSON, orders JSON) tuples."""
    rows = [
        (seq, datetime(2024, 6, 1, 13), *snapshot, None)
        for seq, snapshot in enumerate(documents, first_seq)
    ]
    return spark.createDataFrame(rows, SNAPSHOT_FILES.ddl)
