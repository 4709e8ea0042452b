"""Measure input size and key skew to choose an execution strategy. The choice never affects results."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.functions.sql import literals

HOT_KEY_SETTING = "spark.servery.hotKeyRows"

# Maximum total file size for broadcasting a table that a job joins repeatedly.
TINY_BYTES = 256 * 2**10

_DEFAULT_HOT_KEY_ROWS = 2000
_MAX_LISTED_KEYS = 1000
# Offset between the first `monotonically_increasing_id` values of consecutive partitions.
_ROWS_PER_PARTITION = 2**33


class HotKeys(NamedTuple):
    """Skew statistics: a SQL predicate matching hot keys (or None), and the maximum row count per key."""

    condition: str | None
    busiest: int


def source_sizes(df: DataFrame) -> list[int]:
    """Return the file size in bytes of each source of `df`. Unknown sizes are reported as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    ]


def hint_shuffle_unless_tiny(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join above `TINY_BYTES`. Each broadcast goes through the driver, so repeats are costly."""
    return df.hint("shuffle_hash") if sum(source_sizes(df)) > TINY_BYTES else df


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str], factor: int = 1) -> HotKeys:
    """Find keys whose row count exceeds `factor` times the hot key threshold.

    The returned condition matches on key hashes. If there are too many to list, it matches every row.
    """
    key_hash = f"xxhash64({', '.join(keys) or 'NULL'})"
    counts = df.groupBy(F.expr(f"{key_hash} AS hash")).count()
    threshold = factor * get_hot_key_threshold(df.sparkSession)
    # Keep only the hot keys and the most frequent key of each partition.
    ranked = counts.sortWithinPartitions(F.desc("count")).withColumn(
        "place", F.monotonically_increasing_id()
    )
    candidates = ranked.filter(
        f"`count` > {threshold} OR place % {_ROWS_PER_PARTITION} = 0"
    ).drop("place")
    top_counts = dict(
        candidates.orderBy(F.desc("count")).limit(_MAX_LISTED_KEYS + 1).collect()
    )
    hot_hashes = sorted(
        hash_value for hash_value, count in top_counts.items() if count > threshold
    )
    condition = f"{key_hash} IN ({literals(hot_hashes)})" if hot_hashes else None
    return HotKeys(
        "true" if len(hot_hashes) > _MAX_LISTED_KEYS else condition,
        max(top_counts.values(), default=0),
    )
