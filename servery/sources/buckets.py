"""Hash-partition a table by key, so that a small batch reads and rewrites only a few buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.model.tables import Table
from servery.operators.joins import lookup

# A member's versions are always read together. If their keys hash to different buckets, they all go to this one.
OVERFLOW_BUCKET = -1


def with_bucket(table: Table, df: DataFrame, num_buckets: int) -> DataFrame:
    """Add a `bucket` column and rebalance on it, so each bucket spans as few tasks as its size allows."""
    bucketed = df.selectExpr(
        "*", f"{_bucket_expr(table, table.bucket_key, num_buckets)} AS bucket"
    )
    if "member_id" in table.columns and table.bucket_key != "member_id":
        overflow_flags = bucketed.groupBy("member_id").agg(
            F.expr("min(bucket) < max(bucket) AS strays")
        )
        flagged = lookup(bucketed, overflow_flags.filter("strays"), "member_id")
        bucketed = flagged.selectExpr(
            *df.columns, f"IF(strays, {OVERFLOW_BUCKET}, bucket) AS bucket"
        )
    return bucketed.hint("rebalance", "bucket")


def buckets_for_keys(table: Table, keys: DataFrame, num_buckets: int) -> set[int]:
    """Return the buckets that may contain any value in the single-column DataFrame `keys`."""
    bucket_rows = (
        keys.selectExpr(_bucket_expr(table, *keys.columns, num_buckets))
        .distinct()
        .collect()
    )
    return {OVERFLOW_BUCKET, *(bucket for (bucket,) in bucket_rows)}


def _bucket_expr(table: Table, key: str, num_buckets: int) -> str:
    return f"pmod(xxhash64(CAST({key} AS {table.columns[table.bucket_key]})), {num_buckets})"
