"""Skew-tolerant joins and small set operations.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
shuffle and no downstream operator relies on the join's partitioning. Next to an aggregate, window or second
join on the same key, a hot key therefore ends up in a single task. These lookups use join key
expressions that differ from those operators' keys, so the join gets its own shuffles and can be split. Spark
can still broadcast a side that is small enough; no join strategy is forced.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_join_condition(df: DataFrame, left_key: str, right_key: str) -> str:
    """Build an integer equi-join condition whose key expressions differ for each join that adds columns to `df`."""
    mask = len(df.columns)
    return f"({left_key} ^ {mask}) = ({right_key} ^ {mask})"


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join on a single integer key. Null keys never match."""
    renamed = lookup_df.withColumnRenamed(key, "_id")
    return df.join(renamed, F.expr(id_join_condition(df, key, "_id")), how).drop("_id")


def lookup_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on keys of any type using null-safe equality."""
    aliases = {key: f"_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def with_child_count(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    output_col: str,
    sql_type: str = "int",
) -> DataFrame:
    """Add the number of child rows matching each parent's integer key, or 0 if there are none."""
    child_counts = child_df.groupBy(key).agg(F.expr("count(*) AS _children"))
    count_expr = f"CAST(coalesce(_children, 0) AS {sql_type}) AS {output_col}"
    return lookup(parent_df, child_counts, key).selectExpr(
        *parent_df.columns, count_expr
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `existing_df`, an append-only table with increasing keys.

    Only existing rows at or above the minimum key in `df` are read, so the cost scales with the batch
    rather than the table's full history.
    """
    recent = existing_df.filter(F.col(key) >= df.selectExpr(f"min({key})").scalar())
    return df.join(recent.select(key), key, "left_anti")
