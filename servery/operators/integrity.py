"""Uniqueness and referential integrity checks that file-based tables cannot enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from servery.functions.sql import all_true_names, exprs
from servery.operators.joins import lookup, lookup_null_safe
from servery.sources.scratch import stage


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of `child_df` whose key is missing from `parent_df`, with their count in `uses`.

    Rows with null keys are ignored. Aggregating before the join means a hot key is looked up only once.
    """
    reference_counts = (
        child_df.dropna(subset=list(keys))
        .groupBy(*child_df.columns)
        .agg(*exprs("count(*) AS uses"))
    )
    return reference_counts.join(parent_df, list(keys), "left_anti")


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row count in `copies`."""
    return df.groupBy(*keys).agg(*exprs("count(*) AS copies")).filter("copies > 1")


def find_reloads(
    df: DataFrame, content_cols: Sequence[str], key: str, loaded_at: str
) -> DataFrame:
    """Return rows that duplicate an earlier load, with the first load's timestamp and minimum key in `original`.

    Reloads are rare, so a cheap pass over the content hash finds candidates first. Only those
    candidates are then compared on their full content.
    """
    hashed = df.selectExpr("*", f"xxhash64({', '.join(content_cols)}) AS content_hash")
    reload_flags = hashed.groupBy("content_hash").agg(
        *exprs(f"min({loaded_at}) < max({loaded_at}) AS again")
    )
    candidates = stage(
        lookup(hashed, reload_flags.filter("again"), "content_hash", "left_semi").drop(
            "content_hash"
        )
    )
    originals = candidates.groupBy(*content_cols).agg(
        *exprs(f"min(struct({loaded_at}, {key})) AS original")
    )
    return lookup_null_safe(candidates, originals, content_cols, "inner").filter(
        f"{loaded_at} > original.{loaded_at}"
    )


def violated_rules(rules: Mapping[str, str]) -> str:
    """Build an expression listing the names of the rules a row violates. As in a SQL CHECK constraint, null passes."""
    return all_true_names(
        {name: f"NOT ({condition})" for name, condition in rules.items()}
    )


def find_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and violated `rule`."""
    return df.selectExpr("*", f"explode({violated_rules(rules)}) AS rule")
