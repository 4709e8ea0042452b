"""Apply backdated updates to hot keys by valid-time range instead of sequentially.

A lifespan is the period covered by a stored or inserted version until a delete ends it. Updates only split
lifespans into versions, and affect inserts and deletes only through the start of the open version. The replay
can therefore derive the lifespans from one placeholder (`stand_ins`) per run of consecutive updates: the one
with the latest event time. The lifespans are then split into versions using sorts and running aggregates,
which distribute a single key across many tasks.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.calendar import OPEN_END
from servery.functions.sql import exprs, literal, literals
from servery.model.dimensions import Dimension
from servery.operators.joins import lookup, union_all
from servery.operators.ordering import running_by_seq
from servery.operators.patches import forward_fill_patches
from servery.operators.periods import IS_OPEN, count_active_spans, join_valid_at
from servery.operators.sizing import HotKeys
from servery.sources.scratch import stage
from servery.warehouse.event_runs import MIN_SEQ, CompactedEvents

# The integer hash that an interval join needs as its first key, and the key as a struct that may contain nulls.
_KEY_COLUMNS = ["key_hash", "key"]


def fold_corrections(
    dimension: Dimension, events: DataFrame, hot: HotKeys
) -> CompactedEvents:
    """Collapse each run of a hot key's updates into one update with an empty patch. For backdated dimensions."""
    identity = dimension.identity
    is_update = "action = 'UPDATE' AND has_parents"
    with_run_id = running_by_seq(
        events.filter(hot.condition),
        identity,
        hot=hot,
        run=("sum", f"IF({is_update}, 0, 1)"),
    )
    updates = stage(_with_key_columns(dimension, with_run_id.filter(is_update)))

    sort_key = f"struct(event_time < {literal(OPEN_END)}, event_time, seq)"
    latest = F.expr(
        f"max_by(struct({', '.join(events.columns)}), {sort_key}) AS latest"
    )
    stand_ins = stage(
        updates.groupBy("key", "run").agg(latest).select("key", "latest.*")
    )
    empty_updates = stand_ins.drop("key").withColumn(
        "named", F.expr("CAST(array() AS array<string>)")
    )
    compacted = union_all(
        [events.filter(f"NOT ({hot.condition} AND {is_update})"), empty_updates]
    )
    return CompactedEvents(
        compacted, partial(_apply_hot_key_updates, dimension, hot, updates, stand_ins)
    )


def _apply_hot_key_updates(
    dimension: Dimension,
    hot: HotKeys,
    updates: DataFrame,
    stand_ins: DataFrame,
    trail: DataFrame,
    verdicts: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    lifespans = stage(_rebuild_lifespans(dimension, trail.filter(hot.condition)))
    spans = lifespans.select(
        *_KEY_COLUMNS, "life", "from_date", "end_date", "inserted_by", "ended_by"
    )
    # An update exactly at the end of a lifespan applies if it preceded the delete, but produces no version.
    is_applicable = "coalesce(inserted_by < seq, true) AND (event_time < end_date OR seq < ended_by)"
    matches = stage(
        join_valid_at(
            updates, spans, _KEY_COLUMNS, "event_time", end_inclusive=True
        ).filter(is_applicable)
    )

    versions = _split_into_versions(dimension, lifespans, matches).select(trail.columns)
    update_keys = updates.select(
        "key", *(name for name in verdicts.columns if name in updates.columns)
    )
    outcomes = _update_outcomes(
        update_keys.join(stand_ins, ["key", "seq"], "left_anti"), spans, matches
    )
    return union_all([trail.filter(f"NOT ({hot.condition})"), versions]), union_all(
        [verdicts, outcomes]
    )


def _rebuild_lifespans(dimension: Dimension, trail: DataFrame) -> DataFrame:
    """Merge the versions split by placeholder updates back into lifespans, and assign each a unique ID."""
    fields = ", ".join(
        column for column in trail.columns if column not in ("end_date", "ended_by")
    )
    merged = trail.groupBy(
        *dimension.identity, "member_id", "stored_from", "inserted_by"
    ).agg(
        *exprs(
            f"min_by(struct({fields}), from_date) AS first",
            "max_by(struct(end_date, ended_by), from_date) AS last",
        )
    )
    return _with_key_columns(
        dimension,
        merged.selectExpr("first.*", "last.*", "monotonically_increasing_id() AS life"),
    )


def _split_into_versions(
    dimension: Dimension, lifespans: DataFrame, matches: DataFrame
) -> DataFrame:
    """Split lifespans into versions at their matched updates. A lifespan's own values are its initial patch."""
    patch_cols = dimension.patched
    base_patches = lifespans.selectExpr(
        "life",
        f"{MIN_SEQ} AS seq",
        "from_date AS event_time",
        f"array({literals(patch_cols)}) AS named",
        *patch_cols,
    )
    filled = forward_fill_patches(
        base_patches.unionByName(matches.select(base_patches.columns)),
        "life",
        patch_cols,
    )
    steps = filled.selectExpr("* EXCEPT (seq)", f"nullif(seq, {MIN_SEQ}) AS step")
    overrides = {
        "from_date": "event_time",
        "end_date": "coalesce(next_time, end_date)",
        "seq": "coalesce(step, seq)",
        "is_new": "is_new OR step IS NOT NULL",
    }
    versions = lookup(steps, lifespans.drop(*patch_cols), "life", "inner").withColumns(
        dict(zip(overrides, exprs(*overrides.values())))
    )
    return versions.filter(
        "from_date < end_date OR (step IS NULL AND next_time IS NULL)"
    )


def _update_outcomes(
    updates: DataFrame, spans: DataFrame, matches: DataFrame
) -> DataFrame:
    active_spans = spans.filter(f"{IS_OPEN} OR ended_by IS NOT NULL")
    seq_ranges = active_spans.selectExpr(
        "key", "inserted_by AS since", "ended_by AS until"
    )
    match_counts = matches.groupBy("key", "seq").agg(F.expr("count(*) AS reached"))
    counts = count_active_spans(updates, seq_ranges, "key", "still_open").join(
        match_counts, ["key", "seq"], "left"
    )
    outcome_expr = "CASE WHEN reached > 0 THEN 'applied' WHEN still_open > 0 THEN 'late' ELSE 'no_match' END AS outcome"
    return counts.selectExpr(
        "* EXCEPT (key, still_open, reached)",
        outcome_expr,
        "coalesce(reached, 0) AS reached",
    )


def _with_key_columns(dimension: Dimension, df: DataFrame) -> DataFrame:
    identity = ", ".join(dimension.identity)
    return df.selectExpr(
        "*", f"xxhash64({identity}) AS key_hash", f"struct({identity}) AS key"
    )
