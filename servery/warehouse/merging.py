"""Merge typed change events into a dimension according to its SCD type.

Events are applied in `seq` order, each taking effect at its event time t:

- INSERT opens a version at t, unless a version with the same natural key ends after t.
- DELETE closes, at t, the matching open versions that started at or before t (a soft delete).
- UPDATE does the same and opens an updated copy at t. If the dimension allows back-dating, it
  instead splits the version valid at t and leaves later versions unchanged.
- Zero-length versions are dropped, so changes with the same timestamp collapse into one.
- Reserved members (negative keys) never match.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from servery.functions.sql import exprs
from servery.model.dimensions import CATEGORIES, Dimension, ScdType
from servery.model.members import NO_NATURAL_ID, UNKNOWN
from servery.operators.joins import lookup, union_all
from servery.operators.lanes import Slots
from servery.operators.ordering import high_water_mark, number_rows
from servery.operators.patches import apply_changes
from servery.operators.periods import IS_OPEN, count_active_spans, latest_versions
from servery.operators.replay import SPLIT_FACTOR, WAVE_SIZE, replay
from servery.operators.sizing import HotKeys, find_hot_keys
from servery.sources.scratch import stage
from servery.warehouse.corrections import fold_corrections
from servery.warehouse.event_runs import (
    MAX_UNCOMPACTED_UPDATES,
    CompactedEvents,
    fold_update_runs,
    expand_partial_keys,
)
from servery.warehouse.install import ALWAYS_VALID
from servery.warehouse.key_history import TRACKING_COLUMNS, OUTCOME_SCHEMA, KeyHistory


@dataclass(frozen=True)
class Merge:
    """The result of a merge.

    Attributes:
        trail: All versions, with tracking columns recording which events created and closed each one.
        verdicts: Event outcomes (`seq`, `outcome`, `reached`), at most one row per event and key or lane evaluated.
        touched: Identity columns of every key that an event was evaluated against. May contain duplicates.
        last_key: The highest per-version surrogate key assigned, or 0 if there was none.
    """

    trail: DataFrame
    verdicts: DataFrame | None = None
    touched: DataFrame | None = None
    last_key: int = 0

    @classmethod
    def unchanged(cls, versions: DataFrame) -> "Merge":
        return cls(
            versions.selectExpr(
                "*", *(f"{value} AS {name}" for name, value in TRACKING_COLUMNS.items())
            )
        )

    @property
    def versions(self) -> DataFrame:
        return self.trail.filter("NOT vanished").drop(*TRACKING_COLUMNS)


def reserve_keys(dimension: Dimension, events: DataFrame, last_key: int) -> DataFrame:
    """Reserve a `member_id` for each INSERT from `typed_events`, to be used if the event is accepted.

    Keys continue from `last_key` in feed order. Per-version keys are assigned during the merge instead.
    """
    if dimension.history is ScdType.KEY_PER_VERSION:
        return events.selectExpr("*", "CAST(NULL AS bigint) AS member_id")
    inserts = number_rows(
        events.filter("action = 'INSERT'"), ["seq"], "member_id", last_key + 1
    )
    return union_all([inserts, events.filter("action <> 'INSERT'")])


def merge_dimension(
    dimension: Dimension,
    versions: DataFrame,
    events: DataFrame,
    last_key: int,
    parents: Mapping[Dimension, Merge] | None = None,
    wave_size: int = WAVE_SIZE,
    few_at_once: int = MAX_UNCOMPACTED_UPDATES,
) -> Merge:
    """Apply the events returned by `reserve_keys` to a dimension's versions.

    `parents` holds the merge results of the parent dimensions for the same feed.
    """
    if dimension.history is ScdType.OVERWRITE:
        return _merge_scd_type1(dimension, versions, events)

    for parent in dimension.parents:
        events = _resolve_parent(
            events,
            parent,
            _parent_validity_ranges(
                parent, parents[parent], dimension.needs_live_parent
            ),
        )
    has_parents = " AND ".join(
        ["true", *(f"{parent.foreign_key} IS NOT NULL" for parent in dimension.parents)]
    )
    candidates = versions.filter(
        "member_id >= 0" if dimension.back_dated else f"member_id >= 0 AND {IS_OPEN}"
    )
    expanded = expand_partial_keys(
        dimension,
        candidates,
        events.selectExpr("*", f"{has_parents} AS has_parents"),
        few_at_once,
    )
    events = stage(expanded.events)
    compacted, hot_keys = _compact_hot_keys(dimension, events)

    existing = Merge.unchanged(versions).trail
    # A closed version is relevant only to events that read history and are dated before its end.
    reads_history = (
        "action <> 'DELETE'" if dimension.back_dated else "action = 'INSERT'"
    )
    history, outcomes = replay(
        existing.filter("member_id >= 0"),
        compacted.events,
        dimension.identity,
        partial(
            KeyHistory,
            columns=dimension.columns,
            natural_key=dimension.natural_key,
            key_fields=dimension.key_fields,
            back_dated=dimension.back_dated,
            skips_unchanged=dimension.skips_unchanged,
        ),
        OUTCOME_SCHEMA,
        horizon=f"min(event_time) FILTER (WHERE {reads_history})",
        relevant=f"NOT vanished AND ({IS_OPEN} OR end_date > horizon)",
        wave_size=wave_size,
        hot=hot_keys,
        slots=_mutable_key_slots(dimension),
    )
    history, outcomes = expanded.unfold(*compacted.unfold(history, outcomes))
    has_version_keys = dimension.history is ScdType.KEY_PER_VERSION
    history, max_key = (
        _assign_version_keys(dimension, history, last_key)
        if has_version_keys
        else (history, 0)
    )
    history = union_all([history, existing.filter("member_id < 0")])
    return Merge(history, outcomes, events.select(*dimension.identity), max_key)


def _compact_hot_keys(
    dimension: Dimension, events: DataFrame
) -> tuple[CompactedEvents, HotKeys | None]:
    """Return the events to replay, along with per-key event counts if no compaction was applied."""
    if dimension.skips_unchanged:
        return CompactedEvents(events), find_hot_keys(
            events, dimension.identity, SPLIT_FACTOR
        )
    compact, factor = (
        (fold_corrections, SPLIT_FACTOR)
        if dimension.back_dated
        else (fold_update_runs, 1)
    )
    hot_keys = find_hot_keys(events, dimension.identity, factor)
    return (
        (compact(dimension, events, hot_keys), None)
        if hot_keys.condition
        else (CompactedEvents(events), hot_keys)
    )


def _mutable_key_slots(dimension: Dimension) -> Slots | None:
    """Define replay slots from the natural key's mutable field (e.g. an item's price), if it has one."""
    field = next(
        (field for field in dimension.natural_key if field not in dimension.identity),
        None,
    )
    if field is None:
        return None
    target_slot = f"IF(action = 'INSERT', {field}, key_{field})"
    return Slots(
        (field, "NULL"),
        (target_slot, f"IF(array_contains(named, '{field}'), {field}, NULL)"),
    )


def _parent_validity_ranges(
    parent: Dimension, merge: Merge, active_only: bool
) -> DataFrame:
    """Return the `seq` range in which each member of a parent dimension can be referenced."""
    history, still_valid = merge.trail, "NOT vanished"
    if active_only:
        history = history.filter(f"{IS_OPEN} OR ended_by IS NOT NULL")
        still_valid = IS_OPEN
    return history.groupBy(parent.natural_id, "member_id").agg(
        *exprs(
            "min(inserted_by) AS since",
            f"IF(bool_or({still_valid}), NULL, max(ended_by)) AS until",
        )
    )


def _resolve_parent(
    events: DataFrame, parent: Dimension, validity_ranges: DataFrame
) -> DataFrame:
    """Replace a parent's natural id with its surrogate key, or null unless exactly one member matches at that `seq`.

    A missing id resolves to the unknown member. An UPDATE can clear an item's category this way,
    but a null menu id leaves the menu unchanged.
    """
    natural_id = parent.natural_id
    foreign_key = parent.foreign_key
    if parent is CATEGORIES:
        has_id = f"coalesce({natural_id} <> {NO_NATURAL_ID}, false)"
        sets_key = f"array_contains(named, '{natural_id}')"
    else:
        has_id = sets_key = f"{natural_id} IS NOT NULL"
    parent_refs = events.filter(has_id).select("seq", natural_id)
    matches = count_active_spans(
        parent_refs, validity_ranges, natural_id, "members", sole="member_id"
    )
    other_columns = f"array_remove(named, '{natural_id}')"
    return events.join(
        matches.selectExpr("seq", "member_id AS found"), "seq", "left"
    ).selectExpr(
        f"* EXCEPT (named, found, {natural_id})",
        f"IF({has_id}, found, {UNKNOWN}) AS {foreign_key}",
        f"IF({sets_key}, array_append({other_columns}, '{foreign_key}'), {other_columns}) AS named",
    )


def _assign_version_keys(
    dimension: Dimension, history: DataFrame, last_key: int
) -> tuple[DataFrame, int]:
    """Assign surrogate keys to new versions in feed order, keeping any inherited key as `split_from`.

    Returns the updated history and the highest key assigned.
    """
    order_by = ["seq", *dimension.identity, "member_id", "stored_from", "inserted_by"]
    numbered = number_rows(
        history.filter("is_new AND NOT vanished"), order_by, "new_id", last_key + 1
    )
    renamed = numbered.withColumnsRenamed(
        {"member_id": "split_from", "new_id": "member_id"}
    )
    return union_all([history.filter("NOT is_new"), renamed]), high_water_mark(
        numbered, "new_id"
    )


def _merge_scd_type1(
    dimension: Dimension, versions: DataFrame, events: DataFrame
) -> Merge:
    """Merge an SCD Type 1 dimension. Event times and deletes are ignored, so aggregations are sufficient."""
    key = dimension.natural_id
    members = latest_versions(versions)
    regular_members = members.filter("member_id >= 0")
    key_stats = (
        union_all(
            [
                regular_members.select(key, "member_id"),
                events.filter("action = 'INSERT'").select(key, "seq"),
            ]
        )
        .groupBy(key)
        .agg(*exprs("count(member_id) AS stored", "min(seq) AS first_insert"))
    )
    outcome_expr = """
        CASE WHEN action = 'INSERT' THEN IF(stored = 0 AND seq = first_insert, 'applied', 'duplicate')
             WHEN action = 'UPDATE' AND (stored > 0 OR seq > first_insert) THEN 'applied'
             ELSE 'no_match' END"""
    classified = stage(
        lookup(events, key_stats, key).selectExpr(
            "*", f"{outcome_expr} AS outcome", *ALWAYS_VALID
        )
    )
    merged = apply_changes(
        regular_members, classified.filter("outcome = 'applied'"), [key], stamp="seq"
    )
    outcomes = classified.selectExpr(
        "seq", "outcome", "IF(outcome = 'applied', greatest(stored, 1), 0) AS reached"
    )
    history = Merge.unchanged(
        merged.unionByName(versions.filter("member_id < 0"))
    ).trail
    return Merge(history, outcomes, classified.select(key))
