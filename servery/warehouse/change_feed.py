"""Apply a change feed covering multiple dimensions to a store in a single commit.

A batch reads and rewrites only the buckets of the member and parent keys that its events reference.
"""

from collections.abc import Iterable, Mapping
from concurrent.futures import Future
from dataclasses import replace

from pyspark.sql import DataFrame

from servery.concurrency import JobPool
from servery.functions.sql import exprs, literals
from servery.model.dimensions import DIMENSIONS, Dimension, ScdType
from servery.model.tables import EVENT_LOGS
from servery.operators.joins import lookup_null_safe, filter_new_rows, union_all
from servery.operators.ordering import high_water_mark
from servery.operators.periods import latest_versions
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import TableSlice, Store, Transaction
from servery.warehouse.decoding import decode_events, typed_events
from servery.warehouse.install import write_dimension
from servery.warehouse.merging import Merge, merge_dimension, reserve_keys
from servery.warehouse.repointing import chain_splits, find_new_splits, rekey_details


def apply_feed(
    store: Store,
    records: DataFrame,
    dimensions: Iterable[Dimension] = DIMENSIONS,
    move_facts: bool = True,
    log_to: str | None = None,
) -> None:
    """Apply the feed records (`seq`, `filename`, `content`) that the store has not processed yet.

    Every event is recorded in `change_outcomes`, which also makes redelivery idempotent. Events that
    were not applied go to `rejected_changes` with their raw payload; they never fail the batch.

    `dimensions` limits the run to the given dimensions and their parents, leaving other events for later.
    Existing option facts are rekeyed after backdated corrections. If `move_facts` is false they are not
    read, and rekeying is deferred to the next run that enables it. If `log_to` is set, the records are
    appended to that table in the same commit.
    """
    selected = _with_parents(dimensions)
    with scratch_scope(store.spark), JobPool(store.spark) as pool:
        max_keys_future = pool.submit(_max_surrogate_keys, store, selected)
        decoded = stage(
            decode_events(filter_new_rows(records, store["change_outcomes"], "seq"))
        )
        events = decoded.filter(
            f"status <> 'ok' OR target IN ({literals(dimension.name for dimension in selected)})"
        )
        by_target = events.groupBy(*exprs("IF(status = 'ok', target, NULL)"))
        insert_counts = dict(
            by_target.agg(*exprs("count_if(action = 'INSERT')")).collect()
        )
        if not insert_counts and not (
            move_facts and store.files("owed_splits").folders
        ):
            return

        # A merge reads its events many times, so stage them to avoid rescanning and casting the whole feed.
        targeted = [
            dimension for dimension in selected if dimension.name in insert_counts
        ]
        changes = dict(
            zip(
                targeted,
                pool.map(
                    lambda dimension: stage(typed_events(events, dimension)), targeted
                ),
            )
        )
        to_read = _with_parents(changes)
        slices = dict(
            zip(
                to_read,
                pool.map(lambda d: _read_affected_buckets(store, d, changes), to_read),
            )
        )
        merges = _merge_dimensions(changes, slices, max_keys_future.result(), pool)
        with store.transaction() as transaction:
            for dimension, max_key in max_keys_future.result().items():
                if merge := merges.get(dimension):
                    _write_merge(
                        transaction, store, dimension, slices[dimension], merge
                    )
                    max_key = max(
                        max_key + insert_counts[dimension.name], merge.last_key
                    )
                transaction.marks[_key_watermark_name(dimension)] = max_key
            _record_outcomes(transaction, events, merges.values())
            if log_to:
                transaction.append(log_to, records)
            _handle_version_splits(transaction, store, slices, merges, move_facts)


def validate_change_feed(store: Store, records: DataFrame) -> DataFrame:
    """Quarantine invalid records and write the valid ones, typed but not applied, to `decoded_changes`."""
    decoded = stage(decode_events(records))
    invalid = filter_new_rows(
        decoded.filter("status <> 'ok'"), store["change_outcomes"], "seq"
    )
    with store.transaction() as transaction:
        _write_outcomes(
            transaction, invalid.selectExpr("*", "status AS outcome", "0L AS reached")
        )
        changes = (
            typed_events(decoded, d).selectExpr("*", f"'{d.name}' AS target")
            for d in DIMENSIONS
        )
        transaction.replace("decoded_changes", union_all(changes))
    return decoded


def next_seq(store: Store) -> int:
    """Return the next sequence number after all events that the store has logged or processed."""
    return (
        high_water_mark(
            union_all(store[name].select("seq") for name in EVENT_LOGS), "seq"
        )
        + 1
    )


def _read_affected_buckets(
    store: Store, dimension: Dimension, changes: Mapping[Dimension, DataFrame]
) -> TableSlice:
    """Read the buckets the events may modify or reference. Partial keys are resolved by scanning the key columns."""
    name = dimension.versions_table
    key = dimension.natural_id
    keys = [
        events.select(key).dropna()
        for target, events in changes.items()
        if dimension in (target, *target.parents)
    ]
    partial_keys = [shape[0] for shape in dimension.other_keys if key not in shape]
    if dimension in changes and partial_keys and store.files(name).buckets > 1:
        unresolved = changes[dimension].filter(f"{key} IS NULL")
        if not unresolved.isEmpty():
            keys += [
                store[name].join(
                    unresolved.selectExpr(f"key_{k} AS {k}"), k, "left_semi"
                )
                for k in partial_keys
            ]
    return store.near(name, union_all(df.select(key) for df in keys))


def _merge_dimensions(
    changes: Mapping[Dimension, DataFrame],
    slices: Mapping[Dimension, TableSlice],
    max_keys: Mapping[Dimension, int],
    pool: JobPool,
) -> dict[Dimension, Merge]:
    """Merge the dimensions concurrently. A child dimension waits for its parents' merges."""
    futures: dict[Dimension, Future] = {}

    def run_merge(dimension: Dimension) -> Merge:
        keyed_events = reserve_keys(dimension, changes[dimension], max_keys[dimension])
        parent_merges = {
            parent: (
                futures[parent].result()
                if parent in futures
                else Merge.unchanged(slices[parent].rows)
            )
            for parent in dimension.parents
        }
        result = merge_dimension(
            dimension,
            slices[dimension].rows,
            keyed_events,
            max_keys[dimension],
            parent_merges,
        )
        has_dependents = any(dimension in child.parents for child in changes)
        return replace(result, trail=stage(result.trail)) if has_dependents else result

    for dimension in changes:
        futures[dimension] = pool.submit(run_merge, dimension)
    return {dimension: future.result() for dimension, future in futures.items()}


def _write_merge(
    transaction: Transaction,
    store: Store,
    dimension: Dimension,
    existing: TableSlice,
    merge: Merge,
) -> None:
    if not existing.other_folders:
        write_dimension(transaction, dimension, merge.versions)
        return
    transaction.replace_slice(existing, merge.versions)
    if dimension.history is ScdType.DURABLE_KEY:
        old_and_new_versions = union_all([existing.rows, merge.versions])
        affected_versions = lookup_null_safe(
            old_and_new_versions, merge.touched, dimension.identity, "left_semi"
        )
        member_ids = stage(affected_versions.select("member_id").distinct())
        latest = latest_versions(
            merge.versions.join(member_ids, "member_id", "left_semi")
        )
        transaction.upsert(store.near(dimension.table, member_ids), member_ids, latest)


def _handle_version_splits(
    transaction: Transaction,
    store: Store,
    slices: Mapping[Dimension, TableSlice],
    merges: Mapping[Dimension, Merge],
    move_facts: bool,
) -> None:
    """Rekey the facts affected by backdated corrections, or record the splits as pending for a later run."""
    has_pending_splits = bool(store.files("owed_splits").folders)

    def get_target_versions(dimension: Dimension) -> DataFrame:
        """Return the versions a split may point to. Only pending splits can point outside this batch's buckets."""
        if dimension not in merges:
            return (
                store[dimension.table]
                if has_pending_splits
                else store.read_folders(dimension.table, [])
            )
        others = store.read_folders(
            dimension.table,
            slices[dimension].other_folders if has_pending_splits else [],
        )
        return union_all([merges[dimension].versions, others])

    new_splits = [
        find_new_splits(d, slices[d].rows, merge.trail)
        for d, merge in merges.items()
        if d.back_dated
    ]
    splits = (
        chain_splits(store["owed_splits"], union_all(new_splits))
        if new_splits
        else store["owed_splits"]
    )
    if move_facts and (new_splits or has_pending_splits):
        versions = {
            dimension: get_target_versions(dimension)
            for dimension in DIMENSIONS
            if dimension.back_dated
        }
        rekey_details(transaction, store["detailed_item_sales_fact"], splits, versions)
        transaction.clear("owed_splits")
    elif new_splits:
        transaction.replace("owed_splits", splits)


def _record_outcomes(
    transaction: Transaction, events: DataFrame, merges: Iterable[Merge]
) -> None:
    # An event evaluated against several keys gets its highest-priority outcome, e.g. applied if it applied to any.
    priority_expr = "array_position(array('applied', 'duplicate', 'no_parent', 'late', 'no_match'), outcome)"
    default_outcomes = events.selectExpr(
        "seq", "IF(status = 'ok', 'no_match', status) AS outcome", "0L AS reached"
    )
    outcomes = (
        union_all([default_outcomes, *(merge.verdicts for merge in merges)])
        .groupBy("seq")
        .agg(
            *exprs(
                f"min_by(outcome, {priority_expr}) AS outcome",
                "sum(reached) AS reached",
            )
        )
    )
    _write_outcomes(transaction, events.join(outcomes, "seq"))


def _write_outcomes(transaction: Transaction, outcomes: DataFrame) -> None:
    transaction.append("change_outcomes", outcomes)
    rejected = outcomes.filter("outcome <> 'applied'")
    transaction.append(
        "rejected_changes", rejected.withColumnRenamed("outcome", "reason")
    )


def _with_parents(dimensions: Iterable[Dimension]) -> list[Dimension]:
    required = {d for dimension in dimensions for d in (dimension, *dimension.parents)}
    return [dimension for dimension in DIMENSIONS if dimension in required]


def _max_surrogate_keys(
    store: Store, dimensions: list[Dimension]
) -> dict[Dimension, int]:
    """Return each dimension's highest surrogate key, scanning its table only if no high-water mark is stored."""
    marks = store.commit.marks
    if to_scan := [
        dimension
        for dimension in dimensions
        if _key_watermark_name(dimension) not in marks
    ]:
        keys = union_all(
            store[d.versions_table].selectExpr(
                f"'{_key_watermark_name(d)}' AS mark", "member_id"
            )
            for d in to_scan
        )
        marks = marks | dict(
            keys.groupBy("mark").agg(*exprs("greatest(max(member_id), 0)")).collect()
        )
    return {
        dimension: marks.get(_key_watermark_name(dimension), 0)
        for dimension in dimensions
    }


def _key_watermark_name(dimension: Dimension) -> str:
    return f"last_key.{dimension.table}"
