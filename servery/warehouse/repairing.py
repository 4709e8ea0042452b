"""Repair warehouse integrity violations so that reports count each sale exactly once."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.concurrency import JobPool
from servery.functions.calendar import format_time
from servery.functions.sql import literals
from servery.model.dimensions import DIMENSIONS, Dimension
from servery.model.members import UNKNOWN
from servery.operators.joins import lookup, union_all
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import Store, Transaction, months_in
from servery.warehouse.install import plan_installation, write_dimensions
from servery.warehouse.soundness import (
    FACT_GUIDS,
    FOREIGN_KEYS,
    dangling_keys,
    overlapping_versions,
    find_duplicate_facts,
)

# Maps each fact table to the table that determines whether its rows are kept or removed.
_OWNERS = {
    "item_sales_fact": "item_sales_fact",
    "detailed_item_sales_fact": "item_sales_fact",
    "payment_fact": "payment_fact",
}


class WarehouseIntegrityError(RuntimeError):
    """Raised when the repaired tables still fail an integrity check. Nothing is committed."""


class _RepairResult(NamedTuple):
    """A table's repaired `rows` and its entries for the `repairs` log."""

    rows: DataFrame
    repairs: DataFrame


def repair(store: Store) -> None:
    """Add missing reserved members and apply three types of repair, logging each to the `repairs` table.

    - `removed`: a duplicate line (with its details) or payment is moved to `removed_<table>`.
    - `repointed`: a dangling foreign key is replaced with the unknown member's key.
    - `shortened`: a version that overlaps the member's next version is closed at that version's start.

    Only affected sale month partitions are rewritten. The written tables are validated and then committed
    atomically. A consistent warehouse is left unchanged, so a second run commits nothing.
    """
    with scratch_scope(store.spark), JobPool(store.spark) as pool:
        overlaps_future = pool.submit(lambda: stage(overlapping_versions(store)))
        owners = sorted(set(_OWNERS.values()))
        duplicates = pool.map(
            lambda table: stage(
                find_duplicate_facts(store, table).select(FACT_GUIDS[table])
            ),
            owners,
        )
        seeded, _ = plan_installation(store)
        duplicates_by_table = dict(zip(owners, duplicates))

        def join_duplicates(table: str, how: str) -> DataFrame:
            return store[table].join(
                duplicates_by_table[_OWNERS[table]], FACT_GUIDS[_OWNERS[table]], how
            )

        dimensions = {
            name: store[name]
            for name in ("dim_sessions", *(d.versions_table for d in DIMENSIONS))
        }
        tables = (
            dimensions
            | seeded
            | {table: join_duplicates(table, "left_anti") for table in _OWNERS}
        )
        dangling = stage(dangling_keys(tables).select("column_name", "id").distinct())
        columns = [
            name for (name,) in dangling.select("column_name").distinct().collect()
        ]
        missing = {
            name: dangling.filter(f"column_name = '{name}'").selectExpr(f"id AS {name}")
            for name in columns
        }

        repaired = {
            table: _repair_facts(table, tables[table], missing) for table in _OWNERS
        }
        for dimension in DIMENSIONS:
            name = dimension.versions_table
            repaired[name] = _repair_versions(
                dimension, tables[name], missing, overlaps_future.result()
            )
        removals = (
            _repair_log_entries(
                table, join_duplicates(table, "left_semi"), "'removed' AS action"
            )
            for table in owners
        )
        repairs = stage(
            union_all([*removals, *(result.repairs for result in repaired.values())])
        )
        changed = {
            name for (name,) in repairs.select("table_name").distinct().collect()
        }
        if not (changed or seeded):
            return

        with store.transaction() as transaction:
            write_dimensions(
                transaction,
                seeded
                | {name: repaired[name].rows for name in changed & dimensions.keys()},
            )
            for table in _OWNERS:
                _write_facts(transaction, table, repaired[table].rows, repairs)
                transaction.append(
                    f"removed_{table}", join_duplicates(table, "left_semi")
                )
            transaction.append("repairs", repairs)
            _check_integrity(store.as_of(transaction.finish()))


def restore_facts(store: Store, guids: DataFrame) -> None:
    """Restore removed lines (with their details) and payments unchanged. `guids` is a single column of their ids."""
    with store.transaction() as transaction:
        for table, owner in _OWNERS.items():
            removed, restore_ids = store[f"removed_{table}"], guids.toDF(
                FACT_GUIDS[owner]
            )
            transaction.append(
                table, removed.join(restore_ids, restore_ids.columns, "left_semi")
            )
            transaction.replace(
                f"removed_{table}",
                removed.join(restore_ids, restore_ids.columns, "left_anti"),
            )


def _repair_facts(
    table: str, rows: DataFrame, missing: Mapping[str, DataFrame]
) -> _RepairResult:
    """Repair dangling foreign keys. Keys a detail copies from its line are fixed too, but logged only for the line."""
    rekeyed = _replace_missing_keys(rows, missing)
    return _RepairResult(
        rekeyed,
        _repair_log_entries(
            table, rekeyed, _key_change_log_expr(rekeyed, FOREIGN_KEYS[table][1])
        ),
    )


def _repair_versions(
    dimension: Dimension,
    rows: DataFrame,
    missing: Mapping[str, DataFrame],
    overlaps: DataFrame,
) -> _RepairResult:
    rekeyed = _replace_missing_keys(rows, missing)
    dim_overlaps = overlaps.filter(f"dimension = '{dimension.name}'")
    joined = rekeyed.join(
        dim_overlaps.select("member_id", "from_date", "next_from"),
        ["member_id", "from_date"],
        "left",
    )
    log_columns = (
        f"'{dimension.versions_table}' AS table_name",
        f"'{dimension.name}' AS source",
        "from_date",
    )
    log_columns += ("string(member_id) AS row_id",)
    end_date_log = dim_overlaps.selectExpr(
        *log_columns,
        "'shortened' AS action",
        "'end_date' AS column_name",
        f"{format_time('end_date')} AS old_value",
        f"{format_time('next_from')} AS new_value",
    )
    key_log = rekeyed.selectExpr(
        *log_columns, _key_change_log_expr(rekeyed, tuple(missing))
    )
    return _RepairResult(
        joined.withColumn("end_date", F.coalesce("next_from", "end_date")),
        union_all([end_date_log, key_log]),
    )


def _replace_missing_keys(
    rows: DataFrame, missing: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each dangling foreign key with the unknown member's key, keeping the original as `old_<key>`."""
    for key in (key for key in missing if key in rows.columns):
        rows = lookup(rows, missing[key].selectExpr(key, f"{key} AS old_{key}"), key)
        rows = rows.withColumn(key, F.expr(f"IF(old_{key} IS NULL, {key}, {UNKNOWN})"))
    return rows


def _key_change_log_expr(rekeyed: DataFrame, keys: tuple[str, ...]) -> str:
    """Build a SQL generator expression that emits one log entry per key replaced by `_replace_missing_keys`."""
    changes = ", ".join(
        f"IF(old_{key} IS NULL, NULL, struct('repointed', '{key}', string(old_{key}), '{UNKNOWN}'))"
        for key in keys
        if f"old_{key}" in rekeyed.columns
    )
    entry_schema = "struct<action: string, column_name: string, old_value: string, new_value: string>"
    return f"inline(array_compact(CAST(array({changes}) AS array<{entry_schema}>)))"


def _repair_log_entries(table: str, facts: DataFrame, change_expr: str) -> DataFrame:
    log_columns = (
        f"'{table}' AS table_name",
        f"'{FOREIGN_KEYS[table][0]}' AS source",
        f"{FACT_GUIDS[table]} AS row_id",
    )
    return facts.selectExpr(*log_columns, "sale_month", change_expr)


def _write_facts(
    transaction: Transaction, table: str, rows: DataFrame, repairs: DataFrame
) -> None:
    if months := months_in(
        repairs.filter(f"table_name IN ({literals([table, _OWNERS[table]])})"),
        "sale_month",
    ):
        partition_rows = rows.filter(f"sale_month IN ({literals(months)})")
        transaction.replace_months(
            table, partition_rows.hint("rebalance", "sale_month"), months
        )


def _check_integrity(snapshot: Store) -> None:
    for violation, check in (
        ("dangling keys", dangling_keys),
        ("overlapping versions", overlapping_versions),
    ):
        if not check(snapshot).isEmpty():
            raise WarehouseIntegrityError(
                f"The mended warehouse at {snapshot.location} still has {violation}."
            )
