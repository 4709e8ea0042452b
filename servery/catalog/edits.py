"""Apply a batch of edit commands to a store's catalogue in a single commit."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.catalog import families
from servery.catalog.call_order import CallOrderResolver
from servery.catalog.families import CommandFamily
from servery.catalog.outbox import log_events
from servery.catalog.rules import find_command_violations, filter_valid_commands
from servery.catalog.state import SnapshotCatalog
from servery.concurrency import map_concurrently
from servery.functions.sql import exprs, literals
from servery.model.commands import INVALID, IS_ACCEPTED
from servery.model.references import CATALOG_KEYS, REFERENCES, OnDelete
from servery.model.tables import Tables
from servery.operators.joins import lookup, filter_new_rows, union_all
from servery.operators.ordering import running_by_seq
from servery.operators.patches import apply_changes
from servery.operators.sizing import hint_shuffle_unless_tiny
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import Store, Transaction


def apply_edits(
    store: Store,
    commands: DataFrame,
    only: Sequence[CommandFamily] | None = None,
    in_call_order: bool = False,
) -> None:
    """Validate, evaluate and apply unprocessed commands, and log their change events.

    By default each family sees its own earlier commands and the stored snapshot of everything else. This
    takes a single pass and suits batches whose families are independent. With `in_call_order`,
    every command sees all earlier ones. `only` restricts the run to the given families.

    Every command gets a row in `command_outcomes`, and rejected ones are also written to `refused_commands`.
    The edited tables and the outbox are updated atomically.
    """
    if only and in_call_order:
        raise ValueError(
            "Call order spans all families, so it cannot be combined with `only`."
        )
    spark = store.spark
    selected_families = only or families.ALL
    ops = [op for family in selected_families for op in family.actions]
    if only:
        commands = commands.filter(f"op IN ({literals(ops)})")
    commands = filter_new_rows(commands, store["command_outcomes"], "seq")
    if commands.isEmpty():
        return

    with scratch_scope(spark):
        valid = stage(
            filter_valid_commands(commands, ops).selectExpr("*", "false AS implied")
        )
        if in_call_order:
            resolver = CallOrderResolver(store, valid)
            evaluated, catalog = resolver.judge(), resolver.catalog()
        else:
            catalog = SnapshotCatalog(store)
            outcomes = map_concurrently(
                spark,
                lambda f: stage(f.judge(f.select(valid), catalog)),
                selected_families,
            )
            evaluated = dict(zip(selected_families, outcomes))
        with store.transaction() as transaction:
            _write_edits(transaction, store, commands, evaluated, catalog)


def insert_new_rows(store: Store, commands: DataFrame) -> None:
    """Apply unprocessed insert commands with auto-generated ids, ignoring any supplied ids.

    Accepted inserts continue their table's id sequence in `seq` order, and `generated_ids` records each `new_id`.
    Rejected inserts consume no id. Referenced rows must already be stored. Otherwise behaves like `apply_edits`.
    """
    spark = store.spark
    catalog = SnapshotCatalog(store)
    ops = {family: family.op("INSERT") for family in families.AUTO_ID_FAMILIES}
    commands = filter_new_rows(
        commands.filter(f"op IN ({literals(ops.values())})"),
        store["command_outcomes"],
        "seq",
    )
    if commands.isEmpty():
        return
    # Column validation requires an id, so give each insert a placeholder.
    with_ids = commands
    for family, op in ops.items():
        with_ids = with_ids.withColumn(
            family.key[0], F.expr(f"IF(op = '{op}', 0, {family.key[0]})")
        )

    with scratch_scope(spark):
        valid = stage(
            filter_valid_commands(with_ids, ops.values()).selectExpr(
                "*", "false AS implied"
            )
        )
        outcomes = dict(
            zip(
                ops,
                map_concurrently(
                    spark, lambda f: stage(f.judge_new(f.select(valid), catalog)), ops
                ),
            )
        )
        ids = stage(_generate_ids(store, outcomes))
        evaluated = {
            f: df.drop(*f.key).join(ids.toDF("seq", *f.key), "seq", "left")
            for f, df in outcomes.items()
        }
        with store.transaction() as transaction:
            transaction.append("generated_ids", ids)
            _write_edits(transaction, store, commands, evaluated, catalog)


def validate_commands(store: Store, commands: DataFrame) -> DataFrame:
    """Reject commands that violate a column rule, and write the rest to `passed_commands` without applying them.

    Returns the rule violations.
    """
    violations = stage(find_command_violations(commands))
    invalid = filter_new_rows(
        commands.join(violations, "seq", "left_semi"), store["command_outcomes"], "seq"
    )
    with store.transaction() as transaction:
        _write_outcomes(transaction, invalid.selectExpr("*", f"'{INVALID}' AS outcome"))
        transaction.replace(
            "passed_commands", commands.join(violations, "seq", "left_anti")
        )
    return violations


def _generate_ids(
    tables: Tables, evaluated: Mapping[CommandFamily, DataFrame]
) -> DataFrame:
    """Return (`seq`, `new_id`) for accepted inserts, using a running count from each table's maximum id."""
    keys = {family.table: family.key[0] for family in evaluated}
    max_ids = [
        tables[name].selectExpr(f"'{name}' AS name", f"greatest(max({key}), 0) AS step")
        for name, key in keys.items()
    ]
    inserts = [
        df.filter(IS_ACCEPTED).selectExpr(
            f"'{family.table}' AS name", "1L AS step", "seq"
        )
        for family, df in evaluated.items()
    ]
    running_totals = running_by_seq(
        stage(union_all(max_ids + inserts)), ["name"], last_id=("sum", "step")
    )
    return running_totals.filter("seq IS NOT NULL").selectExpr(
        "seq", "last_id + 1 AS new_id"
    )


def _write_edits(
    transaction: Transaction,
    store: Store,
    commands: DataFrame,
    evaluated: Mapping[CommandFamily, DataFrame],
    catalog: SnapshotCatalog,
) -> None:
    accepted = {family: df.filter(IS_ACCEPTED) for family, df in evaluated.items()}
    _record_outcomes(transaction, commands, evaluated)
    for name, df in _build_updated_tables(store, accepted).items():
        transaction.replace(name, df)
    events = map_concurrently(
        store.spark, lambda family: family.events(accepted[family], catalog), accepted
    )
    if emitted := [df for df in events if df is not None]:
        log_events(transaction, store, union_all(emitted))


def _record_outcomes(
    transaction: Transaction,
    commands: DataFrame,
    evaluated: Mapping[CommandFamily, DataFrame],
) -> None:
    family_outcomes = union_all(
        df.filter("NOT implied").select("seq", "outcome") for df in evaluated.values()
    )
    outcomes = commands.join(hint_shuffle_unless_tiny(family_outcomes), "seq", "left")
    _write_outcomes(transaction, outcomes.fillna({"outcome": INVALID}))


def _write_outcomes(transaction: Transaction, outcomes: DataFrame) -> None:
    transaction.append("command_outcomes", outcomes)
    transaction.append("refused_commands", outcomes.filter(f"NOT {IS_ACCEPTED}"))


def _build_updated_tables(
    tables: Tables, accepted: Mapping[CommandFamily, DataFrame]
) -> dict[str, DataFrame]:
    """Apply accepted commands to the tables, dropping rows whose parent was deleted after they were written."""
    changes = {
        table: union_all(
            family.changes(df)
            for family, df in accepted.items()
            if family.table == table
        )
        for table in dict.fromkeys(family.table for family in accepted)
    }
    updated = {
        name: apply_changes(tables[name], df, CATALOG_KEYS[name], "last_seq")
        for name, df in changes.items()
    }
    for child, column, parent, on_delete in REFERENCES:
        if on_delete is OnDelete.CASCADE and parent in changes:
            deletes = (
                changes[parent]
                .filter("action = 'DELETE'")
                .groupBy(column)
                .agg(*exprs("max(seq) AS deleted_by"))
            )
            df = lookup(updated.get(child, tables[child]), deletes, column)
            updated[child] = df.filter(
                "deleted_by IS NULL OR last_seq > deleted_by"
            ).drop("deleted_by")
    return updated
