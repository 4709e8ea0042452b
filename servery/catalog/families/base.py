"""Base classes and shared helpers for edit command families."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.catalog.state import SnapshotCatalog
from servery.functions.events import write_envelope, write_leaves
from servery.functions.sql import first_true_name, literal, literals, translate
from servery.model.commands import DUPLICATE, NOT_FOUND, OK, SIGNATURES
from servery.model.dimensions import Dimension
from servery.model.references import CATALOG_KEYS
from servery.operators.ordering import running_by_seq
from servery.operators.sizing import hint_shuffle_unless_tiny
from servery.sources.scratch import stage


def row_ops(entity: str) -> dict[str, str]:
    """Map an entity's insert, update and delete ops to their actions."""
    return {
        f"insert_{entity}": "INSERT",
        f"update_{entity}": "UPDATE",
        f"delete_{entity}": "DELETE",
    }


def identity_mapping(*columns: str) -> dict[str, str]:
    """Map event fields to source columns of the same name."""
    return {column: column for column in columns}


def event(target: Dimension, key: Mapping[str, str], values: Mapping[str, str]) -> str:
    """Build the SQL expression for a change event's JSON payload, using the command's action."""
    return write_envelope(
        "action", literal(target.name), write_leaves(key), write_leaves(values)
    )


class CommandFamily(ABC):
    """Commands that edit one table. They are evaluated in `seq` order and read other state through a catalogue."""

    table: str
    actions: Mapping[str, str]
    # SQL predicate selecting the stored rows that this family may edit.
    owns = "true"
    # Insert defaults for columns that are not command parameters.
    defaults: Mapping[str, str] = {}

    @property
    def key(self) -> tuple[str, ...]:
        return CATALOG_KEYS[self.table]

    @property
    def timeline(self) -> str:
        """The timeline name that other families use to look up this family's changes."""
        return self.table

    @property
    def parameters(self) -> list[str]:
        return list(
            dict.fromkeys(name for op in self.actions for name in SIGNATURES[op])
        )

    def op(self, action: str) -> str:
        return next(op for op, op_action in self.actions.items() if op_action == action)

    def select(self, commands: DataFrame) -> DataFrame:
        """Filter the valid commands to this family and add each command's `action`."""
        family_commands = commands.filter(f"op IN ({literals(self.actions)})")
        action_expr = f"{translate('op', self.actions)} AS action"
        return family_commands.selectExpr(
            "seq", "called_at", "implied", action_expr, *self.parameters
        )

    @abstractmethod
    def judge(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        """Add each command's `outcome`."""

    def foresee(
        self,
        evaluated: DataFrame,
        previous_timeline: DataFrame,
        catalog: SnapshotCatalog,
    ) -> DataFrame | None:
        """Predict outcomes if `evaluated` invalidates commands in `previous_timeline` that others depend on."""
        return None

    def changes(self, accepted: DataFrame) -> DataFrame:
        """Convert accepted commands to the change records that `apply_changes` expects."""
        default_exprs = [f"{value} AS {name}" for name, value in self.defaults.items()]
        param_names_expr = f"array({literals(self.parameters)}) AS named"
        return accepted.selectExpr(
            "seq", "action", *self.parameters, *default_exprs, param_names_expr
        )

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame | None:
        """Return change events for the accepted commands, or None if the warehouse does not track the table."""
        return None

    def emit(
        self,
        commands: DataFrame,
        content: str,
        row: str | None = None,
        part: str = "NULL",
    ) -> DataFrame:
        """Build one outbox entry per row. `row` identifies the edited row and `part` orders a command's events."""
        return commands.filter("NOT implied").selectExpr(
            "seq AS command_seq",
            f"CAST({part} AS decimal(12, 2)) AS part",
            "called_at",
            f"concat_ws('/', {row or ', '.join([literal(self.table), *self.key])}) AS current_rowid",
            f"{content} AS content",
        )


class RowCommandFamily(CommandFamily):
    """Inserts, updates and deletes of rows by key.

    Whether a row exists as of a command depends only on the last preceding insert or delete that
    passed all other checks: the row still exists after a duplicate insert, and is still absent after
    a redundant delete. One running lookup therefore resolves all commands, however many share a key.
    """

    # Rejection rules as {outcome: condition}, applied before and after the row existence check, respectively.
    first_refusals: Mapping[str, str] = {}
    refusals: Mapping[str, str] = {}
    if_absent = NOT_FOUND

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        """Enrich commands with the columns that rejection rules and events need from other tables."""
        return commands

    def judge(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return self.decide(self.consult(commands, catalog), catalog)

    def judge_new(self, inserts: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        """Add the `outcome` to inserts that have no key yet and so cannot conflict with an existing row."""
        keyless = inserts.withColumn(self.key[0], F.lit(None).cast("bigint"))
        return self.consult(keyless, catalog).selectExpr(
            "*", f"{first_true_name(self.refusals, otherwise=OK)} AS outcome"
        )

    def decide(self, enriched: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        """Add the `outcome` to commands already enriched by `consult`."""
        stored = (
            catalog.stored(self.table)
            .filter(self.owns)
            .selectExpr(*self.key, "true AS is_stored")
        )
        checked = enriched.selectExpr(
            "*",
            f"{first_true_name(self.first_refusals)} AS first_refusal",
            f"{first_true_name(self.refusals)} AS refusal",
        )
        exists_after = "IF(action <> 'UPDATE' AND coalesce(first_refusal, refusal) IS NULL, action = 'INSERT', NULL)"
        with_prior_state = running_by_seq(
            stage(checked), self.key, was_inserted=("last", exists_after)
        )
        exists = "coalesce(was_inserted, is_stored, false)"
        existence_error = first_true_name(
            {
                DUPLICATE: f"action = 'INSERT' AND {exists}",
                self.if_absent: f"action <> 'INSERT' AND NOT {exists}",
            }
        )
        return with_prior_state.join(
            hint_shuffle_unless_tiny(stored), list(self.key), "left"
        ).selectExpr(
            "* EXCEPT (first_refusal, refusal, was_inserted, is_stored)",
            f"coalesce(first_refusal, {existence_error}, refusal, '{OK}') AS outcome",
        )
