"""Evaluate a batch of edits in bulk, with the same outcomes as serial execution.

Command families have cyclic dependencies: a menu cannot be deleted while it contains a category, and
the category can only be added if the menu still exists. Each family is therefore evaluated against
the timelines implied by the other families' outcomes, and re-evaluated whenever a timeline it read
changes. A command depends only on earlier ones, so outcomes converge in `seq` order, and the only
fixed point is the result of serial execution.

The number of passes is the length of the longest chain of outcomes that invalidate each other. Hirings
and dismissals along a management hierarchy form very long chains, so the employee family predicts their
outcomes. A prediction only affects commands after one whose outcome just changed, and is itself re-evaluated.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from servery.catalog import families
from servery.catalog.families.base import CommandFamily, RowCommandFamily
from servery.catalog.state import (
    VersionedCatalog,
    SnapshotCatalog,
    build_initial_timeline,
)
from servery.concurrency import map_concurrently
from servery.functions.sql import exprs, translate
from servery.model.commands import IS_ACCEPTED, SIGNATURES
from servery.model.references import REFERENCES, OnDelete
from servery.model.tables import Tables
from servery.operators.joins import union_all
from servery.operators.ordering import running_by_seq
from servery.operators.periods import LONG_HISTORY
from servery.operators.sizing import HotKeys, find_hot_keys
from servery.sources.scratch import stage

logger = logging.getLogger(__name__)

# These families' outcomes do not depend on any other family, and their deletes cascade.
_SELF_CONTAINED = (families.ITEMS, families.SELECTION_GROUPS, families.SELECTIONS)
_DEPENDENT = tuple(family for family in families.ALL if family not in _SELF_CONTAINED)


@dataclass(frozen=True)
class _FamilyState:
    """One family's provisional outcomes and the timelines they depend on."""

    commands: DataFrame
    timeline: DataFrame
    judged: DataFrame | None = None
    consulted: frozenset[str] = frozenset()
    changed: bool = True


class CallOrderResolver:
    """Resolves a batch of valid commands against a catalogue by fixed-point iteration."""

    def __init__(self, tables: Tables, commands: DataFrame):
        self._tables = tables
        self._stored = SnapshotCatalog(tables)
        self._commands = commands
        self._first_seq, max_commands_per_id = _compute_batch_stats(commands)
        self._long_histories = {
            name: LONG_HISTORY
            for name, count in max_commands_per_id.items()
            if count > LONG_HISTORY
        }
        self._hot: dict[CommandFamily, HotKeys] = {}
        self._beliefs: dict[CommandFamily, _FamilyState] = {}
        self.passes = 0

    def judge(self) -> dict[CommandFamily, DataFrame]:
        """Return each family's commands with their outcomes, including cascading deletes."""
        spark = self._commands.sparkSession
        self._beliefs = dict(
            zip(families.ALL, map_concurrently(spark, self._first_belief, families.ALL))
        )
        stale = _DEPENDENT
        while stale:
            new_states = dict(zip(stale, map_concurrently(spark, self._revise, stale)))
            self._beliefs.update(new_states)
            self.passes += 1
            changed = {
                family.timeline for family, state in new_states.items() if state.changed
            }
            stale = tuple(
                family
                for family in _DEPENDENT
                if self._beliefs[family].consulted & changed
            )
            logger.info(
                "Judged %d families; %d must be judged again",
                len(new_states),
                len(stale),
            )
        return {family: state.judged for family, state in self._beliefs.items()}

    def catalog(self) -> VersionedCatalog:
        """Return the catalogue as of each command, based on the current outcomes."""
        in_no_family = f"NOT ({families.CUSTOMERS.owns} OR {families.EMPLOYEES.owns})"
        timelines = {
            "persons": [
                build_initial_timeline(self._tables["persons"].filter(in_no_family))
            ]
        }
        for family, state in self._beliefs.items():
            timelines.setdefault(family.timeline, []).append(state.timeline)
        return VersionedCatalog(
            self._tables, timelines, self._first_seq, self._long_histories
        )

    def _first_belief(self, family: CommandFamily) -> _FamilyState:
        """Build the initial state, assuming plain row edits succeed, as they do in a well-formed batch."""
        commands = family.select(self._commands)
        if family in _SELF_CONTAINED:
            evaluated = stage(family.judge(commands, self._stored))
            return _FamilyState(
                commands,
                self._timeline(family, evaluated.filter(IS_ACCEPTED)),
                evaluated,
            )
        if isinstance(family, RowCommandFamily):
            return _FamilyState(commands, self._timeline(family, commands))
        return _FamilyState(
            commands, build_initial_timeline(self._tables[family.table])
        )

    def _revise(self, family: CommandFamily) -> _FamilyState:
        state = self._beliefs[family]
        catalog = self.catalog()
        commands = (
            self._with_cascades(family, state.commands)
            if state.judged is None
            else state.commands
        )
        evaluated = stage(family.judge(commands, catalog))
        timeline = self._timeline(family, evaluated.filter(IS_ACCEPTED))
        changed = _has_changes(state.timeline, timeline, family.key)
        if (
            changed
            and (predicted := family.foresee(evaluated, state.timeline, catalog))
            is not None
        ):
            timeline = self._timeline(family, predicted.filter(IS_ACCEPTED))
        return _FamilyState(
            commands, timeline, evaluated, frozenset(catalog.consulted), changed
        )

    def _timeline(self, family: CommandFamily, accepted: DataFrame) -> DataFrame:
        """Build the family's row versions, each valid from the command that wrote it until the next on its key."""
        changes = family.changes(accepted)
        columns = [
            column
            for column in changes.columns
            if column not in ("seq", "action", "named")
        ]
        rows = union_all(
            [
                self._tables[family.table].filter(family.owns).selectExpr(*columns),
                changes,
            ]
        )
        # Hot keys can be reused for plain row edits: the first timeline contains every edit, and later ones
        # add at most one delete per row.
        if family not in self._hot or not isinstance(family, RowCommandFamily):
            self._hot[family] = find_hot_keys(rows, family.key)
        versions = running_by_seq(
            rows,
            family.key,
            descending=True,
            hot=self._hot[family],
            until=("last", "seq"),
        )
        return stage(
            versions.filter("action IS DISTINCT FROM 'DELETE'").selectExpr(
                *columns, "seq AS since", "until"
            )
        )

    def _with_cascades(self, family: CommandFamily, commands: DataFrame) -> DataFrame:
        """Add cascading deletes from items, groups and selections as commands marked `implied`.

        Every row that is stored or might be written by a command gets one at its parent's next delete.
        If the row does not exist at that point, the cascading delete is simply rejected.
        """
        parent_tables = {
            r.parent
            for r in REFERENCES
            if r.child == family.table and r.on_delete is OnDelete.CASCADE
        }
        parents = [
            parent
            for parent in _SELF_CONTAINED
            if parent.table in {*parent_tables, family.table}
        ]
        if not parents:
            return commands
        key_cols = list(SIGNATURES[family.op("DELETE")])
        writes = commands.filter("action <> 'DELETE'").selectExpr(*key_cols, "seq")
        rows = union_all([self._tables[family.table].selectExpr(*key_cols), writes])

        cascades = []
        for parent in parents:
            deletes = self._beliefs[parent].judged.filter(
                f"{IS_ACCEPTED} AND action = 'DELETE'"
            )
            combined = union_all(
                [rows, deletes.selectExpr(*parent.key, "seq", "seq AS deleted_by")]
            )
            with_next_delete = running_by_seq(
                combined,
                parent.key,
                descending=True,
                next_delete=("last", "deleted_by"),
            )
            orphans = with_next_delete.filter(
                "deleted_by IS NULL AND next_delete IS NOT NULL"
            )
            cascades.append(
                orphans.selectExpr(
                    *key_cols,
                    "next_delete AS seq",
                    "'DELETE' AS action",
                    "true AS implied",
                )
            )
        return stage(union_all([commands, union_all(cascades).distinct()]))


def _compute_batch_stats(commands: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the first `seq` and each timeline's maximum command count per id, which bounds row history length."""
    id_cols = ", ".join(dict.fromkeys(family.key[0] for family in families.ALL))
    timeline = translate(
        "op", {op: family.timeline for family in families.ALL for op in family.actions}
    )
    exploded = commands.selectExpr(
        "seq", f"{timeline} AS timeline", f"posexplode(array({id_cols})) AS (kind, id)"
    )
    per_id = exploded.filter("id IS NOT NULL").groupBy("timeline", "kind", "id")
    counts = per_id.agg(*exprs("min(seq) AS first", "count(*) AS commands"))
    stats = (
        counts.groupBy("timeline").agg(*exprs("min(first)", "max(commands)")).collect()
    )
    first_seq = min(
        (min_seq for _, min_seq, _ in stats if min_seq is not None), default=0
    )
    return first_seq, {name: max_count for name, _, max_count in stats}


def _has_changes(before: DataFrame, after: DataFrame, key: tuple[str, ...]) -> bool:
    version_key = [*key, "since", "until"]
    combined = union_all(
        timeline.selectExpr(*version_key) for timeline in (before, after)
    )
    counts = (
        combined.filter("coalesce(since, until) IS NOT NULL")
        .groupBy(*version_key)
        .agg(*exprs("count(*) AS sides"))
    )
    return not counts.filter("sides = 1").isEmpty()
