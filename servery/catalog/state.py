"""Catalogue lookups for edit commands, against either the stored snapshot or the state as of each command."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from servery.model.tables import Tables
from servery.operators.joins import lookup, union_all, with_child_count
from servery.operators.periods import count_active_spans, join_valid_at
from servery.operators.sizing import hint_shuffle_unless_tiny

# An item's category is edited separately from its other columns, so it has its own logical table name.
ITEM_CATEGORIES = "item_categories"

_MAX_SEQ = 2**63 - 1


class SnapshotCatalog:
    """Catalogue view in which every command reads the snapshot from before the batch."""

    # Column expression for `attach`: the `seq` of the command in this batch that wrote the row, if any.
    written_by = "CAST(NULL AS bigint) AS written_by"

    def __init__(self, tables: Tables):
        self._tables = tables

    def stored(self, table: str) -> DataFrame:
        return self._tables["items" if table == ITEM_CATEGORIES else table]

    def attach(
        self,
        commands: DataFrame,
        table: str,
        key: str,
        *columns: str,
        on: str | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Left-join `columns` from `table`, matching its `key` to the commands' `on` column."""
        on = on or key
        return lookup(
            commands,
            self.stored(table).filter(where).selectExpr(f"{key} AS {on}", *columns),
            on,
        )

    def count(
        self,
        commands: DataFrame,
        references: Mapping[str, str],
        on: str,
        output_col: str,
    ) -> DataFrame:
        """Add a count of the rows referencing the commands' `on` column, given {table: foreign key expression}."""
        child_keys = union_all(
            self.stored(table).selectExpr(f"{key} AS {on}")
            for table, key in references.items()
        )
        return with_child_count(commands, child_keys, on, output_col, "bigint")


class VersionedCatalog(SnapshotCatalog):
    """Point-in-time catalogue view in which each command reads the changes made by earlier commands.

    `timelines` holds each edited table's row versions, with the `seq` of the commands that wrote them
    (`since`) and replaced or deleted them (`until`). `consulted` tracks the tables that were read.
    `long_histories` maps tables that may have many versions per key to the version count from which a
    key's history is searched in slices.
    """

    written_by = "since AS written_by"

    def __init__(
        self,
        tables: Tables,
        timelines: Mapping[str, Sequence[DataFrame]],
        first_seq: int,
        long_histories: Mapping[str, int] | None,
    ):
        super().__init__(tables)
        self._timelines = timelines
        self._first_seq = first_seq
        self._long_histories = long_histories or {}
        self.consulted: set[str] = set()

    def attach(
        self,
        commands: DataFrame,
        table: str,
        key: str,
        *columns: str,
        on: str | None = None,
        where: str = "true",
    ) -> DataFrame:
        on = on or key
        bounds = ("first_reader", "readers_end")
        versions = (
            hint_shuffle_unless_tiny(self._timeline(table))
            .filter(where)
            .selectExpr(
                f"{key} AS {on}",
                *columns,
                f"coalesce(since + 1, {self._first_seq}) AS first_reader",
                f"coalesce(until + 1, {_MAX_SEQ}) AS readers_end",
            )
        )
        joined = join_valid_at(
            commands,
            versions,
            [on],
            "seq",
            "left",
            bounds,
            long_history=self._long_histories.get(table),
        )
        return joined.drop(*bounds)

    def count(
        self,
        commands: DataFrame,
        references: Mapping[str, str],
        on: str,
        output_col: str,
    ) -> DataFrame:
        spans = union_all(
            self._timeline(table).selectExpr(f"{key} AS {on}", "since", "until")
            for table, key in references.items()
        )
        return count_active_spans(commands, spans, on, output_col)

    def _timeline(self, table: str) -> DataFrame:
        self.consulted.add(table)
        if table in self._timelines:
            return union_all(self._timelines[table])
        return build_initial_timeline(self.stored(table))


def build_initial_timeline(df: DataFrame) -> DataFrame:
    """Build the timeline for rows that no command modifies, with null `since` and `until` bounds."""
    return df.selectExpr(
        "*", "CAST(NULL AS bigint) AS since", "CAST(NULL AS bigint) AS until"
    )
