"""Forced bulk deletes that cascade to dependent rows instead of being rejected."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.model.references import CATALOG_KEYS, REFERENCES, OnDelete
from servery.model.tables import Tables
from servery.operators.joins import lookup
from servery.sources.store import Store


def mark_dependents(
    tables: Tables, delete_keys: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return each table affected by a purge, with the targeted rows removed and an `effect` column added.

    `delete_keys` maps each table to the distinct keys of the stored rows to delete. `effect` is `deleted`,
    `set_null` or `blocks` for a row that references one of them, otherwise null. `hit_<column>` flags
    which foreign key matched.
    """
    marked = {}
    for table in dict.fromkeys(
        [*delete_keys, *(ref.child for ref in REFERENCES if ref.parent in delete_keys)]
    ):
        df, effects = tables[table], []
        if table in delete_keys:
            df = df.join(delete_keys[table], list(CATALOG_KEYS[table]), "left_anti")
        for child, column, parent, on_delete in REFERENCES:
            if child == table and parent in delete_keys:
                parent_keys = delete_keys[parent].selectExpr(
                    f"{CATALOG_KEYS[parent][0]} AS {column}", f"true AS hit_{column}"
                )
                df = lookup(df, parent_keys, column)
                effects.append(f"IF(hit_{column}, '{on_delete.value}', NULL)")
        marked[table] = df.selectExpr(
            "*", f"coalesce({', '.join([*effects, 'CAST(NULL AS string)'])}) AS effect"
        )
    return marked


def purge(store: Store, delete_keys: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Delete rows by key and apply their ON DELETE actions in one commit. Return the result of `mark_dependents`.

    A row that would normally block the delete is kept, with a dangling reference.
    """
    marked = mark_dependents(store, delete_keys)
    with store.transaction() as transaction:
        for table, df in marked.items():
            set_null_columns = {
                column: F.expr(f"IF(hit_{column}, NULL, {column})")
                for child, column, parent, on_delete in REFERENCES
                if child == table
                and parent in delete_keys
                and on_delete is OnDelete.SET_NULL
            }
            remaining_df = df.filter(
                f"effect IS DISTINCT FROM '{OnDelete.CASCADE.value}'"
            )
            transaction.replace(table, remaining_df.withColumns(set_null_columns))
    return marked
