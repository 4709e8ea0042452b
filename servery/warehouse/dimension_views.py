"""Point-in-time views of the dimensions. Without a timestamp, they return the current state.

Reserved members are treated like any other, and overlapping versions each produce a row.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from servery.model.dimensions import DIMENSIONS, Dimension, ScdType
from servery.model.tables import Tables
from servery.operators.joins import lookup, union_all
from servery.operators.periods import latest_versions, valid_at


def latest_members(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return the latest version of each member, whether open or closed."""
    df = tables[dimension.table]
    return df if dimension.history is ScdType.DURABLE_KEY else latest_versions(df)


def with_parent_ids(
    versions: DataFrame, tables: Tables, dimension: Dimension, how: str
) -> DataFrame:
    """Add the natural id of each parent; an `inner` join drops versions whose parent is missing."""
    for parent in dimension.parents:
        ids = latest_members(tables, parent).selectExpr(
            f"member_id AS {parent.foreign_key}", parent.natural_id
        )
        versions = lookup(versions, ids, parent.foreign_key, how)
    return versions


def with_latest_values(
    versions: DataFrame, tables: Tables, dimension: Dimension, columns: tuple[str, ...]
) -> DataFrame:
    """Overwrite `columns` with the values from the member's latest version, and add `is_latest`."""
    latest = latest_members(tables, dimension).selectExpr(
        "member_id", "from_date AS latest_from", *columns
    )
    return lookup(versions.drop(*columns), latest, "member_id", "inner").selectExpr(
        "* EXCEPT (latest_from)", "from_date = latest_from AS is_latest"
    )


def history(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return all versions with their parents' natural ids and the latest values of SCD Type 1 attributes."""
    versions = with_parent_ids(
        tables[dimension.versions_table], tables, dimension, "left"
    )
    if dimension.history is not ScdType.DURABLE_KEY:
        return versions
    return with_latest_values(versions, tables, dimension, dimension.overwritten)


def as_of(
    tables: Tables, dimension: Dimension, timestamp: datetime | None = None
) -> DataFrame:
    """Return the versions valid at `timestamp` whose parents exist, or all members of an SCD Type 1 dimension."""
    if dimension.history is ScdType.OVERWRITE:
        return latest_members(tables, dimension).select("member_id", *dimension.columns)
    versions = with_parent_ids(
        valid_at(tables[dimension.versions_table], timestamp),
        tables,
        dimension,
        "inner",
    )
    if dimension.overwritten:
        versions = with_latest_values(
            versions, tables, dimension, (*dimension.identity, *dimension.overwritten)
        )
    return versions.selectExpr(
        "member_id",
        "from_date",
        "end_date",
        *dimension.identity,
        *dimension.value_fields,
    )


def all_versions(tables: Tables) -> DataFrame:
    """Union the versions of all dimensions, adding `dimension`, `natural_key` and `chain`.

    `chain` identifies one entity's version history. It is based on the member id, or on the natural key
    for dimensions that assign a new surrogate key to every version.
    """

    def key_struct(columns: tuple[str, ...]) -> str:
        first, second = (*columns, "NULL")[:2]
        return f"struct({first} AS id, bigint({'price * 100' if second == 'price' else second}) AS variant)"

    return union_all(
        tables[d.versions_table].selectExpr(
            "*",
            f"'{d.name}' AS dimension",
            f"{key_struct(d.natural_key)} AS natural_key",
            f"{key_struct(d.natural_key if d.history is ScdType.KEY_PER_VERSION else ('member_id',))} AS chain",
        )
        for d in DIMENSIONS
    )
