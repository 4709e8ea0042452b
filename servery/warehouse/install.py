"""Initialize or repair a warehouse's generated dimensions and the reserved members of all other dimensions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from servery.functions.calendar import (
    MIN_VALID_FROM,
    FIRST_DAY,
    LAST_DAY,
    MINUTES_PER_DAY,
    OPEN_END,
    calendar_columns,
    time_of_day_columns,
)
from servery.functions.sql import literal, literals, named_pairs
from servery.model.dimensions import DIMENSIONS, Dimension, ScdType
from servery.model.members import (
    COLUMN_DEFAULTS,
    PAYMENT_METHODS,
    RESERVED_MEMBERS,
    UNKNOWN,
)
from servery.model.tables import TABLES
from servery.operators.joins import union_all
from servery.operators.periods import latest_versions
from servery.sources.store import Store, Transaction

ALWAYS_VALID = (
    f"{literal(MIN_VALID_FROM)} AS from_date",
    f"{literal(OPEN_END)} AS end_date",
)

_DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}
_DIMENSIONS_BY_TABLE = {dimension.versions_table: dimension for dimension in DIMENSIONS}
_UNKNOWN_SESSION = {
    "dim_sessions_id": UNKNOWN,
    "session_guid": "-1",
    "session_start": MIN_VALID_FROM,
    "session_closed": MIN_VALID_FROM,
    "session_status": "E",
}


def date_dimension(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Generate one row per day in the inclusive range, using the same date keys as the fact tables."""
    keys = spark.range(
        (first_day - FIRST_DAY).days + 1,
        (last_day - FIRST_DAY).days + 2,
        numPartitions=1,
    )
    date_expr = f"date_add({literal(FIRST_DAY)}, CAST(id AS int) - 1)"
    return keys.selectExpr(
        "CAST(id AS int) AS dim_date_id", *calendar_columns(date_expr)
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """Generate one row per minute of the day."""
    keys = spark.range(1, MINUTES_PER_DAY + 1, numPartitions=1).selectExpr(
        "CAST(id AS int) AS dim_time_id"
    )
    return keys.selectExpr("dim_time_id", *time_of_day_columns())


def write_dimension(
    transaction: Transaction, dimension: Dimension, versions: DataFrame
) -> None:
    """Overwrite a dimension's versions table and its derived current table, if it has one."""
    transaction.replace(dimension.versions_table, versions)
    if dimension.history is ScdType.DURABLE_KEY:
        transaction.replace(dimension.table, latest_versions(versions))


def write_dimensions(transaction: Transaction, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite dimensions in full. `tables` is keyed by table name, using the versions table where one exists."""
    for name, df in tables.items():
        if name in _DIMENSIONS_BY_TABLE:
            write_dimension(transaction, _DIMENSIONS_BY_TABLE[name], df)
        else:
            transaction.replace(name, df)


def install(store: Store) -> set[tuple[str, int]]:
    """Write every dimension that has not been written yet or is missing a reserved member.

    Existing members are preserved. Returns the added members as (dimension, key) pairs.
    """
    tables, missing = plan_installation(store)
    if tables:
        with store.transaction() as transaction:
            write_dimensions(transaction, tables)
    return missing


def plan_installation(
    store: Store,
) -> tuple[dict[str, DataFrame], set[tuple[str, int]]]:
    """Return the tables that `install` would write and the members it would add."""
    spark, required = store.spark, _required_members()
    missing = {
        (name, key) for name, members in required.items() for key in members
    } - _stored_members(store, required)
    generated = {"dim_date": date_dimension(spark), "dim_time": time_dimension(spark)}
    tables = {
        table: df
        for table, df in generated.items()
        if not store.files(table).changed_in
    }
    for name, members in required.items():
        table, new_rows = _table_name(name), [
            row for key, row in members.items() if (name, key) in missing
        ]
        if new_rows:
            tables[table] = store[table].unionByName(
                _constant_rows(spark, table, new_rows)
            )
        elif not store.files(table).changed_in:
            tables[table] = store[table]
    return tables, missing


def _table_name(name: str) -> str:
    return (
        _DIMENSIONS_BY_NAME[name].versions_table
        if name in _DIMENSIONS_BY_NAME
        else name.lower()
    )


def _required_members() -> dict[str, dict[int, dict]]:
    """Return the required seed rows, indexed by dimension and key."""
    defaults = COLUMN_DEFAULTS | {"from_date": MIN_VALID_FROM, "end_date": OPEN_END}
    required = {
        dimension.name: {
            key: defaults | {"member_id": key} | values
            for key, values in members.items()
        }
        for dimension, members in RESERVED_MEMBERS.items()
    }
    required["DIM_SESSIONS"] = {UNKNOWN: _UNKNOWN_SESSION}
    required["DIM_PAYMENT_METHODS"] = {
        key: {"dim_payment_methods_id": key, "payment_method": name}
        for key, name in PAYMENT_METHODS.items()
    }
    return required


def _stored_members(
    store: Store, required: Mapping[str, Iterable[int]]
) -> set[tuple[str, int]]:
    """Return the required members that already exist. Assumes each dimension's key is its first column."""
    member_dfs = []
    for name, keys in required.items():
        df = store[_table_name(name)]
        members = df.selectExpr(f"'{name}' AS dimension", f"{df.columns[0]} AS key")
        member_dfs.append(members.filter(f"key IN ({literals(keys)})"))
    return {tuple(member) for member in union_all(member_dfs).distinct().collect()}


def _constant_rows(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    def to_struct(row: Mapping) -> str:
        values = {
            name: f"CAST({literal(row.get(name))} AS {dtype})"
            for name, dtype in TABLES[table].columns.items()
        }
        return f"named_struct({named_pairs(values)})"

    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(array({', '.join(map(to_struct, rows))}))"
    )
