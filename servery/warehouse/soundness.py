"""Integrity checks for issues that make reports drop or double-count a sale. Used by audits and repairs."""

from pyspark.sql import DataFrame

from servery.functions.sql import literals
from servery.model.dimensions import DIMENSIONS
from servery.model.members import PAYMENT_METHODS
from servery.model.tables import LINE_COLUMNS, PAYMENT_COLUMNS, Tables
from servery.operators.integrity import find_orphans, find_reloads
from servery.operators.joins import union_all
from servery.operators.ordering import with_running_aggregates
from servery.operators.periods import DAY_BLOCK

FACT_GUIDS = {
    "item_sales_fact": "isf_guid",
    "detailed_item_sales_fact": "disf_guid",
    "payment_fact": "pf_guid",
}

_VISIT_FOREIGN_KEYS = ("dim_sessions_id", "dim_employees_id", "dim_customers_id")
# Maps each table with foreign keys to the source label it is reported under and its own foreign key columns.
FOREIGN_KEYS = {
    "item_sales_fact": ("item_sales_fact", ("prod_items_id", *_VISIT_FOREIGN_KEYS)),
    "detailed_item_sales_fact": (
        "details",
        ("prod_custom_items_id", "dim_selections_id", "dim_extra_items_id"),
    ),
    "payment_fact": ("payment_fact", ("dim_payment_methods_id", *_VISIT_FOREIGN_KEYS)),
    **{
        dimension.versions_table: (
            "dim_versions",
            tuple(parent.foreign_key for parent in dimension.parents),
        )
        for dimension in DIMENSIONS
        if dimension.parents
    },
}

_LOADED_COLUMNS = {"item_sales_fact": LINE_COLUMNS, "payment_fact": PAYMENT_COLUMNS}


def dangling_keys(tables: Tables) -> DataFrame:
    """Return (`source`, `column_name`, `id`, `uses`) for each orphaned foreign key, ignoring validity dates."""
    references = []
    for table, (source, foreign_keys) in FOREIGN_KEYS.items():
        stack_args = ", ".join(f"'{key}', bigint({key})" for key in foreign_keys)
        unpivot_expr = f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, id)"
        references.append(
            tables[table].selectExpr(f"'{source}' AS source", unpivot_expr)
        )
    valid_keys = [
        tables["dim_sessions"].selectExpr(
            "'dim_sessions_id' AS column_name", "dim_sessions_id AS id"
        )
    ]
    for dimension in DIMENSIONS:
        versions = tables[dimension.versions_table]
        valid_keys.append(
            versions.selectExpr(
                f"'{dimension.foreign_key}' AS column_name", "member_id AS id"
            )
        )
    is_known_method = f"column_name = 'dim_payment_methods_id' AND id IN ({literals(PAYMENT_METHODS)})"
    return find_orphans(
        union_all(references).filter(f"NOT ({is_known_method})"),
        union_all(valid_keys),
        ["column_name", "id"],
    )


def find_duplicate_facts(tables: Tables, table: str) -> DataFrame:
    """Return line items or payments that duplicate an earlier loaded row (`original`), ignoring ID and load time."""
    columns = _LOADED_COLUMNS[table]
    guid_column = FACT_GUIDS[table]
    content_columns = [
        column for column in columns if column not in (guid_column, "load_timestamp")
    ]
    return find_reloads(
        tables[table].selectExpr(*columns),
        content_columns,
        guid_column,
        "load_timestamp",
    )


def overlapping_versions(tables: Tables) -> DataFrame:
    """Return the `dimension`, `member_id` and dates of versions that end after the next one starts (`next_from`)."""
    periods = union_all(
        tables[d.versions_table].selectExpr(
            f"'{d.name}' AS dimension", "member_id", "from_date", "end_date"
        )
        for d in DIMENSIONS
    )
    member_key = ["dimension", "member_id"]
    with_next_from = with_running_aggregates(
        periods,
        member_key,
        ["from_date"],
        DAY_BLOCK,
        descending=True,
        next_from=("last", "from_date"),
    )
    return with_next_from.filter("end_date > next_from")
