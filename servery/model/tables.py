"""Schema definitions for every table in a store."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from servery.model.commands import PARAMETER_TYPES
from servery.model.dimensions import COLUMN_TYPES, DIMENSIONS, Dimension


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a store, an export or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Table:
    """A table's schema (column names and SQL types) and whether its files are partitioned by month or by key."""

    columns: Mapping[str, str]
    month_column: str | None = None
    bucket_key: str | None = None
    file_format: str = "parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this table's schema, filling missing columns with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        return self.conform(spark.range(0).limit(0))


def columns(*declarations: str) -> dict[str, str]:
    """Parse DDL declarations such as `"id bigint, price decimal(6,2)"` into a mapping of column names to types."""
    return dict(
        column.split(" ", 1)
        for declaration in declarations
        for column in declaration.split(", ")
    )


def _catalog_table(*declarations: str) -> Table:
    """Define a catalog table, with `last_seq` recording the last command that changed each row."""
    return Table(columns(*declarations, "last_seq bigint"))


def _versions(dimension: Dimension, bucket_key: str) -> Table:
    """Define a dimension table, with `seq` recording the change event that produced each row."""
    column_names = ("member_id", "from_date", "end_date", *dimension.columns)
    return Table(
        {name: COLUMN_TYPES[name] for name in column_names} | {"seq": "bigint"},
        bucket_key=bucket_key,
    )


CATALOG_TABLES = {
    "persons": _catalog_table(
        "pers_id bigint, last_name string, first_name string, middle_names string, gender string",
        "email string, ptype string, birthdate date",
        "manager_id bigint, job_id bigint, social_sec_num string, warnings int, salary decimal(6,2)",
    ),
    "phone_numbers": _catalog_table(
        "pers_id bigint, phone_number string, phone_type string"
    ),
    "jobs": _catalog_table("job_id bigint, job_title string, parent_job_id bigint"),
    "menu_types": _catalog_table(
        "mt_id bigint, name string, json_tag string, weighted int"
    ),
    "menus": _catalog_table(
        "menu_id bigint, mt_id bigint, name string, description string"
    ),
    "nested_categories": _catalog_table(
        "cat_id bigint, menu_id bigint, name string, description string, lft bigint, rgt bigint, weight bigint"
    ),
    "items": _catalog_table(
        "item_id bigint, cat_id bigint, name string, subtitle string, description string, allergenes int"
    ),
    "item_prices": _catalog_table(
        "item_id bigint, price decimal(6,2), price_name string, first_price decimal(6,2)"
    ),
    "w_menus_prices": _catalog_table("menu_id bigint, weight bigint, item_id bigint"),
    "selection_groups": _catalog_table("selg_id bigint, name string"),
    "selections": _catalog_table("sel_id bigint, name string, description string"),
    "extra_items": _catalog_table(
        "exitem_id bigint, name string, allergenes int, price decimal(3,2)"
    ),
    "selgs_sels": _catalog_table("selg_id bigint, sel_id bigint"),
    "items_selgs": _catalog_table("item_id bigint, selg_id bigint"),
    "items_eitems": _catalog_table("item_id bigint, exitem_id bigint"),
}

ADDRESS_COLUMNS = {
    "countries": columns(
        "country_id bigint, iso string, name string, nicename string, iso3 string, numcode int, phonecode int"
    ),
    "addresses": columns(
        "address_id bigint, emp_id bigint, address_street string, address_number string, address_zip string",
        "address_city string, address_region string, country_id bigint",
    ),
}
# These two tables use full loads instead of edit commands. `copies` counts a row's occurrences in the input.
ADDRESS_TABLES = {
    f"{prefix}{name}": Table(source_columns | columns(metadata_ddl))
    for name, source_columns in ADDRESS_COLUMNS.items()
    for prefix, metadata_ddl in (
        ("", "copies bigint"),
        ("rejected_", "copies bigint, faults array<string>"),
    )
}

SESSION_COLUMNS = columns(
    "dim_sessions_id bigint, session_guid string",
    "session_start timestamp_ntz, session_closed timestamp_ntz, session_status string",
)
_FACT_KEYS = (
    "dim_date_id int, dim_time_id int, dim_sessions_id bigint, dim_employees_id bigint, dim_customers_id bigint, "
    "load_timestamp timestamp_ntz"
)
LINE_COLUMNS = columns(
    "isf_guid string, quantity_sold bigint, price decimal(10,2), prod_items_id bigint",
    _FACT_KEYS,
)
PAYMENT_COLUMNS = columns(
    "pf_guid string, price_paid decimal(18,2), discount decimal(18,2), bonus_points decimal(18,4)",
    "dim_date_id int, dim_time_id int, dim_sessions_id bigint, dim_employees_id bigint",
    "dim_payment_methods_id int, dim_customers_id bigint, load_timestamp timestamp_ntz",
)

# Lineage columns for facts loaded from live documents: the source snapshot (`seq`) and the location within it.
_SOURCE_SCHEMA = "seq bigint, session_guid string, time_key string"

WAREHOUSE_TABLES = {
    # Events look up versions by natural id, then look up their members in the current table, if there is one.
    **{dimension.table: _versions(dimension, "member_id") for dimension in DIMENSIONS},
    **{
        dimension.versions_table: _versions(dimension, dimension.natural_id)
        for dimension in DIMENSIONS
    },
    "dim_sessions": Table(SESSION_COLUMNS, bucket_key="session_guid"),
    "dim_date": Table(
        columns(
            "dim_date_id int, year int, halfyear int, quarter int, month int, monthname string",
            "day int, week int, weekday int, weekdayname string, dayofyear int",
        )
    ),
    "dim_time": Table(columns("dim_time_id int, hour int, minute int")),
    "dim_payment_methods": Table(
        columns("dim_payment_methods_id int, payment_method string")
    ),
    "item_sales_fact": Table(
        LINE_COLUMNS
        | columns(
            _SOURCE_SCHEMA,
            "line_key string, item_from_date timestamp_ntz, sale_month date",
        ),
        month_column="sale_month",
    ),
    "detailed_item_sales_fact": Table(
        columns(
            "disf_guid string, isf_guid string, quantity_sold bigint, prod_items_id bigint",
            "prod_custom_items_id bigint, dim_selections_id bigint, dim_extra_items_id bigint",
            _FACT_KEYS,
            _SOURCE_SCHEMA,
            "line_key string, kind string, option_key string, sale_month date",
        ),
        month_column="sale_month",
    ),
    "payment_fact": Table(
        # Two more digits of precision than in an export, so that bonus points cannot overflow for any payable amount.
        PAYMENT_COLUMNS
        | columns("bonus_points decimal(20,4)", _SOURCE_SCHEMA, "sale_month date"),
        month_column="sale_month",
    ),
    "hourly_revenue": Table(
        columns(
            "sale_hour timestamp_ntz, lines bigint, quantity bigint, revenue decimal(38,2), late_lines bigint",
            "sale_month date",
        ),
        month_column="sale_month",
    ),
}

COMMAND_COLUMNS = (
    columns("seq bigint, called_at timestamp_ntz, op string") | PARAMETER_TYPES
)
SNAPSHOT_COLUMNS = columns(
    "seq bigint, read_at timestamp_ntz, session_guid string",
    "session_json string, orders_json string, payments_json string",
)
_RECORD_SCHEMA = "seq bigint, filename string, content string"
_PENDING_SCHEMA = f"{_SOURCE_SCHEMA}, source_guid string, source_json string, reason string, attempts bigint"

# Records exchanged between the catalog, the live documents and the warehouse, and their processing outcomes.
LOG_TABLES = {
    "command_outcomes": Table(columns("seq bigint, op string, outcome string")),
    "generated_ids": Table(columns("seq bigint, new_id bigint")),
    "passed_commands": Table(COMMAND_COLUMNS),
    "refused_commands": Table(COMMAND_COLUMNS | columns("outcome string")),
    "outbox": Table(
        columns(_RECORD_SCHEMA, "current_rowid string, command_seq bigint")
    ),
    "rejected_outbox": Table(
        columns(_RECORD_SCHEMA, "current_rowid string, reason string")
    ),
    "change_feed": Table(
        columns(
            _RECORD_SCHEMA, "current_rowid string, last_seq bigint, command_seq bigint"
        ),
        file_format="json",
    ),
    "decoded_changes": Table(
        columns(
            "seq bigint, action string, target string, event_time timestamp_ntz, named array<string>"
        )
        | {
            f"key_{name}": COLUMN_TYPES[name]
            for d in DIMENSIONS
            for name in d.key_fields
        }
        | {name: COLUMN_TYPES[name] for d in DIMENSIONS for name in d.value_fields}
    ),
    "change_outcomes": Table(
        columns(
            "seq bigint, action string, target string, outcome string, reached bigint"
        )
    ),
    "handled_files": Table(columns("filename string, seq bigint, delivery int")),
    "rejected_changes": Table(columns(_RECORD_SCHEMA, "reason string")),
    "owed_splits": Table(columns("dimension string, old_id bigint, new_id bigint")),
    "moved_details": Table(
        columns(
            "isf_guid string, disf_guid string, dimension string, old_member_id bigint, new_member_id bigint"
        )
    ),
    "loaded_readings": Table(
        columns("seq bigint, with_orders boolean, with_payments boolean")
    ),
    "tracked_readings": Table(columns("seq bigint")),
    "session_transitions": Table(
        columns(
            "session_guid string, status string, seq bigint, changed_at timestamp_ntz"
        )
    ),
    "rejected_documents": Table(
        columns("seq bigint, session_guid string, document string, content string")
    ),
    "pending_lines": Table(
        columns(
            _PENDING_SCHEMA,
            "line_key string, item_key bigint, price decimal(10,2), quantity bigint",
        ),
        bucket_key="session_guid",
    ),
    "rejected_payments": Table(columns(_PENDING_SCHEMA), bucket_key="session_guid"),
    "sales_batches": Table(columns("batch string")),
    "receipts": Table(
        columns("path string, field string, value string, fact_guid string")
    ),
    "repairs": Table(
        columns(
            "source string, row_id string, from_date timestamp_ntz",
            "action string, column_name string, old_value string, new_value string",
        )
    ),
    **{
        f"removed_{name}": Table(table.columns)
        for name, table in WAREHOUSE_TABLES.items()
        if name.endswith("_fact")
    },
    "menu_document": Table(columns("value string"), file_format="text"),
}

# The tables whose events share one range of sequence numbers.
EVENT_LOGS = ("outbox", "change_feed", "change_outcomes")

TABLES = CATALOG_TABLES | ADDRESS_TABLES | WAREHOUSE_TABLES | LOG_TABLES
