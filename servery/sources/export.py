"""Read an export: a folder with one Parquet dataset per table of a running installation.

An export nests child tables as arrays in their parent rows and combines several small tables in one dataset.
`Export` exposes it as the flat tables of `servery.model.tables`, without copying any data.
"""

from pyspark.sql import DataFrame, SparkSession

from servery.functions.calendar import FACT_MONTH
from servery.model.dimensions import COLUMN_TYPES, DIMENSIONS, ScdType
from servery.model.tables import (
    ADDRESS_COLUMNS,
    COMMAND_COLUMNS,
    LINE_COLUMNS,
    PAYMENT_COLUMNS,
    SESSION_COLUMNS,
    SNAPSHOT_COLUMNS,
    TABLES,
    Table,
    columns,
)
from servery.operators.periods import latest_versions

_DETAIL_FIELDS = "disf_guid:string,prod_custom_items_id:bigint,dim_selections_id:bigint,dim_extra_items_id:bigint"

DATASETS = {
    "item_sales_fact": Table(
        LINE_COLUMNS | {"details": f"array<struct<{_DETAIL_FIELDS}>>"}
    ),
    "payment_fact": Table(PAYMENT_COLUMNS),
    "dim_sessions": Table(SESSION_COLUMNS),
    "dim_versions": Table({"dimension": "string"} | COLUMN_TYPES),
    "session_snapshots": Table(SNAPSHOT_COLUMNS),
    "change_log": Table(
        columns(
            "seq bigint, stage string, current_rowid string, filename string, content string"
        )
    ),
    "edit_commands": Table(COMMAND_COLUMNS),
    "persons": Table(
        columns(
            "pers_id bigint, last_name string, first_name string, middle_names string, gender string",
            "email string, ptype string, birthdate date",
            "manager_id bigint, job_id bigint, social_sec_num string, warnings int, salary decimal(6,2)",
            "phone_numbers array<struct<phone_number:string,phone_type:string>>",
        )
    ),
    "menus": Table(
        columns(
            "menu_id bigint, mt_id bigint, name string, description string",
            "bundles array<struct<weight:bigint,item_id:bigint>>",
        )
    ),
    "nested_categories": Table(
        columns(
            "cat_id bigint, menu_id bigint, name string, description string, lft bigint, rgt bigint, weight bigint"
        )
    ),
    "menu_items": Table(
        columns(
            "item_id bigint, cat_id bigint, name string, subtitle string, description string, allergenes int",
            "prices array<struct<price:decimal(6,2),price_name:string>>",
            "selg_ids array<bigint>, exitem_ids array<bigint>",
        )
    ),
    "catalog_lists": Table(
        columns(
            "entry_id bigint, kind string, name string, description string, parent_job_id bigint",
            "json_tag string, weighted int, allergenes int, price decimal(3,2), sel_ids array<bigint>",
        )
    ),
}

# These datasets are optional and unvalidated, so they must be loaded before they are available as tables.
ADDRESS_DATASETS = {name: Table(schema) for name, schema in ADDRESS_COLUMNS.items()}

_PRICE_STRUCT = (
    "struct(p.price AS price, p.price_name AS price_name, p.price AS first_price)"
)

# Table name -> (source dataset, row filter, derived column expressions).
_FLATTEN_SPECS = {
    "persons": ("persons", None, []),
    "phone_numbers": ("persons", None, ["inline(phone_numbers)"]),
    "jobs": (
        "catalog_lists",
        "kind = 'job'",
        ["entry_id AS job_id", "name AS job_title"],
    ),
    "menu_types": ("catalog_lists", "kind = 'menu_type'", ["entry_id AS mt_id"]),
    "selection_groups": (
        "catalog_lists",
        "kind = 'selection_group'",
        ["entry_id AS selg_id"],
    ),
    "selgs_sels": (
        "catalog_lists",
        "kind = 'selection_group'",
        ["entry_id AS selg_id", "explode(sel_ids) AS sel_id"],
    ),
    "selections": ("catalog_lists", "kind = 'selection'", ["entry_id AS sel_id"]),
    "extra_items": ("catalog_lists", "kind = 'extra_item'", ["entry_id AS exitem_id"]),
    "menus": ("menus", None, []),
    "w_menus_prices": ("menus", None, ["inline(bundles)"]),
    "nested_categories": ("nested_categories", None, []),
    "items": ("menu_items", None, []),
    "item_prices": (
        "menu_items",
        None,
        [f"inline(transform(prices, p -> {_PRICE_STRUCT}))"],
    ),
    "items_selgs": ("menu_items", None, ["explode(selg_ids) AS selg_id"]),
    "items_eitems": ("menu_items", None, ["explode(exitem_ids) AS exitem_id"]),
    "outbox": ("change_log", "stage = 'outbox'", []),
    "change_feed": ("change_log", "stage = 'feed'", []),
    "dim_sessions": ("dim_sessions", None, []),
    "item_sales_fact": ("item_sales_fact", None, [f"{FACT_MONTH} AS sale_month"]),
    "detailed_item_sales_fact": (
        "item_sales_fact",
        None,
        [f"{FACT_MONTH} AS sale_month", "inline(details)"],
    ),
    "payment_fact": ("payment_fact", None, [f"{FACT_MONTH} AS sale_month"]),
    **{
        dimension.versions_table: (
            "dim_versions",
            f"dimension = '{dimension.name}'",
            [],
        )
        for dimension in DIMENSIONS
    },
}
_VERSION_TABLES = {
    dimension.table: dimension.versions_table
    for dimension in DIMENSIONS
    if dimension.history is ScdType.DURABLE_KEY
}


class Export:
    """Table reader for the export in `folder`. Tables that are not part of the export format are empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._datasets: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}

    @staticmethod
    def holds(name: str) -> bool:
        return name in _FLATTEN_SPECS or name in _VERSION_TABLES

    @staticmethod
    def tables_in(dataset: str) -> list[str]:
        return [
            name for name, (source, _, _) in _FLATTEN_SPECS.items() if source == dataset
        ]

    def dataset(self, name: str) -> DataFrame:
        """Read a raw export dataset with its declared schema."""
        if name not in self._datasets:
            table = (DATASETS | ADDRESS_DATASETS)[name]
            self._datasets[name] = self.spark.read.schema(table.ddl).parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._datasets[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._unpack(name)
        return self._tables[name]

    def _unpack(self, name: str) -> DataFrame:
        if name in _VERSION_TABLES:
            return latest_versions(self[_VERSION_TABLES[name]])
        if name not in _FLATTEN_SPECS:
            return TABLES[name].empty(self.spark)
        dataset, condition, derived_exprs = _FLATTEN_SPECS[name]
        df = self.dataset(dataset)
        if condition:
            df = df.filter(condition)
        return TABLES[name].conform(
            df.selectExpr("*", *derived_exprs) if derived_exprs else df
        )
