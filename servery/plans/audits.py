"""Data quality checks on stored data. Each returns its findings, so an empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession

from servery.catalog.rules import find_stored_violations
from servery.catalog.views import classified_items, expand_item_prices
from servery.concurrency import map_concurrently
from servery.functions.calendar import format_time_columns, seconds_between
from servery.functions.sql import all_true_names, exprs, first_true_name, money
from servery.model.dimensions import DIMENSIONS, ITEMS
from servery.model.references import CATALOG_KEYS
from servery.operators.integrity import find_duplicates, find_orphans
from servery.operators.joins import lookup_null_safe, union_all
from servery.operators.ordering import with_running_aggregates, top_per_group
from servery.operators.periods import DAY_BLOCK, IS_OPEN
from servery.sources.store import open_tables
from servery.warehouse.dimension_views import all_versions
from servery.warehouse.fact_views import AMOUNT
from servery.warehouse.soundness import FACT_GUIDS, dangling_keys, find_duplicate_facts

# Maps each foreign key's name in the export to (child table, column, parent table).
_CATALOG_REFERENCES = {
    "persons.manager_id": ("persons", "manager_id", "persons"),
    "persons.job_id": ("persons", "job_id", "jobs"),
    "catalog_lists.parent_job_id": ("jobs", "parent_job_id", "jobs"),
    "menus.mt_id": ("menus", "mt_id", "menu_types"),
    "menus.bundles": ("w_menus_prices", "item_id", "items"),
    "nested_categories.menu_id": ("nested_categories", "menu_id", "menus"),
    "menu_items.cat_id": ("items", "cat_id", "nested_categories"),
    "menu_items.selg_ids": ("items_selgs", "selg_id", "selection_groups"),
    "menu_items.exitem_ids": ("items_eitems", "exitem_id", "extra_items"),
    "catalog_lists.sel_ids": ("selgs_sels", "sel_id", "selections"),
}

_WAREHOUSE_KEYS = (
    ("dim_sessions", ("dim_sessions_id",)),
    ("dim_sessions", ("session_guid",)),
    ("item_sales_fact", ("isf_guid",)),
    ("detailed_item_sales_fact", ("disf_guid",)),
    ("payment_fact", ("pf_guid",)),
)


def find_catalog_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return orphaned catalog foreign keys with their usage counts. Managers without a job count as missing."""
    tables = open_tables(spark, location)
    foreign_keys, parent_keys = [], []
    for name, (child, column, parent) in _CATALOG_REFERENCES.items():
        parent_df = (
            tables[parent].filter("job_id IS NOT NULL")
            if parent == "persons"
            else tables[parent]
        )
        foreign_keys.append(
            tables[child].selectExpr(
                f"'{name}' AS reference", f"{column} AS missing_id"
            )
        )
        parent_keys.append(
            parent_df.selectExpr(
                f"'{name}' AS reference", f"{CATALOG_KEYS[parent][0]} AS missing_id"
            )
        )
    return find_orphans(
        union_all(foreign_keys), union_all(parent_keys), ["reference", "missing_id"]
    )


def find_fact_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return orphaned warehouse foreign keys with their usage counts, ignoring validity dates."""
    return dangling_keys(open_tables(spark, location)).selectExpr(
        "source", "column_name", "id AS missing_id", "uses"
    )


def find_double_loaded_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines and payments that duplicate a previously loaded fact, ignoring id and load time.

    Identical facts within one load are not duplicates, since guests can order the same thing twice.
    """
    tables = open_tables(spark, location)
    fact_specs = (
        ("line", "item_sales_fact", AMOUNT),
        ("payment", "payment_fact", "price_paid"),
    )

    def report_duplicates(fact_spec: tuple) -> DataFrame:
        source, table, amount = fact_spec
        guid = FACT_GUIDS[table]
        return find_duplicate_facts(tables, table).selectExpr(
            f"'{source}' AS source",
            f"{guid} AS fact_guid",
            f"original.{guid} AS original_guid",
            "dim_sessions_id",
            f"{seconds_between('original.load_timestamp', 'load_timestamp')} AS delay_seconds",
            f"{money(amount)} AS amount",
        )

    return union_all(map_concurrently(spark, report_duplicates, fact_specs))


def audit_dimension_history(spark: SparkSession, location: str) -> DataFrame:
    """Find empty validity periods, overlaps, gaps, and natural keys shared by multiple active members."""
    versions = all_versions(open_tables(spark, location)).filter("member_id >= 0")
    versions = versions.select(
        "dimension", "member_id", "from_date", "end_date", "natural_key", "chain"
    )
    duplicate_keys = (
        versions.filter(IS_OPEN)
        .groupBy("dimension", "natural_key")
        .agg(*exprs("min(member_id) < max(member_id) AS is_shared"))
        .filter("is_shared")
    )
    order_by = ["from_date", "member_id"]
    with_max_end = with_running_aggregates(
        versions, ["dimension", "chain"], order_by, DAY_BLOCK, reach=("max", "end_date")
    )
    checks = {
        "empty": "end_date <= from_date",
        "overlap": "from_date < reach",
        "gap": "from_date > reach",
        "duplicate_key": f"{IS_OPEN} AND is_shared",
    }
    return lookup_null_safe(
        with_max_end, duplicate_keys, ["dimension", "natural_key"]
    ).selectExpr(
        "dimension",
        "member_id",
        *format_time_columns("from_date"),
        f"explode({all_true_names(checks)}) AS finding",
    )


def reconcile_catalog_with_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Compare sellable catalog items and prices with the warehouse, and return missing, surplus and changed rows."""
    tables = open_tables(spark, location)
    text_columns = ("description", "name", "price_name", "subtitle")
    attributes = (
        "struct(allergenes, "
        + ", ".join(f"coalesce({name}, '') AS {name}" for name in text_columns)
        + ")"
    )

    sellable = classified_items(tables).filter("item_class IN ('regular', 'bundle')")
    expected = expand_item_prices(tables, sellable).selectExpr(
        "item_id", "price", f"{attributes} AS wanted"
    )
    active = (
        tables[ITEMS.versions_table]
        .filter(f"member_id >= 0 AND {IS_OPEN}")
        .dropna(subset=list(ITEMS.natural_key))
    )
    latest = top_per_group(
        active, ITEMS.natural_key, ["member_id DESC", "from_date DESC"], 1, "rank"
    )
    actual = latest.selectExpr(
        "original_item_id AS item_id", "price", f"{attributes} AS held", "member_id"
    )

    joined = expected.join(actual, ["item_id", "price"], "full")
    finding = first_true_name(
        {
            "missing": "held IS NULL",
            "surplus": "wanted IS NULL",
            "changed": "wanted <> held",
        }
    )
    changed_columns = all_true_names(
        {
            name: f"wanted.{name} IS DISTINCT FROM held.{name}"
            for name in ("allergenes", *text_columns)
        }
    )
    findings = joined.selectExpr("*", f"{finding} AS finding").filter(
        "finding IS NOT NULL"
    )
    return findings.selectExpr(
        "item_id",
        "price",
        "finding",
        f"IF(finding = 'changed', {changed_columns}, array()) AS differing",
        "member_id",
    )


def check_stored_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Find catalog and dimension rows that violate a not-null, length, code, pattern or range constraint."""
    return find_stored_violations(open_tables(spark, location))


def find_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find unique key violations in the catalog and the warehouse.

    A dimension's natural key must also be unique among its open versions.
    """
    tables = open_tables(spark, location)

    def select_key_values(
        table: str, key: tuple[str, ...], condition: str = "true"
    ) -> DataFrame:
        rows = tables[table].filter(condition).dropna(subset=list(key))
        key_expr = f"concat_ws('/', {', '.join(key)}) AS key_value"
        return rows.selectExpr(
            f"'{table}' AS table_name", f"'{'/'.join(key)}' AS key_name", key_expr
        )

    keys = [
        select_key_values(table, key)
        for table, key in (*CATALOG_KEYS.items(), *_WAREHOUSE_KEYS)
    ]
    for dimension in DIMENSIONS:
        keys.append(
            select_key_values(dimension.versions_table, ("member_id", "from_date"))
        )
        keys.append(
            select_key_values(
                dimension.versions_table,
                dimension.natural_key,
                f"member_id >= 0 AND {IS_OPEN}",
            )
        )
    return find_duplicates(union_all(keys), ["table_name", "key_name", "key_value"])
