"""Jobs that initialize the dimensions and keep them in sync with the change feed.

The `maintain_` jobs merge changes into one dimension and its parents, and return all its versions; `seq`
identifies the event that created a version. They do not modify facts: the next `apply_change_feed` or
`rekey_detail_facts` run on the same store rekeys the facts affected by backdated corrections.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from servery.functions.calendar import FACT_MINUTE, format_time_columns
from servery.functions.sql import exprs
from servery.model.dimensions import (
    CATEGORIES,
    CUSTOM_ITEMS,
    CUSTOMERS,
    DIMENSIONS,
    EMPLOYEES,
    EXTRA_ITEMS,
    ITEMS,
    MENUS,
    SELECTIONS,
    Dimension,
)
from servery.operators.joins import union_all
from servery.operators.periods import join_valid_at
from servery.sources.inbox import CHANGE_FILES, write_to_inbox, read_files
from servery.sources.scratch import new_scratch_path
from servery.sources.store import Store
from servery.warehouse.backdating import backdate
from servery.warehouse.change_feed import apply_feed, validate_change_feed
from servery.warehouse.dimension_views import history, latest_members
from servery.warehouse.install import install
from servery.warehouse.repairing import repair

BACKFILL_START = datetime(2023, 1, 1)

_VALIDITY_COLUMNS = format_time_columns("from_date", "end_date")


def install_warehouse(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Write all dimensions, adding any missing reserved members. Return every member with its label."""
    store = Store(spark, store_dir, export=location)
    added_members = install(store)
    version_labels = union_all(
        store[d.versions_table].selectExpr(
            f"'{d.name}' AS dimension", "member_id", f"{d.label} AS label", "from_date"
        )
        for d in DIMENSIONS
    )
    versioned = version_labels.groupBy("dimension", "member_id").agg(
        *exprs("max_by(label, from_date) AS label", "count(*) AS versions")
    )
    unversioned = [
        store[table]
        .selectExpr(f"'{table.upper()}'", f"{table}_id", label, "1L")
        .toDF(*versioned.columns)
        for table, label in (
            ("dim_sessions", "session_guid"),
            ("dim_payment_methods", "payment_method"),
        )
    ]
    was_added = " OR ".join(
        f"(dimension = '{name}' AND member_id = {key})"
        for name, key in sorted(added_members)
    )
    return union_all([versioned, *unversioned]).selectExpr(
        "*", f"{was_added or 'false'} AS added"
    )


def repair_warehouse(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate reloaded facts, map orphaned keys to the unknown member and fix overlaps. Return each change."""
    store = Store(spark, store_dir, export=location)
    repair(store)
    change_columns = ("action", "column_name", "old_value", "new_value")
    return store["repairs"].selectExpr(
        "source", "row_id", *format_time_columns("from_date"), *change_columns
    )


def backdate_history(
    spark: SparkSession,
    location: str,
    store_dir: str | None = None,
    start: datetime = BACKFILL_START,
) -> DataFrame:
    """Backdate first versions to `start`. Return all versions, with each item's count of newly covered sales."""
    store = Store(spark, store_dir, export=location)
    versions = backdate(store, start).select(
        "dimension", "member_id", "old_from_date", "from_date", "end_date"
    )
    backdated = versions.filter(
        f"dimension = '{ITEMS.name}' AND from_date < old_from_date"
    )
    sales = store["item_sales_fact"].selectExpr(
        "prod_items_id AS member_id", f"{FACT_MINUTE} AS sold_at"
    )
    added_period = ("from_date", "old_from_date")
    matched_sales = join_valid_at(
        sales,
        backdated,
        ["member_id"],
        "sold_at",
        bounds=added_period,
        long_history=None,
    )
    version_key = ["dimension", "member_id", "old_from_date"]
    return versions.join(
        matched_sales.groupBy(*version_key).count(), version_key, "left"
    ).selectExpr(
        "dimension",
        "member_id",
        *format_time_columns("old_from_date"),
        *_VALIDITY_COLUMNS,
        "coalesce(`count`, 0) AS lines_gained",
    )


def read_change_feed(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Parse pending change files and quarantine invalid ones. Return each event's `status`."""
    store = Store(spark, store_dir, export=location)
    events = validate_change_feed(store, stage_change_files(store))
    return events.selectExpr(
        "seq", "filename", "status", "action", "target", "event_time"
    )


def apply_change_feed(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending change files to all dimensions. Return each event's outcome and what it affected."""
    store = Store(spark, store_dir, export=location)
    apply_feed(store, stage_change_files(store))
    return store["change_outcomes"]


def maintain_extra_items(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Merge changes to paid extras. Each version gets its own surrogate key."""
    return _maintain_dimension(spark, location, store_dir, EXTRA_ITEMS)


def maintain_selections(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Merge changes to group-selection pairs. A partial key can match many pairs; corrections may be backdated."""
    return _maintain_dimension(spark, location, store_dir, SELECTIONS)


def maintain_custom_items(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Merge changes to set menu course choices, looking up their parents. Corrections may be backdated."""
    return _maintain_dimension(spark, location, store_dir, CUSTOM_ITEMS)


def maintain_items(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Merge item changes. Each item price is a member that keeps its id when the price changes."""
    return _maintain_dimension(spark, location, store_dir, ITEMS)


def maintain_menus(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Merge menu changes. A menu type change propagates to every menu of that type at the time."""
    return _maintain_dimension(spark, location, store_dir, MENUS, "is_latest")


def maintain_categories(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Merge category changes. Each version references the single active menu named in its event."""
    return _maintain_dimension(spark, location, store_dir, CATEGORIES, "is_latest")


def maintain_employees(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Merge employee changes. Names and job titles keep history (SCD Type 2); other attributes are overwritten."""
    return _maintain_dimension(spark, location, store_dir, EMPLOYEES, "is_latest")


def maintain_customers(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert customers (SCD Type 1), never deleting them. `last_seq` is the last event applied to each."""
    store = Store(spark, store_dir, export=location)
    apply_feed(store, store["change_feed"], [CUSTOMERS], move_facts=False)
    return latest_members(store, CUSTOMERS).selectExpr(
        "member_id", "seq AS last_seq", *CUSTOMERS.columns
    )


def rekey_detail_facts(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Apply backdated corrections to options and rekey their facts. Return each changed key and its new member."""
    store = Store(spark, store_dir, export=location)
    backdated_dimensions = [
        dimension for dimension in DIMENSIONS if dimension.back_dated
    ]
    apply_feed(store, store["change_feed"], backdated_dimensions)
    versions = union_all(
        store[d.versions_table]
        .filter("seq IS NOT NULL")
        .selectExpr(
            f"'{d.name}' AS dimension",
            "member_id AS new_member_id",
            "seq",
            "from_date",
            f"{d.label} AS name",
        )
        for d in backdated_dimensions
    )
    key_changes = store["moved_details"].join(versions, ["dimension", "new_member_id"])
    return key_changes.selectExpr(
        *store["moved_details"].columns,
        "seq",
        *format_time_columns("from_date"),
        "name",
    )


def stage_change_files(store: Store) -> DataFrame:
    """Write the store's published change feed to a new inbox as JSON files, and read it back as the loader does."""
    inbox = new_scratch_path(store.spark, "inbox")
    write_to_inbox(store["change_feed"], CHANGE_FILES, inbox)
    return read_files(store.spark, CHANGE_FILES, inbox)


def _maintain_dimension(
    spark: SparkSession,
    location: str,
    store_dir: str | None,
    dimension: Dimension,
    *flags: str,
) -> DataFrame:
    store = Store(spark, store_dir, export=location)
    apply_feed(store, store["change_feed"], [dimension], move_facts=False)
    non_key_fields = [
        field for field in dimension.value_fields if field not in dimension.natural_key
    ]
    return history(store, dimension).selectExpr(
        "member_id",
        "seq",
        *dimension.natural_key,
        *_VALIDITY_COLUMNS,
        *non_key_fields,
        *flags,
    )
