"""Point-in-time dimension snapshots. Validity dates are returned as strings so any client can represent them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from servery.functions.calendar import format_time
from servery.model.dimensions import (
    CATEGORIES,
    CUSTOM_ITEMS,
    CUSTOMERS,
    EMPLOYEES,
    EXTRA_ITEMS,
    ITEMS,
    MENUS,
    SELECTIONS,
    Dimension,
)
from servery.operators.joins import union_all
from servery.sources.store import open_tables
from servery.warehouse.dimension_views import as_of

INSTANT = datetime(2024, 3, 1, 12)

_VERSION = (
    "member_id",
    f"{format_time('from_date')} AS from_date",
    f"{format_time('end_date')} AS end_date",
)


def current_items(
    spark: SparkSession, location: str, instant: datetime = INSTANT
) -> DataFrame:
    """Return items and course choices as of `instant`, with the natural keys of their category and menu."""
    versions = _valid(spark, location, instant, ITEMS, CUSTOM_ITEMS)
    return versions.selectExpr(
        "dimension", *_VERSION, "original_item_id", *ITEMS.value_fields
    )


def current_categories(
    spark: SparkSession, location: str, instant: datetime = INSTANT
) -> DataFrame:
    """Return categories as of `instant`, with the natural key of their menu."""
    versions = _valid(spark, location, instant, CATEGORIES)
    return versions.selectExpr(*_VERSION, "original_cat_id", *CATEGORIES.value_fields)


def current_menus(
    spark: SparkSession, location: str, instant: datetime = INSTANT
) -> DataFrame:
    """Return menus with their names as of `instant` and their latest menu type id."""
    columns = (
        "original_menu_id",
        "menu_name",
        "menu_description",
        "original_mt_id",
        "mt_name",
    )
    return _valid(spark, location, instant, MENUS).selectExpr(*_VERSION, *columns)


def current_options(
    spark: SparkSession, location: str, instant: datetime = INSTANT
) -> DataFrame:
    """Return the selections and extras available as of `instant`."""
    selection_columns = (
        "original_selg_id",
        "selg_name",
        "original_sel_id",
        "sel_name",
        "sel_description",
    )
    versions = _valid(spark, location, instant, SELECTIONS, EXTRA_ITEMS)
    return versions.selectExpr(
        "dimension", *_VERSION, *selection_columns, *EXTRA_ITEMS.columns
    )


def current_people(
    spark: SparkSession, location: str, instant: datetime = INSTANT
) -> DataFrame:
    """Return employees with their names and job titles as of `instant`, plus all customers."""
    person_columns = (
        "coalesce(original_emp_id, original_pers_id) AS original_id",
        *CUSTOMERS.attributes,
    )
    people = _valid(spark, location, instant, EMPLOYEES, CUSTOMERS)
    return people.selectExpr(
        "dimension", *_VERSION, *person_columns, "original_job_id", "job_title"
    )


def _valid(
    spark: SparkSession, location: str, instant: datetime, *dimensions: Dimension
) -> DataFrame:
    tables = open_tables(spark, location)
    return union_all(
        as_of(tables, d, instant).selectExpr("*", f"'{d.name}' AS dimension")
        for d in dimensions
    )
