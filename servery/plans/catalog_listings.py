"""Catalog listings. `position` is the 1-based display order within a listing."""

from pyspark.sql import DataFrame, SparkSession

from servery.catalog import views
from servery.functions.sql import exprs, first_true_name
from servery.model.commands import CUSTOM_ITEM_PRICED, NO_PRICE, SEVERAL_PRICES
from servery.operators.joins import with_child_count
from servery.sources.store import open_tables


def employee_directory(spark: SparkSession, location: str) -> DataFrame:
    """Return employees with their details and job title, excluding those without a matching job."""
    return views.employees(open_tables(spark, location))


def customer_directory(spark: SparkSession, location: str) -> DataFrame:
    """Return all persons who are customers."""
    return views.customers(open_tables(spark, location))


def menu_structure(spark: SparkSession, location: str) -> DataFrame:
    """Return each category with its menu and menu type, in menu hierarchy order."""
    return views.MENU_STRUCTURE.numbered(open_tables(spark, location))


def selection_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Return the selections in each selection group."""
    return views.SELECTIONS.numbered(open_tables(spark, location))


def priced_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the price list: every item and price on a regular menu."""
    return views.PRICED_ITEMS.numbered(open_tables(spark, location))


def weighted_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the choices for each course of each set menu."""
    return views.COURSE_CHOICES.numbered(open_tables(spark, location))


def weighted_menu_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the bundle item and price for each course combination of each set menu."""
    return views.BUNDLE_PRICES.numbered(open_tables(spark, location))


def classify_items(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's class, with an error `code` if its price count is invalid for that class."""
    tables = open_tables(spark, location)
    items = views.with_list_sizes(tables, views.classified_items(tables))
    checks = {
        NO_PRICE: "item_class = 'bundle' AND price_count = 0",
        SEVERAL_PRICES: "item_class = 'bundle' AND price_count > 1",
        CUSTOM_ITEM_PRICED: "item_class = 'custom' AND price_count > 0",
    }
    return items.selectExpr(
        "item_id",
        "item_class",
        "price_count",
        "group_count",
        f"{first_true_name(checks)} AS code",
    )


def items_with_options(spark: SparkSession, location: str) -> DataFrame:
    """Return items linked to existing selection groups, with their group and selection counts."""
    tables = open_tables(spark, location)
    groups = with_child_count(
        tables["selection_groups"], views.SELECTIONS.rows(tables), "selg_id", "choices"
    )
    groups_by_item = tables["items_selgs"].join(groups, "selg_id").groupBy("item_id")
    counts = groups_by_item.agg(
        *exprs("count(*) AS groups", "sum(choices) AS selections")
    )
    return (
        tables["items"]
        .join(counts, "item_id")
        .select("item_id", "name", "groups", "selections")
    )
