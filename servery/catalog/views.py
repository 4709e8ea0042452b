"""Catalog listing views. Rows with a null or orphaned foreign key are excluded."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from servery.functions.sql import exprs
from servery.functions.text import format_price
from servery.model.tables import Tables
from servery.operators.joins import with_child_count
from servery.operators.ordering import number_rows
from servery.sources.store import Store

PERSON_COLUMNS = (
    "last_name",
    "first_name",
    "middle_names",
    "gender",
    "email",
    "birthdate",
)

_ITEM_TEXTS = ("item_name", "item_subtitle", "item_description")


class Listing(NamedTuple):
    """A query and its sort order. `hidden` columns are used for sorting and dropped from the output."""

    rows: Callable[[Tables], DataFrame]
    order: tuple[str, ...]
    hidden: tuple[str, ...] = ()

    def sorted(self, tables: Tables) -> DataFrame:
        return self.rows(tables).orderBy(*self.order).drop(*self.hidden)

    def numbered(self, tables: Tables) -> DataFrame:
        return number_rows(self.rows(tables), self.order).drop(*self.hidden)


def customers(tables: Tables) -> DataFrame:
    """Return persons whose `ptype` is exactly 'C'."""
    return (
        tables["persons"].filter("ptype = 'C'").selectExpr("pers_id", *PERSON_COLUMNS)
    )


def employees(tables: Tables) -> DataFrame:
    """Return persons whose `ptype` is exactly 'E' and who have a matching job."""
    employee_columns = (
        "manager_id",
        "job_id",
        "job_title",
        "social_sec_num",
        "warnings",
        "salary",
    )
    employees_df = (
        tables["persons"].filter("ptype = 'E'").join(tables["jobs"], "job_id")
    )
    return employees_df.selectExpr(
        "pers_id AS emp_id", *PERSON_COLUMNS, *employee_columns
    )


def join_category_hierarchy(tables: Tables) -> DataFrame:
    """Inner join categories to their menus and menu types."""
    categories = tables["nested_categories"].selectExpr(
        "cat_id",
        "menu_id",
        "name AS cat_name",
        "description AS cat_description",
        "weight",
        "lft",
    )
    menus = tables["menus"].selectExpr(
        "menu_id", "mt_id", "name AS menu_name", "description AS menu_description"
    )
    menu_types = tables["menu_types"].selectExpr("mt_id", "name AS mt_name", "weighted")
    return categories.join(menus.join(menu_types, "mt_id"), "menu_id")


def items_with_lists(tables: Tables) -> DataFrame:
    """Return items with a `prices` array. A null or empty array means the item has no prices."""
    items = _get_items(tables)
    if "prices" in items.columns:
        return items
    prices = (
        tables["item_prices"]
        .groupBy("item_id")
        .agg(*exprs("collect_list(struct(price, price_name)) AS prices"))
    )
    return items.join(prices, "item_id", "left")


def expand_item_prices(tables: Tables, items: DataFrame) -> DataFrame:
    """Return one row per item and price, with `price` and `price_name` columns."""
    if "prices" in items.columns:
        return items.selectExpr("* EXCEPT (prices)", "inline(prices)")
    return items.join(
        tables["item_prices"].select("item_id", "price", "price_name"), "item_id"
    )


def with_list_sizes(tables: Tables, items: DataFrame) -> DataFrame:
    """Add each item's `price_count` and `group_count`."""
    for count_column, array_column, child_table in (
        ("price_count", "prices", "item_prices"),
        ("group_count", "selg_ids", "items_selgs"),
    ):
        if array_column in items.columns:
            items = items.selectExpr(
                "*", f"coalesce(array_size({array_column}), 0) AS {count_column}"
            )
        else:
            items = with_child_count(
                items, tables[child_table], "item_id", count_column
            )
    return items


def item_class(weighted: str, is_listed: str = "false") -> str:
    """Classify an item as `regular` or `custom` by menu type, else `bundle` if a set menu sells it, else `unlisted`."""
    return (
        f"CASE WHEN {weighted} = 0 THEN 'regular' WHEN {weighted} = 1 THEN 'custom'"
        f" WHEN {is_listed} THEN 'bundle' ELSE 'unlisted' END"
    )


def classified_items(tables: Tables) -> DataFrame:
    """Return all items with their `item_class` and the `menu_id` of their category."""
    categories = join_category_hierarchy(tables).select("cat_id", "menu_id", "weighted")
    bundle_items = (
        tables["w_menus_prices"].selectExpr("item_id", "true AS is_listed").distinct()
    )
    items = (
        _get_items(tables)
        .join(categories, "cat_id", "left")
        .join(bundle_items, "item_id", "left")
    )
    return items.selectExpr(
        "* EXCEPT (weighted, is_listed)",
        f"{item_class('weighted', 'is_listed')} AS item_class",
    )


def _get_items(tables: Tables) -> DataFrame:
    """Return the items, reading from the export while they are unedited because its nested child rows avoid joins."""
    exported_items = (
        tables.as_exported("menu_items") if isinstance(tables, Store) else None
    )
    return tables["items"] if exported_items is None else exported_items


def _get_named_items(tables: Tables) -> DataFrame:
    return _get_items(tables).withColumnsRenamed(
        {name.removeprefix("item_"): name for name in _ITEM_TEXTS}
    )


def _get_named_prices(tables: Tables) -> DataFrame:
    price_exprs = (
        f"{format_price('price')} AS item_price",
        "price_name AS item_price_name",
    )
    return expand_item_prices(tables, _get_named_items(tables)).selectExpr(
        "*", *price_exprs
    )


def _build_menu_structure(tables: Tables) -> DataFrame:
    menu_columns = ("mt_id", "mt_name", "menu_id", "menu_name", "menu_description")
    return join_category_hierarchy(tables).selectExpr(
        "cat_id",
        *menu_columns,
        "cat_name",
        "cat_description",
        "weight AS cat_weight",
        "lft",
    )


def _build_selections(tables: Tables) -> DataFrame:
    groups = tables["selection_groups"].selectExpr("selg_id", "name AS sg_name")
    selections = tables["selections"].selectExpr(
        "sel_id", "name AS sel_name", "description AS sel_description"
    )
    group_selections = (
        tables["selgs_sels"].join(groups, "selg_id").join(selections, "sel_id")
    )
    return group_selections.selectExpr(
        "selg_id", "sel_id", "sg_name", "sel_name", "sel_description"
    )


def _build_priced_items(tables: Tables) -> DataFrame:
    hierarchy_columns = (
        "mt_id",
        "mt_name",
        "menu_id",
        "menu_name",
        "cat_id",
        "cat_name",
    )
    regular_items = _get_named_prices(tables).join(
        join_category_hierarchy(tables).filter("weighted = 0"), "cat_id"
    )
    return regular_items.selectExpr(
        "item_id",
        "item_price",
        *hierarchy_columns,
        *_ITEM_TEXTS,
        "item_price_name",
        "price",
    )


def _build_course_choices(tables: Tables) -> DataFrame:
    custom_items = _get_named_items(tables).join(
        join_category_hierarchy(tables).filter("weighted = 1"), "cat_id"
    )
    return custom_items.selectExpr(
        "item_id",
        "menu_id",
        "menu_name",
        "cat_id",
        "cat_name",
        "weight",
        *_ITEM_TEXTS,
        "lft",
    )


def _build_bundle_prices(tables: Tables) -> DataFrame:
    menus = tables["menus"].selectExpr("menu_id", "name AS menu_name")
    bundles = (
        tables["w_menus_prices"]
        .join(menus, "menu_id")
        .join(_get_named_prices(tables), "item_id")
    )
    return bundles.selectExpr(
        "menu_id",
        "weight",
        "item_price",
        "menu_name",
        "item_id",
        *_ITEM_TEXTS,
        "item_price_name",
        "price",
    )


MENU_STRUCTURE = Listing(
    _build_menu_structure, ("mt_id", "menu_id", "lft", "cat_id"), hidden=("lft",)
)
SELECTIONS = Listing(_build_selections, ("selg_id", "sel_id"))
PRICED_ITEMS = Listing(_build_priced_items, ("item_id", "price"), hidden=("price",))
COURSE_CHOICES = Listing(
    _build_course_choices, ("menu_id", "weight", "lft", "item_id"), hidden=("lft",)
)
BUNDLE_PRICES = Listing(
    _build_bundle_prices, ("menu_id", "weight", "price"), hidden=("price",)
)
