"""Denormalized fact views for order lines, their options and payments, with keys resolved to names."""

from pyspark.sql import DataFrame

from servery.concurrency import JobPool
from servery.functions.calendar import (
    FACT_DAY,
    FACT_MINUTE,
    calendar_columns,
    time_of_day_columns,
)
from servery.functions.sql import exprs, literals, translate
from servery.functions.text import full_name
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
from servery.model.members import PAYMENT_METHODS, REGULAR_MENU_TYPE, SET_MENU_TYPE
from servery.model.tables import Tables
from servery.operators.integrity import find_orphans
from servery.operators.joins import lookup, lookup_null_safe, union_all
from servery.operators.periods import LONG_HISTORY, join_valid_at, merge_periods
from servery.operators.sizing import find_hot_keys
from servery.sources.scratch import stage
from servery.warehouse.dimension_views import latest_members

AMOUNT = "quantity_sold * price"

_SALE_DATE_COLUMNS = (
    "year",
    "halfyear",
    "quarter",
    "month",
    "day",
    "week",
    "weekday",
    "weekdayname",
)
_PRODUCT_NAME_COLUMNS = {ITEMS: "item_name", CATEGORIES: "cat_name", MENUS: "menu_name"}
_OPTION_COLUMNS = {
    CUSTOM_ITEMS: {
        "custom_original_item_id": "original_item_id",
        "custom_item_name": "name",
    },
    SELECTIONS: {
        name: name
        for name in ("original_selg_id", "selg_name", "original_sel_id", "sel_name")
    },
    EXTRA_ITEMS: {
        "original_exitem_id": "original_exitem_id",
        "extra_item_name": "name",
    },
}


def item_sales(tables: Tables) -> DataFrame:
    """Return order lines with their menu, category and item names as of the minute of sale.

    Customers and employees have their current names. A line is dropped if its session, employee or customer
    is missing, or if no names were valid; otherwise it appears once per distinct set of valid names.
    """
    lines = _with_session_and_people(tables["item_sales_fact"], tables)
    return (
        _ProductLookup(tables)
        .as_sold(lines)
        .selectExpr(
            "isf_guid",
            *_SALE_DATE_COLUMNS,
            *time_of_day_columns(),
            "cust_name",
            "emp_name",
            "original_menu_id",
            "dim_sessions_id",
            "session_status",
            "menu_name",
            "original_cat_id",
            "cat_name",
            "original_item_id",
            "item_name",
            "quantity_sold",
            "amount",
        )
    )


def product_sales(tables: Tables) -> DataFrame:
    """Return the rows of `item_sales` without customer names, employee names or session status, for aggregation.

    Those three dimensions then only need an existence check. Instead of shuffling all facts for each join,
    the few orphaned keys are found in one pass over the key columns and filtered out.
    """
    lines = tables["item_sales_fact"]
    dim_keys = {
        d.foreign_key: tables[d.versions_table].select("member_id")
        for d in (CUSTOMERS, EMPLOYEES)
    }
    dim_keys["dim_sessions_id"] = tables["dim_sessions"].select("dim_sessions_id")
    referenced = lines.selectExpr(
        f"posexplode(array({', '.join(dim_keys)})) AS (kind, id)"
    )
    existing = union_all(
        ids.toDF("id").selectExpr(f"{kind} AS kind", "id")
        for kind, ids in enumerate(dim_keys.values())
    )
    with JobPool(lines.sparkSession) as pool:
        orphans = pool.submit(stage, find_orphans(referenced, existing, ["kind", "id"]))
        products = _ProductLookup(tables)
    for kind, key in enumerate(dim_keys):
        lines = lookup(
            lines,
            orphans.result().filter(f"kind = {kind}").selectExpr(f"id AS {key}"),
            key,
            "left_anti",
        )
    return products.as_sold(lines)


class _ProductLookup:
    """Point-in-time lookup of item, category and menu names along each item's paths to a menu.

    Versions with the same name are merged, so a line matches each name once and needs no `distinct`. The three
    histories are joined to the lines one at a time, without building a table of items by menu version.
    """

    def __init__(self, tables: Tables):
        self._tables = tables
        ids = union_all(
            tables[dimension.versions_table].select("member_id")
            for dimension in _PRODUCT_NAME_COLUMNS
        )
        regular, set_menus = (
            _menus_of_type(tables, menu_type)
            for menu_type in (REGULAR_MENU_TYPE, SET_MENU_TYPE)
        )
        with JobPool(ids.sparkSession) as pool:
            no_shared_ids = pool.submit(
                lookup_null_safe(
                    regular, set_menus, ["original_menu_id"], "left_semi"
                ).isEmpty
            )
            self._hot = find_hot_keys(ids, ["member_id"])
        self._has_twins = not no_shared_ids.result()

    def as_sold(self, lines: DataFrame) -> DataFrame:
        sales = lines.selectExpr("*", f"{FACT_MINUTE} AS sold_at")
        for dimension in _PRODUCT_NAME_COLUMNS:
            periods = self._periods(dimension)
            if dimension is ITEMS:
                periods = periods.join(_menu_paths(self._tables), ITEMS.foreign_key)
            sales = self._join(sales, periods, [dimension.foreign_key], "inner")
        if self._has_twins:
            # Wrap the name in an array to make the join key null-safe.
            name_key = "array(menu_name) AS twin_name"
            menu_periods = self._periods(MENUS).selectExpr(
                "prod_menus_id AS twin", name_key, "from_date", "end_date"
            )
            sales = self._join(
                sales.selectExpr("*", name_key),
                menu_periods,
                ["twin", "twin_name"],
                "left_anti",
            )
        amount = f"CAST({AMOUNT} AS decimal(38, 2)) AS amount"
        return sales.selectExpr(
            "*", *calendar_columns(FACT_DAY, *_SALE_DATE_COLUMNS), amount
        )

    def _periods(self, dimension: Dimension) -> DataFrame:
        name_column = _PRODUCT_NAME_COLUMNS[dimension]
        versions = self._tables[dimension.versions_table].withColumnRenamed(
            dimension.label, name_column
        )
        merged = merge_periods(versions, ["member_id", name_column], self._hot)
        return merged.withColumnRenamed("member_id", dimension.foreign_key)

    def _join(
        self, sales: DataFrame, periods: DataFrame, join_keys: list[str], how: str
    ) -> DataFrame:
        long_history = LONG_HISTORY if self._hot.busiest > LONG_HISTORY else None
        joined = join_valid_at(
            sales, periods, join_keys, "sold_at", how, long_history=long_history
        )
        return joined.drop("from_date", "end_date")


def _menus_of_type(tables: Tables, menu_type: int) -> DataFrame:
    return (
        latest_members(tables, MENUS)
        .filter(f"original_mt_id = {menu_type}")
        .select("member_id", "original_menu_id")
    )


def _menu_paths(tables: Tables) -> DataFrame:
    """Map items to regular menus through their category, and bundle items directly to set menus.

    If both paths lead to the same catalogue menu, the set menu row references the regular menu in `twin`,
    so that duplicate sales rows can be removed.
    """
    items = latest_members(tables, ITEMS).selectExpr(
        "member_id AS prod_items_id",
        "original_item_id",
        "prod_cat_id",
        "prod_menus_id AS own_menu",
    )
    categories = latest_members(tables, CATEGORIES).selectExpr(
        "member_id AS prod_cat_id", "original_cat_id", "prod_menus_id AS category_menu"
    )
    joined = lookup(items, categories, "prod_cat_id", "inner")
    for key, menu_type in (
        ("category_menu", REGULAR_MENU_TYPE),
        ("own_menu", SET_MENU_TYPE),
    ):
        menu_struct = (
            f"struct(member_id AS prod_menus_id, original_menu_id) AS by_{key}"
        )
        joined = lookup(
            joined,
            _menus_of_type(tables, menu_type).selectExpr(
                f"member_id AS {key}", menu_struct
            ),
            key,
        )
    is_duplicate_path = (
        "way = 1 AND menu.original_menu_id <=> by_category_menu.original_menu_id"
    )
    paths = joined.selectExpr(
        "*", "posexplode(array(by_category_menu, by_own_menu)) AS (way, menu)"
    )
    return paths.filter("menu IS NOT NULL").selectExpr(
        "prod_items_id",
        "original_item_id",
        "prod_cat_id",
        "original_cat_id",
        "menu.*",
        f"IF({is_duplicate_path}, by_category_menu.prod_menus_id, NULL) AS twin",
    )


def chosen_options(tables: Tables) -> DataFrame:
    """Return the detail facts whose course, selection and extra were all valid at the time of sale, with their names."""
    details = tables["detailed_item_sales_fact"].selectExpr(
        "*", f"{FACT_MINUTE} AS sold_at"
    )
    for dimension, columns in _OPTION_COLUMNS.items():
        key = dimension.foreign_key
        versions = tables[dimension.versions_table].selectExpr(
            f"member_id AS {key}",
            "from_date",
            "end_date",
            *(f"{source} AS {name}" for name, source in columns.items()),
        )
        details = join_valid_at(
            details, versions, [key], "sold_at", long_history=None
        ).drop("from_date", "end_date")
    return details


def detailed_item_sales(tables: Tables) -> DataFrame:
    """Return each option chosen on an order line, with its names as of the time of sale."""
    option_columns = [name for columns in _OPTION_COLUMNS.values() for name in columns]
    return chosen_options(tables).select("isf_guid", "disf_guid", *option_columns)


def payments(tables: Tables) -> DataFrame:
    """Return each payment with its date, session status, method, and current customer and employee names."""
    valid_payments = tables["payment_fact"].filter(
        f"dim_payment_methods_id IN ({literals(PAYMENT_METHODS)})"
    )
    date_columns = (
        "year",
        "halfyear",
        "quarter",
        "month",
        "monthname",
        "week",
        "weekday",
        "weekdayname",
        "day",
    )
    return _with_session_and_people(valid_payments, tables).selectExpr(
        "pf_guid",
        *calendar_columns(FACT_DAY, *date_columns),
        "dim_sessions_id",
        "session_status",
        "price_paid",
        "try_cast(bonus_points AS decimal(18, 4)) AS bonus_points",
        "discount",
        f"{translate('dim_payment_methods_id', PAYMENT_METHODS)} AS payment_method",
        "emp_name",
        "cust_name",
    )


def revenue_by(tables: Tables, key: str) -> DataFrame:
    """Aggregate order line count and revenue by a fact key."""
    return (
        tables["item_sales_fact"]
        .groupBy(key)
        .agg(*exprs("count(*) AS lines", f"sum({AMOUNT}) AS revenue"))
    )


def _with_session_and_people(facts: DataFrame, tables: Tables) -> DataFrame:
    facts = facts.join(
        tables["dim_sessions"].select("dim_sessions_id", "session_status"),
        "dim_sessions_id",
    )
    for dimension, alias in ((CUSTOMERS, "cust_name"), (EMPLOYEES, "emp_name")):
        key = dimension.foreign_key
        names = latest_members(tables, dimension).selectExpr(
            f"member_id AS {key}", f"{full_name()} AS {alias}"
        )
        facts = lookup(facts, names, key, "inner")
    return facts
