"""Initial load: INSERT events that populate an empty warehouse from the full catalogue."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from servery.catalog import views
from servery.catalog.families.items import (
    BUNDLE_FIELDS,
    CUSTOM_ITEM_FIELDS,
    ITEM_FIELDS,
    ITEM_KEY,
)
from servery.catalog.families.menus import CATEGORY_FIELDS, MENU_FIELDS
from servery.catalog.families.options import (
    EXTRA_FIELDS,
    SELECTION_FIELDS,
    SELECTION_KEY,
)
from servery.catalog.families.people import CUSTOMER_FIELDS, EMPLOYEE_FIELDS
from servery.catalog.outbox import assign_sequence_numbers
from servery.functions.events import write_envelope, write_leaves
from servery.functions.sql import literal
from servery.model import dimensions
from servery.model.dimensions import COLUMN_TYPES, Dimension
from servery.model.tables import Tables
from servery.operators.joins import union_all
from servery.sources.scratch import scratch_scope
from servery.sources.store import Store


def publish_catalog(catalog: Tables, store: Store, published_at: datetime) -> None:
    """Append a catalogue's initial events to a store's change feed, parents before their children."""
    with scratch_scope(store.spark), store.transaction() as transaction:
        events = build_initial_events(catalog, published_at)
        order_by = ["turn", "id", "content"]
        transaction.append(
            "change_feed",
            assign_sequence_numbers(store, events, order_by, literal(published_at)),
        )


def build_initial_events(tables: Tables, published_at: datetime) -> DataFrame:
    """Build one INSERT event (`content`) per member, with its dimension's load order (`turn`) and its natural `id`."""
    return union_all(
        source_df.selectExpr(
            f"{dimensions.DIMENSIONS.index(dimension)} AS turn",
            f"{key[dimension.natural_id]} AS id",
            write_envelope(
                "'INSERT'",
                literal(dimension.name),
                write_leaves(key),
                write_leaves(values),
                published_at,
            )
            + " AS content",
        )
        for dimension, source_df, key, values in _get_dimension_sources(tables)
    )


def build_dimension_members(tables: Tables) -> dict[Dimension, DataFrame]:
    """Return each dimension's initial members, with one typed column per event field."""
    dfs_by_dimension: dict[Dimension, list[DataFrame]] = {}
    for dimension, source_df, key, values in _get_dimension_sources(tables):
        cast_exprs = [
            f"CAST({expr} AS {COLUMN_TYPES[name]}) AS {name}"
            for name, expr in {**key, **values}.items()
        ]
        dfs_by_dimension.setdefault(dimension, []).append(
            source_df.selectExpr(*cast_exprs)
        )
    return {dimension: union_all(dfs) for dimension, dfs in dfs_by_dimension.items()}


def _get_dimension_sources(
    tables: Tables,
) -> list[tuple[Dimension, DataFrame, Mapping[str, str], Mapping[str, str]]]:
    """Return the source mappings as (dimension, source rows, key expressions, value expressions)."""
    menus = tables["menus"].join(
        tables["menu_types"].selectExpr("mt_id", "name AS mt_name"), "mt_id"
    )
    items = views.classified_items(tables)
    item_prices = views.expand_item_prices(tables, items)
    bundle_menus = tables["w_menus_prices"].select("item_id", "menu_id").distinct()
    bundles = (
        item_prices.filter("item_class = 'bundle'")
        .drop("menu_id")
        .join(bundle_menus, "item_id")
    )
    selections = views.SELECTIONS.rows(tables).withColumnRenamed("sg_name", "selg_name")
    return [
        (dimensions.MENUS, menus, {"original_menu_id": "menu_id"}, MENU_FIELDS),
        (
            dimensions.CATEGORIES,
            tables["nested_categories"],
            {"original_cat_id": "cat_id"},
            CATEGORY_FIELDS,
        ),
        (
            dimensions.ITEMS,
            item_prices.filter("item_class = 'regular'"),
            ITEM_KEY,
            ITEM_FIELDS,
        ),
        (dimensions.ITEMS, bundles, ITEM_KEY, BUNDLE_FIELDS),
        (
            dimensions.CUSTOM_ITEMS,
            items.filter("item_class = 'custom'"),
            ITEM_KEY,
            CUSTOM_ITEM_FIELDS,
        ),
        (dimensions.SELECTIONS, selections, SELECTION_KEY, SELECTION_FIELDS),
        (
            dimensions.EXTRA_ITEMS,
            tables["extra_items"],
            {"original_exitem_id": "exitem_id"},
            EXTRA_FIELDS,
        ),
        (
            dimensions.EMPLOYEES,
            views.employees(tables),
            {"original_emp_id": "emp_id"},
            EMPLOYEE_FIELDS,
        ),
        (
            dimensions.CUSTOMERS,
            views.customers(tables),
            {"original_pers_id": "pers_id"},
            CUSTOMER_FIELDS,
        ),
    ]
