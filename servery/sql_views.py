"""Named views for querying with Spark SQL."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from servery.catalog import views as catalog_views
from servery.model.dimensions import DIMENSIONS
from servery.model.tables import Tables
from servery.warehouse import dimension_views, fact_views


def _ordered_payments(tables: Tables) -> DataFrame:
    return fact_views.payments(tables).orderBy(
        "year", "month", "day", "session_status", "payment_method"
    )


_VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "vw_employees": catalog_views.employees,
    "vw_customers": catalog_views.customers,
    "vw_menu_structure": catalog_views.MENU_STRUCTURE.sorted,
    "vw_selections": catalog_views.SELECTIONS.sorted,
    "vw_items": catalog_views.PRICED_ITEMS.sorted,
    "vw_weighted_items": catalog_views.COURSE_CHOICES.sorted,
    "vw_weighted_menus_prices": catalog_views.BUNDLE_PRICES.sorted,
    "vw_item_sales": fact_views.item_sales,
    "vw_detailed_item_sales": fact_views.detailed_item_sales,
    "vw_payments": _ordered_payments,
}
_DIMENSION_VIEWS = {f"vw_{dimension.table}": dimension for dimension in DIMENSIONS}

VIEW_NAMES = (*_VIEWS, *_DIMENSION_VIEWS)


def register_view(
    tables: Tables, name: str, instant: datetime | None = None
) -> DataFrame:
    """Register one view as a temporary view and return it."""
    if name in _DIMENSION_VIEWS:
        dimension = _DIMENSION_VIEWS[name]
        view = dimension_views.as_of(tables, dimension, instant).withColumnRenamed(
            "member_id", dimension.foreign_key
        )
    else:
        view = _VIEWS[name](tables)
    view.createOrReplaceTempView(name)
    return view


def register_views(
    tables: Tables, names: Iterable[str] = VIEW_NAMES, instant: datetime | None = None
) -> None:
    """Register the views for `spark.sql`. Dimension views are as of `instant`, which defaults to now.

    The views read the current snapshot of the tables; register them again to see later commits.
    """
    for name in names:
        register_view(tables, name, instant)
