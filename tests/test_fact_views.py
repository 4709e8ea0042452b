"""Test the three fact views against hand-computed results on a small synthetic warehouse."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from servery import Export
from servery.plans.sales_reports import monthly_menu_revenue
from servery.sources.export import DATASETS
from servery.warehouse import fact_views
from tests.support.rows import sorted_tuples
from tests.support.worked import NEW_YEAR, make_details, keys, version

NOON = datetime(2024, 3, 1, 12)
APRIL = datetime(2024, 4, 1)
BEFORE_NOON = datetime(2024, 3, 1, 11, 59)


def menu_version(member_id, natural_id, menu_type_id, name, *period):
    natural_key = {"original_menu_id": natural_id, "original_mt_id": menu_type_id}
    return version("PROD_MENUS", member_id, *period, menu_name=name, **natural_key)


def item_version(member_id, menu_id, name, *period):
    return version(
        "PROD_ITEMS",
        member_id,
        *period,
        name=name,
        prod_cat_id=1,
        prod_menus_id=menu_id,
    )


def line(guid, item_id, sale_time, session=1, selection=None):
    sale = {
        "isf_guid": guid,
        "prod_items_id": item_id,
        "quantity_sold": 3,
        "price": Decimal("2.50"),
    }
    return sale | keys(sale_time, session) | {"details": make_details(selection)}


ROWS = {
    "dim_versions": [
        menu_version(1, 10, 1, "Lunch", NEW_YEAR, NOON),
        menu_version(1, 10, 1, "Lunch", NOON),
        menu_version(2, 20, 2, "Feast"),
        menu_version(3, 10, 2, "Lunch", NEW_YEAR, APRIL),
        menu_version(3, 10, 2, "Lunch set", APRIL),
        version("PROD_CATEGORIES", 1, name="Mains", prod_menus_id=1),
        item_version(1, 1, "Soup", NEW_YEAR, NOON),
        item_version(1, 1, "Broth", NOON),
        item_version(2, 2, "Platter"),
        item_version(3, 1, "Tea"),
        item_version(3, 1, "Tea", BEFORE_NOON, APRIL),
        item_version(3, 1, "Chai", NOON),
        item_version(4, 3, "Combo"),
        version("DIM_EMPLOYEES", 1, NEW_YEAR, APRIL, last_name="Old", first_name="Kim"),
        version("DIM_EMPLOYEES", 1, APRIL, last_name="New", first_name="Kim"),
        version("DIM_CUSTOMERS", -404, last_name="Unknown"),
        version("DIM_SELECTIONS", 1, NEW_YEAR, NOON, sel_name="Rice"),
        version("DIM_SELECTIONS", 2, NOON, sel_name="Pilaf"),
        version("PROD_CUSTOM_ITEMS", -1, name="None"),
        version("DIM_EXTRA_ITEMS", -1, name="None"),
    ],
    "dim_sessions": [{"dim_sessions_id": 1, "session_status": "P"}],
    "item_sales_fact": [
        line("before the boundary", 1, BEFORE_NOON, selection=1),
        line("on the boundary", 1, NOON, selection=2),
        line("both paths", 2, NOON, selection=1),
        line("equal overlap", 3, BEFORE_NOON),
        line("unequal overlap", 3, NOON),
        line("twins alike", 4, NOON),
        line("twins apart", 4, APRIL),
        line("too early", 1, datetime(2023, 12, 31, 23, 59)),
        line("no session", 1, NOON, session=2),
    ],
    "payment_fact": [
        {"pf_guid": guid, "price_paid": Decimal(9), "dim_payment_methods_id": method}
        | keys(NOON, session)
        for guid, method, session in [
            ("card", 2, 1),
            ("no method", 9, 1),
            ("no session", 1, 2),
        ]
    ],
}
EXPECTED_SALES = [
    ("before the boundary", "Lunch", "Soup"),
    ("both paths", "Feast", "Platter"),
    ("both paths", "Lunch", "Platter"),
    ("equal overlap", "Lunch", "Tea"),
    ("on the boundary", "Lunch", "Broth"),
    ("twins alike", "Lunch", "Combo"),
    ("twins apart", "Lunch", "Combo"),
    ("twins apart", "Lunch set", "Combo"),
    ("unequal overlap", "Lunch", "Chai"),
    ("unequal overlap", "Lunch", "Tea"),
]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, DATASETS[name].ddl).coalesce(1).write.parquet(
            f"{export_dir}/{name}.parquet"
        )
    return Export(spark, export_dir)


def test_sales_line_appears_once_per_distinct_set_of_names_valid_at_sale_time(tiny):
    columns = ("isf_guid", "menu_name", "item_name", "emp_name", "cust_name", "amount")
    sales = sorted_tuples(fact_views.item_sales(tiny), *columns)
    assert sales == [
        (*sale, "New Kim", "Unknown ", Decimal("7.50")) for sale in EXPECTED_SALES
    ]
    assert (
        sorted_tuples(
            fact_views.product_sales(tiny), "isf_guid", "menu_name", "item_name"
        )
        == EXPECTED_SALES
    )


def test_option_joins_only_to_the_version_valid_at_sale_time(tiny):
    options = sorted_tuples(
        fact_views.detailed_item_sales(tiny), "isf_guid", "sel_name", "extra_item_name"
    )
    assert options == [
        ("before the boundary", "Rice", "None"),
        ("on the boundary", "Pilaf", "None"),
    ]


def test_payments_require_matching_session_and_method_and_use_current_names(tiny):
    columns = (
        "pf_guid",
        "payment_method",
        "weekdayname",
        "session_status",
        "emp_name",
        "price_paid",
    )
    assert sorted_tuples(fact_views.payments(tiny), *columns) == [
        ("card", "VISA", "FRIDAY", "P", "New Kim", 9)
    ]


def test_monthly_revenue_scans_fact_table_twice_across_all_staged_steps(
    tiny, monkeypatch
):
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        captured_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    captured_dfs.append(monthly_menu_revenue(tiny.spark, tiny.folder))
    monkeypatch.undo()
    # Other tests' jobs run in the background, so keep only the DataFrames that read this export.
    report_dfs = [
        df
        for df in captured_dfs
        if any(tiny.folder in path for path in df.inputFiles())
    ]
    plans = "\n".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in report_dfs
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*dim_customers_id", plans)) == 2
