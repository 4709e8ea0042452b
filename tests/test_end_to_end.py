"""End-to-end tests from the catalog to the warehouse, through the library API and the CLI."""

from collections import Counter, defaultdict
from datetime import datetime

from servery import Export, Store, register_views
from servery.cli import main
from servery.plans.audits import reconcile_catalog_with_warehouse
from servery.plans.publishing import bootstrap_warehouse, edits_to_warehouse
from servery.plans.sql import load_sql
from servery.sql_views import VIEW_NAMES
from tests.support.catalog_model import Catalog, run_commands
from tests.support.datasets import plan_runs
from tests.support.feed_model import FeedModel
from tests.support.rows import assert_same_rows, rows_of, sorted_tuples


def use_the_command_line(spark, location, store_dir):
    def run_cli(*args):
        main([*args, "--store", store_dir], spark)

    run_cli("install", "--export", location)
    run_cli("publish", "--net", "--at", "2024-10-02")
    run_cli("load", "--snapshots", f"{location}/session_snapshots.parquet")
    run_cli("menu", "--version", "3")
    run_cli("compact")
    run_cli(
        "report",
        "sample_lines_per_item",
        "--set",
        "size",
        "1",
        "--output",
        f"{store_dir}-sample",
    )
    run_cli(
        "sql",
        "SELECT year, max(month) AS month FROM vw_item_sales GROUP BY year",
        "--output",
        f"{store_dir}-months",
    )
    return spark.read.parquet(f"{store_dir}-months")


RUNS = plan_runs(
    edits_to_warehouse, use_the_command_line, bootstrap_warehouse, on=["smallest"]
)


def test_edits_propagate_to_dimensions_and_menu_document(runs, smallest):
    run = runs[smallest, edits_to_warehouse]
    commands, catalogs = run_commands(
        Catalog(smallest.rows), smallest.rows("edit_commands"), in_call_order=True
    )
    feed = FeedModel(
        smallest.rows("dim_versions"),
        [row | {"stage": "feed"} for row in rows_of(run.store["change_feed"])],
    )
    counts_by_command = defaultdict(lambda: {"applied": 0, "reached": 0})
    for event in feed.events:
        counts_by_command[event["command_seq"]]["applied"] += (
            event["outcome"] == "applied"
        )
        counts_by_command[event["command_seq"]]["reached"] += event["reached"]
    run.assert_returns(
        command | counts_by_command[command["seq"]] for command in commands
    )
    assert any(row["applied"] for row in run.rows)

    items = run.store["menu_document"].filter("""value LIKE '  {"type":"item",%'""")
    exported_ids = sorted_tuples(items, "bigint(get_json_object(value, '$.id'))")
    assert [item_id for (item_id,) in exported_ids] == sorted(catalogs["all"].items)


def test_bootstrapped_warehouse_reconciles_with_catalog(runs, smallest):
    run = runs[smallest, bootstrap_warehouse]
    export = Export(smallest.spark, smallest.folder)
    assert len({row["target"] for row in run.rows if row["outcome"] == "applied"}) == 8
    with run.store.transaction() as transaction:
        for name in (
            "items",
            "item_prices",
            "nested_categories",
            "menus",
            "menu_types",
            "w_menus_prices",
        ):
            transaction.replace(name, export[name])
    assert reconcile_catalog_with_warehouse(
        smallest.spark, run.store.location
    ).isEmpty()


def test_cli_loads_a_store_that_reports_can_query(runs, smallest):
    run = runs[smallest, use_the_command_line]
    assert {"year": 2024, "month": 9} in run.rows
    sample_counts = Counter(
        row["prod_items_id"]
        for row in rows_of(smallest.spark.read.parquet(f"{run.store.location}-sample"))
    )
    assert sample_counts == {
        item_id: 1
        for (item_id,) in sorted_tuples(run.store["item_sales_fact"], "prod_items_id")
    }


def test_all_views_can_be_queried_by_name(smallest):
    spark = smallest.spark.newSession()
    register_views(
        Store(spark, export=smallest.folder), instant=datetime(2024, 3, 1, 12)
    )
    assert len(VIEW_NAMES) == 18
    counts = spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS name, count(*) AS size FROM {name}"
            for name in VIEW_NAMES
        )
    )
    assert sorted_tuples(counts.filter("size = 0"), "name") == []

    menus = spark.sql("SELECT prod_menus_id AS member_id, menu_name FROM vw_prod_menus")
    assert_same_rows(
        rows_of(menus),
        smallest.sql(f"SELECT member_id, menu_name FROM ({load_sql('current_menus')})"),
    )
    sort_keys = [
        tuple(row)
        for row in spark.sql(
            "SELECT year, month, day, session_status, payment_method FROM vw_payments"
        ).collect()
    ]
    assert sort_keys == sorted(sort_keys)
