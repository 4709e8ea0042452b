"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest

from servery import Export
from servery.operators.joins import lookup
from servery.operators.ordering import running_by_seq
from servery.operators.periods import join_valid_at
from servery.plans import sales_reports, staff_reports, visit_reports
from servery.sources.scratch import stage
from servery.sources.store import Store
from servery.warehouse.loader import append_sales


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled and very low skew thresholds."""
    session = spark.newSession()
    for name, value in {
        "spark.servery.hotKeyRows": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "2000",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize(
    ("job", "fact_scans"),
    [
        (sales_reports.monthly_menu_revenue, 1),
        (sales_reports.detailed_item_sales, 1),
        (staff_reports.sales_by_job_title, 1),
        (visit_reports.payment_cube, 1),
        # Reads staged per-minute aggregates instead of the fact table.
        (sales_reports.price_change_effect, 0),
        # One scan for the rows and a narrower one for the per-chunk totals of hot customer keys.
        (visit_reports.bonus_point_balances, 2),
    ],
)
def test_reports_avoid_redundant_fact_scans_and_stay_distributed(
    session, given, job, fact_scans
):
    plan = physical_plan(job(session, given.folder))
    assert len(re.findall(r"FileScan .*_fact\.parquet", plan)) == fact_scans
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|EvalPython", plan
    )


def test_report_prunes_unused_columns(session, given):
    plan = physical_plan(sales_reports.dim_time_with_sales(session, given.folder))
    assert (
        "ReadSchema: struct<quantity_sold:bigint,price:decimal(10,2),dim_time_id:int>"
        in plan
    )


def test_dimension_filter_is_pushed_down(session, given):
    assert "EqualTo(dimension,DIM_SELECTIONS)" in physical_plan(
        Export(session, given.folder)["dim_selections"]
    )


def test_month_filter_prunes_fact_partitions(session, given):
    export = Export(session, given.folder)
    store = Store(session)
    append_sales(
        store, export["item_sales_fact"], export["detailed_item_sales_fact"], "all"
    )
    plan = physical_plan(
        store["item_sales_fact"].filter("sale_month = DATE '2024-01-01'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*sale_month#\d+ = 2024-01-01", plan)


def test_sample_applies_group_limit_before_shuffle(session, given):
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(sales_reports.sample_lines_per_item(session, given.folder)),
    )


def test_skew_join_applies_to_each_join_between_aggregates(session):
    facts_df = session.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 1, id) AS key", "xxhash64(id) AS at"
    )
    counts_df = (
        session.range(40_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    )
    periods_df = stage(
        session.range(40_000).selectExpr(
            "id AS key", "-id AS from_date", "id * 1000 AS end_date"
        )
    )
    joined_df = join_valid_at(
        lookup(facts_df, counts_df, "key"), periods_df, ["key"], "at", "left"
    )
    result_df = joined_df.groupBy("key").max("count", "end_date")
    result_df.collect()
    assert physical_plan(result_df).count("SortMergeJoin(skew=true)") == 2


def test_running_total_shuffles_rows_by_chunk_and_only_totals_by_key(session):
    df = session.range(100).selectExpr(
        "id AS seq", "id % 2 AS key", "string(id) AS payload"
    )
    plan = physical_plan(running_by_seq(df, ["key"], total=("sum", "seq")))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(([^,]*),", plan)
    is_chunk_shuffle = [bool(re.fullmatch(r"_hash#\d+L", key)) for key in shuffle_keys]
    assert is_chunk_shuffle == [True, True, False, True]
    assert (
        "payload"
        not in plan.partition(f"Exchange hashpartitioning({shuffle_keys[1]}")[2]
    )


def test_running_total_without_hot_keys_shuffles_once(session):
    df = session.range(100).selectExpr("id AS seq", "id DIV 2 AS key")
    assert (
        physical_plan(running_by_seq(df, ["key"], total=("sum", "seq"))).count(
            "Exchange"
        )
        == 1
    )
