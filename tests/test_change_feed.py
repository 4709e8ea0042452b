"""Test the dimension jobs against a reference model that applies events sequentially."""

from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache

import pytest

from servery.model.dimensions import DIMENSIONS, SELECTIONS, ScdType
from servery.plans import dimension_upkeep as jobs
from servery.sources.store import Store
from servery.warehouse.change_feed import apply_feed
from servery.warehouse.dimension_views import all_versions
from tests.support.datasets import plan_runs
from tests.support.feed_model import BACKDATED_DIMENSION_KEYS, FeedModel, time_text
from tests.support.rows import assert_same_rows, select_columns, rows_of

DIMENSION_JOBS = {
    "PROD_ITEMS": jobs.maintain_items,
    "PROD_CUSTOM_ITEMS": jobs.maintain_custom_items,
    "PROD_CATEGORIES": jobs.maintain_categories,
    "PROD_MENUS": jobs.maintain_menus,
    "DIM_SELECTIONS": jobs.maintain_selections,
    "DIM_EXTRA_ITEMS": jobs.maintain_extra_items,
    "DIM_EMPLOYEES": jobs.maintain_employees,
    "DIM_CUSTOMERS": jobs.maintain_customers,
}


def apply_in_two_overlapping_batches(spark, location, store_dir):
    store = Store(spark, store_dir, export=location, buckets=5)
    feed_df = store["change_feed"]
    median_seq = feed_df.selectExpr("percentile_approx(seq, 0.5)").first()[0]
    apply_feed(store, feed_df.filter(f"seq <= {median_seq}"))
    apply_feed(store, feed_df)
    return store["change_outcomes"]


def rekey_after_the_dimensions_were_maintained(spark, location, store_dir):
    store = Store(spark, store_dir, export=location)
    median_seq = (
        store["change_feed"].selectExpr("percentile_approx(seq, 0.5)").first()[0]
    )
    apply_feed(
        store,
        store["change_feed"].filter(f"seq <= {median_seq}"),
        [SELECTIONS],
        move_facts=False,
    )
    jobs.maintain_selections(spark, location, store_dir)
    jobs.maintain_custom_items(spark, location, store_dir)
    return jobs.rekey_detail_facts(spark, location, store_dir)


FULL_FEED_JOBS = [apply_in_two_overlapping_batches, jobs.apply_change_feed]
REKEYING_JOBS = [rekey_after_the_dimensions_were_maintained, jobs.rekey_detail_facts]
RUNS = plan_runs(
    *FULL_FEED_JOBS, *REKEYING_JOBS, *DIMENSION_JOBS.values(), jobs.read_change_feed
)


@cache
def model_of(dataset) -> FeedModel:
    return FeedModel(dataset.rows("dim_versions"), dataset.rows("change_log"))


def group_by_member(rows: list[dict], last_stored_id: int) -> list[dict]:
    """Group versions by member, normalizing new member IDs since any value above the stored IDs is valid."""
    versions = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.get("from_date"), row.get("end_date"))
    ):
        versions[row["member_id"]].append(
            row | {"member_id": min(row["member_id"], last_stored_id + 1)}
        )
    return [{"versions": rows} for rows in versions.values()]


def expected_moves(dataset) -> list[dict]:
    model, key_updates = model_of(dataset), []
    for name, column in BACKDATED_DIMENSION_KEYS.items():
        split_versions = defaultdict(list)
        for row in model.versions[name]:
            root = row["root"]
            if (
                row["seq"] is not None
                and root
                and root is model.stored_latest[name][root["member_id"]]["root"]
            ):
                split_versions[root["member_id"]].append(row)
        for line in dataset.rows("item_sales_fact"):
            sold_at = datetime(2010, 1, 1) + timedelta(
                days=line["dim_date_id"] - 1, minutes=line["dim_time_id"] - 1
            )
            key_updates += [
                {
                    "isf_guid": line["isf_guid"],
                    "disf_guid": detail["disf_guid"],
                    "dimension": name,
                    "seq": row["seq"],
                }
                | {
                    "old_member_id": detail[column],
                    "from_date": time_text(row["from_date"]),
                }
                | {"name": row["sel_name" if name == "DIM_SELECTIONS" else "name"]}
                for detail in line["details"] or []
                for row in split_versions[detail[column]]
                if row["from_date"] <= sold_at < row["end_date"]
            ]
    return key_updates


def test_decodes_events_and_quarantines_invalid_ones(runs, dataset):
    run = runs[dataset, jobs.read_change_feed]
    events = model_of(dataset).events
    run.assert_returns(events)
    invalid = [
        event | {"reason": event["status"]}
        for event in events
        if event["status"] != "ok"
    ]
    assert_same_rows(
        rows_of(run.store["rejected_changes"]),
        select_columns(invalid, "seq", "filename", "content", "reason"),
    )

    valid = [
        event | event["key"] | event["values"]
        for event in events
        if event["status"] == "ok"
    ]
    decoded_df = run.store["decoded_changes"].select(
        "seq", "action", "target", "event_time", "name", "price", "birthdate"
    )
    assert_same_rows(rows_of(decoded_df), select_columns(valid, *decoded_df.columns))


@pytest.mark.parametrize("name", DIMENSION_JOBS)
def test_dimension_matches_reference_model(runs, dataset, name):
    run = runs[dataset, DIMENSION_JOBS[name]]
    model = model_of(dataset)
    expected = model.history(name)
    if name == "DIM_CUSTOMERS":
        expected = [
            row | {"last_seq": row["seq"]} for row in expected if row["is_latest"]
        ]
    last_stored_id = model.last_stored_id[name]
    assert_same_rows(
        group_by_member(run.rows, last_stored_id),
        group_by_member(select_columns(expected, *run.frame.columns), last_stored_id),
    )


@pytest.mark.parametrize("job", FULL_FEED_JOBS)
def test_reports_event_outcomes_and_quarantines_failures(runs, dataset, job):
    run = runs[dataset, job]
    events = model_of(dataset).events
    run.assert_returns(events)
    failed = [
        event | {"reason": event["outcome"]}
        for event in events
        if event["outcome"] != "applied"
    ]
    assert_same_rows(
        rows_of(run.store["rejected_changes"]),
        select_columns(failed, "seq", "filename", "content", "reason"),
    )


@pytest.mark.parametrize("job", FULL_FEED_JOBS)
def test_writes_all_dimensions_regardless_of_batch_boundaries(runs, dataset, job):
    columns = (
        "dimension",
        "seq",
        "from_date",
        "end_date",
        "name",
        "price",
        "sel_name",
        "menu_name",
        "job_title",
    )
    versions_df = (
        all_versions(runs[dataset, job].store)
        .filter("dimension <> 'DIM_CUSTOMERS'")
        .select(*columns)
    )
    expected = [
        row
        for row in model_of(dataset).all_versions()
        if row["dimension"] != "DIM_CUSTOMERS"
    ]
    assert_same_rows(rows_of(versions_df), select_columns(expected, *columns))


@pytest.mark.parametrize("job", FULL_FEED_JOBS)
def test_current_tables_contain_latest_version_per_member(runs, dataset, job):
    store = runs[dataset, job].store
    for dimension in DIMENSIONS:
        if dimension.history is ScdType.DURABLE_KEY:
            history = sorted(
                rows_of(store[dimension.versions_table]),
                key=lambda row: row["from_date"],
            )
            assert_same_rows(
                rows_of(store[dimension.table]),
                {row["member_id"]: row for row in history}.values(),
            )


@pytest.mark.parametrize("job", REKEYING_JOBS)
def test_rekeys_detail_facts_after_backdated_corrections(runs, dataset, job):
    run = runs[dataset, job]
    run.assert_returns(expected_moves(dataset), ignoring=("new_member_id",))

    new_ids = {
        (row["disf_guid"], BACKDATED_DIMENSION_KEYS[row["dimension"]]): row[
            "new_member_id"
        ]
        for row in run.rows
    }
    stored = [
        detail
        for line in dataset.rows("item_sales_fact")
        for detail in line["details"] or []
    ]
    expected = [
        {
            key: new_ids.get((detail["disf_guid"], key), value)
            for key, value in detail.items()
        }
        for detail in stored
    ]
    assert_same_rows(
        rows_of(run.store["detailed_item_sales_fact"].select(*stored[0])), expected
    )


def test_rerun_creates_no_new_commit(runs, given):
    store = runs[given, jobs.apply_change_feed].store
    jobs.apply_change_feed(given.spark, given.folder, store.location)
    jobs.rekey_detail_facts(given.spark, given.folder, store.location)
    assert Store(given.spark, store.location).commit == store.commit


def test_synthetic_feed_covers_every_outcome(made_up):
    outcomes = {event["outcome"] for event in model_of(made_up).events}
    assert outcomes == set(
        "unreadable bad_envelope bad_key bad_value no_parent duplicate applied late no_match".split()
    )
    assert expected_moves(made_up)
