"""Check the dimension sync against a row-by-row diff of the catalog's initial events and the current versions."""

import json
from collections import defaultdict

from servery.plans.publishing import initial_change_events, sync_dimensions_from_catalog
from servery.warehouse.dimension_views import all_versions
from tests.support.catalog_model import event
from tests.support.datasets import plan_runs
from tests.support.feed_model import OPEN_END, TARGETS, FeedModel, decode
from tests.support.rows import assert_same_rows, select_columns, rows_of, sorted_tuples

RUNS = plan_runs(sync_dimensions_from_catalog, initial_change_events)

PARENTS = {
    "original_menu_id": ("PROD_MENUS", "prod_menus_id"),
    "original_cat_id": ("PROD_CATEGORIES", "prod_cat_id"),
}


def serialize_fields(fields: dict) -> dict:
    """Serialize values in the change feed format, so equal values have the same representation."""
    return event("INSERT", "", fields, {})["primaryKey"]


def expected_sync_events(
    stored_model: FeedModel, initial_events: list[dict], target: str
) -> list[dict]:
    key_fields = TARGETS[target][0].split()
    value_fields = TARGETS[target][2].replace("*", "").split()
    source_by_key = {}
    current_by_key = defaultdict(list)
    sync_events = []
    source_rows = [
        evt["primaryKey"] | evt["values"]
        for evt in initial_events
        if evt["targetDimension"] == target
    ]
    for row in sorted(
        source_rows, key=lambda row: -int(row.get("original_menu_id") or 0)
    ):
        source_by_key[tuple(row[field] for field in key_fields)] = row
    is_customer = target == "DIM_CUSTOMERS"
    for row in (
        stored_model.latest(target).values()
        if is_customer
        else stored_model.versions[target]
    ):
        for field, (parent, foreign_key) in PARENTS.items():
            if field in value_fields:
                row = row | {
                    field: stored_model.stored_latest[parent]
                    .get(row[foreign_key], {})
                    .get(field)
                }
        key = tuple(serialize_fields(row)[field] for field in key_fields)
        if (
            row["member_id"] >= 0
            and (is_customer or row["end_date"] == OPEN_END)
            and "" not in key
        ):
            current_by_key[key].append(serialize_fields(row))

    for key in {*source_by_key, *current_by_key}:
        values = (
            {field: source_by_key[key][field] for field in value_fields}
            if key in source_by_key
            else {}
        )
        changed_fields = sorted(
            {
                field
                for row in current_by_key[key]
                for field in values
                if row[field] != values[field]
            }
        )
        action = (
            "INSERT" if not current_by_key[key] else "UPDATE" if values else "DELETE"
        )
        if (
            changed_fields
            or action == "INSERT"
            or (action == "DELETE" and not is_customer)
        ):
            envelope = event(action, target, dict(zip(key_fields, key)), values) | {
                "timestamp": "2024.10.02 00:00:00"
            }
            typed_key = decode(json.dumps(envelope | {"action": "DELETE"}))["key"]
            ids = {
                "natural_id": int(key[0]),
                "sel_id": typed_key.get("original_sel_id"),
                "price": typed_key.get("price"),
            }
            sync_events.append(
                ids
                | {
                    "differing": changed_fields,
                    "content": json.dumps(envelope),
                    "stage": "feed",
                }
            )
    return sync_events


def test_emits_events_for_exactly_the_out_of_sync_keys(runs, dataset):
    published = sorted_tuples(
        runs[dataset, initial_change_events].store.written("change_feed"), "content"
    )
    stored_model = FeedModel(dataset.rows("dim_versions"), [])
    initial_events = [json.loads(content) for (content,) in published]
    expected_events = [
        row
        for target in TARGETS
        for row in expected_sync_events(stored_model, initial_events, target)
    ]
    synced_model = FeedModel(
        dataset.rows("dim_versions"),
        [row | {"seq": seq} for seq, row in enumerate(expected_events)],
    )

    run = runs[dataset, sync_dimensions_from_catalog]
    run.assert_returns(synced_model.events)
    assert {row["action"] for row in run.rows} == {
        "INSERT",
        "UPDATE",
        "DELETE",
    } and run.store.commit.number == 1
    logged = sorted_tuples(run.store.written("change_feed"), "content")
    assert_same_rows(
        (json.loads(content) for (content,) in logged),
        (json.loads(row["content"]) for row in expected_events),
    )

    columns = (
        "dimension",
        "from_date",
        "end_date",
        "name",
        "price",
        "sel_name",
        "menu_name",
        "job_title",
    )
    actual_df = (
        all_versions(run.store).filter("dimension <> 'DIM_CUSTOMERS'").select(*columns)
    )
    expected_rows = [
        row
        for row in synced_model.all_versions()
        if row["dimension"] != "DIM_CUSTOMERS"
    ]
    assert_same_rows(rows_of(actual_df), select_columns(expected_rows, *columns))
