"""Compare the outbox, initial events and menu document against a pure-Python reference model."""

import json
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from servery import Store
from servery.catalog import menu_entries
from servery.catalog.menu_document import write_menu_document
from servery.catalog.outbox import forward, publish
from servery.plans import publishing as jobs
from servery.sources.inbox import CHANGE_FILES, read_files
from tests.support.catalog_model import PERSON_FIELDS, Catalog, event, select_fields
from tests.support.datasets import plan_runs
from tests.support.feed_model import parse_json_object
from tests.support.rows import sorted_tuples

PUBLISHED_AT = "2024.10.02 00:00:00"
ENTRY_JOBS = {
    jobs.export_selection_groups: ["SelectionGroupDefinitions"],
    jobs.export_items: ["ItemDefinitions"],
    jobs.export_menus_and_categories: ["CategoryDefinitions", "MenuDefinitions"],
    jobs.export_content_lists: [
        "MenuContentDefinition",
        "CategoryItemContentDefinition",
        "ItemSelectionGroupsDefinition",
    ],
}
RUNS = plan_runs(
    jobs.export_menu_document,
    jobs.initial_change_events,
    jobs.publish_changes,
    *ENTRY_JOBS,
)


def format_fields(fields: object) -> list[str]:
    pairs = sorted(fields.items()) if isinstance(fields, dict) else []
    return [f"{name}={'' if value is None else value}" for name, value in pairs]


def split_valid_outbox(dataset) -> tuple[list[dict], list[int]]:
    valid_entries, rejected_seqs = [], []
    for seq, row in sorted(
        {
            row["seq"]: row
            for row in dataset.rows("change_log")
            if row["stage"] == "outbox"
        }.items()
    ):
        content = parse_json_object(row["content"]) or {}
        if row["current_rowid"] is not None and content.get("action") in (
            "INSERT",
            "UPDATE",
            "DELETE",
        ):
            valid_entries.append(row | content)
        else:
            rejected_seqs.append(seq)
    return valid_entries, rejected_seqs


def test_outbox_is_published_as_net_changes(runs, dataset):
    valid_entries, rejected_seqs = split_valid_outbox(dataset)
    delete_counts = defaultdict(int)
    change_groups = defaultdict(list)
    for entry in valid_entries:
        changes = change_groups[
            entry["current_rowid"], delete_counts[entry["current_rowid"]]
        ]
        if entry["action"] != "INSERT" or not changes:
            changes.append(entry)
        delete_counts[entry["current_rowid"]] += entry["action"] == "DELETE"

    expected = []
    for changes in change_groups.values():
        first, last = changes[0], changes[-1]
        action = "DELETE" if last["action"] == "DELETE" else first["action"]
        values = {
            name: value
            for entry in changes
            for name, value in (entry.get("values") or {}).items()
        }
        if (first["action"], action) != ("INSERT", "DELETE"):
            expected.append(
                select_fields(
                    first, "current_rowid", first_seq="seq", target="targetDimension"
                )
                | select_fields(last, "filename", last_seq="seq")
                | {
                    "action": action,
                    "key_fields": format_fields(first.get("primaryKey")),
                    "published": PUBLISHED_AT,
                }
                | {"value_fields": [] if action == "DELETE" else format_fields(values)}
            )
    run = runs[dataset, jobs.publish_changes]
    run.assert_returns(expected)
    assert [
        seq for (seq,) in sorted_tuples(run.store["rejected_outbox"], "seq")
    ] == rejected_seqs
    for (content,) in sorted_tuples(run.store.written("change_feed"), "content"):
        assert ("values" in json.loads(content)) == (
            json.loads(content)["action"] != "DELETE"
        )


def test_publishing_is_idempotent(runs, given):
    store = runs[given, jobs.publish_changes].store
    jobs.publish_changes(given.spark, given.folder, store.location)
    assert store["outbox"].isEmpty()
    assert Store(given.spark, store.location).commit == store.commit


def test_published_events_are_forwarded_to_inbox_once(smallest, tmp_path):
    store = smallest.new_store()
    publish(store, datetime(2025, 1, 1))
    for _ in range(2):
        forward(store, str(tmp_path))
    delivered = sorted_tuples(
        read_files(store.spark, CHANGE_FILES, str(tmp_path)), "seq", "content"
    )
    assert (
        delivered == sorted_tuples(store.written("change_feed"), "seq", "content") != []
    )


def test_item_entries_reflect_price_changes(made_up_small):
    store = made_up_small.new_store()
    before = dict(sorted_tuples(menu_entries.items(store), "id", "entry"))
    item_id = next(
        key for key, entry in before.items() if "prices" in json.loads(entry)
    )
    with store.transaction() as transaction:
        transaction.replace(
            "item_prices", store["item_prices"].filter(f"item_id <> {item_id}")
        )
    after = dict(sorted_tuples(menu_entries.items(store), "id", "entry"))
    assert "prices" not in json.loads(after[item_id])
    assert after | {item_id: before[item_id]} == before


def initial_events(catalog: Catalog):
    def build_insert(target, key, values):
        return event("INSERT", target, key, values)

    for menu_id, row in catalog.menus.items():
        if row["mt_id"] in catalog.types:
            values = select_fields(
                row,
                menu_name="name",
                menu_description="description",
                original_mt_id="mt_id",
            )
            yield build_insert(
                "PROD_MENUS",
                {"original_menu_id": menu_id},
                values | {"mt_name": catalog.types[row["mt_id"]]["name"]},
            )
    for category_id, row in catalog.categories.items():
        values = select_fields(
            row, "name", "description", "lft", "rgt", original_menu_id="menu_id"
        )
        yield build_insert("PROD_CATEGORIES", {"original_cat_id": category_id}, values)
    for item_id, row in catalog.items.items():
        menu_id, weighted = catalog.place(row["cat_id"])
        placements = (
            [(row["cat_id"], menu_id)]
            if weighted in (0, 1)
            else [(-1, menu_id) for menu_id in catalog.menus_selling(item_id)]
        )
        for placement in placements:
            for price in [None] if weighted == 1 else catalog.prices_of(item_id):
                yield catalog.item_insert(item_id, *placement, price)
    for group_id, selection_id in catalog.group_links:
        if selection_id in catalog.selections:
            values = select_fields(
                catalog.selections[selection_id],
                sel_name="name",
                sel_description="description",
            )
            key = {"original_selg_id": group_id, "original_sel_id": selection_id}
            yield build_insert(
                "DIM_SELECTIONS",
                key,
                values | {"selg_name": catalog.groups[group_id]["name"]},
            )
    for extra_id, row in catalog.extras.items():
        yield build_insert(
            "DIM_EXTRA_ITEMS",
            {"original_exitem_id": extra_id},
            select_fields(row, "name", "price", "allergenes"),
        )
    for person_id, row in catalog.persons.items():
        if row["ptype"] == "C":
            yield build_insert(
                "DIM_CUSTOMERS",
                {"original_pers_id": person_id},
                select_fields(row, *PERSON_FIELDS, "email"),
            )
        elif row["ptype"] == "E" and row["job_id"] in catalog.jobs:
            values = select_fields(row, *PERSON_FIELDS, original_job_id="job_id") | {
                "job_title": catalog.jobs[row["job_id"]]["name"]
            }
            yield build_insert("DIM_EMPLOYEES", {"original_emp_id": person_id}, values)


def test_initial_events_cover_catalog_in_dependency_order(runs, dataset):
    run = runs[dataset, jobs.initial_change_events]
    run.assert_returns(
        {
            "target": insert["targetDimension"],
            "fields": format_fields(insert["primaryKey"] | insert["values"]),
        }
        for insert in initial_events(Catalog(dataset.rows))
    )
    events = [
        json.loads(content)
        for _, content in sorted_tuples(
            run.store.written("change_feed"), "seq", "content"
        )
    ]
    depths = [
        {"PROD_MENUS": 0, "PROD_CATEGORIES": 1}.get(insert["targetDimension"], 2)
        for insert in events
    ]
    assert depths == sorted(depths)
    assert {insert["timestamp"] for insert in events} == {PUBLISHED_AT}


def document_sections(catalog: Catalog) -> dict[str, dict[int, dict]]:
    def localize(value):
        return [{"language": "en", "value": value or ""}]

    def build_base_entry(entry_type, key, row):
        return {
            "type": entry_type,
            "id": key,
            "names": localize(row["name"]),
            "descriptions": localize(row["description"]),
        }

    def omit_empty(**fields):
        return {name: value for name, value in fields.items() if value}

    def build_group(key, row):
        selection_ids = sorted(set(row["sel_ids"] or []) & set(catalog.selections))
        contents = [
            build_base_entry("selection", sel_id, catalog.selections[sel_id])
            for sel_id in selection_ids
        ]
        return {
            "type": "selectionGroup",
            "id": key,
            "names": localize(row["name"]),
            "contents": contents,
        }

    def build_item(key, row):
        prices = [
            {"price": p["price"]}
            | omit_empty(names=p["price_name"] and localize(p["price_name"]))
            for p in catalog.prices_of(key)
        ]
        details = {
            "subtitles": localize(row["subtitle"]),
            "allergenes": row["allergenes"],
        }
        return build_base_entry("item", key, row) | details | omit_empty(prices=prices)

    def build_category(key, row):
        weight = omit_empty(weight=max(row["weight"], 0))
        return (
            build_base_entry("customizableCategory" if weight else "category", key, row)
            | weight
        )

    def build_menu(key, row):
        bundles = sorted(
            (bundle["item_id"], bundle["weight"]) for bundle in row["bundles"] or []
        )
        contents = omit_empty(
            contents=[{"id": item_id, "weight": weight} for item_id, weight in bundles]
        )
        return (
            build_base_entry(catalog.types[row["mt_id"]]["json_tag"], key, row)
            | contents
        )

    def get_child_ids(rows, foreign_key, parent_id):
        return sorted(key for key, row in rows.items() if row[foreign_key] == parent_id)

    return {
        "SelectionGroupDefinitions": {
            key: build_group(key, row) for key, row in catalog.groups.items()
        },
        "ItemDefinitions": {
            key: build_item(key, row) for key, row in catalog.items.items()
        },
        "CategoryDefinitions": {
            key: build_category(key, row) for key, row in catalog.categories.items()
        },
        "MenuDefinitions": {
            key: build_menu(key, row)
            for key, row in catalog.menus.items()
            if row["mt_id"] in catalog.types
        },
        "MenuContentDefinition": {
            key: {
                "menuID": key,
                "contents": get_child_ids(catalog.categories, "menu_id", key),
            }
            for key in catalog.menus
        },
        "CategoryItemContentDefinition": {
            key: {
                "categoryID": key,
                "contents": get_child_ids(catalog.items, "cat_id", key),
            }
            for key in catalog.categories
        },
        "ItemSelectionGroupsDefinition": {
            key: {
                "itemID": key,
                "contents": sorted(set(row["selg_ids"]) & set(catalog.groups)),
            }
            for key, row in catalog.items.items()
            if row["selg_ids"]
        },
    }


def repeated_columns(entry: dict) -> dict:
    """Return the flattened columns that the entry jobs output alongside each JSON entry."""

    def get_text(obj, field):
        return obj[field][0]["value"] if field in obj else ""

    columns = {
        name: get_text(entry, f"{name}s")
        for name in ("name", "subtitle", "description")
    }
    columns |= select_fields(
        entry, "allergenes", "weight", "contents", entry_type="type"
    )
    if "prices" in entry:
        columns["prices"] = [price["price"] for price in entry["prices"]]
        columns["price_names"] = [get_text(price, "names") for price in entry["prices"]]
    if "contents" in entry and "names" in entry:
        members = entry["contents"]
        columns["sel_ids"] = columns["bundle_ids"] = [
            member["id"] for member in members
        ]
        columns["bundle_weights"] = [member.get("weight") for member in members]
        columns["sel_names"] = [get_text(member, "names") for member in members]
        columns["sel_descriptions"] = [
            get_text(member, "descriptions") for member in members
        ]
    return columns


@pytest.mark.parametrize("job", ENTRY_JOBS)
def test_entries_match_reference_model(runs, dataset, job):
    run = runs[dataset, job]
    sections = document_sections(Catalog(dataset.rows))
    entries = {
        (name, key): entry
        for name in ENTRY_JOBS[job]
        for key, entry in sections[name].items()
    }
    parsed = {
        (row.get("section", *ENTRY_JOBS[job][:1]), row["id"]): parse_json_object(
            row["entry"]
        )
        for row in run.rows
    }
    assert parsed == entries
    expected = [
        {"section": name, "id": key} | repeated_columns(entry)
        for (name, key), entry in entries.items()
    ]
    run.assert_returns(expected, ignoring=("entry",))


def read_published_document(store: Store) -> list[dict]:
    (folder,) = store.folders("menu_document")
    part_files = sorted(Path(folder).glob("part-*"))
    return json.loads(
        b"".join(path.read_bytes() for path in part_files).decode("utf-8"),
        parse_float=Decimal,
    )


def test_document_part_files_concatenate_into_one_json_array(runs, dataset):
    run = runs[dataset, jobs.export_menu_document]
    sections = document_sections(Catalog(dataset.rows))
    meta = {
        "type": "META-INFO",
        "version": "2024.1",
        "creationDate": "2024-10-02 00:00:00",
    }
    meta |= {"acceptedLanguages": ["en"], "standardLanguage": "en"}
    body = [
        {"type": name, "contents": [entries[key] for key in sorted(entries)]}
        for name, entries in sections.items()
    ]
    assert read_published_document(run.store) == [meta, *body]

    contents = [
        {
            "section_no": section_no,
            "position": position,
            "section": name,
            "id": key,
            "entry_type": entry.get("type"),
        }
        | {"children": len(entry.get("contents") or entry.get("prices") or [])}
        for section_no, (name, entries) in enumerate(sections.items(), start=2)
        for position, (key, entry) in enumerate(sorted(entries.items()), start=1)
    ]
    run.assert_returns(
        [
            {"section_no": 1, "position": 1, "section": "META-INFO", "children": 0},
            *contents,
        ]
    )


def test_new_document_overwrites_previous_and_keeps_empty_sections(spark):
    store = Store(spark)
    for version in (1, 2):
        write_menu_document(store, version, datetime(2025, 1, 1))
    meta, *sections = read_published_document(store)
    assert meta["version"] == "2025.2"
    assert [section["contents"] for section in sections] == [[]] * 7
