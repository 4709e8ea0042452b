"""Test the catalog edit jobs against a reference model that applies commands sequentially."""

import json
from decimal import Decimal
from functools import cache

import pytest

from servery import Store
from servery.catalog import families
from servery.catalog.call_order import CallOrderResolver
from servery.model.tables import COMMAND_COLUMNS, Table
from servery.plans import catalog_edits as jobs
from servery.sources.scratch import stage
from tests.support.catalog_model import (
    Catalog,
    CommandRejectedError,
    parameters,
    select_fields,
    reject_if,
    run_commands,
    find_violations,
)
from tests.support.datasets import plan_runs
from tests.support.rows import assert_same_rows, select_columns, rows_of, sorted_tuples


def rows_with_keys(table: dict, *key_columns: str) -> list[dict]:
    return [
        row | dict(zip(key_columns, key if len(key_columns) > 1 else [key]))
        for key, row in table.items()
    ]


def catalog_tables(catalog: Catalog) -> dict[str, list[dict]]:
    return {
        "persons": rows_with_keys(catalog.persons, "pers_id"),
        "menu_types": rows_with_keys(catalog.types, "mt_id"),
        "menus": rows_with_keys(catalog.menus, "menu_id"),
        "nested_categories": rows_with_keys(catalog.categories, "cat_id"),
        "items": rows_with_keys(catalog.items, "item_id"),
        "item_prices": rows_with_keys(catalog.prices, "item_id", "price"),
        "w_menus_prices": rows_with_keys(catalog.bundles, "menu_id", "weight"),
        "extra_items": rows_with_keys(catalog.extras, "exitem_id"),
        "selection_groups": rows_with_keys(catalog.groups, "selg_id"),
        "selections": rows_with_keys(catalog.selections, "sel_id"),
        "selgs_sels": rows_with_keys(catalog.group_links, "selg_id", "sel_id"),
        "items_selgs": rows_with_keys(catalog.item_groups, "item_id", "selg_id"),
        "items_eitems": rows_with_keys(catalog.item_extras, "item_id", "exitem_id"),
    }


def table(name: str):
    return lambda catalog: catalog_tables(catalog)[name]


def employees(catalog):
    employee_rows = [row for row in catalog.persons.values() if row["ptype"] == "E"]
    return [
        row | select_fields(catalog.jobs.get(row["job_id"], {}), job_title="name")
        for row in employee_rows
    ]


def menus(catalog):
    return [
        row | select_fields(catalog.types.get(row["mt_id"], {}), mt_name="name")
        for row in catalog.menus.values()
    ]


def items(catalog):
    return [
        row
        | {
            "price_count": len(catalog.prices_of(item_id)),
            "target": catalog.target(row.get("cat_id")),
        }
        for item_id, row in catalog.items.items()
    ]


def groups_and_selections(catalog):
    links = [
        link for link in catalog.group_links if link[1] in catalog.stored_selections
    ]
    return [
        row
        | {
            "kind": kind,
            "entry_id": entry_id,
            "links": sum(link[index] == entry_id for link in links),
        }
        for index, (kind, rows) in enumerate(
            (("selection_group", catalog.groups), ("selection", catalog.selections))
        )
        for entry_id, row in rows.items()
    ]


def selection_links(catalog):
    return [
        row
        | select_fields(catalog.groups[row["selg_id"]], selg_name="name")
        | select_fields(
            catalog.selections.get(row["sel_id"], {}),
            sel_name="name",
            sel_description="description",
        )
        for row in rows_with_keys(catalog.group_links, "selg_id", "sel_id")
    ]


def option_links(catalog):
    kinds = (
        ("extra_item", catalog.item_extras),
        ("selection_group", catalog.item_groups),
    )
    return [
        row | {"kind": kind}
        for kind, links in kinds
        for row in rows_with_keys(links, "item_id", "option_id")
    ]


# Maps each job to its command family in the model and a function that builds expected rows from that family's catalog.
ENTITY_JOBS = {
    jobs.manage_customers: ("customer", table("persons")),
    jobs.manage_employees: ("employee", employees),
    jobs.manage_menu_types: ("menu_type", table("menu_types")),
    jobs.manage_menus: ("menu", menus),
    jobs.manage_categories: ("nested_category", table("nested_categories")),
    jobs.manage_items: ("item", items),
    jobs.manage_item_prices: ("item_price", table("item_prices")),
    jobs.manage_weighted_menus: ("weighted_menu", table("w_menus_prices")),
    jobs.manage_extra_items: ("extra_item", table("extra_items")),
    jobs.manage_selections: ("selection", groups_and_selections),
    jobs.link_selections: ("group_link", selection_links),
    jobs.link_item_options: ("item_link", option_links),
}
FULL_BATCH_JOBS = {jobs.replay_edit_commands: True, jobs.apply_edit_commands: False}
RUNS = plan_runs(
    *FULL_BATCH_JOBS,
    *ENTITY_JOBS,
    jobs.assign_item_categories,
    jobs.check_edit_constraints,
    jobs.insert_with_generated_ids,
    jobs.cascade_deletes,
)


@cache
def model_of(dataset, in_call_order=False):
    return run_commands(
        Catalog(dataset.rows), dataset.rows("edit_commands"), in_call_order
    )


def test_validates_commands_against_column_constraints(runs, dataset):
    run = runs[dataset, jobs.check_edit_constraints]
    commands = dataset.rows("edit_commands")
    run.assert_returns(
        row | {"parameter": parameter, "rule": rule}
        for row in commands
        for parameter, rule in find_violations(row)
    )
    valid_df = run.store["passed_commands"]
    assert_same_rows(
        rows_of(valid_df),
        select_columns(
            (row for row in commands if not find_violations(row)), *valid_df.columns
        ),
    )


@pytest.mark.parametrize("job", ENTITY_JOBS)
def test_entity_job_matches_reference_model(runs, dataset, job):
    family, build_expected = ENTITY_JOBS[job]
    runs[dataset, job].assert_returns(
        build_expected(model_of(dataset)[1].get(family) or Catalog(dataset.rows))
    )


def test_category_reassignments_emit_change_events(runs, dataset):
    def get_decimal(event, field):
        return (
            Decimal(event["values"][field])
            if field in event.get("values", {})
            else None
        )

    runs[dataset, jobs.assign_item_categories].assert_returns(
        select_fields(command, "seq", "item_id")
        | select_fields(event, "action", target="targetDimension")
        | {
            "cat_id": get_decimal(event, "original_cat_id"),
            "menu_id": get_decimal(event, "original_menu_id"),
        }
        | {"price": get_decimal(event, "price")}
        for command in model_of(dataset)[0]
        if command["op"] in ("add_item_to_category", "remove_item_from_category")
        for event in command["emitted"]
    )


@pytest.mark.parametrize("job", FULL_BATCH_JOBS)
def test_reports_command_outcomes_and_stores_rejected_commands(runs, dataset, job):
    run, (outcomes, _) = runs[dataset, job], model_of(dataset, FULL_BATCH_JOBS[job])
    run.assert_returns(outcomes)
    rejected_df = run.store["refused_commands"]
    assert_same_rows(
        rows_of(rejected_df),
        select_columns(
            (row for row in outcomes if row["outcome"] != "ok"), *rejected_df.columns
        ),
    )


@pytest.mark.parametrize("job", FULL_BATCH_JOBS)
def test_appends_events_to_outbox_in_call_order(runs, dataset, job):
    outcomes, _ = model_of(dataset, FULL_BATCH_JOBS[job])
    outbox = sorted_tuples(
        runs[dataset, job].store.written("outbox"), "seq", "command_seq", "content"
    )
    expected = [
        (command["seq"], event) for command in outcomes for event in command["emitted"]
    ]
    assert [
        (command_seq, json.loads(content)) for _, command_seq, content in outbox
    ] == expected
    first_seq = max(row["seq"] for row in dataset.rows("change_log")) + 1
    assert [seq for seq, _, _ in outbox] == list(
        range(first_seq, first_seq + len(outbox))
    )


def test_call_order_replay_matches_sequential_execution(runs, dataset):
    store = runs[dataset, jobs.replay_edit_commands].store
    for name, expected in catalog_tables(model_of(dataset, True)[1]["all"]).items():
        assert_same_rows(
            rows_of(store[name]), select_columns(expected, *store[name].columns)
        )


def test_inserts_generate_sequential_ids_per_table(runs, dataset):
    insert_targets = {
        "insert_customer": ("pers_id", "persons"),
        "insert_employee": ("pers_id", "persons"),
        "insert_menu_type": ("mt_id", "types"),
        "insert_menu": ("menu_id", "menus"),
        "insert_nested_category": ("cat_id", "categories"),
        "insert_item": ("item_id", "items"),
        "insert_extra_item": ("exitem_id", "extras"),
        "insert_selection_group": ("selg_id", "groups"),
        "insert_selection": ("sel_id", "selections"),
    }
    stored = Catalog(dataset.rows)
    updated = Catalog(dataset.rows)
    expected = []
    for command in sorted(
        dataset.rows("edit_commands"), key=lambda command: command["seq"]
    ):
        if command["op"] not in insert_targets:
            continue
        id_column, table_attr = insert_targets[command["op"]]
        new_id = max([0, *getattr(updated, table_attr)]) + 1
        command = command | {id_column: new_id}
        try:
            reject_if(find_violations(command), "invalid")
            insert = getattr(stored, command["op"].removeprefix("insert_"))
            emitted = insert(
                "INSERT", parameters(command) | {"last_seq": command["seq"]}, stored
            )
        except CommandRejectedError as error:
            expected.append(
                command | {"outcome": error.args[0], "events": 0, "emitted": []}
            )
        else:
            getattr(updated, table_attr)[new_id] = getattr(stored, table_attr).pop(
                new_id
            )
            expected.append(
                command
                | {
                    "outcome": "ok",
                    "new_id": new_id,
                    "events": len(emitted),
                    "emitted": emitted,
                }
            )

    run = runs[dataset, jobs.insert_with_generated_ids]
    run.assert_returns(expected)
    outbox = sorted_tuples(run.store.written("outbox"), "seq", "content")
    assert [json.loads(content) for _, content in outbox] == [
        event for row in expected for event in row["emitted"]
    ]
    for name, table_attr in catalog_tables(updated).items():
        assert_same_rows(
            rows_of(run.store[name]),
            select_columns(table_attr, *run.store[name].columns),
        )


def test_cascade_deletes_remove_or_detach_dependent_rows(runs, dataset):
    keys = dict(
        menu="menu_id",
        nested_category="cat_id",
        item="item_id",
        selection_group="selg_id",
        selection="sel_id",
    )
    parent_tables = dict(
        zip(
            keys.values(),
            ["menus", "nested_categories", "items", "selection_groups", "selections"],
        )
    )
    stored = catalog_tables(Catalog(dataset.rows))
    store = runs[dataset, jobs.cascade_deletes].store
    deleted_ids = {
        key: {
            row[key]
            for row in dataset.rows("edit_commands")
            if row["op"] == f"delete_{entity}"
        }
        & {row[key] for row in stored[parent_tables[key]]}
        for entity, key in keys.items()
    }
    for name, rows in stored.items():
        delete_keys = [
            key for key, parent in parent_tables.items() if parent == name
        ] or list(parent_tables)
        remaining = [
            row
            for row in rows
            if not any(row.get(key) in deleted_ids[key] for key in delete_keys)
        ]
        expected = [
            (
                row | {"cat_id": None}
                if row.get("cat_id") in deleted_ids["cat_id"]
                else row
            )
            for row in remaining
        ]
        assert_same_rows(
            rows_of(store[name]), select_columns(expected, *store[name].columns)
        )


@pytest.mark.parametrize("refused", ["hirings", "dismissals"])
def test_rejections_in_long_manager_chain_converge_in_few_passes(smallest, refused):
    stored = Catalog(smallest.rows)
    ids = range(max(stored.persons) + 2, max(stored.persons) + 1002)
    # Synthetic employees, each reporting to the previous one.
    if refused == "hirings":
        # The first employee's manager does not exist, and one employee mid-chain has no manager.
        ops = [
            (op, n) for n in ids for op in ("insert", "update" if n % 2 else "insert")
        ]
        root_id = ids[700]
    else:
        # Attempt to delete the chain bottom-up while keeping the leaf employee.
        ops, root_id = [("insert", n) for n in ids] + [
            ("delete", n) for n in ids[-2::-1]
        ], ids[0]
    person = dict.fromkeys(COMMAND_COLUMNS) | dict.fromkeys(
        ["last_name", "first_name", "social_sec_num"], "x"
    )
    person |= {
        "email": "x@example.org",
        "salary": Decimal(1),
        "job_id": min(stored.jobs),
    }
    commands = [
        person
        | {
            "seq": seq,
            "op": f"{op}_employee",
            "pers_id": n,
            "manager_id": None if n == root_id else n - 1,
        }
        for seq, (op, n) in enumerate(ops)
    ]
    commands_df = smallest.spark.createDataFrame(commands, Table(COMMAND_COLUMNS).ddl)
    resolver = CallOrderResolver(
        smallest.new_store(), stage(commands_df.selectExpr("*", "false AS implied"))
    )
    outcomes = sorted_tuples(resolver.judge()[families.EMPLOYEES], "seq", "outcome")
    assert outcomes == [
        (row["seq"], row["outcome"])
        for row in run_commands(stored, commands, in_call_order=True)[0]
    ]
    assert resolver.passes <= 3


def test_rerun_creates_no_new_commit(runs, given):
    store = runs[given, jobs.apply_edit_commands].store
    jobs.apply_edit_commands(given.spark, given.folder, store.location)
    assert Store(given.spark, store.location).commit == store.commit
