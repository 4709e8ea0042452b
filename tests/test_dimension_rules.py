"""Example-based tests of the dimension history rules, each using a few synthetic change events."""

from datetime import datetime
from decimal import Decimal

import pytest

from servery import Export, Store
from servery.cli import main
from servery.model.dimensions import EXTRA_ITEMS, ITEMS, MENUS, SELECTIONS
from servery.sources.scratch import stage
from servery.warehouse.change_feed import apply_feed
from servery.warehouse.decoding import decode_events, typed_events
from servery.warehouse.merging import merge_dimension, reserve_keys
from tests.support.events import make_change_event, make_feed_records
from tests.support.rows import assert_same_rows, rows_of, sorted_tuples

VALIDITY_MONTHS = (
    "month(from_date)",
    "IF(year(end_date) = 2999, NULL, month(end_date))",
)


def store_after_events(spark, *payloads: str) -> Store:
    store = Store(spark)
    apply_feed(store, make_feed_records(spark, list(payloads)))
    return store


def test_repeated_price_changes_keep_the_same_member_id(spark):
    def make_item_event(month, action, key_price=None, **values):
        return make_change_event(
            month,
            action,
            ITEMS.name,
            {"original_item_id": "7"} | ({"price": key_price} if key_price else {}),
            **values,
        )

    store = store_after_events(
        spark,
        make_item_event(1, "INSERT", "10", name="Soup", allergenes="0"),
        make_item_event(1, "INSERT", "18", name="Soup", allergenes="0"),
        make_item_event(2, "UPDATE", "10.00", price="12"),
        make_item_event(3, "UPDATE", "12", price="14"),
        make_item_event(4, "UPDATE", name="Soup"),
        make_item_event(5, "UPDATE", name="Broth"),
    )
    assert sorted_tuples(
        store[ITEMS.versions_table], "member_id", *VALIDITY_MONTHS, "price", "name"
    ) == [
        (1, 1, 2, 10, "Soup"),
        (1, 2, 3, 12, "Soup"),
        (1, 3, 5, 14, "Soup"),
        (1, 5, None, 14, "Broth"),
        (2, 1, 5, 18, "Soup"),
        (2, 5, None, 18, "Broth"),
    ]


def test_late_arriving_update_splits_only_the_version_valid_at_event_time(spark):
    natural_key = {"original_selg_id": "1", "original_sel_id": "2"}
    store = store_after_events(
        spark,
        make_change_event(
            1,
            "INSERT",
            SELECTIONS.name,
            natural_key,
            selg_name="Sides",
            sel_name="A",
            sel_description="x",
        ),
        make_change_event(3, "UPDATE", SELECTIONS.name, natural_key, sel_name="B"),
        make_change_event(5, "DELETE", SELECTIONS.name, {"original_selg_id": "1"}),
        make_change_event(
            2,
            "UPDATE",
            SELECTIONS.name,
            {"original_sel_id": "2"},
            sel_name="C",
            sel_description="",
        ),
    )
    assert sorted_tuples(
        store[SELECTIONS.table],
        *VALIDITY_MONTHS,
        "member_id",
        "sel_name",
        "sel_description",
    ) == [
        (1, 2, 1, "A", "x"),
        (2, 3, 3, "C", None),
        (3, 5, 2, "B", "x"),
    ]


def test_menu_type_event_matches_menus_reassigned_by_an_earlier_event(spark):
    store = store_after_events(
        spark,
        make_change_event(
            1,
            "INSERT",
            MENUS.name,
            {"original_menu_id": "1", "original_mt_id": "1"},
            menu_name="Day",
            mt_name="Old",
        ),
        make_change_event(
            2, "UPDATE", MENUS.name, {"original_mt_id": "1"}, original_mt_id="2"
        ),
        make_change_event(
            3, "UPDATE", MENUS.name, {"original_mt_id": "2"}, original_mt_id="3"
        ),
        make_change_event(
            4, "UPDATE", MENUS.name, {"original_mt_id": "3"}, mt_name="New"
        ),
        make_change_event(5, "DELETE", MENUS.name, {"original_mt_id": "1"}),
    )
    assert sorted_tuples(
        store[MENUS.table], *VALIDITY_MONTHS, "mt_name", "original_mt_id"
    ) == [(4, None, "New", 3)]


def test_surrogate_key_of_deleted_member_is_not_reused(spark):
    def make_menu_event(action, natural_id):
        return make_change_event(
            1,
            action,
            MENUS.name,
            {"original_menu_id": natural_id, "original_mt_id": "1"},
            menu_name="M",
            mt_name="T",
        )

    store = store_after_events(
        spark, make_menu_event("INSERT", "1"), make_menu_event("DELETE", "1")
    )
    apply_feed(
        store, make_feed_records(spark, [make_menu_event("INSERT", "2")], first_seq=3)
    )
    assert sorted_tuples(store[MENUS.table], "member_id", "original_menu_id") == [
        (2, 2)
    ]


def test_typed_events_distinguish_missing_fields_from_nulls(spark):
    update = make_change_event(
        1,
        "UPDATE",
        ITEMS.name,
        {"original_item_id": "7", "price": ".5"},
        subtitle="",
        allergenes="3",
    )
    (event,) = rows_of(
        typed_events(decode_events(make_feed_records(spark, [update])), ITEMS)
    )
    assert (
        event["key_price"],
        event["subtitle"],
        event["name"],
        event["allergenes"],
    ) == (Decimal("0.5"), None, None, 3)
    assert (sorted(event["named"]), event["event_time"]) == (
        ["allergenes", "subtitle"],
        datetime(2024, 1, 1),
    )


@pytest.mark.parametrize(
    ("dimension", "wave_size"), [(SELECTIONS, 3), (EXTRA_ITEMS, 10)]
)
def test_batched_merge_of_hot_key_matches_single_pass(made_up, dimension, wave_size):
    export = Export(made_up.spark, made_up.folder)
    events = reserve_keys(
        dimension,
        stage(typed_events(decode_events(export["change_feed"]), dimension)),
        2**41,
    )
    single_pass, batched = (
        merge_dimension(
            dimension, export[dimension.versions_table], events, 2**41, wave_size=size
        )
        for size in (10**6, wave_size)
    )
    assert len(batched.verdicts.inputFiles()) > len(single_pass.verdicts.inputFiles())
    assert_same_rows(rows_of(batched.versions), rows_of(single_pass.versions))
    assert_same_rows(rows_of(batched.verdicts), rows_of(single_pass.verdicts))


def test_event_files_are_ingested_exactly_once_in_filename_order(spark, tmp_path):
    landing_dir = tmp_path / "drop folder"
    key = {"original_exitem_id": "1"}
    landing_dir.mkdir()

    def load(**files: str) -> Store:
        for name, content in files.items():
            (landing_dir / f"{name}.json").write_text(content)
        main(
            ["load", "--store", str(tmp_path / "store"), "--events", str(landing_dir)],
            spark,
        )
        return Store(spark, str(tmp_path / "store"))

    assert load().commit.number == 0
    insert = make_change_event(
        1, "INSERT", EXTRA_ITEMS.name, key, name="Egg", price="1"
    ).replace(", ", ",\r\n")
    load(
        c=make_change_event(2, "UPDATE", EXTRA_ITEMS.name, key, name="Œuf"),
        b=insert,
        d="",
        e='{"cut',
    )
    store = load(**{"a +%1": make_change_event(3, "DELETE", EXTRA_ITEMS.name, key)})
    file_outcomes = store["handled_files"].join(store["change_outcomes"], "seq")
    assert sorted_tuples(file_outcomes, "seq", "filename", "delivery", "outcome") == [
        (1, "b", 1, "applied"),
        (2, "c", 1, "applied"),
        (3, "d", 1, "unreadable"),
        (4, "e", 1, "unreadable"),
        (5, "a +%1", 2, "applied"),
    ]
    assert sorted_tuples(store["rejected_changes"], "filename", "content") == [
        ("d", ""),
        ("e", '{"cut'),
    ]
    assert sorted_tuples(store[EXTRA_ITEMS.table], *VALIDITY_MONTHS, "name") == [
        (1, 2, "Egg"),
        (2, 3, "Œuf"),
    ]
    assert load().commit == store.commit
