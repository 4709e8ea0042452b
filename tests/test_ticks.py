"""Check that small incremental batches stay cheap regardless of warehouse size. All events and readings are synthetic."""

import re
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from servery import Store
from servery.functions.calendar import date_key
from servery.model.dimensions import EXTRA_ITEMS, MENUS, SELECTIONS
from servery.operators.periods import IS_OPEN
from servery.sources.store import FOLDERS_TO_MERGE
from servery.sources.upkeep import superseded_folders
from servery.warehouse.change_feed import apply_feed
from servery.warehouse.install import write_dimension
from servery.warehouse.loader import (
    load_documents,
    exclude_loaded_rows,
    retry_pending_lines,
    run_load,
)
from servery.warehouse.repointing import rekey_details
from servery.warehouse.sessions import track_sessions
from tests.support.events import (
    ACTIVE_SESSION_JSON,
    LINE_JSON_FIELDS,
    NEW_ITEM_EVENT,
    make_change_event,
    order,
    readings,
    make_feed_records,
)
from tests.support.rows import sorted_tuples


@pytest.mark.parametrize("by_feed", [True, False])
def test_pending_line_loads_once_after_session_is_registered(spark, by_feed):
    store = Store(spark)
    run_load(
        store,
        make_feed_records(spark, [NEW_ITEM_EVENT]),
        readings(spark, [("A", '{"Active": "True"}', order())]),
    )
    load_documents(
        store, readings(spark, [("A", ACTIVE_SESSION_JSON, None)], first_seq=2)
    )
    assert sorted_tuples(store["pending_lines"], "reason") == [("no_session",)]

    if by_feed:
        unrelated_event = make_change_event(
            2, "DELETE", EXTRA_ITEMS.name, {"original_exitem_id": "1"}
        )
        run_load(store, make_feed_records(spark, [unrelated_event], first_seq=2), None)
    else:
        retry_pending_lines(store)
    assert sorted_tuples(store["item_sales_fact"], "quantity_sold * price") == [(5,)]
    assert store["pending_lines"].isEmpty()
    commit = store.commit
    retry_pending_lines(store)
    assert store.commit == commit


@contextmanager
def unreadable(folders):
    """Temporarily corrupt the Parquet files in the given folders so that reading them fails."""
    original_bytes = {
        file: file.read_bytes()
        for folder in folders
        for file in folder.glob("*.parquet")
    }
    assert original_bytes
    for file in original_bytes:
        file.write_text("spoiled on purpose")
    yield
    for file, content in original_bytes.items():
        file.write_bytes(content)


@contextmanager
def only_buckets_of(store, **keys):
    """Temporarily corrupt each named table's buckets except the given key's, then assert they were not rewritten."""
    slices = (
        store.near(name, store.spark.sql(f"SELECT {key!r} AS id"))
        for name, key in keys.items()
    )
    other_folders = {
        table_slice.name: table_slice.other_folders for table_slice in slices
    }
    with unreadable(
        Path(store.location, name, folder)
        for name in other_folders
        for folder in other_folders[name]
    ):
        yield
    assert all(
        len(folders) > 3 and set(folders) <= set(store.files(name).folders)
        for name, folders in other_folders.items()
    )


def store_with_menus(spark, path):
    """Create a store with 60 menus, all of type 1 except the last. Member 0's natural key changed from 1 to 0."""
    store = Store(spark, str(path), buckets=6)
    versions_df = spark.sql("""
        SELECT id AS member_id, id AS original_menu_id, 1 + id DIV 59 AS original_mt_id, 'Old' AS menu_name,
               '2024-02-01' AS from_date, '2999-12-31' AS end_date FROM range(60)
        UNION ALL SELECT 0, 1, 1, 'Older', '2024-01-01', '2024-02-01'""")
    with store.transaction() as transaction:
        write_dimension(transaction, MENUS, versions_df)
    apply_feed(store, make_feed_records(spark, [None]))
    return store


def test_change_event_reads_and_rewrites_only_matching_bucket(spark, tmp_path):
    store = store_with_menus(spark, tmp_path)
    columns = ("member_id", "month(from_date)", "month(end_date)", "menu_name")
    rename_event = make_change_event(
        5, "UPDATE", MENUS.name, {"original_menu_id": "7"}, menu_name="New"
    )
    with only_buckets_of(store, prod_menus=7, prod_menus_history=7):
        apply_feed(store, make_feed_records(spark, [rename_event], first_seq=2))
    assert len(superseded_folders(store)) == 3

    # The delete drops the version entirely, so the member's previous version, with a different key, is current again.
    delete_event = make_change_event(2, "DELETE", MENUS.name, {"original_menu_id": "0"})
    folders_before = set(store.folders(MENUS.versions_table))
    apply_feed(
        store,
        make_feed_records(
            spark,
            [
                delete_event,
                make_change_event(6, "DELETE", MENUS.name, {"original_mt_id": "2"}),
            ],
            first_seq=3,
        ),
    )
    assert len(folders_before.intersection(store.folders(MENUS.versions_table))) >= 4

    expected_current = [(0, 1, 2, "Older"), (7, 5, 12, "New"), (59, 2, 6, "Old")]
    expected_current += [
        (member_id, 2, 12, "Old") for member_id in range(1, 59) if member_id != 7
    ]
    assert sorted_tuples(store[MENUS.table], *columns) == sorted(expected_current)
    assert sorted_tuples(store[MENUS.versions_table], *columns) == sorted(
        [*expected_current, (7, 2, 5, "Old")]
    )


def test_loading_a_reading_scans_one_bucket_of_sessions_and_pending_lines(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), buckets=6)
    paid_session_json = '{"Expires": "2024-06-02 00:00:00", "Active": "False"}'
    orders = {
        f"S{n}": order(LINE_JSON_FIELDS.replace("7", str(n))) for n in range(1, 41)
    }
    load_documents(
        store,
        readings(
            spark,
            [
                (guid, ACTIVE_SESSION_JSON, order_json)
                for guid, order_json in orders.items()
            ],
        ),
    )
    with only_buckets_of(store, dim_sessions="S1", pending_lines="S1"):
        load_documents(
            store,
            readings(spark, [("S1", paid_session_json, orders["S1"])], first_seq=41),
        )
    sessions = sorted_tuples(
        store["dim_sessions"], "dim_sessions_id", "session_guid", "session_status"
    )
    assert sessions == [(n, f"S{n}", "O" if n > 1 else "P") for n in range(1, 41)]

    folders_before = set(store.folders("pending_lines"))
    run_load(store, make_feed_records(spark, [NEW_ITEM_EVENT]), None)
    assert len(folders_before.difference(store.folders("pending_lines"))) == 1
    assert sorted_tuples(store["item_sales_fact"], "session_guid") == [("S7",)]
    pending_lines = sorted_tuples(store["pending_lines"], "item_key", "attempts")
    assert pending_lines == [(n, 2 if n == 1 else 1) for n in range(1, 41) if n != 7]


def test_bucket_count_grows_with_table_size(spark, monkeypatch):
    store = Store(spark)
    monkeypatch.setattr("servery.sources.store.FOLDER_BYTES", 20_000)
    track_sessions(
        store,
        readings(spark, [(f"S{n}", ACTIVE_SESSION_JSON, None) for n in range(1, 5001)]),
    )
    num_buckets = store.files("dim_sessions").buckets
    track_sessions(
        store,
        readings(
            spark,
            [("S1", ACTIVE_SESSION_JSON, None), ("S5001", ACTIVE_SESSION_JSON, None)],
            first_seq=5001,
        ),
    )
    assert store.files("dim_sessions").buckets == num_buckets > 2
    assert sorted_tuples(store["dim_sessions"], "dim_sessions_id", "session_guid") == [
        (n, f"S{n}") for n in range(1, 5002)
    ]


def test_correction_dated_after_all_sales_reads_no_fact_files(smallest, tmp_path):
    store = Store(smallest.spark, str(tmp_path), smallest.folder)
    with store.transaction() as transaction:
        transaction.replace(
            "detailed_item_sales_fact", store["detailed_item_sales_fact"]
        )
    for file in tmp_path.glob("detailed_item_sales_fact/*/*/*.parquet"):
        file.write_text("spoiled on purpose, so that reading it would fail")

    open_version = (
        store[SELECTIONS.table].filter(f"member_id >= 0 AND {IS_OPEN}").first()
    )
    update_event = make_change_event(
        12,
        "UPDATE",
        SELECTIONS.name,
        {"original_sel_id": str(open_version.original_sel_id)},
        sel_name="New",
    )
    apply_feed(store, make_feed_records(smallest.spark, [update_event]))
    assert sorted_tuples(store["change_outcomes"], "outcome") == [("applied",)]


def test_rekeying_prunes_month_partitions_between_corrections(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = "detailed_item_sales_fact"
    months_df = spark.range(1, 7).selectExpr(
        "make_date(2024, id, 1) AS sale_month", "1 AS dim_selections_id"
    )
    mid_month_sales_df = months_df.selectExpr(
        "*", f"{date_key('sale_month')} + 14 AS dim_date_id", "1 AS dim_time_id"
    )
    with store.transaction() as transaction:
        transaction.append(table, mid_month_sales_df)
    versions_df = spark.sql(
        """
        SELECT col1 AS member_id, col2::timestamp_ntz AS from_date, col3::timestamp_ntz AS end_date
        FROM VALUES (2L, '1999-01-01', '2024-01-20'), (3L, '2024-05-10', '2024-06-10')"""
    )
    splits_df = versions_df.selectExpr(
        f"'{SELECTIONS.name}' AS dimension", "1L AS old_id", "member_id AS new_id"
    )

    with unreadable(
        tmp_path.glob(f"{table}/*/sale_month=2024-0[234]-01")
    ), store.transaction() as transaction:
        rekey_details(transaction, store[table], splits_df, {SELECTIONS: versions_df})
    assert sorted_tuples(
        store[table], "month(sale_month)", "dim_selections_id"
    ) == list(enumerate([2, 1, 1, 1, 3, 1], 1))


def test_compaction_bounds_folder_count_and_deduplication_prunes_partitions(spark):
    def make_facts(*rows):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(rows)} AS facts(isf_guid, sale_month)"
        )

    store = Store(spark)
    num_batches = 2 * FOLDERS_TO_MERGE + 2
    for batch_id in range(num_batches):
        with store.transaction() as transaction:
            transaction.append(
                "item_sales_fact",
                make_facts(f"('{batch_id}', DATE '2024-0{6 if batch_id else 1}-01')"),
            )
            transaction.append(
                "tracked_readings",
                spark.range(batch_id, batch_id + 1, 1, 1).toDF("seq"),
            )
        assert (
            max(
                len(store.folders("item_sales_fact")),
                len(store.folders("tracked_readings")),
            )
            <= FOLDERS_TO_MERGE
        )
    for table, batch_id_expr in (
        ("item_sales_fact", "int(isf_guid)"),
        ("tracked_readings", "seq"),
    ):
        assert sorted_tuples(store[table], batch_id_expr) == [
            (batch_id,) for batch_id in range(num_batches)
        ]

    batch_df = make_facts("('5', DATE '2024-06-01')", "('old', DATE '1999-01-01')")
    new_rows_df = exclude_loaded_rows(store, batch_df, "item_sales_fact", "isf_guid")
    plan = new_rows_df._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*sale_month#\d+ = 2024-06-01\)]", plan)
    assert sorted_tuples(new_rows_df, "*") == [("old", date(1999, 1, 1))]
