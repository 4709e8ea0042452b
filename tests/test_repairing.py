"""Compare the warehouse repair against a row-by-row reference implementation."""

import shutil
from collections import defaultdict
from copy import deepcopy
from functools import cache
from itertools import pairwise

import pytest

from servery import Store
from servery.model.dimensions import DIMENSIONS
from servery.model.members import RESERVED_MEMBERS
from servery.plans.dimension_upkeep import repair_warehouse
from servery.warehouse import repairing
from tests.support.datasets import plan_runs
from tests.support.feed_model import time_text
from tests.support.rows import assert_same_rows, select_columns, rows_of, sorted_tuples

RUNS = plan_runs(repair_warehouse)


@cache
def mended(dataset):
    """Return the expected repair log and the repaired rows of each table."""
    log = []
    tables = defaultdict(list)
    versions = deepcopy(dataset.rows("dim_versions"))
    valid_keys = {"dim_payment_methods_id": {1, 2, 3, -404}}
    valid_keys["dim_sessions_id"] = {
        -404,
        *(row["dim_sessions_id"] for row in dataset.rows("dim_sessions")),
    }
    for dimension in DIMENSIONS:
        dimension_rows = tables[dimension.versions_table] = [
            row for row in versions if row["dimension"] == dimension.name
        ]
        valid_keys[dimension.foreign_key] = {
            *RESERVED_MEMBERS[dimension],
            *(row["member_id"] for row in dimension_rows),
        }

    def update_and_log(row, row_ref, action, column, value, formatter=str):
        values = {"old_value": formatter(row[column]), "new_value": formatter(value)}
        log.append(row_ref | {"action": action, "column_name": column} | values)
        row[column] = value

    def repair_foreign_keys(row, **row_ref):
        for column in valid_keys.keys() & row.keys():
            if row[column] is not None and row[column] not in valid_keys[column]:
                update_and_log(row, row_ref, "repointed", column, -404)

    for table, guid_column in (
        ("item_sales_fact", "isf_guid"),
        ("payment_fact", "pf_guid"),
    ):
        first_load_times = {}
        for row in sorted(
            deepcopy(dataset.rows(table)), key=lambda row: row["load_timestamp"]
        ):
            details = row.pop("details", None) or []
            dedup_key = tuple(
                value
                for name, value in row.items()
                if name not in (guid_column, "load_timestamp")
            )
            first_load_time = first_load_times.setdefault(
                dedup_key, row["load_timestamp"]
            )
            prefix = "removed_" if first_load_time < row["load_timestamp"] else ""
            if prefix:
                log.append(
                    {"source": table, "row_id": row[guid_column], "action": "removed"}
                )
            else:
                repair_foreign_keys(row, source=table, row_id=row[guid_column])
                for detail in details:
                    repair_foreign_keys(
                        detail, source="details", row_id=detail["disf_guid"]
                    )
            tables[prefix + table].append(row)
            tables[prefix + "detailed_item_sales_fact"] += [
                row | detail for detail in details
            ]

    versions.sort(
        key=lambda row: (row["dimension"], row["member_id"], row["from_date"])
    )
    for row, next_row in pairwise([*versions, {}]):
        row_ref = {
            "source": row["dimension"],
            "row_id": str(row["member_id"]),
            "from_date": time_text(row["from_date"]),
        }
        repair_foreign_keys(row, **row_ref)
        is_same_member = all(
            row[name] == next_row.get(name) for name in ("dimension", "member_id")
        )
        if is_same_member and row["end_date"] > next_row["from_date"]:
            update_and_log(
                row, row_ref, "shortened", "end_date", next_row["from_date"], time_text
            )
    return log, tables


def test_every_change_is_logged(runs, dataset):
    log, _ = mended(dataset)
    runs[dataset, repair_warehouse].assert_returns(log)
    assert {row["action"] for row in log} == {"removed", "repointed", "shortened"}


def test_writes_repaired_tables_and_archives_removed_facts_intact(runs, dataset):
    store = runs[dataset, repair_warehouse].store
    for name, expected in mended(dataset)[1].items():
        columns = [
            column
            for column in store[name].columns
            if all(column in row for row in expected[:1])
        ]
        member_ids = {row.get("member_id") for row in expected}
        actual = [
            row
            for row in rows_of(store[name].select(columns))
            if row.get("member_id") in member_ids
        ]
        assert_same_rows(actual, select_columns(expected, *columns))


def test_repair_is_idempotent_and_removed_line_can_be_restored(runs, given, tmp_path):
    store = runs[given, repair_warehouse].store
    repairing.repair(store)
    assert Store(given.spark, store.location).commit.number == 1

    store_copy = Store(
        given.spark, str(shutil.copytree(store.location, tmp_path / "copy"))
    )
    guid = mended(given)[1]["removed_detailed_item_sales_fact"][0]["isf_guid"]
    repairing.restore_facts(store_copy, given.spark.sql(f"SELECT '{guid}'"))
    for table in ("item_sales_fact", "detailed_item_sales_fact"):
        restored, removed, still_archived = (
            sorted_tuples(df.filter(f"isf_guid = '{guid}'"), "*")
            for df in (
                store_copy[table],
                store[f"removed_{table}"],
                store_copy[f"removed_{table}"],
            )
        )
        assert restored == removed != still_archived == []


def test_repair_is_not_committed_if_integrity_violations_remain(spark, monkeypatch):
    store = Store(spark)
    with store.transaction() as transaction:
        payment_sql = "SELECT 'A' AS pf_guid, 7 AS dim_customers_id, DATE '2024-01-01' AS sale_month"
        transaction.append("payment_fact", spark.sql(payment_sql))
    monkeypatch.setattr(repairing, "UNKNOWN", -405)
    with pytest.raises(repairing.WarehouseIntegrityError):
        repairing.repair(store)
    assert Store(spark, store.location).commit.number == 1
