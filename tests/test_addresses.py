"""Test country and address loading against hand-computed results and a row-by-row model. Inline data is synthetic."""

from collections import Counter

from servery import Store
from servery.plans.catalog_edits import load_employee_addresses
from tests.support.made_up import write_export
from tests.support.rows import assert_same_rows, select_columns, rows_of, sorted_tuples

MAX_LENGTHS = {
    "iso": 2,
    "iso3": 3,
    "address_zip": 20,
    "address_number": 30,
    "name": 100,
    "address_street": 200,
}
MAX_LENGTHS |= dict.fromkeys(["nicename", "address_city", "address_region"], 150)


def judged(rows, key_columns, extra_checks):
    row_counts = Counter(
        tuple((name, None if value == "" else value) for name, value in row.items())
        for row in rows
    )
    key_counts = Counter(
        tuple(dict(row)[name] for name in key_columns) for row in row_counts
    )
    for values, count in row_counts.items():
        row = dict(values)
        key = tuple(row[name] for name in key_columns)
        violations = extra_checks(row) | {
            "duplicate": None not in key and key_counts[key] > 1,
            "length": any(
                len(row.get(name) or "") > limit for name, limit in MAX_LENGTHS.items()
            ),
        }
        yield row | {
            "id": key[0],
            "copies": count,
            "faults": sorted(name for name in violations if violations[name]),
        }


def test_reports_violations_per_row_and_loads_only_valid_rows(given, tmp_path):
    countries = list(judged(given.rows("countries"), ["country_id"], lambda row: {}))
    country_names = {
        row["id"]: row["nicename"] for row in countries if not row["faults"]
    }
    employee_ids = {
        row["pers_id"] for row in given.rows("persons") if row["job_id"] is not None
    }

    def check_address(row):
        return {
            "no_country": row["country_id"] not in {None, *country_names},
            "no_employee": row["emp_id"] not in {None, *employee_ids},
            "required": None
            in (
                row["emp_id"],
                row["address_street"],
                row["address_city"],
                row["country_id"],
            ),
        }

    addresses = list(
        judged(given.rows("addresses"), ["address_id", "emp_id"], check_address)
    )
    expected = [
        row | {"source": "countries", "label": row["nicename"]} for row in countries
    ]
    for row in addresses:
        country = None if row["faults"] else country_names[row["country_id"]]
        expected.append(
            row
            | {
                "source": "addresses",
                "label": row["address_street"],
                "country": country,
            }
        )

    result_df = load_employee_addresses(given.spark, given.folder, str(tmp_path))
    assert_same_rows(rows_of(result_df), select_columns(expected, *result_df.columns))
    store = Store(given.spark, str(tmp_path))
    for name, rows in (("countries", countries), ("addresses", addresses)):
        for table_df, is_rejected in (
            (store[name], False),
            (store[f"rejected_{name}"], True),
        ):
            expected_rows = [row for row in rows if bool(row["faults"]) == is_rejected]
            assert_same_rows(
                rows_of(table_df), select_columns(expected_rows, *table_df.columns)
            )


def test_load_handles_edge_cases_and_is_idempotent(spark, tmp_path):
    base_address = {
        "emp_id": 1,
        "address_street": "Mill Lane",
        "address_city": " ",
        "country_id": 1,
    }
    datasets = {
        "persons": [
            {"pers_id": 1, "ptype": "C", "job_id": 5},
            {"pers_id": 2, "ptype": "E"},
        ],
        "countries": [
            {"country_id": 1, "iso": "🌍🌍", "nicename": "Atlantis", "iso3": ""},
            {"country_id": 1, "iso": "🌍🌍", "nicename": "Atlantis"},
            {"country_id": 2, "iso": "MU ", "nicename": "Mu"},
            {"country_id": 2, "nicename": "mu"},
        ],
        "addresses": [
            base_address | {"address_id": 1},
            base_address | {"address_id": 1, "emp_id": 2, "country_id": 2},
            base_address | {"address_id": 3, "emp_id": None},
            base_address | {"address_id": 3, "emp_id": None, "address_street": ""},
        ],
    }
    export_dir = write_export(tmp_path, datasets)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert sorted_tuples(
            load_employee_addresses(spark, export_dir, store_dir), "*"
        ) == [
            ("addresses", 1, 1, "Mill Lane", 1, [], "Atlantis"),
            ("addresses", 1, 2, "Mill Lane", 1, ["no_country", "no_employee"], None),
            ("addresses", 3, None, None, 1, ["required"], None),
            ("addresses", 3, None, "Mill Lane", 1, ["required"], None),
            ("countries", 1, None, "Atlantis", 2, [], None),
            ("countries", 2, None, "Mu", 1, ["duplicate", "length"], None),
            ("countries", 2, None, "mu", 1, ["duplicate"], None),
        ]
    assert Store(spark, store_dir).commit.number == 1
