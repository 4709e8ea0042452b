"""Test that audits detect injected constraint violations. All personal data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from servery.plans.audits import check_stored_constraints, find_duplicate_keys
from tests.support.feed_model import OPEN_END
from tests.support.made_up import write_export
from tests.support.rows import sorted_tuples

START = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory) -> str:
    person = {
        "last_name": "Doe",
        "first_name": "Jo",
        "email": "jo@example.com",
        "ptype": "c",
        "gender": None,
    }
    extra_item = {
        "dimension": "DIM_EXTRA_ITEMS",
        "from_date": START,
        "end_date": OPEN_END,
        "original_exitem_id": 7,
    }
    extra_item |= {"name": "Cream", "price": Decimal(1), "allergenes": 0}
    session = {
        "session_guid": "A",
        "session_start": START,
        "session_closed": OPEN_END,
        "session_status": "O",
    }
    datasets = {
        "persons": [
            person | {"pers_id": 1},
            person | {"pers_id": 1},
            person | {"pers_id": 2, "email": "none", "gender": "X", "first_name": None},
        ],
        "nested_categories": [
            {"cat_id": 3, "name": "x" * 51, "lft": 2, "rgt": 2, "weight": 0}
        ],
        "catalog_lists": [
            {"kind": kind, "entry_id": 4, "name": "ab"} for kind in ("selection", "job")
        ],
        "dim_versions": [
            extra_item | {"member_id": -1},
            extra_item | {"member_id": 5},
            extra_item | {"member_id": 6, "allergenes": -1},
        ],
        "dim_sessions": [
            session | {"dim_sessions_id": 8},
            session | {"dim_sessions_id": 9, "session_closed": datetime(2023, 1, 1)},
        ],
    }
    return write_export(tmp_path_factory.mktemp("faulty"), datasets)


def test_detects_column_constraint_violations(spark, faulty):
    assert sorted_tuples(check_stored_constraints(spark, faulty), "*") == [
        ("dim_extra_items", "6/2024-01-01 00:00:00", "allergenes", "range"),
        ("dim_sessions", "9", "session_closed", "range"),
        ("nested_categories", "3", "name", "length"),
        ("nested_categories", "3", "rgt", "range"),
        ("persons", "2", "email", "pattern"),
        ("persons", "2", "first_name", "required"),
        ("persons", "2", "gender", "code"),
        ("selections", "4", "name", "length"),
    ]


def test_detects_duplicate_keys(spark, faulty):
    assert sorted_tuples(find_duplicate_keys(spark, faulty), "*") == [
        ("dim_extra_items", "original_exitem_id", "7", 2),
        ("dim_sessions", "session_guid", "A", 2),
        ("persons", "pers_id", "1", 2),
    ]
