"""Check the reports against hand-calculated results for six synthetic restaurant visits."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from servery.plans import sales_reports, staff_reports, visit_reports
from tests.support.feed_model import OPEN_END
from tests.support.made_up import write_export
from tests.support.rows import sorted_tuples
from tests.support.worked import NEW_YEAR, make_details, keys, version

SOUP, PIE, TEA, JUICE = 1, 2, 3, 4
CASH, VISA = 1, 2
PRICE_RISE = datetime(2024, 3, 15)
PROMOTION = datetime(2024, 4, 1)

# Session ID -> (start, close, status, employee, customer). Orders use the start time and payments the close time.
VISITS = {
    1: (datetime(2024, 3, 1, 12), datetime(2024, 3, 1, 13), "P", 1, 1),
    2: (datetime(2024, 3, 1, 12, 30), datetime(2024, 3, 1, 14), "P", 2, -404),
    3: (PRICE_RISE, datetime(2024, 3, 15, 1), "P", 1, 1),
    4: (datetime(2024, 4, 1, 12), OPEN_END, "O", 1, 1),
    5: (datetime(2024, 3, 1, 13), datetime(2024, 3, 1, 13, 30), "E", 1, 1),
    6: (datetime(2024, 4, 2, 9), datetime(2024, 4, 2, 10), "E", 1, 1),
}


def category_version(member_id, name, lft, rgt):
    hierarchy_fields = {
        "original_cat_id": 20 + member_id,
        "prod_menus_id": 1,
        "lft": lft,
        "rgt": rgt,
    }
    return version("PROD_CATEGORIES", member_id, name=name, **hierarchy_fields)


def item_version(member_id, name, category_id, price, *period):
    hierarchy_fields = {
        "original_item_id": 30 + member_id,
        "prod_cat_id": category_id,
        "prod_menus_id": 1,
    }
    return version(
        "PROD_ITEMS",
        member_id,
        *period,
        name=name,
        price=Decimal(price),
        **hierarchy_fields,
    )


def employee_version(member_id, title, *period):
    return version(
        "DIM_EMPLOYEES",
        member_id,
        *period,
        original_emp_id=40 + member_id,
        job_title=title,
    )


def line(session, item_id, quantity, price, selection=None):
    started_at, _, _, *person_ids = VISITS[session]
    sale_fields = {
        "prod_items_id": item_id,
        "quantity_sold": quantity,
        "price": Decimal(price),
        "details": make_details(selection),
    }
    return (
        {"isf_guid": f"{session}/{item_id}"}
        | sale_fields
        | keys(started_at, session, *person_ids)
    )


def payment(session, method, amount):
    _, closed_at, _, *person_ids = VISITS[session]
    measures = {
        "price_paid": Decimal(amount),
        "discount": Decimal(0),
        "bonus_points": Decimal(amount) / 20,
    }
    return (
        {"pf_guid": f"{session}/{method}", "dim_payment_methods_id": method}
        | measures
        | keys(closed_at, session, *person_ids)
    )


ROWS = {
    "dim_versions": [
        version(
            "PROD_MENUS", 1, original_menu_id=10, original_mt_id=1, menu_name="Lunch"
        ),
        category_version(1, "Food", 1, 4),
        category_version(2, "Soups", 2, 3),
        category_version(3, "Drinks", 5, 6),
        item_version(SOUP, "Soup", 2, 4, NEW_YEAR, PRICE_RISE),
        item_version(SOUP, "Soup", 2, 5, PRICE_RISE),
        item_version(PIE, "Pie", 1, 10),
        item_version(TEA, "Tea", 3, 2),
        item_version(JUICE, "Juice", 3, 2),
        employee_version(1, "Waiter", NEW_YEAR, PROMOTION),
        employee_version(1, "Head waiter", PROMOTION),
        employee_version(2, "Waiter"),
        *(version("DIM_CUSTOMERS", member_id) for member_id in (1, -404)),
        *(
            version("DIM_SELECTIONS", n, original_selg_id=5, original_sel_id=50 + n)
            for n in (1, 2, 3)
        ),
        version("PROD_CUSTOM_ITEMS", -1),
        version("DIM_EXTRA_ITEMS", -1),
    ],
    "persons": [
        {"pers_id": n, "job_id": 1, "manager_id": manager}
        for n, manager in [(40, None), (41, 40), (42, 41)]
    ],
    "dim_sessions": [
        {
            "dim_sessions_id": session,
            "session_start": started_at,
            "session_closed": closed_at,
            "session_status": status,
        }
        for session, (started_at, closed_at, status, *_) in VISITS.items()
    ],
    "item_sales_fact": [
        line(1, SOUP, 2, 4, selection=1),
        line(1, TEA, 1, 2),
        line(2, SOUP, 1, 4, selection=1),
        line(2, TEA, 1, 2),
        line(2, PIE, 1, 10, selection=2),
        line(3, SOUP, 3, 5, selection=3),
        line(3, JUICE, 2, 2),
        line(4, SOUP, 1, 5),
        line(4, TEA, 2, 2),
    ],
    "payment_fact": [
        payment(1, CASH, 10),
        payment(2, VISA, 10),
        payment(2, CASH, 8),
        payment(3, VISA, 15),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    export_dir = write_export(tmp_path_factory.mktemp("restaurant"), ROWS)
    return lambda job, columns, where="true": sorted_tuples(
        job(spark, export_dir).filter(where), *columns.split()
    )


def test_monthly_revenue_aggregates_item_across_prices(report):
    assert report(
        sales_reports.monthly_menu_revenue, "month item_name lines quantity revenue"
    ) == [
        (3, "Juice", 1, 2, 4),
        (3, "Pie", 1, 1, 10),
        (3, "Soup", 3, 6, 27),
        (3, "Tea", 2, 2, 4),
        (4, "Soup", 1, 1, 5),
        (4, "Tea", 1, 2, 4),
    ]


def test_rollup_counts_distinct_sessions_per_subtotal(report):
    columns = "time_level quarter month lines revenue sessions"
    assert report(sales_reports.sales_rollup, columns, "product_level = 'menu'") == [
        ("all", None, None, 9, 54, 4),
        ("month", 1, 3, 7, 45, 3),
        ("month", 2, 4, 2, 9, 1),
        ("quarter", 1, None, 7, 45, 3),
        ("quarter", 2, None, 2, 9, 1),
        ("year", None, None, 9, 54, 4),
    ]


def test_top_items_breaks_ties_by_lowest_id_and_computes_share_over_all_items(report):
    assert report(
        sales_reports.top_items_per_menu, "quarter item_rank original_item_id share"
    ) == [
        (1, 1, 31, 27 / 45),
        (1, 2, 32, 10 / 45),
        (1, 3, 33, 4 / 45),
        (2, 1, 31, 5 / 9),
        (2, 2, 33, 4 / 9),
    ]


def test_selections_with_equal_line_counts_share_rank(report):
    actual = report(
        sales_reports.option_popularity, "original_sel_id lines quantity share sel_rank"
    )
    assert actual == [(51, 2, 3, 0.5, 1), (52, 1, 1, 0.25, 2), (53, 1, 3, 0.25, 2)]


def test_sale_at_price_change_timestamp_counts_as_after(report):
    columns = "changed_at old_price new_price quantity_before quantity_after revenue_before revenue_after"
    assert report(sales_reports.price_change_effect, columns) == [
        (PRICE_RISE, 4, 5, 3, 4, 12, 20)
    ]


def test_lift_is_one_for_item_in_every_basket(report):
    actual = report(
        sales_reports.items_ordered_together, "item_a item_b together confidence lift"
    )
    assert actual == [(31, 33, 3, 0.75, 1)]


def test_category_subtree_revenue_includes_subcategories(report):
    actual = report(
        sales_reports.category_subtree_sales,
        "name depth descendants own_revenue subtree_revenue",
    )
    assert actual == [
        ("Drinks", 0, 0, 12, 12),
        ("Food", 0, 1, 10, 42),
        ("Soups", 1, 0, 32, 32),
    ]


def test_sales_are_attributed_to_job_title_at_time_of_sale(report):
    actual = report(
        staff_reports.sales_by_job_title, "sale_month job_title lines employees revenue"
    )
    assert actual == [
        (date(2024, 3, 1), "Waiter", 7, 2, 45),
        (date(2024, 4, 1), "Head waiter", 2, 1, 9),
    ]


def test_team_sales_include_indirect_reports(report):
    actual = report(
        staff_reports.team_sales,
        "pers_id team_size levels_below own_revenue team_revenue",
    )
    assert actual == [(40, 2, 2, 0, 54), (41, 1, 1, 38, 54), (42, 0, 0, 16, 16)]


def test_split_payments_are_summed_and_empty_sessions_are_settled(report):
    assert report(
        visit_reports.settle_sessions, "dim_sessions_id bill paid balance verdict"
    ) == [
        (1, 10, 10, 0, "settled"),
        (2, 16, 18, 2, "overpaid"),
        (3, 19, 15, -4, "short"),
        (4, 9, 0, -9, "unpaid"),
        (5, 0, 0, 0, "settled"),
        (6, 0, 0, 0, "settled"),
    ]


def test_session_with_multiple_payment_methods_counts_once_in_total(report):
    totals_filter = "pay_month = 'ALL' AND session_status = 'ALL'"
    actual = report(
        visit_reports.payment_cube,
        "payment_method payments paid sessions",
        totals_filter,
    )
    assert actual == [("ALL", 4, 43, 3), ("Cash", 2, 18, 2), ("VISA", 2, 25, 2)]


def test_bonus_points_exclude_unknown_customers(report):
    actual = report(
        visit_reports.bonus_point_balances,
        "dim_customers_id payment_no balance days_since_last",
    )
    assert actual == [(1, 1, 0.5, None), (1, 2, 1.25, 14)]


def test_peak_open_sessions_uses_exclusive_close_time_and_carries_over_days(report):
    assert report(visit_reports.peak_open_sessions, "peak_at started peak_open") == [
        (datetime(2024, 3, 1, 12, 30), 3, 2),
        (datetime(2024, 3, 15), 1, 1),
        (datetime(2024, 4, 1, 12), 1, 1),
        (datetime(2024, 4, 2, 9), 1, 2),
    ]
