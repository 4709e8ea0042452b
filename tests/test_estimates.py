"""Compare approximate aggregates with exact values, and backtest predictions on data after their cutoff."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from servery.plans.predictions import (
    forecast_item_demand,
    predict_session_expiry,
    recommend_items,
)
from servery.plans.sales_reports import approx_distinct_guests
from servery.plans.visit_reports import approx_payment_quantiles
from tests.support.datasets import plan_runs
from tests.support.rows import assert_same_rows, select_columns

PREDICTION_JOBS = [predict_session_expiry, recommend_items, forecast_item_demand]
CUT_OFF = date(2024, 2, 1)
FORECAST_START = date(2024, 6, 3)


def sale_date(fact: dict) -> date:
    return date(2009, 12, 31) + timedelta(days=fact["dim_date_id"])


RUNS = plan_runs(
    *PREDICTION_JOBS,
    approx_distinct_guests,
    approx_payment_quantiles,
    on=("largest", "made_up"),
)
RUNS += plan_runs(*PREDICTION_JOBS, on=["other_future"])


@pytest.fixture(params=["largest", "made_up"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_guests_are_within_five_percent(runs, dataset):
    lines_by_period = defaultdict(list)
    for line in dataset.rows("item_sales_fact"):
        for period in ("all", f"{sale_date(line):%Y}", f"{sale_date(line):%Y-%m}"):
            lines_by_period[period].append(line)
    rows = runs[dataset, approx_distinct_guests].rows
    assert {row["period"]: row["lines"] for row in rows} == {
        period: len(lines) for period, lines in lines_by_period.items()
    }
    for row in rows:
        for name in ("customers", "sessions"):
            exact_count = len(
                {
                    key
                    for line in lines_by_period[row["period"]]
                    if (key := line[f"dim_{name}_id"]) >= 0
                }
            )
            assert row[name] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    runs, dataset
):
    groups = defaultdict(list)
    for payment in dataset.rows("payment_fact"):
        groups[
            sale_date(payment).replace(day=1), payment["dim_payment_methods_id"]
        ].append(payment["price_paid"])
    rows = runs[dataset, approx_payment_quantiles].rows
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row["pay_month"], row["dim_payment_methods_id"]])
        assert row["payments"] == len(values)
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, value in enumerate(values, 1)
                if value == row[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


def weekly_line_counts(dataset) -> Counter:
    lines = [
        line for line in dataset.rows("item_sales_fact") if line["prod_items_id"] >= 0
    ]
    return Counter(
        (line["prod_items_id"], (sale_date(line) - FORECAST_START).days // 7)
        for line in lines
    )


def test_every_item_with_sales_history_is_forecast_for_four_weeks(runs, dataset):
    run = runs[dataset, forecast_item_demand]
    weekly_counts = weekly_line_counts(dataset)
    run.assert_returns(
        (
            {
                "prod_items_id": item,
                "week_start": FORECAST_START + timedelta(weeks=week),
                "actual_lines": weekly_counts[item, week],
            }
            for item in {item for item, week in weekly_counts if week < 0}
            for week in range(4)
        ),
        ignoring=("forecast_lines",),
    )
    assert all(0 <= row["forecast_lines"] < np.inf for row in run.rows)


def test_forecast_outperforms_constant_and_last_week_baselines(runs, largest):
    result = pd.DataFrame(runs[largest, forecast_item_demand].rows)
    weekly_counts = weekly_line_counts(largest)
    log_actual = np.log1p(result.actual_lines)

    def rmsle(forecast):
        return np.sqrt(np.mean((np.log1p(forecast) - log_actual) ** 2))

    assert rmsle(result.forecast_lines) < log_actual.std(ddof=0)
    assert rmsle(result.forecast_lines) <= 0.9 * rmsle(
        [weekly_counts[item, -1] for item in result.prod_items_id]
    )


def test_every_closed_session_after_cutoff_gets_a_risk_score(runs, dataset):
    run = runs[dataset, predict_session_expiry]
    sessions_with_sales = {
        row["dim_sessions_id"] for row in dataset.rows("item_sales_fact")
    }
    run.assert_returns(
        (
            row | {"expired": row["session_status"] == "E"}
            for row in dataset.rows("dim_sessions")
            if 0 <= row["dim_sessions_id"] in sessions_with_sales
            and row["session_status"] in "PE"
            if row["session_start"].date() >= CUT_OFF
        ),
        ignoring=("risk",),
    )
    assert all(0 <= row["risk"] <= 1 for row in run.rows)


def test_expiry_risk_meets_auc_threshold_and_is_calibrated(runs, largest):
    result = pd.DataFrame(runs[largest, predict_session_expiry].rows)
    n_expired = result.expired.sum()
    n_paid = (~result.expired).sum()
    roc_auc = (
        result.risk.rank()[result.expired].sum() - n_expired * (n_expired + 1) / 2
    ) / (n_expired * n_paid)
    assert roc_auc >= 0.68
    assert result.risk.mean() == pytest.approx(result.expired.mean(), abs=0.03)


def split_orders_at_cutoff(dataset) -> tuple[dict, set, Counter]:
    train_items = defaultdict(set)
    holdout_pairs = set()
    item_counts = Counter()
    for line in dataset.rows("item_sales_fact"):
        customer = line["dim_customers_id"]
        item = line["prod_items_id"]
        if line["quantity_sold"] > 0 and customer >= 0 and item >= 0:
            if sale_date(line) < CUT_OFF:
                train_items[customer].add(item)
                item_counts[item] += 1
            else:
                holdout_pairs.add((customer, item))
    return train_items, holdout_pairs, item_counts


def test_each_customer_gets_five_unseen_items_or_all_remaining(runs, dataset):
    train_items, holdout_pairs, item_counts = split_orders_at_cutoff(dataset)
    ranks_by_customer = defaultdict(dict)
    for row in runs[dataset, recommend_items].rows:
        customer = row["dim_customers_id"]
        item = row["prod_items_id"]
        assert (
            item in item_counts
            and item not in train_items[customer]
            and row["hit"] == ((customer, item) in holdout_pairs)
        )
        ranks_by_customer[customer][item] = row["item_rank"]
    for customer, items in train_items.items():
        assert sorted(ranks_by_customer[customer].values()) == list(
            range(1, min(5, len(item_counts) - len(items)) + 1)
        )


def test_recommendations_hit_at_least_twice_as_often_as_popularity_baseline(
    runs, largest
):
    train_items, holdout_pairs, item_counts = split_orders_at_cutoff(largest)
    best_sellers = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    baseline_hits = sum(
        (customer, item) in holdout_pairs
        for customer, items in train_items.items()
        for item in [
            item for item in best_sellers[: len(items) + 5] if item not in items
        ][:5]
    )
    assert (
        sum(row["hit"] for row in runs[largest, recommend_items].rows)
        >= 2 * baseline_hits
    )


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_predictions_have_no_future_data_leakage(runs, made_up, other_future, job):
    original = runs[made_up, job]
    altered = runs[other_future, job]
    prediction_columns = [
        column
        for column in original.frame.columns
        if column not in ("actual_lines", "expired", "hit")
    ]
    assert original.rows
    assert_same_rows(
        select_columns(altered.rows, *prediction_columns),
        select_columns(original.rows, *prediction_columns),
    )
