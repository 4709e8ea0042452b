"""Forecast weekly demand per item.

A single linear model shared by all items predicts ln(1 + lines) from an item's moving averages on that
scale and the time since its last sale. Training examples come from several earlier forecast origins.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.calendar import FACT_DAY
from servery.functions.sql import exprs, literal
from servery.sources.scratch import stage

MOVING_AVERAGE_WEEKS = (4, 1, 13, 52)
BACKTESTS = 3


def forecast(order_lines: DataFrame, start_date: date, horizon_weeks: int) -> DataFrame:
    """Return forecast and actual weekly line counts over the horizon for each item sold before `start_date`."""
    week_expr = f"int(floor(datediff({FACT_DAY}, {literal(start_date)}) / 7)) AS week"
    weekly_sales = (
        order_lines.filter("prod_items_id >= 0")
        .groupBy(*exprs("prod_items_id", week_expr))
        .agg(*exprs("count(*) AS lines"))
    )
    examples = stage(
        _build_training_examples(
            weekly_sales.filter(f"week < {horizon_weeks}"), horizon_weeks
        )
    )
    examples = examples.withColumn("features", array_to_vector(F.col("signals")))

    train_df = examples.filter("origin < 0")
    scoring_df = examples.filter("origin = 0")
    if train_df.isEmpty():
        # Not enough history to train on, so fall back to the first moving average.
        predictions = scoring_df.selectExpr("*", "signals[0] AS prediction")
    else:
        predictions = (
            LinearRegression(regParam=1e-3).fit(train_df).transform(scoring_df)
        )
    return predictions.selectExpr(
        "*", "posexplode(actuals) AS (week, actual_lines)"
    ).selectExpr(
        "prod_items_id",
        f"date_add({literal(start_date)}, 7 * week) AS week_start",
        "actual_lines",
        "round(greatest(expm1(prediction), 0), 6) AS forecast_lines",
    )


def _build_training_examples(weekly_sales: DataFrame, horizon_weeks: int) -> DataFrame:
    """Build historical features, the label and actuals for each item and forecast `origin` (a week offset)."""
    origin_expr = (
        f"explode(sequence({-horizon_weeks * BACKTESTS}, 0, {horizon_weeks})) AS origin"
    )
    sales_by_origin = weekly_sales.selectExpr("*", origin_expr).selectExpr(
        "prod_items_id",
        "origin",
        "week - origin AS week",
        "lines",
        "log1p(lines) AS level",
    )

    def sum_over_weeks(column: str, first_week: int, last_week: int) -> str:
        return f"sum(IF(week BETWEEN {first_week} AND {last_week}, {column}, 0))"

    weeks_on_sale = "-min(week)"
    moving_averages = [
        f"try_divide({sum_over_weeks('level', -window, -1)}, least({window}, {weeks_on_sale}))"
        for window in MOVING_AVERAGE_WEEKS
    ]
    log_weeks_since_last_sale = "log(-max(IF(week < 0, week, NULL)))"
    actuals = [sum_over_weeks("lines", week, week) for week in range(horizon_weeks)]
    examples = sales_by_origin.groupBy("prod_items_id", "origin").agg(
        *exprs(
            f"{weeks_on_sale} > 0 AS has_past",
            f"array({', '.join([*moving_averages, log_weeks_since_last_sale])}) AS signals",
            f"{sum_over_weeks('level', 0, horizon_weeks - 1)} / {horizon_weeks} AS label",
            f"array({', '.join(actuals)}) AS actuals",
        )
    )
    return examples.filter("has_past")
