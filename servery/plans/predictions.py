"""Forecasts and recommendations. Each job trains only on data before a cutoff and reports actuals after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from servery.learning import demand, expiry, recommendations
from servery.sources.store import open_tables

FORECAST_START = date(2024, 6, 3)
CUT_OFF = date(2024, 2, 1)


def forecast_item_demand(
    spark: SparkSession, location: str, start: date = FORECAST_START, weeks: int = 4
) -> DataFrame:
    """Forecast order lines per item for `weeks` weeks from `start`, for purchasing and kitchen planning."""
    return demand.forecast(
        open_tables(spark, location)["item_sales_fact"], start, weeks
    )


def predict_session_expiry(
    spark: SparkSession, location: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the risk that a session expires unpaid, using features available at its first order."""
    tables = open_tables(spark, location)
    return expiry.score_sessions(
        tables["dim_sessions"], tables["item_sales_fact"], cut_off
    )


def recommend_items(
    spark: SparkSession, location: str, cut_off: date = CUT_OFF, count: int = 5
) -> DataFrame:
    """Recommend items that each known customer has not ordered yet. `hit` flags those they ordered later."""
    return recommendations.recommend(
        open_tables(spark, location)["item_sales_fact"], cut_off, count
    )
