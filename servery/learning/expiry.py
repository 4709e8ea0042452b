"""Predict the risk that a session expires unpaid.

Uses logistic regression on the time of day, the weekday, and whether the first order was self-service
or anonymous. All features are categorical, so the model trains on one weighted row per feature
combination and label: a few thousand rows at most, regardless of the number of sessions.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.calendar import MINUTES_PER_DAY
from servery.functions.sql import exprs, literal
from servery.model.members import SELF_SERVICE
from servery.sources.scratch import stage

# Number of distinct values for each categorical feature.
FEATURE_CARDINALITIES = {"half_hour": 48, "weekday": 7, "service": 4}


def score_sessions(
    sessions: DataFrame, order_lines: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on closed sessions that started before `cutoff_date` and predict `risk` for the later ones."""
    session_features = stage(_build_features(sessions, order_lines, cutoff_date))
    weighted_examples = stage(
        session_features.groupBy("is_past", "expired", *FEATURE_CARDINALITIES).agg(
            *exprs("count(*) AS weight")
        )
    )
    one_hot_exprs = ", ".join(
        f"double({name} = {value})"
        for name, cardinality in FEATURE_CARDINALITIES.items()
        for value in range(cardinality)
    )
    weighted_examples = weighted_examples.withColumns(
        {
            "features": array_to_vector(F.expr(f"array({one_hot_exprs})")),
            "label": F.col("expired").cast("double"),
        }
    )

    train_df = weighted_examples.filter("is_past")
    scoring_df = weighted_examples.filter("NOT is_past").select(
        *FEATURE_CARDINALITIES, "features"
    )
    expiry_rate = (
        train_df.selectExpr("sum(label * weight) / sum(weight)").collect()[0][0] or 0.0
    )
    if 0 < expiry_rate < 1:
        model = LogisticRegression(weightCol="weight", regParam=2e-3, tol=1e-4).fit(
            train_df
        )
        risk_scores = model.transform(scoring_df).withColumn(
            "risk", F.round(vector_to_array(F.col("probability"))[1], 6)
        )
    else:
        risk_scores = scoring_df.withColumn("risk", F.lit(expiry_rate))
    risk_scores = risk_scores.select(*FEATURE_CARDINALITIES, "risk").distinct()
    return (
        session_features.filter("NOT is_past")
        .join(risk_scores, list(FEATURE_CARDINALITIES))
        .select("dim_sessions_id", "expired", "risk")
    )


def _build_features(
    sessions: DataFrame, order_lines: DataFrame, cutoff_date: date
) -> DataFrame:
    def occurs_in_first_minute(condition: str) -> str:
        minute_index = f"dim_date_id * {MINUTES_PER_DAY} + dim_time_id"
        return f"min({minute_index}) FILTER (WHERE {condition}) <=> min({minute_index})"

    first_orders = order_lines.groupBy("dim_sessions_id").agg(
        *exprs(
            f"{occurs_in_first_minute(f'dim_employees_id = {SELF_SERVICE}')} AS self_service",
            f"{occurs_in_first_minute('dim_customers_id < 0')} AS anonymous",
        )
    )
    closed_sessions = sessions.filter(
        "dim_sessions_id >= 0 AND session_status IN ('P', 'E')"
    )
    return closed_sessions.join(first_orders, "dim_sessions_id").selectExpr(
        "dim_sessions_id",
        f"date(session_start) < {literal(cutoff_date)} AS is_past",
        "session_status = 'E' AS expired",
        "hour(session_start) * 2 + minute(session_start) DIV 30 AS half_hour",
        "weekday(session_start) AS weekday",
        "2 * int(self_service) + int(anonymous) AS service",
    )
