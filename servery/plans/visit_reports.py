"""Reports on guest sessions and payments."""

from pyspark.sql import DataFrame, SparkSession

from servery.functions.calendar import FACT_MINUTE
from servery.functions.sql import exprs, first_true_name, money
from servery.operators.ordering import with_running_aggregates
from servery.sources.store import open_tables
from servery.sql_views import register_view
from servery.warehouse import fact_views
from servery.warehouse.facts import BONUS_RATE

# Limits the rank error of an approximate quantile to 0.1% of the rows.
QUANTILE_ACCURACY = 1000


def payments_view(spark: SparkSession, location: str) -> DataFrame:
    """Register and return `vw_payments`: every payment with its dimension names, by day, session status and method."""
    return register_view(open_tables(spark, location), "vw_payments")


def payment_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate payments by month, method and session status with all subtotals. `ALL` marks a rolled-up column."""
    cube_cols = ["pay_month", "payment_method", "session_status"]
    payments = fact_views.payments(open_tables(spark, location))
    return (
        payments.selectExpr(
            "*", "concat(string(year), '-', lpad(string(month), 2, '0')) AS pay_month"
        )
        .cube(*cube_cols)
        .agg(
            *exprs(
                "count(*) AS payments",
                f"{money('sum(price_paid)')} AS paid",
                f"{money('sum(discount)')} AS discount",
                f"{money('sum(bonus_points)', scale=4)} AS bonus_points",
                "count(DISTINCT dim_sessions_id) AS sessions",
            )
        )
        .fillna("ALL", cube_cols)
    )


def settle_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each session's payments with its bill, and return the totals, bonus points and settlement status."""
    tables = open_tables(spark, location)
    payments = tables["payment_fact"].groupBy("dim_sessions_id")
    payments = payments.agg(
        *exprs(
            "count(*) AS payments",
            "sum(price_paid) AS paid",
            "sum(discount) AS discount",
        )
    )
    sessions = tables["dim_sessions"].join(
        fact_views.revenue_by(tables, "dim_sessions_id"), "dim_sessions_id", "left"
    )
    session_totals = sessions.join(payments, "dim_sessions_id", "left").selectExpr(
        "dim_sessions_id",
        "session_status",
        "coalesce(lines, 0) AS lines",
        f"{money('revenue')} AS bill",
        f"{money(f'revenue * {BONUS_RATE}', scale=4)} AS bonus_points",
        "coalesce(payments, 0) AS payments",
        f"{money('paid')} AS paid",
        f"{money('discount')} AS discount",
    )
    status = first_true_name(
        {"settled": "paid = bill", "overpaid": "paid > bill", "unpaid": "payments = 0"},
        "short",
    )
    return session_totals.selectExpr(
        "*", "paid - bill AS balance", f"{status} AS verdict"
    )


def bonus_point_balances(spark: SparkSession, location: str) -> DataFrame:
    """Return each known customer's running bonus point balance after each payment."""
    payments = open_tables(spark, location)["payment_fact"].filter(
        "dim_customers_id >= 0"
    )
    history = with_running_aggregates(
        payments,
        ["dim_customers_id"],
        ["dim_date_id", "dim_time_id", "pf_guid"],
        block="dim_date_id * 24 + (dim_time_id - 1) DIV 60",
        earlier_payments=("sum", "1"),
        earlier_points=("sum", "bonus_points"),
        last_day=("max", "dim_date_id"),
    )
    return history.selectExpr(
        "pf_guid",
        "dim_customers_id",
        "earlier_payments + 1 AS payment_no",
        f"{FACT_MINUTE} AS paid_at",
        "try_cast(bonus_points AS decimal(18, 4)) AS bonus_points",
        f"{money('earlier_points + bonus_points', scale=4)} AS balance",
        "dim_date_id - last_day AS days_since_last",
    )


def approx_payment_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 payment amounts by month and method."""
    quantiles_expr = f"percentile_approx(price_paid, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
    return (
        open_tables(spark, location)["payment_fact"]
        .groupBy(*exprs("sale_month AS pay_month", "dim_payment_methods_id"))
        .agg(*exprs("count(*) AS payments", quantiles_expr))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def peak_open_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return peak session concurrency and when it was first reached, for each day with a session start.

    A global running sum adds 1 at each session start and -1 at each close. A delta of 0 at midnight
    ensures that sessions carried over from earlier days are considered for the peak.
    """
    all_sessions = open_tables(spark, location)["dim_sessions"]
    sessions = all_sessions.filter(
        "dim_sessions_id >= 0 AND session_closed > session_start"
    )
    midnight = "CAST(date(session_start) AS timestamp_ntz)"
    deltas = (
        sessions.selectExpr(
            f"stack(3, session_start, 1, session_closed, -1, {midnight}, 0) AS (time, step)"
        )
        .groupBy("time")
        .agg(*exprs("sum(step) AS net", "count_if(step = 1) AS starts"))
    )
    return (
        with_running_aggregates(
            deltas, [], ["time"], "date(time)", open_before=("sum", "net")
        )
        .groupBy(*exprs("date(time) AS session_day"))
        .agg(
            *exprs(
                "sum(starts) AS started",
                "max(open_before + net) AS peak_open",
                "min_by(time, struct(-(open_before + net), time)) AS peak_at",
            )
        )
        .filter("started > 0")
    )
