"""Sales reports by job title and team."""

from pyspark.sql import DataFrame, SparkSession

from servery.functions.calendar import FACT_MINUTE
from servery.functions.sql import exprs, money
from servery.model.dimensions import EMPLOYEES
from servery.operators.hierarchy import roll_up_chains
from servery.operators.periods import join_valid_at, resolve_overlaps_by_latest
from servery.sources.scratch import stage
from servery.sources.store import open_tables
from servery.warehouse.dimension_views import latest_members
from servery.warehouse.fact_views import AMOUNT, revenue_by


def sales_by_job_title(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales by the serving employee's job title as of the time of sale.

    Overlapping dimension versions are resolved before the point-in-time join, so every line counts exactly once.
    """
    tables = open_tables(spark, location)
    key = EMPLOYEES.foreign_key
    titles = stage(
        resolve_overlaps_by_latest(
            tables[EMPLOYEES.versions_table].withColumnRenamed("member_id", key),
            key,
            "job_title",
        )
    )
    lines = tables["item_sales_fact"].selectExpr("*", f"{FACT_MINUTE} AS sold_at")
    return (
        join_valid_at(lines, titles, [key], "sold_at", "left")
        .groupBy(*exprs("sale_month", "coalesce(job_title, '(unknown)') AS job_title"))
        .agg(
            *exprs(
                "count(*) AS lines",
                f"count(DISTINCT {key}) AS employees",
                f"sum({AMOUNT}) AS revenue",
            )
        )
    )


def team_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the size, depth and revenue of each employee's team, including indirect reports."""
    tables = open_tables(spark, location)
    key = EMPLOYEES.foreign_key
    employees = latest_members(tables, EMPLOYEES).filter("member_id >= 0")
    revenue = (
        revenue_by(tables, key)
        .join(employees.selectExpr(f"member_id AS {key}", "original_emp_id AS id"), key)
        .groupBy("id")
        .agg(*exprs("sum(revenue) AS own"))
    )
    staff = (
        tables["persons"]
        .filter("job_id IS NOT NULL")
        .selectExpr("pers_id AS id", "manager_id AS parent")
    )
    nodes = staff.join(revenue, "id", "left").selectExpr(
        "id", "parent", f"{money('own')} AS value"
    )
    return roll_up_chains(nodes).selectExpr(
        "id AS pers_id",
        "size - 1 AS team_size",
        "int(height) AS levels_below",
        "in_loop",
        "value AS own_revenue",
        "total AS team_revenue",
    )
