"""Streaming aggregation of sales facts into hourly totals."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from servery.functions.calendar import FACT_DAY, FACT_MINUTE, month_start
from servery.functions.sql import exprs, literals, money
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import Store, months_in
from servery.streaming.triggers import DEFAULT_INTERVAL, trigger
from servery.warehouse.fact_views import AMOUNT

LATE_AFTER = "INTERVAL 24 HOURS"


def hourly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame of sales facts by hour of sale."""
    hour_expr = f"CAST({FACT_DAY} AS timestamp_ntz) + INTERVAL 1 HOUR * ((dim_time_id - 1) DIV 60)"
    return sales.groupBy(*exprs(f"{hour_expr} AS sale_hour")).agg(
        *exprs(
            "count(*) AS lines",
            "sum(quantity_sold) AS quantity",
            f"{money(f'sum({AMOUNT})')} AS revenue",
            f"count_if(load_timestamp > {FACT_MINUTE} + {LATE_AFTER}) AS late_lines",
        )
    )


def start_hourly_revenue(
    store: Store,
    checkpoint: str,
    sales: DataFrame,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a query that upserts totals from a stream of sales facts into `hourly_revenue`.

    There is no watermark, so late-arriving lines always count toward their hour of sale; the state is
    one small row per hour. Batches contain full totals rather than deltas, so replays are idempotent.
    """

    def upsert_batch(totals: DataFrame, _batch_id: int) -> None:
        store.refresh()
        with scratch_scope(store.spark), store.transaction() as transaction:
            with_month = totals.selectExpr(
                "*", f"{month_start('sale_hour')} AS sale_month"
            )
            changed = stage(with_month.repartition("sale_month"))
            if months := months_in(changed, "sale_month"):
                existing = store["hourly_revenue"].filter(
                    f"sale_month IN ({literals(months)})"
                )
                unchanged = existing.join(changed, "sale_hour", "left_anti")
                transaction.replace_months(
                    "hourly_revenue", unchanged.unionByName(changed)
                )

    writer = hourly_totals(sales).writeStream.outputMode("update")
    return (
        writer.foreachBatch(upsert_batch)
        .trigger(**trigger(interval))
        .start(checkpointLocation=checkpoint)
    )
