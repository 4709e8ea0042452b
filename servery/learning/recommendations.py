"""Item recommendations for known customers.

Customers are clustered by label propagation over the full customer-item graph: each item takes the most
common cluster among its buyers, and each customer takes the cluster with the highest weighted vote from
their items. Customers are recommended the most popular items in their cluster, falling back to overall
best sellers if there are too few. Each iteration uses all purchases and is linear in their number.
"""

from datetime import date

from pyspark.sql import DataFrame

from servery.functions.calendar import FACT_DAY
from servery.functions.sql import exprs, literal
from servery.operators.joins import lookup, union_all
from servery.operators.ordering import number_rows, top_per_group
from servery.sources.scratch import stage

# Cluster assignments mostly converge after a few iterations.
CLUSTERING_PASSES = 4


def recommend(
    order_lines: DataFrame,
    cutoff_date: date,
    top_n: int,
    num_iterations: int = CLUSTERING_PASSES,
) -> DataFrame:
    """Rank `top_n` new items per customer using orders before `cutoff_date`; `hit` flags items ordered later."""
    is_past = f"{FACT_DAY} < {literal(cutoff_date)}"
    orders = stage(
        order_lines.filter(
            "quantity_sold > 0 AND dim_customers_id >= 0 AND prod_items_id >= 0"
        )
        .groupBy(*exprs("dim_customers_id AS customer", "prod_items_id AS item"))
        .agg(
            *exprs(
                f"count_if({is_past}) AS lines",
                f"bool_or(NOT ({is_past})) AS ordered_later",
            )
        )
    )
    past_orders = orders.filter("lines > 0").drop("ordered_later")
    item_stats = past_orders.groupBy("item").agg(
        *exprs("sum(lines) AS sold", "count(*) AS guests")
    )
    best_sellers = number_rows(item_stats, ["-sold", "item"], "place")
    purchases = stage(lookup(past_orders, best_sellers, "item", "inner"))
    customers = _cluster_customers(purchases, num_iterations)

    candidates = (
        union_all(
            [
                _get_cluster_candidates(purchases, customers, top_n),
                _get_fallback_candidates(customers, best_sellers, top_n),
            ]
        )
        .groupBy("customer", "item")
        .agg(*exprs("max(fans) AS fans", "min(place) AS place"))
        .join(orders, ["customer", "item"], "left")
        .filter("coalesce(lines, 0) = 0")
    )
    ranked = top_per_group(
        candidates, ["customer"], ["fans DESC", "place"], top_n, "item_rank"
    )
    return ranked.selectExpr(
        "customer AS dim_customers_id",
        "item_rank",
        "item AS prod_items_id",
        "coalesce(ordered_later, false) AS hit",
    )


def _cluster_customers(purchases: DataFrame, num_iterations: int) -> DataFrame:
    """Return each customer's cluster (`group`) and `items` count, seeded by their top item by a TF-IDF-style score."""
    initial_cluster_expr = (
        "max_by(item, struct(lines / log(10 + guests), -item)) AS group"
    )
    customers = stage(
        purchases.groupBy("customer").agg(
            *exprs(initial_cluster_expr, "count(*) AS items")
        )
    )
    for _ in range(num_iterations):
        # Down-weight popular items, which carry little signal. Integer votes keep the sums order-independent.
        vote_expr = (
            "CAST(1e6 * max(fans / guests / log(10 + guests)) AS bigint) AS vote"
        )
        item_clusters = (
            _count_cluster_buyers(purchases, customers)
            .groupBy("item")
            .agg(*exprs(_top_cluster_expr("fans"), vote_expr))
        )
        grouped_votes = lookup(purchases, item_clusters, "item", "inner").groupBy(
            "customer", "group"
        )
        vote_totals = grouped_votes.agg(
            *exprs("sum(vote) AS votes", "count(*) AS items")
        )
        customers = stage(
            vote_totals.groupBy("customer").agg(
                *exprs(_top_cluster_expr("votes"), "sum(items) AS items")
            )
        )
    return customers


def _top_cluster_expr(measure: str) -> str:
    return f"max_by(group, struct({measure}, -group)) AS group"


def _count_cluster_buyers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the customers in each cluster who ordered each item."""
    clustered_purchases = lookup(purchases, customers, "customer", "inner")
    return clustered_purchases.groupBy("group", "item", "guests", "place").agg(
        *exprs("count(*) AS fans")
    )


def _get_cluster_candidates(
    purchases: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    """Return the top k + `top_n` items in each customer's cluster, allowing for the k items they already ordered."""
    ranked_items = number_rows(
        stage(_count_cluster_buyers(purchases, customers)),
        ["group", "-fans", "place"],
        "entry",
    )
    cluster_bounds = ranked_items.groupBy("group").agg(
        *exprs("min(entry) AS first", "max(entry) AS last")
    )
    ranks_expr = (
        f"explode(sequence(first, least(last, first + items + {top_n} - 1))) AS entry"
    )
    candidate_ranks = lookup(customers, cluster_bounds, "group", "inner").selectExpr(
        "customer", ranks_expr
    )
    return lookup(
        candidate_ranks,
        ranked_items.select("entry", "item", "fans", "place"),
        "entry",
        "inner",
    )


def _get_fallback_candidates(
    customers: DataFrame, best_sellers: DataFrame, top_n: int
) -> DataFrame:
    """Return the top k + `top_n` overall best sellers per customer, allowing for the k items they already ordered."""
    candidate_ranks = customers.selectExpr(
        "customer", f"explode(sequence(1, items + {top_n})) AS place"
    )
    return lookup(
        candidate_ranks, best_sellers.select("place", "item"), "place", "inner"
    )
