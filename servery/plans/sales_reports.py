"""Item sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from servery.functions.calendar import (
    FACT_DAY,
    FACT_MINUTE,
    FACT_MONTH,
    FIRST_DAY,
    LAST_DAY,
)
from servery.functions.sql import exprs, first_true_name, literal, money
from servery.model.dimensions import CATEGORIES, ITEMS
from servery.model.tables import Tables
from servery.operators.baskets import frequent_pairs
from servery.operators.hierarchy import roll_up_nested_sets
from servery.operators.joins import lookup, lookup_null_safe, union_all
from servery.operators.ordering import with_running_aggregates, top_per_group
from servery.operators.periods import DAY_BLOCK
from servery.sources.scratch import stage
from servery.sources.store import open_tables
from servery.sql_views import register_view
from servery.warehouse import fact_views
from servery.warehouse.dimension_views import latest_members
from servery.warehouse.fact_views import AMOUNT, revenue_by
from servery.warehouse.install import date_dimension, time_dimension

# HyperLogLog sketches with 2^14 buckets have an average relative error below 1%.
SKETCH_BITS = 14

_TOTALS = (
    "count(*) AS lines",
    "sum(quantity_sold) AS quantity",
    "sum(amount) AS revenue",
)


def item_sales(spark: SparkSession, location: str) -> DataFrame:
    """Register and return `vw_item_sales`: every order line, with names as of the time of sale."""
    return register_view(open_tables(spark, location), "vw_item_sales")


def detailed_item_sales(spark: SparkSession, location: str) -> DataFrame:
    """Register and return `vw_detailed_item_sales`: every order line option, with names as of the time of sale."""
    return register_view(open_tables(spark, location), "vw_detailed_item_sales")


def monthly_menu_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue by menu and item, with names as of the time of sale."""
    group_cols = (
        "year",
        "month",
        "original_menu_id",
        "menu_name",
        "original_item_id",
        "item_name",
    )
    return (
        fact_views.product_sales(open_tables(spark, location))
        .groupBy(*group_cols)
        .agg(*exprs(*_TOTALS))
    )


def sales_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales at every combination of calendar level and menu level, with exact session counts.

    A distinct count would expand every line into all twelve grouping sets. Instead, a session is counted
    only in its first month of each period, so the calendar levels are plain sums of monthly totals.
    """
    date_cols = ["year", "quarter", "month"]
    product_cols = ["original_menu_id", "original_cat_id"]
    group_keys = ["product_level", *product_cols]
    session_keys = ["dim_sessions_id", *date_cols]
    product_level = first_true_name(
        {"category": "grouping_id() = 0", "menu": "grouping_id() = 1"}, otherwise="all"
    )
    session_totals = (
        fact_views.product_sales(open_tables(spark, location))
        .groupingSets(
            [session_keys + product_cols[:depth] for depth in range(3)],
            *session_keys,
            *product_cols,
        )
        .agg(*exprs(f"{product_level} AS product_level", *_TOTALS))
    )

    window_spec = (
        f"PARTITION BY dim_sessions_id, {', '.join(group_keys)} ORDER BY year, month"
    )
    sum_exprs = [f"sum({name}) AS {name}" for name in ("lines", "quantity", "revenue")]
    is_first_in = {
        "month": "true",
        "quarter": "before IS DISTINCT FROM struct(year, quarter)",
        "year": "before.year IS DISTINCT FROM year",
        "all": "before IS NULL",
    }
    monthly = (
        session_totals.selectExpr(
            "*", f"lag(struct(year, quarter)) OVER ({window_spec}) AS before"
        )
        .groupBy(*group_keys, *date_cols)
        .agg(
            *exprs(
                *sum_exprs,
                *(
                    f"count_if({cond}) AS new_in_{level}"
                    for level, cond in is_first_in.items()
                ),
            )
        )
    )

    time_level = first_true_name(
        {level: f"grouping({level}) = 0" for level in reversed(date_cols)},
        otherwise="all",
    )
    session_cases = " ".join(
        f"WHEN '{level}' THEN sum(new_in_{level})" for level in is_first_in
    )
    totals = monthly.groupingSets(
        [group_keys + date_cols[:depth] for depth in range(4)], *group_keys, *date_cols
    ).agg(
        *exprs(
            f"{time_level} AS time_level",
            *sum_exprs,
            f"CASE {time_level} {session_cases} END AS sessions",
        )
    )
    measures = ("lines", "quantity", "revenue", "sessions")
    return totals.selectExpr(
        "time_level", "product_level", *date_cols, *product_cols, *measures
    )


def top_items_per_menu(spark: SparkSession, location: str, count: int = 3) -> DataFrame:
    """Return each menu's top items by revenue per quarter, with their share of the menu's revenue."""
    keys = ["year", "quarter", "original_menu_id"]
    sales = fact_views.product_sales(open_tables(spark, location))
    sales_with_ids = sales.dropna(subset=["original_menu_id", "original_item_id"])
    per_item = stage(
        sales_with_ids.groupBy(*keys, "original_item_id").agg(*exprs(*_TOTALS))
    )
    per_menu = per_item.groupBy(*keys).agg(*exprs("sum(revenue) AS menu_revenue"))
    ranked = top_per_group(
        per_item, keys, ["revenue DESC", "original_item_id"], count, "item_rank"
    )
    share = "try_divide(double(revenue), double(menu_revenue)) AS share"
    return ranked.join(per_menu, keys).selectExpr(
        *keys, "item_rank", "original_item_id", "quantity", "revenue", share
    )


def option_popularity(spark: SparkSession, location: str) -> DataFrame:
    """Return each selection's order line count, with its share and rank within its selection group."""
    group_key = "original_selg_id"
    selection_keys = ["original_selg_id", "original_sel_id"]
    options = fact_views.chosen_options(open_tables(spark, location))
    selections = options.filter("original_selg_id >= 0 AND original_sel_id >= 0")
    choices = selections.select(*selection_keys, "isf_guid", "quantity_sold").distinct()
    counts = stage(
        choices.groupBy(*selection_keys).agg(
            *exprs("count(*) AS lines", "sum(quantity_sold) AS quantity")
        )
    )
    # Rank the distinct counts, which keeps window partitions small even for very large groups.
    ranks = (
        counts.groupBy(group_key, "lines")
        .agg(*exprs("count(*) AS tied"))
        .selectExpr(
            group_key,
            "lines",
            f"lines / sum(lines * tied) OVER (PARTITION BY {group_key}) AS share",
            f"int(1 + sum(tied) OVER (PARTITION BY {group_key} ORDER BY lines DESC) - tied) AS sel_rank",
        )
    )
    return lookup_null_safe(counts, ranks, [group_key, "lines"], "inner")


def price_change_effect(
    spark: SparkSession, location: str, days: int = 28
) -> DataFrame:
    """Compare each item's sales in the `days` days before and after each of its price changes.

    Joining sales to changes would fan out for best sellers with frequent price changes. Instead, each
    change reads the item's running totals at the three window boundaries and takes the differences.
    """
    tables = open_tables(spark, location)
    versions = tables[ITEMS.versions_table].selectExpr(
        "member_id AS prod_items_id", "from_date", "price"
    )
    changes = stage(
        with_running_aggregates(
            versions,
            ["prod_items_id"],
            ["from_date"],
            DAY_BLOCK,
            previous=("last", "struct(price)"),
        )
        .filter("previous.price <> price")
        .selectExpr(
            "prod_items_id",
            "from_date AS changed_at",
            "previous.price AS old_price",
            "price AS new_price",
        )
    )
    boundaries = changes.selectExpr("*", "explode(array(-1, 0, 1)) AS side").selectExpr(
        "*", f"changed_at + INTERVAL {days} DAYS * side AS time"
    )
    sales = stage(
        lookup(
            tables["item_sales_fact"],
            changes.select("prod_items_id").distinct(),
            "prod_items_id",
            "left_semi",
        )
        .groupBy(*exprs("prod_items_id", f"{FACT_MINUTE} AS time"))
        .agg(*exprs("sum(quantity_sold) AS sold", f"sum({AMOUNT}) AS earned"))
    )
    running_totals = with_running_aggregates(
        union_all([boundaries, sales]),
        ["prod_items_id"],
        ["time", "side IS NULL"],
        "CAST(time AS date)",
        quantity=("sum", "sold"),
        revenue=("sum", "earned"),
    )

    def delta_expr(total_col: str, start_side: int) -> str:
        return f"sum(CASE side WHEN {start_side + 1} THEN {total_col} WHEN {start_side} THEN -{total_col} END)"

    return (
        running_totals.filter("side IS NOT NULL")
        .groupBy(*changes.columns)
        .agg(
            *exprs(
                f"{delta_expr('quantity', -1)} AS quantity_before",
                f"{delta_expr('quantity', 0)} AS quantity_after",
                f"{delta_expr('revenue', -1)} AS revenue_before",
                f"{delta_expr('revenue', 0)} AS revenue_after",
            )
        )
    )


def items_ordered_together(
    spark: SparkSession, location: str, min_baskets: int = 3
) -> DataFrame:
    """Return item pairs often ordered in one session, with confidence and lift. Price variants count as one item."""
    tables = open_tables(spark, location)
    known_items = latest_members(tables, ITEMS).filter(
        "member_id >= 0 AND original_item_id IS NOT NULL"
    )
    items = known_items.selectExpr("member_id AS prod_items_id", "original_item_id")
    lines = tables["item_sales_fact"].filter(
        "quantity_sold > 0 AND dim_sessions_id >= 0"
    )
    item_lines = lookup(lines, items, "prod_items_id", "inner")
    basket_items = stage(
        item_lines.selectExpr(
            "dim_sessions_id AS basket", "original_item_id AS item"
        ).distinct()
    )

    pairs = frequent_pairs(basket_items, min_baskets)
    support = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            support.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
            "inner",
        )
    return pairs.withColumn(
        "baskets", basket_items.selectExpr("count(DISTINCT basket)").scalar()
    ).selectExpr(
        "* EXCEPT (baskets)",
        "together / baskets_a AS confidence",
        "double(together) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def category_subtree_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's own revenue and its subtree's revenue, using the current menu hierarchy."""
    tables = open_tables(spark, location)
    items = latest_members(tables, ITEMS).selectExpr(
        "member_id AS prod_items_id", "prod_cat_id AS id"
    )
    revenue = (
        revenue_by(tables, "prod_items_id")
        .join(items, "prod_items_id")
        .groupBy("id")
        .sum("revenue")
    )
    categories = latest_members(tables, CATEGORIES).withColumnsRenamed(
        {"member_id": "id", "prod_menus_id": "tree"}
    )
    nodes = categories.join(revenue.toDF("id", "own"), "id", "left").selectExpr(
        "id", "name", "tree", "lft", "rgt", f"{money('own')} AS value"
    )
    return roll_up_nested_sets(stage(nodes)).selectExpr(
        "id AS prod_cat_id",
        "name",
        "int(depth) AS depth",
        "int(descendants) AS descendants",
        "value AS own_revenue",
        f"{money('value + value_below')} AS subtree_revenue",
    )


def sample_lines_per_item(
    spark: SparkSession, location: str, size: int = 3, seed: int = 42
) -> DataFrame:
    """Randomly sample each item's order lines for spot checks. The sample is deterministic for a given seed."""
    lines = open_tables(spark, location)["item_sales_fact"]
    hashed = lines.selectExpr(
        "*", f"md5(concat({literal(f'{seed}:')}, isf_guid)) AS draw"
    )
    sampled = top_per_group(
        hashed, ["prod_items_id"], ["draw", "isf_guid"], size, "pick"
    )
    return sampled.selectExpr(
        "prod_items_id", "pick", "isf_guid", "quantity_sold", "price"
    )


def dim_date_with_sales(
    spark: SparkSession,
    location: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the date dimension with daily sales, including days with no sales."""
    return _with_sales(
        date_dimension(spark, first_day, last_day),
        open_tables(spark, location),
        "dim_date_id",
    )


def dim_time_with_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the time dimension with sales per minute of the day, summed across all days."""
    return _with_sales(
        time_dimension(spark), open_tables(spark, location), "dim_time_id"
    )


def approx_distinct_guests(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct counts of known customers and sessions per month, per year and overall.

    The facts are scanned once to build monthly HyperLogLog sketches, which are merged for the other levels.
    """
    keys = {"customers": "dim_customers_id", "sessions": "dim_sessions_id"}
    sketches = [
        f"hll_sketch_agg(IF({key} >= 0, {key}, NULL), {SKETCH_BITS}) AS {name}"
        for name, key in keys.items()
    ]
    estimates = [
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in keys
    ]
    return (
        open_tables(spark, location)["item_sales_fact"]
        .groupBy(*exprs(f"year({FACT_DAY}) AS year", f"{FACT_MONTH} AS month"))
        .agg(*exprs("count(*) AS lines", *sketches))
        .rollup("year", "month")
        .agg(*exprs("sum(lines) AS lines", *estimates))
        .selectExpr(
            "coalesce(left(string(month), 7), string(year), 'all') AS period",
            "lines",
            *keys,
        )
    )


def _with_sales(dimension: DataFrame, tables: Tables, key: str) -> DataFrame:
    return dimension.join(revenue_by(tables, key), key, "left").selectExpr(
        *dimension.columns,
        "coalesce(lines, 0) AS lines",
        f"{money('revenue')} AS revenue",
    )
