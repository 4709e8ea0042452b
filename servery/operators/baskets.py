"""Exact co-occurrence counts for item pairs that appear in multiple baskets."""

from pyspark.sql import DataFrame

from servery.functions.sql import exprs
from servery.operators.joins import lookup, lookup_null_safe, union_all
from servery.operators.ordering import top_per_group
from servery.sources.scratch import stage

LARGE_BASKET = 256


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    large_basket_threshold: int = LARGE_BASKET,
) -> DataFrame:
    """Return the item pairs that appear in at least `min_support` baskets.

    The input must contain distinct (`basket`, `item`) rows. The result has one row per pair
    (`item_a` < `item_b`), with its basket count in `together`.

    Three optimizations limit the pair explosion from large baskets without dropping any results:

    - Items in fewer than `min_support` baskets cannot form a frequent pair and are pruned first.
    - A pair in `min_support` baskets still appears in at least one after excluding each item's
      `min_support - 1` largest baskets. Those baskets are only used to verify candidates, not generate them.
    - Large baskets that do generate candidates are split into tiles, which are processed by separate tasks.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(f"`count` >= {min_support}")
        .select("item")
    )
    filtered_items = lookup(basket_items, frequent_items, "item", "inner")
    basket_sizes = (
        filtered_items.groupBy("basket")
        .agg(*exprs("count(*) AS size"))
        .filter("size > 1")
    )
    items_with_size = stage(lookup(filtered_items, basket_sizes, "basket", "inner"))

    large_baskets = items_with_size.filter(f"size > {large_basket_threshold}")
    if large_baskets.isEmpty():
        return _count_pairs(items_with_size, large_basket_threshold).filter(
            f"together >= {min_support}"
        )

    largest_per_item = top_per_group(
        large_baskets, ["item"], ["size DESC", "basket"], min_support - 1, "rank"
    )
    excluded = stage(largest_per_item.select("basket", "item"))
    candidates = stage(
        _count_pairs(
            items_with_size.join(excluded, ["basket", "item"], "left_anti"),
            large_basket_threshold,
        )
    )
    pairs_to_verify = union_all(
        lookup(
            candidates, excluded.withColumnRenamed("item", item_col), item_col, "inner"
        ).selectExpr("item_a", "item_b", "basket", f"{other_col} AS item")
        for item_col, other_col in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    verified = (
        lookup_null_safe(
            pairs_to_verify,
            large_baskets.select("basket", "item"),
            ["basket", "item"],
            "left_semi",
        )
        .select("item_a", "item_b", "basket")
        .distinct()
        .selectExpr("item_a", "item_b", "1L AS together")
    )
    pair_counts = (
        candidates.unionByName(verified)
        .groupBy("item_a", "item_b")
        .agg(*exprs("sum(together) AS together"))
    )
    return pair_counts.filter(f"together >= {min_support}")


def _count_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count co-occurrences in tiles, where each tile is a pair of hash buckets (bands) of a basket's items."""
    banded = basket_items.selectExpr(
        "basket", "item", f"(size - 1) DIV {tile_size} + 1 AS bands"
    ).selectExpr(
        "basket",
        "item",
        "pmod(xxhash64(item), bands) AS band",
        "explode(sequence(0, bands - 1)) AS other_band",
    )
    tile_keys = exprs(
        "basket", "least(band, other_band) AS low", "greatest(band, other_band) AS high"
    )
    tiles = banded.groupBy(*tile_keys).agg(
        *exprs(
            "collect_list(item) FILTER (WHERE band <= other_band) AS low_items",
            "collect_list(item) FILTER (WHERE band >= other_band) AS high_items",
        )
    )
    return (
        tiles.selectExpr("low", "high", "high_items", "explode(low_items) AS one")
        .selectExpr("low", "high", "one", "explode(high_items) AS another")
        .filter("low < high OR one < another")
        .groupBy(
            *exprs("least(one, another) AS item_a", "greatest(one, another) AS item_b")
        )
        .agg(*exprs("count(*) AS together"))
    )
