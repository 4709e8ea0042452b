"""Hierarchy rollups that avoid building the transitive closure, which is quadratic for deep hierarchies."""

from pyspark.sql import DataFrame

from servery.functions.sql import exprs
from servery.operators.joins import lookup, union_all
from servery.operators.ordering import with_running_aggregates
from servery.sources.scratch import stage

_BOUND_BLOCK = "shiftright(high, 16)"
_STEP_BLOCK = "shiftright(steps, 16)"


def roll_up_nested_sets(nodes: DataFrame) -> DataFrame:
    """Add `depth`, `descendants` and `value_below` to nested-set nodes (`id`, `tree`, `lft`, `rgt`, `value`).

    A node's descendants are the nodes in its tree with a larger `lft` and a smaller `rgt`; the bounds need not
    nest properly. Each pair of nodes is compared exactly once, at the highest bit where their `lft` values differ.
    The node with a 0 bit is the potential ancestor, and a running total in `rgt` order aggregates its
    descendants with a 1 bit. Negating both bounds swaps ancestors and descendants, which yields the depth.
    """
    valid_nodes = nodes.filter(
        "tree IS NOT NULL AND lft IS NOT NULL AND rgt IS NOT NULL"
    )
    differing_bits = valid_nodes.groupBy("tree").agg(
        *exprs("length(bin(min(lft) ^ max(lft))) AS bits")
    )
    # Flipping the sign bit makes unsigned order match signed order.
    directions_expr = (
        "array(struct(false AS upward, lft ^ shiftleft(1L, 63) AS low, rgt AS high),"
        " struct(true AS upward, ~lft ^ shiftleft(1L, 63) AS low, ~rgt AS high))"
    )
    node_bits = (
        lookup(valid_nodes, differing_bits, "tree", "inner")
        .selectExpr("id", "tree", "value", "bits", f"inline({directions_expr})")
        .selectExpr("*", "explode(sequence(0, bits - 1)) AS bit")
        .selectExpr(
            "id",
            "value",
            "high",
            "struct(tree, upward, bit, shiftrightunsigned(shiftrightunsigned(low, bit), 1) AS prefix) AS place",
            "getbit(low, bit) AS inside",
        )
    )
    aggregates = {
        "met": ("sum", "inside"),
        "worth": ("sum", "IF(inside = 1, value, 0)"),
    }
    totals = (
        with_running_aggregates(
            node_bits, ["place"], ["high", "inside"], _BOUND_BLOCK, **aggregates
        )
        .filter("inside = 0")
        .groupBy("id")
        .agg(
            *exprs(
                "sum(met) FILTER (WHERE place.upward) AS depth",
                "sum(met) FILTER (WHERE NOT place.upward) AS descendants",
                "sum(worth) FILTER (WHERE NOT place.upward) AS value_below",
            )
        )
    )
    rollup_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in ("depth", "descendants", "value_below")
    ]
    return nodes.join(totals, "id", "left").selectExpr(*nodes.columns, *rollup_exprs)


def roll_up_chains(nodes: DataFrame) -> DataFrame:
    """Add `size`, `height`, `total` and `in_loop` to adjacency-list nodes (`id`, `parent`, `value`).

    `size` and `total` cover the node and all its descendants, each counted once. `height` is the
    distance to the farthest descendant. Parent references may be dangling or form cycles.
    """
    traversed = _traverse_by_pointer_jumping(nodes)
    cycle_node_ids = (
        traversed.filter("ahead IS NOT NULL")
        .selectExpr("ahead AS id", "true AS in_loop")
        .distinct()
    )
    flagged = traversed.join(cycle_node_ids, "id", "left").fillna({"in_loop": False})
    tree_nodes = flagged.filter("NOT in_loop")
    cycle_nodes = _roll_up_cycles(
        flagged.filter("in_loop"), tree_nodes.filter("ahead IS NOT NULL")
    )
    columns = ["id", "parent", "value", "size", "height", "total", "in_loop"]
    return union_all(df.selectExpr(*columns) for df in (tree_nodes, cycle_nodes))


def resolve_root_values(nodes: DataFrame) -> DataFrame:
    """Return each `id` with the value of its root, given acyclic nodes (`id`, `parent`, `value`).

    Pointer jumping doubles the stride on each iteration, so a path of length n takes about log2(n) iterations.
    """
    while not nodes.filter("parent IS NOT NULL").isEmpty():
        parents = nodes.selectExpr("id AS parent", "struct(parent, value) AS above")
        jump_exprs = (
            "above.parent AS parent",
            "IF(above IS NULL, value, above.value) AS value",
        )
        nodes = stage(lookup(nodes, parents, "parent").selectExpr("id", *jump_exprs))
    return nodes.select("id", "value")


def _traverse_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Follow all parent pointers in parallel, doubling the stride on each iteration.

    `ahead` is the ancestor one stride away, or null past the root. `size`, `height` and `total` cover the
    node and its descendants less than one stride away; on a cycle they count nodes repeatedly and are invalid.
    `lowest` is the minimum id less than one stride ahead and `steps` is the distance to it. On convergence,
    these identify a node's cycle and its position in that cycle.
    """
    state = nodes.selectExpr(
        "*",
        "parent AS ahead",
        "1L AS size",
        "0L AS height",
        "value AS total",
        "id AS lowest",
        "0L AS steps",
    )
    state = stage(state)
    stride = 1
    prev_target_count = None
    while True:
        targets = state.selectExpr(
            "id AS ahead",
            "ahead AS further",
            "lowest AS next_lowest",
            "steps AS next_steps",
        )
        descendant_totals = (
            state.filter("ahead IS NOT NULL")
            .groupBy(*exprs("ahead AS id"))
            .agg(
                *exprs(
                    "sum(size) AS more",
                    f"max(height) + {stride} AS deeper",
                    "sum(total) AS extra",
                )
            )
        )
        state = stage(
            lookup(
                state.join(descendant_totals, "id", "left"), targets, "ahead"
            ).selectExpr(
                "id",
                "parent",
                "value",
                "further AS ahead",
                "size + coalesce(more, 0) AS size",
                "greatest(height, deeper) AS height",
                "total + coalesce(extra, 0) AS total",
                "least(lowest, next_lowest) AS lowest",
                f"IF(next_lowest < lowest, next_steps + {stride}, steps) AS steps",
            )
        )
        # Once the set of pointer targets stops shrinking, it contains only cycle nodes.
        target_count, updated_count = (
            state.filter("ahead IS NOT NULL")
            .selectExpr("count(DISTINCT ahead)", f"count_if(steps >= {stride})")
            .collect()[0]
        )
        if target_count == 0 or (
            target_count == prev_target_count and updated_count == 0
        ):
            return state
        stride = stride * 2
        prev_target_count = target_count


def _roll_up_cycles(cycle_nodes: DataFrame, attached_nodes: DataFrame) -> DataFrame:
    """Compute each cycle node's rollup over its entire cycle and all trees attached to that cycle."""
    subtree_totals = attached_nodes.groupBy(*exprs("parent AS id")).agg(
        *exprs("sum(size) AS more", "max(height) + 1 AS deeper", "sum(total) AS extra")
    )
    enriched_nodes = stage(
        cycle_nodes.join(subtree_totals, "id", "left").selectExpr(
            "id",
            "parent",
            "value",
            "in_loop",
            "lowest",
            "steps",
            "more",
            "extra",
            "steps + coalesce(deeper, 0) AS way",
        )
    )
    cycle_totals = enriched_nodes.groupBy("lowest").agg(
        *exprs(
            "count(*) AS length",
            "count(*) + coalesce(sum(more), 0) AS size",
            "sum(value) + coalesce(sum(extra), 0) AS total",
            "max(way) AS longest_way",
        )
    )
    # A path that enters the cycle after a node must wrap around to reach it.
    with_wraparound = with_running_aggregates(
        enriched_nodes, ["lowest"], ["steps"], _STEP_BLOCK, way_round=("max", "way")
    )
    height_expr = "greatest(longest_way, way_round + length) - steps AS height"
    return lookup(with_wraparound, cycle_totals, "lowest").selectExpr("*", height_expr)
