"""Connected components of a graph, in built-in operators only."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs
from servery.operators.joins import lookup_null_safe
from servery.sources.scratch import stage


def connected_components(
    links: DataFrame, keep: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """(`id`, `root`) of every node of the links (`a`, `b`) but the lowest of each component, which is its root.

    Alternating large-star and small-star steps (Kiveris et al., 2014) turn each component into a star
    without ever adding edges. Even a chain takes only about as many passes as its length has bits.
    `keep` stores the result of a pass.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = keep(edges.distinct())
        ends = edges.selectExpr("stack(2, high, low, low, low) AS (node, neighbour)")
        nodes = ends.groupBy("node").agg(
            *exprs("min(neighbour) AS lowest", "count(*) AS degree")
        )
        inner = keep(
            nodes.filter("lowest < node AND degree > 1").selectExpr(
                "node AS low", "lowest"
            )
        )
        if inner.isEmpty():
            return edges.selectExpr("high AS id", "low AS root")
        raised = edges.join(inner, "low", "left").selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
        parents = raised.groupBy("high").agg(F.expr("min(low) AS parent"))
        edges = lookup_null_safe(raised, parents, ["high"], "inner").selectExpr(
            "IF(low = parent, high, low) AS high", "parent AS low"
        )
