"""Backdate dimension history so that sales loaded for earlier dates join to a valid version."""

from datetime import datetime

from pyspark.sql import DataFrame

from servery.functions.sql import exprs, literal, literals
from servery.model.dimensions import DIMENSIONS, ScdType
from servery.operators.joins import lookup_null_safe
from servery.sources.scratch import stage
from servery.sources.store import Store
from servery.warehouse.dimension_views import all_versions
from servery.warehouse.install import write_dimension

_WITH_HISTORY = [
    dimension for dimension in DIMENSIONS if dimension.history is not ScdType.OVERWRITE
]


def backdate(store: Store, start: datetime) -> DataFrame:
    """Backdate the first version of each version chain to `start` if it begins later, and commit the dimensions.

    Returns all versions with their `old_from_date`.
    """
    versions = all_versions(store).withColumnRenamed("from_date", "old_from_date")
    chains_to_backdate = (
        versions.filter(
            f"dimension IN ({literals(dimension.name for dimension in _WITH_HISTORY)})"
        )
        .groupBy("dimension", "chain")
        .agg(*exprs("min(old_from_date) AS first_from"))
        .filter(f"first_from > {literal(start)}")
    )
    from_date_expr = (
        f"IF(old_from_date = first_from, {literal(start)}, old_from_date) AS from_date"
    )
    backdated = lookup_null_safe(
        versions, chains_to_backdate, ["dimension", "chain"]
    ).selectExpr("*", from_date_expr)
    backdated = stage(backdated.drop("chain", "natural_key", "first_from"))
    with store.transaction() as transaction:
        for dimension in _WITH_HISTORY:
            write_dimension(
                transaction,
                dimension,
                backdated.filter(f"dimension = '{dimension.name}'"),
            )
    return backdated
