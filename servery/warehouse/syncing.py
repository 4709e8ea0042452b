"""Reconcile the dimensions with a full catalogue snapshot to recover from lost change events."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from servery.functions.events import write_envelope, write_leaves
from servery.functions.sql import all_true_names, exprs, first_true_name, literal
from servery.model.dimensions import COLUMN_TYPES, DIMENSIONS, Dimension, ScdType
from servery.model.tables import Tables
from servery.operators.joins import union_all
from servery.operators.ordering import number_rows
from servery.operators.periods import IS_OPEN
from servery.sources.scratch import stage
from servery.sources.store import Store
from servery.warehouse.change_feed import apply_feed, next_seq
from servery.warehouse.dimension_views import latest_members, with_parent_ids


def sync_dimensions(
    store: Store, snapshots: Mapping[Dimension, DataFrame], snapshot_time: datetime
) -> DataFrame:
    """Generate and apply change events, dated `snapshot_time`, so that the current members match `snapshots`.

    `snapshots` holds each dimension's natural key and event fields. Unchanged keys produce no event, so
    history and surrogate keys are preserved. The events are appended to the change feed in the same commit.
    Returns the events, each with its `seq`, `target`, `action`, natural key and `differing` fields.
    """
    changes = union_all(
        _diff_dimension(store, dimension, df, snapshot_time)
        for dimension, df in snapshots.items()
    )
    events = number_rows(
        stage(changes), ["turn", "natural_id", "content"], "seq", next_seq(store)
    )
    apply_feed(
        store,
        events.selectExpr("*", "concat('sync-', seq) AS filename"),
        log_to="change_feed",
    )
    return events


def _diff_dimension(
    tables: Tables, dimension: Dimension, snapshot: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Return one change event per natural key that is out of sync with the snapshot.

    A field's min and max over a key's current versions show whether any version differs, so both sides are
    compared in a single aggregation. If a key has several snapshot rows, the one with the lowest menu ID is used.
    """
    key = dimension.natural_key
    fields = [
        name for name in dimension.value_fields if name not in dimension.natural_key
    ]
    keeps_history = dimension.history is not ScdType.OVERWRITE
    current_versions = (
        tables[dimension.versions_table].filter(IS_OPEN)
        if keeps_history
        else latest_members(tables, dimension)
    )
    existing = with_parent_ids(
        current_versions.filter("member_id >= 0").dropna(subset=list(key)),
        tables,
        dimension,
        "left",
    )

    def pack_fields(df: DataFrame, alias: str) -> DataFrame:
        field_exprs = [
            f"nullif({f}, '') AS {f}" if COLUMN_TYPES[f] == "string" else f
            for f in fields
        ]
        return df.selectExpr(*key, f"struct({', '.join(field_exprs)}) AS {alias}")

    priority_expr = (
        "struct(wanted.original_menu_id)" if "original_menu_id" in fields else "0"
    )
    min_max_exprs = [
        f"{agg_func}(IF(held IS NULL, NULL, struct(held.{field}))) AS {agg_func}_{field}"
        for field in fields
        for agg_func in ("min", "max")
    ]
    snapshot_row_expr = (
        f"min_by(wanted, IF(wanted IS NULL, NULL, {priority_expr})) AS wanted"
    )
    combined = union_all(
        [pack_fields(snapshot, "wanted"), pack_fields(existing, "held")]
    )
    aggregated = combined.groupBy(*key).agg(
        *exprs(snapshot_row_expr, "count(held) AS held", *min_max_exprs)
    )

    exists_in_both = "held > 0 AND wanted IS NOT NULL"
    changed_fields_expr = all_true_names(
        {
            f: f"{exists_in_both} AND NOT (min_{f}.{f} <=> wanted.{f} AND max_{f}.{f} <=> wanted.{f})"
            for f in sorted(fields)
        }
    )
    action_conditions = {
        "INSERT": "held = 0",
        "UPDATE": "size(differing) > 0",
        "DELETE": f"wanted IS NULL AND {keeps_history}",
    }
    values_expr = write_leaves(
        {
            name: name if name in key else f"wanted.{name}"
            for name in dimension.value_fields
        }
    )
    content_expr = write_envelope(
        "action",
        literal(dimension.name),
        write_leaves(dict(zip(key, key))),
        values_expr,
        snapshot_time,
    )
    return (
        aggregated.selectExpr("*", f"{changed_fields_expr} AS differing")
        .selectExpr("*", f"{first_true_name(action_conditions)} AS action")
        .filter("action IS NOT NULL")
        .selectExpr(
            f"{DIMENSIONS.index(dimension)} AS turn",
            f"'{dimension.name}' AS target",
            f"{key[0]} AS natural_id",
            *key[1:],
            "action",
            "differing",
            f"{content_expr} AS content",
        )
    )
