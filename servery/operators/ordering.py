"""Skew-tolerant row numbering, running aggregates and top-k that avoid processing a large group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from servery.functions.sql import exprs
from servery.operators.sizing import HotKeys, find_hot_keys
from servery.sources.scratch import stage

# SQL templates per aggregate type: one to compute it, and one to merge it with the result of preceding blocks.
_AGGREGATES = {
    "sum": ("coalesce(sum({value}) {over}, 0)", "coalesce({earlier}, 0) + {local}"),
    "xor": ("coalesce(bit_xor({value}) {over}, 0)", "coalesce({earlier}, 0) ^ {local}"),
    "max": ("max({value}) {over}", "greatest({earlier}, {local})"),
    "last": ("last({value}, true) {over}", "coalesce({local}, {earlier})"),
}

_SUBPARTITION_COLUMNS = ["_hash", "_piece"]
_MAX_BLOCK_BITS = 22

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: str,
    descending: bool = False,
    hot: HotKeys | None = None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, *excluding* the current row.

    Each aggregate is a (type, expression) pair such as `("sum", "amount")`. The type is `sum`, `xor`, `max` or
    `last` (the last non-null value). `sum` and `xor` start at 0, the others at null.

    A plain window sorts all rows of a key in one task, so hot keys are detected first and split into
    subpartitions by `block`, an expression that must be non-decreasing in `order_by` order. One window runs within
    each subpartition, and a second over the subpartition totals supplies the preceding aggregate. Pass `hot`
    if the hot keys are already known.
    """

    def build_window(partition_exprs: Sequence[str], sort_exprs: Sequence[str]) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_exprs)}" if partition_exprs else ""
        )
        sort_order = ", ".join(
            f"{expr} {'DESC' if descending else 'ASC'}" for expr in sort_exprs
        )
        return f"OVER ({partition_clause} ORDER BY {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def build_agg(name: str, over: str, value: str | None = None) -> str:
        agg_type, default_value = aggregates[name]
        return _AGGREGATES[agg_type][0].format(value=value or default_value, over=over)

    def build_partial_agg(name: str) -> str:
        agg_type, value = aggregates[name]
        if agg_type != "last":
            return build_agg(name, over="")
        sort_key = f"IF(({value}) IS NULL, NULL, struct({', '.join(order_by)}))"
        return f"{'min_by' if descending else 'max_by'}({value}, {sort_key})"

    is_hot = (hot or find_hot_keys(rows, keys)).condition
    if is_hot is None:
        return rows.selectExpr(
            "*",
            *(
                f"{build_agg(name, build_window(keys, order_by))} AS {name}"
                for name in aggregates
            ),
        )

    # A leading hash lets Spark sort on a single number instead of comparing whole keys.
    subpartition_key = (
        f"struct({', '.join([*keys, f'IF({is_hot}, {block}, NULL) AS _block'])})"
    )
    subpartitioned = rows.selectExpr(
        "*", f"xxhash64({subpartition_key}) AS _hash", f"{subpartition_key} AS _piece"
    )
    key_fields = [f"_piece.{key}" for key in keys]
    prefix_window = build_window(
        keys and [f"xxhash64({', '.join(key_fields)})", *key_fields], ["_piece._block"]
    )
    prefix_totals = (
        subpartitioned.filter(is_hot)
        .groupBy(*_SUBPARTITION_COLUMNS)
        .agg(*exprs(*(f"{build_partial_agg(name)} AS {name}" for name in aggregates)))
        .selectExpr(
            *_SUBPARTITION_COLUMNS,
            *(
                f"{build_agg(name, prefix_window, name)} AS _earlier_{name}"
                for name in aggregates
            ),
        )
    )
    local_exprs = [
        f"{build_agg(name, build_window(_SUBPARTITION_COLUMNS, order_by))} AS _local_{name}"
        for name in aggregates
    ]
    combined_exprs = [
        _AGGREGATES[agg_type][1].format(
            earlier=f"_earlier_{name}", local=f"_local_{name}"
        )
        + f" AS {name}"
        for name, (agg_type, _) in aggregates.items()
    ]
    joined = subpartitioned.selectExpr("*", *local_exprs).join(
        prefix_totals.hint("merge"), _SUBPARTITION_COLUMNS, "left"
    )
    return joined.selectExpr(*rows.columns, *combined_exprs)


def running_by_seq(
    rows: DataFrame,
    keys: Sequence[str],
    *tie_breakers: str,
    descending: bool = False,
    hot: HotKeys | None = None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Apply `with_running_aggregates` in `seq` order.

    Sequence numbers are unique, so a block's width bounds its row count. The width scales with the square
    root of the largest key's row count, which keeps both the block size and the number of blocks per key small.
    """
    hot = hot or find_hot_keys(rows, keys)
    block_bits = min(hot.busiest.bit_length() // 2 + 4, _MAX_BLOCK_BITS)
    return with_running_aggregates(
        rows,
        keys,
        ["seq", *tie_breakers],
        f"shiftright(seq, {block_bits})",
        descending,
        hot,
        **aggregates,
    )


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers sorted by `order_by`, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    sorted_df = stage(
        rows.orderBy(*exprs(*order_by)).selectExpr(
            "*", "monotonically_increasing_id() AS _place"
        )
    )
    partition_id = f"CAST(shiftright(_place, {_ROW_BITS}) AS int)"
    sizes = (
        dict(sorted_df.groupBy(*exprs(partition_id)).count().collect())
        if len(sorted_df.inputFiles()) > 1
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    offset_literals = ", ".join(f"{offset}L" for offset in offsets)
    row_number_expr = (
        f"array({offset_literals})[{partition_id}] + (_place & {2**_ROW_BITS - 1})"
    )
    return sorted_df.selectExpr(*rows.columns, f"{row_number_expr} AS {output_col}")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their one-based rank in `rank_col`.

    Spark applies the limit both before and after the shuffle, so large groups are pruned map-side.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return rows.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {limit}"
    )


def high_water_mark(rows: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, floored at 0. New numbers continue from this value."""
    return rows.selectExpr(f"greatest(max({column}), 0)").collect()[0][0]
