"""Operators on rows with a validity period from `from_date` (inclusive) to `end_date` (exclusive)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.calendar import MIN_VALID_FROM, OPEN_END, seconds_between
from servery.functions.sql import exprs, literal
from servery.operators.joins import lookup_null_safe, id_join_condition, union_all
from servery.operators.ordering import (
    with_running_aggregates,
    running_by_seq,
    top_per_group,
)
from servery.operators.sizing import HotKeys, find_hot_keys
from servery.sources.scratch import stage

IS_OPEN = f"end_date = {literal(OPEN_END)}"
DAY_BLOCK = "CAST(from_date AS date)"

# Keys with more periods than this are split into time buckets for range joins.
LONG_HISTORY = 256
_PERIODS_PER_SLICE = 8


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each member's latest version by `from_date`, whether open or closed."""
    return top_per_group(
        versions, ["member_id"], ["from_date DESC", "end_date DESC"], 1, "_rank"
    ).drop("_rank")


def valid_at(versions: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the versions valid at `as_of`, or at query execution time if it is None."""
    as_of_expr = literal(as_of) if as_of else "localtimestamp()"
    return versions.filter(f"from_date <= {as_of_expr} AND {as_of_expr} < end_date")


def join_valid_at(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    how: str = "inner",
    bounds: tuple[str, str] = ("from_date", "end_date"),
    end_inclusive: bool = False,
    long_history: int | None = LONG_HISTORY,
) -> DataFrame:
    """Join each row to the periods of its key that contain `as_of_col`, a timestamp or sequence number.

    This point-in-time join is an equi-join with a range predicate, so each row is compared with every period
    of its key. That is cheapest unless a key has many periods. Keys with more than `long_history` periods are
    split into time buckets that become part of the join key, so a row is only compared within its own bucket.
    Pass None to skip that check when each key has a single period by design.

    The first column in `keys` must be an integer.
    """
    start, end = bounds
    if long_history is not None:
        df, periods, keys = _slice_long_histories(
            df, periods, keys, as_of_col, bounds, long_history
        )
    aliases = {key: f"_period_{key}" for key in keys}
    conditions = [
        id_join_condition(df, keys[0], aliases[keys[0]]),
        *(f"{key} = {aliases[key]}" for key in keys[1:]),
    ]
    conditions += [
        f"{start} <= {as_of_col}",
        f"{as_of_col} {'<=' if end_inclusive else '<'} {end}",
    ]
    joined = df.join(
        periods.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop("_slice", *aliases.values())


def _slice_long_histories(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    bounds: tuple[str, str],
    max_periods: int,
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    start, end = bounds
    is_timestamp = dict(periods.dtypes)[start] == "timestamp_ntz"

    def to_numeric(column: str) -> str:
        return f"CAST({seconds_between(literal(MIN_VALID_FROM), column) if is_timestamp else column} AS double)"

    def to_bucket(column: str) -> str:
        return f"coalesce(width_bucket({to_numeric(column)}, _grid.low, _grid.high, _grid.slices), 0)"

    bucket_spec_expr = (
        f"struct(min({to_numeric(start)}) AS low, max({to_numeric(start)}) AS high,"
        f" count(*) DIV {_PERIODS_PER_SLICE} + 1 AS slices, count(*) AS periods) AS _grid"
    )
    bucket_specs = (
        periods.groupBy(*keys)
        .agg(F.expr(bucket_spec_expr))
        .filter(f"_grid.periods > {max_periods}")
    )
    if bucket_specs.isEmpty():
        return df, periods, keys
    bucket_specs = stage(bucket_specs)
    bucketed_df = lookup_null_safe(df, bucket_specs, keys).selectExpr(
        *df.columns, f"{to_bucket(as_of_col)} AS _slice"
    )
    bucketed_periods = lookup_null_safe(
        periods.filter(f"{start} <= {end}"), bucket_specs, keys
    ).selectExpr(
        *periods.columns,
        f"explode(sequence({to_bucket(start)}, {to_bucket(end)})) AS _slice",
    )
    return bucketed_df, bucketed_periods, [*keys, "_slice"]


def merge_periods(
    periods: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Merge each key's adjacent or overlapping periods into the fewest periods that cover the same time."""
    periods = periods.filter("from_date < end_date").selectExpr(
        *keys, "from_date", "end_date"
    )
    order_by = ["from_date", "end_date"]
    hot = hot or find_hot_keys(periods, keys)
    with_max_end = with_running_aggregates(
        periods, keys, order_by, DAY_BLOCK, hot=hot, covered_to=("max", "end_date")
    )
    with_starts = with_max_end.selectExpr(
        *periods.columns, "IF(from_date <= covered_to, NULL, from_date) AS opens"
    )
    filled = with_running_aggregates(
        with_starts,
        keys,
        [*order_by, "opens IS NULL"],
        DAY_BLOCK,
        hot=hot,
        opened=("max", "opens"),
    )
    grouped = filled.groupBy(*keys, F.expr("coalesce(opens, opened) AS from_date"))
    return grouped.agg(F.expr("max(end_date) AS end_date"))


def resolve_overlaps_by_latest(
    periods: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return non-overlapping periods per key, taking `value_col` from the covering period with the latest start."""
    boundaries = periods.selectExpr(
        key, "explode(array(from_date, end_date)) AS edge"
    ).distinct()
    latest_values = stage(
        join_valid_at(boundaries, periods, [key], "edge", "left")
        .groupBy(key, "edge")
        .agg(
            *exprs(
                f"max_by({value_col}, from_date) AS {value_col}",
                "count(from_date) AS covering",
            )
        )
    )
    with_end_date = with_running_aggregates(
        latest_values,
        [key],
        ["edge"],
        "CAST(edge AS date)",
        descending=True,
        end_date=("last", "edge"),
    )
    return with_end_date.filter("covering > 0").selectExpr(
        key, value_col, "edge AS from_date", "end_date"
    )


def count_active_spans(
    df: DataFrame, spans: DataFrame, key: str, output_col: str, sole: str | None = None
) -> DataFrame:
    """Add the number of spans for each row's key that are active just before the row's `seq`.

    A span starts at sequence number `since` and ends at `until`; a null bound means unbounded. Instead of
    joining spans to rows, each span adds 1 to a running total at its start and -1 at its end. If `sole` names an
    integer column of `spans`, it is added to the result and populated only where exactly one span is active.
    """
    xor_value = sole or "0L"
    deltas_expr = (
        "array(struct(since AS seq, 1 AS step), struct(until AS seq, -1 AS step))"
    )
    deltas = (
        spans.selectExpr(key, f"{xor_value} AS toggled", f"inline({deltas_expr})")
        .filter(f"{key} IS NOT NULL AND (step = 1 OR seq IS NOT NULL)")
        .groupBy(key, "seq")
        .agg(*exprs("sum(step) AS _step", "bit_xor(toggled) AS _toggled"))
    )
    combined = stage(union_all([df, deltas]))
    running_totals = running_by_seq(
        combined, [key], "_step", _present=("sum", "_step"), _sole=("xor", "_toggled")
    )
    output_exprs = [
        f"_present AS {output_col}",
        *([f"IF(_present = 1, _sole, NULL) AS {sole}"] if sole else []),
    ]
    return running_totals.filter("_step IS NULL").selectExpr(*df.columns, *output_exprs)
