"""DataFrame utilities shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.operators.sizing import source_sizes
from servery.sources.scratch import scratch_scope, stage

# Broadcast threshold, measured as Parquet file size. The in-memory size is several times larger.
MAX_BROADCAST_BYTES = 16 * 2**20

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_columns(rows: DataFrame, *expressions: str) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and select `expressions` alongside it."""
    return rows.selectExpr("struct(*) AS row", *expressions)


def unpack_columns(rows: DataFrame, **result_exprs: str) -> DataFrame:
    """Restore the packed columns and append `result_exprs`, replacing any columns with the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_exprs
    ]
    result_cols = [F.expr(value).alias(name) for name, value in result_exprs.items()]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def digest(text: str) -> str:
    """Build a SQL expression that hashes `text` to a 16-byte join key. Null is treated as the empty string."""
    return f"unhex(left(sha2(coalesce({text}, ''), 256), 32))"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the SQL expression `body`, evaluating it once even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def materialize(rows: DataFrame) -> DataFrame:
    """Run `stage` with eager shuffle file cleanup, instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    if conf.get(_RELEASE_SHUFFLES) == "true":
        return stage(rows)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_RELEASE_SHUFFLES, "false")


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate data it staged."""
    return materialize_all_with_cleanup(spark, lambda: [build()])[0]


def materialize_all_with_cleanup(
    spark: SparkSession, build: Callable[[], Iterable[DataFrame]]
) -> list[DataFrame]:
    """Like `materialize_with_cleanup`, but for multiple DataFrames, which are computed sequentially."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return [outer_context.run(materialize, rows) for rows in build()]


def source_bytes(rows: DataFrame) -> int:
    """Return the file size of the largest source that `rows` reads. Unknown sizes are treated as very large."""
    return max(source_sizes(rows))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough; otherwise the join shuffles."""
    table = materialize(rows)
    return F.broadcast(table) if source_bytes(table) <= MAX_BROADCAST_BYTES else table


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values. Unlike `createDataFrame`, reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def join_ranges(
    rows: DataFrame, first: str, last: str, ranges: Sequence[Mapping], fields: str
) -> DataFrame:
    """Join each row to the ranges that overlap its interval [`first`, `last`].

    The ranges must be disjoint and non-negative, with inclusive bounds `low` and `high`; `fields` is the
    schema of their other columns. Binning at roughly the average range width provides an equi-join key, so the
    broadcast table has at most twice as many rows as ranges and each row is compared only with nearby ranges.
    """
    bin_size = (
        max((bounds["high"] for bounds in ranges), default=0) // max(len(ranges), 1) + 1
    )
    range_table = literal_table(
        rows.sparkSession, ranges, f"low bigint, high bigint, {fields}"
    )
    binned_ranges = range_table.selectExpr(
        "*", f"explode(sequence(low DIV {bin_size}, high DIV {bin_size})) AS cell"
    )
    binned_rows = rows.selectExpr(
        "*",
        f"explode(sequence(({first}) DIV {bin_size}, ({last}) DIV {bin_size})) AS cell",
    )
    overlap = f"{first} <= high AND {last} >= low AND cell = greatest({first}, low) DIV {bin_size}"
    return (
        binned_rows.join(F.broadcast(binned_ranges), "cell")
        .filter(overlap)
        .drop("cell")
    )
