"""Forward as-of join with a value threshold that avoids a per-key cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs
from servery.operators.joins import lookup_null_safe
from servery.operators.sizing import find_hot_keys
from servery.sources.scratch import stage

BLOCK_BITS = 8


def first_at_least(
    df: DataFrame,
    entries: DataFrame,
    key: str,
    min_seq: str,
    min_value: str,
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add a `found` column with the lowest `seq` among entries where `seq >= min_seq` and `value >= min_value`.

    Entries are (key, `seq`, `value`), with `seq` unique per key. `found` is null if no entry matches.
    If any key has many entries, the entries are bucketed into blocks. A recursive search over each block's
    maximum value finds the first later block with a match, so a row scans only that block and its start block.
    """

    def collect_blocks(block_expr: str) -> DataFrame:
        aggregates = exprs(
            "sort_array(collect_list(struct(seq, value))) AS _entries",
            "max(value) AS value",
        )
        return entries.groupBy(key, F.expr(f"{block_expr} AS _block")).agg(*aggregates)

    def search_block(
        probe_df: DataFrame, blocks: DataFrame, block_expr: str, default: str = "NULL"
    ) -> DataFrame:
        joined = lookup_null_safe(
            probe_df.selectExpr("*", f"{block_expr} AS _block"),
            blocks.drop("value"),
            [key, "_block"],
        )
        first_match = f"get(filter(_entries, entry -> entry.seq >= {min_seq} AND entry.value >= {min_value}), 0).seq"
        return joined.selectExpr(
            *df.columns, f"coalesce({first_match}, {default}) AS found"
        )

    if find_hot_keys(entries, [key]).busiest <= 2**bits:
        return search_block(df, collect_blocks("0L"), "0L")
    blocks = stage(collect_blocks(f"shiftright(seq, {bits})"))
    start_block = f"shiftright({min_seq}, {bits})"
    with_next_block = first_at_least(
        df,
        blocks.selectExpr(key, "_block AS seq", "value"),
        key,
        f"{start_block} + 1",
        min_value,
        bits,
    )
    return search_block(
        search_block(with_next_block, blocks, "found"),
        blocks,
        start_block,
        default="found",
    )
