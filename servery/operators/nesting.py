"""Explode nested JSON values that may be arrays or objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.json import original_field


def explode_entries(
    df: DataFrame, variant_col: str, key_col: str, value_col: str, arrays: bool = True
) -> DataFrame:
    """Explode `variant_col` into one row per entry, dropping the original column.

    `key_col` holds the field name for objects, or the zero-based index for arrays.
    Other values produce no rows, and neither do arrays when `arrays` is False.
    """
    entries = df.lateralJoin(
        df.sparkSession.tvf.variant_explode(F.col(variant_col).outer())
    )
    if not arrays:
        entries = entries.filter("key IS NOT NULL")
    passthrough_cols = [column for column in df.columns if column != variant_col]
    key_expr, value_expr = original_field("key", "value")
    return entries.selectExpr(
        *passthrough_cols,
        f"coalesce({key_expr}, CAST(pos AS string)) AS {key_col}",
        f"{value_expr} AS {value_col}",
    )
