"""After a back-dated correction, rekey the option facts in the corrected period to the new version.

A split (`dimension`, `old_id`, `new_id`) reassigns facts from the old version to the new one for the new
version's validity period. Runs that skip rekeying save their splits in `owed_splits` for the next run that rekeys.
"""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.calendar import FACT_MINUTE, date_key, in_calendar, month_start
from servery.functions.sql import exprs, literal, literals
from servery.model.dimensions import Dimension
from servery.operators.joins import union_all
from servery.operators.periods import LONG_HISTORY, join_valid_at
from servery.sources.scratch import stage
from servery.sources.store import Transaction, months_in

# An inclusive (start, end) date range.
type Span = tuple[date, date]


def find_new_splits(
    dimension: Dimension, existing: DataFrame, history: DataFrame
) -> DataFrame:
    """Return old-to-new key mappings for the versions that a merge split from existing ones."""
    latest = existing.groupBy(*exprs("member_id AS split_from")).agg(
        *exprs("max(from_date) AS stored_from")
    )
    splits = history.filter("is_new AND NOT vanished").join(
        latest, ["split_from", "stored_from"], "left_semi"
    )
    return splits.selectExpr(
        f"'{dimension.name}' AS dimension",
        "split_from AS old_id",
        "member_id AS new_id",
    )


def chain_splits(pending: DataFrame, new: DataFrame) -> DataFrame:
    """Union pending and new splits, adding transitive ones: a pending A -> B and a new B -> C also yield A -> C."""
    transitive = pending.withColumnRenamed("new_id", "via").join(
        new.withColumnRenamed("old_id", "via"), ["dimension", "via"]
    )
    return union_all([pending, new, transitive.drop("via")])


def rekey_details(
    transaction: Transaction,
    details: DataFrame,
    splits: DataFrame,
    versions: Mapping[Dimension, DataFrame],
) -> None:
    """Rewrite the sale month partitions in which a foreign key changes, and log each change in `moved_details`.

    Only the new versions' date ranges are scanned, so partitions between widely separated corrections are skipped.
    """
    validity_ranges = union_all(
        df.selectExpr(
            f"'{dimension.name}' AS dimension",
            "member_id AS new_id",
            "from_date",
            "end_date",
        )
        for dimension, df in versions.items()
    )
    periods = stage(splits.join(validity_ranges, ["dimension", "new_id"]))
    scan_ranges = _covered_days(periods)
    if not scan_ranges:
        return
    max_periods = (
        periods.groupBy("dimension", "old_id").count().agg(F.max("count")).first()[0]
    )
    long_history = LONG_HISTORY if max_periods > LONG_HISTORY else None

    def join_new_keys(date_ranges: list[Span]) -> DataFrame:
        df = _filter_by_sale_date(details, date_ranges).selectExpr(
            "*", f"{FACT_MINUTE} AS sold_at"
        )
        for dimension in versions:
            key = dimension.foreign_key
            dim_periods = periods.filter(f"dimension = '{dimension.name}'").drop(
                "dimension"
            )
            key_mapping = dim_periods.withColumnsRenamed(
                {"old_id": key, "new_id": f"new_{key}"}
            )
            joined = join_valid_at(
                df, key_mapping, [key], "sold_at", "left", long_history=long_history
            )
            df = joined.drop("from_date", "end_date")
        return df

    change_structs = ", ".join(
        f"struct('{d.name}' AS dimension, {d.foreign_key} AS old_member_id, new_{d.foreign_key} AS new_member_id)"
        for d in versions
    )
    candidates = join_new_keys(scan_ranges)
    key_changes = candidates.selectExpr(
        "isf_guid", "disf_guid", "sale_month", f"inline(array({change_structs}))"
    )
    key_changes = stage(key_changes.filter("new_member_id IS NOT NULL"))
    if months := months_in(key_changes, "sale_month"):
        updated_keys = {
            d.foreign_key: F.coalesce(f"new_{d.foreign_key}", d.foreign_key)
            for d in versions
        }
        rewrite_ranges = _merge_spans(
            (month, month + timedelta(days=30)) for month in months
        )
        partition_rows = join_new_keys(rewrite_ranges).filter(
            f"sale_month IN ({literals(months)})"
        )
        transaction.replace_months(
            "detailed_item_sales_fact", partition_rows.withColumns(updated_keys)
        )
        transaction.append("moved_details", key_changes)


def _covered_days(periods: DataFrame) -> list[Span]:
    """Return date ranges covering all periods.

    Periods are grouped by start month, so the number of ranges is bounded by the size of the calendar.
    """
    month_expr = (
        f"IF({in_calendar('from_date')}, {month_start('from_date')}, NULL) AS month"
    )
    spans = periods.groupBy(F.expr(month_expr)).agg(
        *exprs("date(min(from_date))", "date(max(end_date))")
    )
    return _merge_spans((start, end) for _, start, end in spans.collect())


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and (start - merged[-1][1]).days <= 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _filter_by_sale_date(facts: DataFrame, date_ranges: list[Span]) -> DataFrame:
    """Filter facts by date. `sale_month` prunes store partitions, and `dim_date_id` prunes row groups in exports."""
    month_filters = (
        f"sale_month BETWEEN {literal(start.replace(day=1))} AND {literal(end)}"
        for start, end in date_ranges
    )
    date_filters = (
        f"dim_date_id BETWEEN {date_key(literal(start))} AND {date_key(literal(end))}"
        for start, end in date_ranges
    )
    return facts.filter(" OR ".join(month_filters)).filter(" OR ".join(date_filters))
