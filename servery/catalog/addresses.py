"""Validate and load countries and employee addresses, which arrive as raw full snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import all_true_names
from servery.model.tables import TABLES
from servery.operators.integrity import find_duplicates
from servery.operators.joins import lookup, lookup_null_safe, union_all
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import Store

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "iso": 2,
    "name": 100,
    "nicename": 150,
    "iso3": 3,
    "address_street": 200,
    "address_number": 30,
    "address_zip": 20,
    "address_city": 150,
    "address_region": 150,
}
REQUIRED_IN_ADDRESS = ("emp_id", "address_street", "address_city", "country_id")


def load_addresses(store: Store, countries: DataFrame, addresses: DataFrame) -> None:
    """Overwrite `countries` and `addresses` with the valid input rows in a single commit.

    Invalid rows go to `rejected_countries` and `rejected_addresses` with all validation errors in `faults`.
    Empty strings are converted to null, then rows are deduplicated and counted in `copies`. The commit
    is skipped if the store already holds this result.
    """
    with scratch_scope(store.spark):
        countries = stage(check_countries(countries))
        employees = store["persons"].filter("job_id IS NOT NULL")
        addresses = stage(
            check_addresses(addresses, countries.filter("size(faults) = 0"), employees)
        )
        tables = {}
        for name, df in (("countries", countries), ("addresses", addresses)):
            tables |= {
                name: df.filter("size(faults) = 0"),
                f"rejected_{name}": df.filter("size(faults) > 0"),
            }
        if all(_matches_stored_table(store, name, df) for name, df in tables.items()):
            return
        with store.transaction() as transaction:
            for name, df in tables.items():
                transaction.replace(name, df)


def check_countries(countries: DataFrame) -> DataFrame:
    """Deduplicate countries and add `faults`: `duplicate` for a non-unique id, `length` for an overlong string."""
    return _with_validation_errors(
        _deduplicate(countries, "countries"), ["country_id"], {}
    )


def check_addresses(
    addresses: DataFrame, countries: DataFrame, employees: DataFrame
) -> DataFrame:
    """Deduplicate addresses and add `faults`: `duplicate`, `length`, `no_country`, `no_employee` and `required`.

    Employees may share an address id, so the composite key is (`address_id`, `emp_id`).
    """
    df = _deduplicate(addresses, "addresses")
    df = lookup(
        df, countries.selectExpr("country_id", "true AS has_country"), "country_id"
    )
    df = lookup(
        df, employees.selectExpr("pers_id AS emp_id", "true AS has_employee"), "emp_id"
    )
    checks = {
        "no_country": "country_id IS NOT NULL AND has_country IS NULL",
        "no_employee": "emp_id IS NOT NULL AND has_employee IS NULL",
        "required": " OR ".join(f"{column} IS NULL" for column in REQUIRED_IN_ADDRESS),
    }
    return _with_validation_errors(df, ["address_id", "emp_id"], checks).drop(
        "has_country", "has_employee"
    )


def _deduplicate(df: DataFrame, table: str) -> DataFrame:
    schema = {
        name: dtype for name, dtype in TABLES[table].columns.items() if name != "copies"
    }
    projection = (
        f"nullif({name}, '') AS {name}" if dtype == "string" else name
        for name, dtype in schema.items()
    )
    return stage(
        df.selectExpr(*projection).groupBy(*schema).agg(F.expr("count(*) AS copies"))
    )


def _with_validation_errors(
    df: DataFrame, key: Sequence[str], extra_checks: Mapping[str, str]
) -> DataFrame:
    duplicate_keys = find_duplicates(df.dropna(subset=list(key)), key).selectExpr(
        *key, "true AS shares_key"
    )
    too_long = " OR ".join(
        f"length({name}) > {limit}"
        for name, limit in MAX_LENGTHS.items()
        if name in df.columns
    )
    errors_expr = all_true_names(
        {"duplicate": "shares_key", "length": too_long, **extra_checks}
    )
    return lookup_null_safe(df, duplicate_keys, key).selectExpr(
        *df.columns, f"{errors_expr} AS faults"
    )


def _matches_stored_table(store: Store, name: str, df: DataFrame) -> bool:
    """Compare `df` to the stored table. Both are deduplicated, so they match if their union has every row twice."""
    combined = union_all([store[name], TABLES[name].conform(df)])
    return (
        bool(store.files(name).changed_in)
        and combined.groupBy(*combined.columns).count().filter("`count` < 2").isEmpty()
    )
