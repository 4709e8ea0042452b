"""Column validation rules for the catalogue, applied to both edit commands and stored rows."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from servery.functions.sql import literal, literals
from servery.model.commands import PARAMETER_TYPES, SIGNATURES
from servery.model.dimensions import DIMENSIONS
from servery.model.references import CATALOG_KEYS
from servery.model.tables import CATALOG_TABLES, TABLES, Tables
from servery.operators.integrity import violated_rules, find_violations
from servery.operators.joins import union_all

# Maximum length of each string column, in code points.
MAX_LENGTHS = {
    "social_sec_num": 20,
    "name": 50,
    "last_name": 50,
    "first_name": 50,
    "json_tag": 50,
    "price_name": 50,
    "job_title": 50,
    "phone_number": 50,
    "middle_names": 150,
    "email": 150,
    "subtitle": 200,
    "description": 1000,
}
MIN_OPTION_NAME_LENGTH = 3

# Allowed codes (case-insensitive), and the pattern that an upper-cased email must contain.
ALLOWED_CODES = {
    "gender": ("I", "M", "F"),
    "ptype": ("C", "E"),
    "phone_type": ("MOBILE", "PRIVATE", "WORK", "LANDLINE"),
    "session_status": ("O", "P", "E"),
}
EMAIL_PATTERN = r"[A-Z0-9._%-]+@[A-Z0-9._%-]+\.[A-Z]{2,4}"

# Maps (column, rule type) to the SQL predicate that non-null values must satisfy.
Rules = dict[tuple[str, str], str]

_RULES: Rules = {
    **{
        (column, "length"): f"length({column}) <= {limit}"
        for column, limit in MAX_LENGTHS.items()
    },
    **{
        (column, "code"): f"upper({column}) IN ({literals(codes)})"
        for column, codes in ALLOWED_CODES.items()
    },
    ("weighted", "code"): "weighted IN (0, 1)",
    ("email", "pattern"): f"upper(email) RLIKE {literal(EMAIL_PATTERN)}",
    ("allergenes", "range"): "allergenes BETWEEN 0 AND 16383",
    ("price", "range"): "price BETWEEN 0 AND 9999.99",
    ("salary", "range"): "salary BETWEEN -9999.99 AND 9999.99",
    ("weight", "range"): "weight >= 0",
    ("rgt", "range"): "rgt > lft",
    ("session_closed", "range"): "session_closed >= session_start",
}
_REQUIRED_COLUMNS = "name last_name first_name email ptype job_title json_tag lft rgt weight allergenes price".split()
_OPTION_NAME_RULES = {
    (
        "name",
        "length",
    ): f"length(name) BETWEEN {MIN_OPTION_NAME_LENGTH} AND {MAX_LENGTHS['name']}"
}

# Tables with stricter rules, and the ops that write to them.
_TABLE_RULE_OVERRIDES = {
    "extra_items": _OPTION_NAME_RULES
    | {("price", "range"): "price BETWEEN 0 AND 9.99"},
    "selections": _OPTION_NAME_RULES,
    "selection_groups": _OPTION_NAME_RULES,
    "w_menus_prices": {("weight", "range"): "weight >= 1"},
}
_OVERRIDE_TABLE_BY_OP = {
    "insert_extra_item": "extra_items",
    "update_extra_item": "extra_items",
    "insert_selection": "selections",
    "update_selection": "selections",
    "insert_selection_group": "selection_groups",
    "update_selection_group": "selection_groups",
    "insert_weighted_menu": "w_menus_prices",
}


def find_command_violations(commands: DataFrame) -> DataFrame:
    """Return one row per command, `parameter` and violated `rule`. Only the op's own parameters are validated."""
    violations = _empty_as_null(commands).selectExpr(
        "seq", "op", f"explode({_command_violations_expr(SIGNATURES)}) AS rule"
    )
    return violations.selectExpr("seq", *_split_rule("parameter"), "op")


def filter_valid_commands(
    commands: DataFrame, ops: Iterable[str] = tuple(SIGNATURES)
) -> DataFrame:
    """Return the commands with an op in `ops` that pass all rules, with empty strings converted to null."""
    return _empty_as_null(commands).filter(
        f"array_size({_command_violations_expr(ops)}) = 0"
    )


def find_stored_violations(tables: Tables) -> DataFrame:
    """Return one row per stored catalogue or dimension row, column and violated rule, with the row key as a string."""
    checks = {}
    for table in CATALOG_TABLES:
        required = [
            column for column in TABLES[table].columns if column in _REQUIRED_COLUMNS
        ]
        checks[table] = (
            tables[table],
            CATALOG_KEYS[table],
            _not_null_rules(required) | _get_table_rules(table),
        )
    for dimension in DIMENSIONS:
        table, columns = dimension.versions_table, (
            *dimension.natural_key,
            *dimension.required,
        )
        required = _not_null_rules(
            [*columns, *(parent.foreign_key for parent in dimension.parents)]
        )
        rules = required | _RULES | {("end_date", "range"): "end_date > from_date"}
        checks[table] = (
            tables[table].filter("member_id >= 0"),
            ("member_id", "from_date"),
            rules,
        )
    checks["dim_sessions"] = (
        tables["dim_sessions"].filter("dim_sessions_id >= 0"),
        ("dim_sessions_id",),
        _RULES,
    )

    violations = []
    for table, (df, key, rules) in checks.items():
        if predicates := _select_column_rules(rules, df.columns):
            row_id_exprs = (
                f"'{table}' AS table_name",
                f"concat_ws('/', {', '.join(key)}) AS row_key",
            )
            violations.append(
                find_violations(df, predicates).selectExpr(
                    *row_id_exprs, *_split_rule("column_name")
                )
            )
    return union_all(violations)


def _not_null_rules(columns: Iterable[str]) -> Rules:
    return {(column, "required"): f"{column} IS NOT NULL" for column in columns}


def _get_table_rules(table: str | None) -> Rules:
    return _RULES | _TABLE_RULE_OVERRIDES.get(table, {})


def _select_column_rules(rules: Rules, columns: Collection[str]) -> dict[str, str]:
    """Return the predicates for the given columns, keyed by `<column>.<rule_type>`."""
    return {
        f"{column}.{rule_type}": predicate
        for (column, rule_type), predicate in rules.items()
        if column in columns
    }


def _command_violations_expr(ops: Iterable[str]) -> str:
    """Build a SQL expression listing the rules a command violates. An op not in `ops` violates `op.code`."""
    branches = []
    for op in ops:
        required = _not_null_rules(
            name for name, is_required in SIGNATURES[op].items() if is_required
        )
        rules = _select_column_rules(
            required | _get_table_rules(_OVERRIDE_TABLE_BY_OP.get(op)), SIGNATURES[op]
        )
        branches.append(f"WHEN {literal(op)} THEN {violated_rules(rules)}")
    return f"CASE op {' '.join(branches)} ELSE array('op.code') END"


def _empty_as_null(commands: DataFrame) -> DataFrame:
    string_cols = {
        name for name, sql_type in PARAMETER_TYPES.items() if sql_type == "string"
    }
    return commands.selectExpr(
        *(
            f"IF({c} = '', NULL, {c}) AS {c}" if c in string_cols else c
            for c in commands.columns
        )
    )


def _split_rule(column_alias: str) -> list[str]:
    return [
        f"substring_index(rule, '.', 1) AS {column_alias}",
        "substring_index(rule, '.', -1) AS rule",
    ]
