"""Test that call-order replay avoids unnecessary work for each table. All commands are synthetic."""

from datetime import datetime

from servery import Store
from servery.catalog import call_order, families
from servery.catalog.call_order import CallOrderResolver
from servery.model.tables import COMMAND_COLUMNS, Table
from servery.operators.periods import LONG_HISTORY
from servery.sources.scratch import stage
from tests.support.rows import sorted_tuples


def make_batch(spark, commands):
    rows = [
        command | {"seq": seq, "called_at": datetime(2024, 1, 1)}
        for seq, command in enumerate(commands, 1)
    ]
    commands_df = spark.createDataFrame(rows, Table(COMMAND_COLUMNS).ddl).coalesce(1)
    return CallOrderResolver(
        Store(spark), stage(commands_df.selectExpr("*", "false AS implied"))
    )


def test_hot_keys_of_row_edits_are_reused_across_timelines(spark, monkeypatch):
    commands = [
        {"op": "insert_menu_type", "mt_id": 1, "name": "Lunch", "json_tag": "menu"},
        {"op": "insert_menu", "menu_id": 1, "mt_id": 1, "name": "Soups"},
        {"op": "insert_menu", "menu_id": 2, "mt_id": 2, "name": "Salads"},
    ]
    session = spark.newSession()
    hot_key_args = []
    running_by_seq = call_order.running_by_seq
    resolver = make_batch(session, commands)

    def spy_running_by_seq(df, keys, **kwargs):
        if df.sparkSession is session and keys == families.MENUS.key:
            hot_key_args.append(kwargs.get("hot"))
        return running_by_seq(df, keys, **kwargs)

    monkeypatch.setattr(call_order, "running_by_seq", spy_running_by_seq)
    assert sorted_tuples(resolver.judge()[families.MENUS], "seq", "outcome") == [
        (2, "ok"),
        (3, "no_parent"),
    ]
    assert (
        len(hot_key_args) > 1
        and hot_key_args[0] is not None
        and all(arg is hot_key_args[0] for arg in hot_key_args)
    )


def test_lookup_is_sliced_only_for_tables_with_long_history(spark):
    resolver = make_batch(
        spark,
        [{"op": "update_menu_type", "mt_id": 1, "name": "Lunch"}] * (LONG_HISTORY + 1),
    )
    catalog = resolver.catalog()
    probe_df = spark.range(1).selectExpr("id AS seq", "id AS mt_id", "id AS menu_id")
    periods = spark.range(LONG_HISTORY + 1).selectExpr(
        "1L AS mt_id", "1L AS menu_id", "id AS since", "id + 1 AS until"
    )
    catalog._timeline = lambda table: periods

    def is_sliced(table, join_key):
        joined_df = catalog.attach(probe_df, table, join_key, "true AS found")
        return "_slice" in joined_df._jdf.queryExecution().analyzed().toString()

    assert is_sliced("menu_types", "mt_id") and not is_sliced("menus", "menu_id")
