"""The data sent to the Spark driver during an edit replay must not grow with catalog size."""

from servery.catalog.state import VersionedCatalog
from servery.operators.sizing import find_hot_keys
from servery.sources.scratch import stage


def test_command_lookup_broadcasts_only_small_tables(spark):
    commands = stage(spark.range(50).selectExpr("id AS seq", "id * 2 AS item_id"))
    for item_count, expect_broadcast in (60, True), (50_000, False):
        items = stage(
            spark.range(item_count).selectExpr(
                "id AS item_id", "md5(string(id)) AS name"
            )
        )
        enriched = VersionedCatalog({"items": items}, {}, 0, None).attach(
            commands, "items", "item_id", "name"
        )
        assert sorted(row.item_id for row in enriched.collect() if row.name) == list(
            range(0, min(item_count, 100), 2)
        )
        assert (
            "BroadcastExchange"
            in enriched._jdf.queryExecution().executedPlan().toString()
        ) == expect_broadcast


def test_find_hot_keys_collects_only_hot_keys_plus_one_row_per_task(
    wary_spark, monkeypatch
):
    df = wary_spark.range(5000).selectExpr("greatest(id, 9) AS key")
    collected_counts = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected_counts.append(len(rows := original_collect(self)))
        or rows,
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert hot_keys.busiest == df.filter(hot_keys.condition).count() == 10
    assert find_hot_keys(df, ["key"], factor=100) == (None, 10)
    assert max(collected_counts) <= 4
