"""A load must not recompute expensive steps. All events and snapshots are synthetic, some deliberately malformed."""

from servery import Store
from servery.warehouse import change_feed, documents, event_folder, facts
from servery.warehouse.loader import run_load
from tests.support.events import (
    ACTIVE_SESSION_JSON,
    LINE_JSON_FIELDS,
    NEW_ITEM_EVENT,
    order,
    readings,
    make_feed_records,
)
from tests.support.rows import sorted_tuples


def with_evaluation_counter(df, accumulator):
    """Wrap `df` so that each evaluation adds the number of computed rows to `accumulator`."""

    def count(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_event_is_cast_once(spark, monkeypatch):
    store = Store(spark)
    cast_count = spark.sparkContext.accumulator(0)
    typed_events = change_feed.typed_events
    monkeypatch.setattr(
        change_feed,
        "typed_events",
        lambda *args: with_evaluation_counter(typed_events(*args), cast_count),
    )
    run_load(store, make_feed_records(spark, [NEW_ITEM_EVENT]), None)
    assert (
        sorted_tuples(store["change_outcomes"], "outcome") == [("applied",)]
        and cast_count.value == 1
    )


def test_valid_document_is_parsed_once(spark, monkeypatch):
    store = Store(spark)
    parsed_texts = []
    with_json = documents.with_json

    def spy_with_json(df, text_column, *args):
        parsed_texts.extend(content for (content,) in df.select(text_column).collect())
        return with_json(df, text_column, *args)

    monkeypatch.setattr(documents, "with_json", spy_with_json)
    run_load(
        store,
        None,
        readings(
            spark,
            [("A", ACTIVE_SESSION_JSON, order()), ("B", None, "[1]"), ("C", "{", "{]")],
        ),
    )
    assert parsed_texts.count(ACTIVE_SESSION_JSON) == parsed_texts.count(order()) == 1
    assert sorted_tuples(store["pending_lines"], "session_guid", "reason") == [
        ("A", "no_item")
    ]
    expected_rejects = [
        (2, "orders", "[1]"),
        (2, "session", None),
        (3, "orders", "{]"),
        (3, "session", "{"),
    ]
    assert (
        sorted_tuples(store["rejected_documents"], "seq", "document", "content")
        == expected_rejects
    )


def test_lines_are_deduplicated_across_snapshots_of_growing_order(spark):
    snapshots = [
        ("A", ACTIVE_SESSION_JSON, order("}, {".join([LINE_JSON_FIELDS] * num_lines)))
        for num_lines in (1, 2, 3)
    ]
    parsed_df = documents.with_parsed_documents(
        documents.parse_snapshots(readings(spark, snapshots)), ["orders"]
    )
    lines_df = facts.lines_to_load(parsed_df.selectExpr("*", "1L AS dim_sessions_id"))
    assert sorted_tuples(lines_df, "line_key", "seq", "last_seq", "attempts") == [
        ("0", 1, 3, 3),
        ("1", 2, 3, 2),
        ("2", 3, 3, 1),
    ]


def test_process_event_files_lists_directory_once(spark, tmp_path, monkeypatch):
    store = Store(spark)
    listed_count = spark.sparkContext.accumulator(0)
    event_names = event_folder.event_names
    monkeypatch.setattr(
        event_folder,
        "event_names",
        lambda *args: with_evaluation_counter(event_names(*args), listed_count),
    )
    for index in range(20):
        (tmp_path / f"{index:018}.json").touch()
    event_folder.process_event_files(store, str(tmp_path))
    assert store["handled_files"].count() == listed_count.value == 20
