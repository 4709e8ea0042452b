"""Only valid JSON documents are parsed, and none are rejected. Malformed and oversized inputs are synthetic."""

import json
from datetime import datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from servery import Store
from servery.catalog.outbox import publish
from servery.functions.json import WILDCARD, count_objects
from servery.operators.json_scanner import project_json
from servery.operators.parsing import with_json
from servery.warehouse import documents
from servery.warehouse.decoding import decode_events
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

INVALID_SUFFIXES = ["}", "} junk", ',"x":1', " x", "]", ',"x"]', ",{}"]
UNKNOWN_FIELDS = [
    '"x": 1, "x": 2',
    f'"x": "{"y" * 21_000_000}"',
    f'"{"x" * 60_000}": 1',
    f'"x": {"9" * 5000}',
    f'"x": {"[" * 1500}{"]" * 1500}',
    f'"x": {'[{"y":' * 20_000}0{"}]" * 20_000}',
]
MALFORMED_EVENTS = [NEW_ITEM_EVENT + suffix for suffix in INVALID_SUFFIXES]
EVENTS_WITH_UNKNOWN_FIELDS = [
    f"{{{field}, {NEW_ITEM_EVENT[1:]}" for field in UNKNOWN_FIELDS
]


def test_with_json_requires_single_value_of_expected_type(spark):
    expected = {
        " {} ": (None,),
        '{"a": [1]}': ("[1]",),
        '{"a": 1, "a": 12.50}': ("12.5",),
        '{"a": 1, "a": "\\u00e9\\n"}': ("é\n",),
        **dict.fromkeys(
            [
                None,
                "",
                "[]",
                '"{}"',
                '{"a": 1',
                '{"a": NaN}',
                '{"a": 1, "a": 2}}',
                "{'a': 1}",
            ]
        ),
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            with_json(
                input_df, "text", "parsed", {"a": "string"}, "struct<a: string>"
            ).collect()
        )
        == expected
    )


def test_with_json_parses_oversized_projected_fields(spark):
    text = (
        f'{{"text": "{"y" * 21_000_000}", "number": {"9" * 5000}, "{"x" * 60_000}": 1}}'
    )
    parsed_df = with_json(
        spark.createDataFrame([(text,)], "text string"),
        "text",
        "map",
        {WILDCARD: 1},
        "map<string, string>",
    )
    assert sorted_tuples(parsed_df, "size(map)", "length(map.text)", "map.number") == [
        (3, 21_000_000, f'["{"9" * 5000}"]')
    ]


def parse_order_lines(spark, orders):
    snapshots_df = readings(
        spark, [("S", ACTIVE_SESSION_JSON, text) for text in orders], first_seq=0
    )
    return documents.explode_order_lines(
        documents.orders(snapshots_df.select("seq", "orders_json"))
    )


def parse_json_strict(text):
    """Return the parsed value in a single-element list, or an empty list for invalid JSON."""
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 99) | st.text('a"\\\né', max_size=2),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("ab"), children),
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    json_values,
    st.integers(0, 30),
    st.integers(0, 1),
    st.sampled_from(["", *',:"[]{}0-. \\\x0b', "NaN"]),
)
def test_scanner_matches_strict_parser_and_projects_requested_fields(
    value, offset, num_deleted, inserted_text
):
    def project(node, projection):
        if not isinstance(node, list | dict):
            return node
        if isinstance(node, list):
            return [
                project(element, projection[WILDCARD])
                for element in node
                if WILDCARD in projection
            ]
        selected_keys = [
            name for name in node if name in projection or WILDCARD in projection
        ]
        return {
            name: project(node[name], projection.get(name, projection.get(WILDCARD)))
            for name in selected_keys
        }

    text, projection = json.dumps(value), {WILDCARD: {"a": ()}}
    text = text[:offset] + inserted_text + text[offset + num_deleted :]
    assert parse_json_strict(project_json(text, projection) or "") == [
        project(node, projection) for node in parse_json_strict(text)
    ]


def test_quantity_is_validated_at_full_precision_as_number_or_string(spark):
    numbers = [
        f"2.{'0' * zeros}{suffix}"
        for zeros in (18, 40, 1100)
        for suffix in ("", "1", "e1", "1e0")
    ]
    numbers += [
        "0.9999999999999999999",
        "1e-400",
        "-0e999",
        "12E+0001",
        f"3{'0' * 1200}e-1200",
        "9007199254740993e0",
    ]
    expected = [
        value.numerator if value.is_integer() else None
        for value in map(Fraction, numbers)
    ] + [None, 0]
    numbers += ["1e-99999999999999999999", "0.0e99999999999"]
    lines_df = parse_order_lines(
        spark,
        [order(f'"Amount": {quote}{n}{quote}') for quote in ("", '"') for n in numbers],
    )
    assert sorted_tuples(lines_df, "seq", "quantity") == list(enumerate(expected * 2))


def test_deeply_nested_amount_invalidates_only_its_own_line(spark):
    nested_order = order(
        f'"Amount": {"[" * 1200}2{"]" * 1200}, "Transferred": [[]]}}, {{{LINE_JSON_FIELDS}'
    )
    lines = sorted_tuples(
        parse_order_lines(spark, [nested_order]),
        "line_key",
        "quantity",
        "untransferred",
    )
    assert lines == [("0", None, False), ("1", 2, True)]


def test_line_keys_are_preserved_across_parsers_and_loaded_once(spark):
    keys = ["\x00k", "k" * 12_000, "k" * 60_000, "k" * 60_001]
    orders = [
        f'{{"2024-06-01 12:05:00": {{{key}: {{{extra_fields}{LINE_JSON_FIELDS}, "Selections": {{{key}: {{}}}}}}}}}}'
        for key in map(json.dumps, keys)
        for extra_fields in ("", '"x": 1, "x": 2, ')
    ]
    selection_count = count_objects("variant_get(line, '$.Selections')")
    assert sorted_tuples(
        parse_order_lines(spark, orders), "line_key", selection_count
    ) == sorted((key, 1) for key in keys * 2)

    store = Store(spark)
    run_load(
        store,
        make_feed_records(spark, [NEW_ITEM_EVENT]),
        readings(spark, [("S", ACTIVE_SESSION_JSON, text) for text in orders]),
    )
    assert sorted_tuples(store["item_sales_fact"], "line_key") == [
        (key,) for key in keys
    ]


def test_decode_events_rejects_trailing_content_and_accepts_unknown_fields(spark):
    statuses = sorted_tuples(
        decode_events(
            make_feed_records(spark, MALFORMED_EVENTS + EVENTS_WITH_UNKNOWN_FIELDS)
        ),
        "seq",
        "status",
    )
    assert [status for _, status in statuses] == ["unreadable"] * len(
        INVALID_SUFFIXES
    ) + ["ok"] * len(UNKNOWN_FIELDS)


def test_outbox_publishes_only_valid_events(spark):
    store = Store(spark)
    with store.transaction() as transaction:
        events_df = make_feed_records(
            spark, EVENTS_WITH_UNKNOWN_FIELDS[:1] + MALFORMED_EVENTS
        )
        transaction.append("outbox", events_df.selectExpr("*", "seq AS current_rowid"))
    publish(store, datetime(2024, 10, 2))
    assert sorted_tuples(decode_events(store["change_feed"]), "seq", "status") == [
        (1, "ok")
    ]
    assert sorted_tuples(store["rejected_outbox"], "reason") == [("unreadable",)] * len(
        INVALID_SUFFIXES
    )


def test_loads_lines_from_valid_documents_and_rejects_malformed_ones(spark):
    orders = [order() + suffix for suffix in INVALID_SUFFIXES] + [
        order(f"{field}, {LINE_JSON_FIELDS}") for field in UNKNOWN_FIELDS
    ]
    store = Store(spark)
    snapshots_df = readings(
        spark,
        [(f"S{index}", ACTIVE_SESSION_JSON, text) for index, text in enumerate(orders)],
        first_seq=0,
    )
    run_load(store, make_feed_records(spark, [NEW_ITEM_EVENT]), snapshots_df)
    assert sorted_tuples(store["rejected_documents"], "seq", "document") == [
        (seq, "orders") for seq in range(len(INVALID_SUFFIXES))
    ]
    loaded_rows = sorted_tuples(
        store["item_sales_fact"], "seq", "quantity_sold * price"
    )
    assert loaded_rows == [
        (seq, 5) for seq in range(len(INVALID_SUFFIXES), len(orders))
    ]
