"""Edge-case tests for scalar expressions, run in a time zone with daylight saving time."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from servery.functions.calendar import (
    format_time,
    minute_start,
    parse_dotted_date,
    parse_time,
)
from servery.functions.events import read_leaf
from servery.functions.json import count_objects, parse_exact_number, parse_trusted
from servery.functions.sql import literal
from servery.functions.text import stable_guid

# This wall-clock time does not exist in the session's time zone.
DST_GAP_TIMESTAMP = "2024-03-31 02:30:45"

# Each case pairs an expression on the `text` column with a mapping of inputs to expected outputs.
CASES = {
    "time": (
        parse_time("text"),
        {
            DST_GAP_TIMESTAMP: datetime(2024, 3, 31, 2, 30, 45),
            **dict.fromkeys(
                [
                    "2024-02-30 10:00:00",
                    "2024-01-01 24:00:00",
                    "2024-1-1 10:00:00",
                    f"{DST_GAP_TIMESTAMP}\n",
                ]
            ),
        },
    ),
    "minute": (
        format_time(minute_start(parse_time("text"))),
        {DST_GAP_TIMESTAMP: "2024-03-31 02:30:00"},
    ),
    "date": (
        parse_dotted_date("text"),
        {"29.02.2024": date(2024, 2, 29), "29.02.2023": None, "1.2.2024": None},
    ),
    "feed_price": (
        read_leaf("text", "decimal(10,2)"),
        {
            "7": 7,
            ".5": Decimal("0.5"),
            **dict.fromkeys(["1.234", "1,5", "1e2", " 7", "7.", "100000000"]),
        },
    ),
    "whole_number": (
        parse_exact_number("text"),
        {
            "-3": -3,
            "2.0": 2,
            "1e2": 100,
            str(2**63 - 1): 2**63 - 1,
            **dict.fromkeys([str(2**63), "1.5", "+1", "01"]),
        },
    ),
    "price": (
        parse_exact_number("text", 10, 2),
        {"12.500": Decimal("12.5"), "12.505": None, "1e8": None, "true": None},
    ),
    "entries": (
        count_objects(parse_trusted("text")),
        {"[{}, null, 3, {}]": 2, '{"k": {}, "n": []}': 1, '"[{}]"': 0},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(wary_spark, name):
    expression, expected = CASES[name]
    df = wary_spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.selectExpr("text", expression).collect()) == expected


def test_sql_literal_round_trips_special_characters(spark):
    text = 'it\'s a \\ "test"\n🍲'
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_stable_guid_avoids_delimiter_collisions(spark):
    first, second = (
        spark.range(1)
        .selectExpr(stable_guid("'a/b'", "'c'"), stable_guid("'a'", "'b/c'"))
        .first()
    )
    assert first != second
