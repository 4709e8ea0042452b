"""SQL expressions for dates, timestamps and the keys of the date and time dimensions.

All timestamps are wall-clock times. `date_format`, `date_trunc` and `to_timestamp` are avoided
because they use the session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import date, datetime

from servery.functions.sql import literal, literals, matches

FIRST_DAY = date(2010, 1, 1)
LAST_DAY = date(2030, 12, 31)
MINUTES_PER_DAY = 24 * 60

# Sentinel validity bounds for dimension versions with no start or no end.
MIN_VALID_FROM = datetime(1900, 1, 1)
OPEN_END = datetime(2999, 12, 31)

MONTH_NAMES = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split()
WEEKDAY_NAMES = "MONDAY TUESDAY WEDNESDAY THURSDAY FRIDAY SATURDAY SUNDAY".split()

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Derive a fact's day, month and minute from its dimension keys to avoid a join.
FACT_DAY = f"date_add({literal(FIRST_DAY)}, dim_date_id - 1)"
FACT_MONTH = f"trunc({FACT_DAY}, 'MONTH')"
FACT_MINUTE = (
    f"(CAST({literal(FIRST_DAY)} AS timestamp_ntz)"
    f" + INTERVAL 1 MINUTE * ((dim_date_id - 1) * {MINUTES_PER_DAY} + dim_time_id - 1))"
)


def date_key(timestamp: str) -> str:
    """Return the date dimension key for a timestamp, where `FIRST_DAY` is 1."""
    return f"(datediff(CAST({timestamp} AS date), {literal(FIRST_DAY)}) + 1)"


def time_key(timestamp: str) -> str:
    """Return the time dimension key for a timestamp's minute, where midnight is 1."""
    return f"(60 * hour({timestamp}) + minute({timestamp}) + 1)"


def in_calendar(timestamp: str) -> str:
    """Check whether a timestamp is within the date dimension's range; false for null."""
    return f"coalesce(CAST({timestamp} AS date) BETWEEN {literal(FIRST_DAY)} AND {literal(LAST_DAY)}, false)"


def month_start(timestamp: str) -> str:
    """Return the first day of a timestamp's month."""
    return f"trunc(CAST({timestamp} AS date), 'MONTH')"


def minute_start(timestamp: str) -> str:
    """Truncate a timestamp to the minute."""
    return (
        f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp})))"
    )


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from `start` to `end`."""
    return f"CAST({end} - {start} AS bigint)"


def calendar_columns(day: str, *names: str) -> list[str]:
    """Return aliased expressions for the named calendar attributes of a date, or all of them by default.

    Weeks are ISO weeks and Monday is weekday 1. `year` is the calendar year, which may differ
    from the ISO week year.
    """
    attributes = {
        "year": f"year({day})",
        "halfyear": f"IF(month({day}) <= 6, 1, 2)",
        "quarter": f"quarter({day})",
        "month": f"month({day})",
        "monthname": f"elt(month({day}), {literals(MONTH_NAMES)})",
        "day": f"day({day})",
        "week": f"weekofyear({day})",
        "weekday": f"weekday({day}) + 1",
        "weekdayname": f"elt(weekday({day}) + 1, {literals(WEEKDAY_NAMES)})",
        "dayofyear": f"dayofyear({day})",
    }
    return [f"{attributes[name]} AS {name}" for name in names or attributes]


def time_of_day_columns(time_id: str = "dim_time_id") -> list[str]:
    """Derive `hour` and `minute` from a time dimension key."""
    return [
        f"CAST(({time_id} - 1) DIV 60 AS int) AS hour",
        f"({time_id} - 1) % 60 AS minute",
    ]


def format_time(timestamp: str) -> str:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return f"substring(CAST({timestamp} AS string), 1, 19)"


def format_time_columns(*columns: str) -> list[str]:
    """Format timestamp columns as strings, keeping their names. Many clients cannot read `OPEN_END` as a timestamp."""
    return [f"{format_time(column)} AS {column}" for column in columns]


def parse_time(text: str, separator: str = "-") -> str:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` with the given date separator; null if invalid."""
    pattern = (
        f"{_YEAR_PATTERN}[{separator}][0-9]{{2}}[{separator}][0-9]{{2}} {_TIME_PATTERN}"
    )
    iso_text = (
        text if separator == "-" else f"replace({text}, {literal(separator)}, '-')"
    )
    return f"IF({matches(text, pattern)}, try_cast({iso_text} AS timestamp_ntz), NULL)"


def format_dotted_date(day: str) -> str:
    """Format a date as `dd.MM.yyyy`."""
    return f"array_join(reverse(split(CAST({day} AS string), '-')), '.')"


def parse_dotted_date(text: str) -> str:
    """Strictly parse `dd.MM.yyyy`; null if invalid."""
    iso_text = f"array_join(reverse(split({text}, '[.]')), '-')"
    return f"IF({matches(text, '[0-9]{2}[.][0-9]{2}[.]' + _YEAR_PATTERN)}, try_cast({iso_text} AS date), NULL)"
