"""Export row builders for small test warehouses with hand-computed expected results."""

from datetime import date, datetime

from tests.support.feed_model import OPEN_END

NEW_YEAR = datetime(2024, 1, 1)


def version(
    dimension: str,
    member_id: int,
    from_date=NEW_YEAR,
    end_date=OPEN_END,
    **values: object
) -> dict:
    return {
        "dimension": dimension,
        "member_id": member_id,
        "from_date": from_date,
        "end_date": end_date,
    } | values


def keys(
    event_time: datetime,
    session_id: int = 1,
    employee_id: int = 1,
    customer_id: int = -404,
) -> dict:
    date_id = (event_time.date() - date(2009, 12, 31)).days
    time_id = 60 * event_time.hour + event_time.minute + 1
    person_keys = {"dim_employees_id": employee_id, "dim_customers_id": customer_id}
    return {
        "dim_date_id": date_id,
        "dim_time_id": time_id,
        "dim_sessions_id": session_id,
    } | person_keys


def make_details(selection_id: int | None) -> list[dict] | None:
    detail = {
        "disf_guid": "d",
        "prod_custom_items_id": -1,
        "dim_selections_id": selection_id,
        "dim_extra_items_id": -1,
    }
    return [detail] if selection_id else None
