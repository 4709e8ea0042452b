"""Build (path, field, value) acknowledgements that stop the live document store from resending loaded data."""

from pyspark.sql import DataFrame

from servery.functions.calendar import format_time


def line_receipts(facts: DataFrame) -> DataFrame:
    """Build receipts that mark loaded order lines as transferred and record their fact GUIDs."""
    return facts.selectExpr(
        "concat_ws('/', 'Orders', source_guid, time_key, line_key) AS path",
        "stack(2, 'Transferred', 'True', NULL, 'TransferGUID', NULL, isf_guid) AS (field, value, fact_guid)",
    )


def payment_receipts(facts: DataFrame) -> DataFrame:
    """Build receipts that record the fact GUID of each loaded payment."""
    return facts.selectExpr(
        "concat_ws('/', 'Payments', source_guid, time_key) AS path",
        "'PaymentGUID' AS field",
        "pf_guid AS fact_guid",
    )


def session_receipts(sessions: DataFrame) -> DataFrame:
    """Build receipts for newly closed sessions. Expired ones are still active at the source, so deactivate them."""
    fields = (
        f"'Closed', {format_time('session_closed')}, 'ClosingTransmitted', 'True',"
        " 'Active', IF(session_status = 'E', 'False', NULL)"
    )
    return (
        sessions.filter("closed_seq IS NOT NULL")
        .selectExpr(
            "concat('Sessions/', source_guid) AS path",
            f"stack(3, {fields}) AS (field, value)",
        )
        .filter("value IS NOT NULL")
    )
