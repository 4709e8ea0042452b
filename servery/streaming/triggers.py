"""Trigger settings for streaming queries."""

DEFAULT_INTERVAL = "30 seconds"


def trigger(interval: str | None) -> dict:
    """Return `DataStreamWriter.trigger` arguments: a processing-time `interval`, or available-now if None."""
    return {"processingTime": interval} if interval else {"availableNow": True}
