"""Warehouse layer: dimension history from the change feed, facts from live documents, and views."""
