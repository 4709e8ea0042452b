"""A dimensional warehouse for restaurants and other service businesses, built on PySpark."""

from servery.session import build_session
from servery.sources.export import Export
from servery.sources.store import Store, open_tables
from servery.sql_views import register_views

__all__ = ["Export", "Store", "build_session", "open_tables", "register_views"]
