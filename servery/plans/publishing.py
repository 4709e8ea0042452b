"""Catalog publishing jobs: change events for the warehouse and the menu document for devices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from servery.catalog import menu_entries
from servery.catalog.edits import apply_edits
from servery.catalog.initial_load import build_dimension_members, publish_catalog
from servery.catalog.menu_document import read_menu_document, write_menu_document
from servery.catalog.outbox import publish
from servery.functions.events import leaf_texts, read_envelope
from servery.functions.sql import exprs
from servery.functions.text import format_field_list
from servery.operators.joins import union_all
from servery.sources.export import Export
from servery.sources.store import Store, open_tables
from servery.warehouse.change_feed import apply_feed
from servery.warehouse.install import install
from servery.warehouse.syncing import sync_dimensions

PUBLISHED_AT = datetime(2024, 10, 2)


def publish_changes(
    spark: SparkSession,
    location: str,
    store_dir: str | None = None,
    published_at: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Publish the outbox's net change per source row, and return the events as written to the change feed."""
    store = Store(spark, store_dir, export=location)
    publish(store, published_at)
    return _published_events(store).selectExpr(
        "seq AS first_seq",
        "last_seq",
        "current_rowid",
        "filename",
        "event.action AS action",
        "event.targetDimension AS target",
        f"{format_field_list('key')} AS key_fields",
        f"{format_field_list('patch')} AS value_fields",
        "event.timestamp AS published",
    )


def initial_change_events(
    spark: SparkSession,
    location: str,
    store_dir: str | None = None,
    published_at: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Publish one INSERT per catalog record, and return each event's target and fields."""
    store = Store(spark, store_dir, export=location)
    publish_catalog(store, store, published_at)
    events = _published_events(store).selectExpr(
        "event.targetDimension AS target", "map_concat(key, patch) AS fields"
    )
    return events.selectExpr("target", f"{format_field_list('fields')} AS fields")


def bootstrap_warehouse(
    spark: SparkSession,
    location: str,
    store_dir: str | None = None,
    published_at: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Install a new warehouse and load its dimensions from the catalog at `location`.

    Returns event counts by dimension and outcome, which reveal any catalog records
    that the warehouse rejects.
    """
    store = Store(spark, store_dir)
    install(store)
    if not store.files("change_feed").changed_in:
        publish_catalog(open_tables(spark, location), store, published_at)
    apply_feed(store, store["change_feed"], move_facts=False)
    return (
        store["change_outcomes"]
        .groupBy("target", "outcome")
        .agg(*exprs("count(*) AS events"))
    )


def sync_dimensions_from_catalog(
    spark: SparkSession,
    location: str,
    store_dir: str | None = None,
    taken_at: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Reconcile the dimensions with the catalog snapshot from `taken_at`, preserving their history and keys.

    Returns each corrective event with the fields that differed and its outcome.
    """
    store = Store(spark, store_dir, export=location)
    events = sync_dimensions(store, build_dimension_members(store), taken_at)
    return events.join(
        store["change_outcomes"].select("seq", "outcome"), "seq"
    ).selectExpr(
        "target",
        "natural_id",
        "original_sel_id AS sel_id",
        "price",
        "action",
        "differing",
        "outcome",
    )


def export_selection_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each selection group's JSON entry, along with its fields as columns."""
    member_exprs = (
        "members.id AS sel_ids",
        "members.name AS sel_names",
        "members.description AS sel_descriptions",
    )
    return menu_entries.selection_groups(open_tables(spark, location)).selectExpr(
        "id", "entry", "name", *member_exprs
    )


def export_items(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's JSON entry, along with its fields as columns."""
    text_exprs = (
        "name",
        "coalesce(subtitle, '') AS subtitle",
        "coalesce(description, '') AS description",
    )
    return menu_entries.items(open_tables(spark, location)).selectExpr(
        "id",
        "entry",
        *text_exprs,
        "allergenes",
        "members.price AS prices",
        "members.name AS price_names",
    )


def export_menus_and_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return the JSON entry of each category and menu, along with its fields as columns."""
    return _union_sections(
        spark, location, "CategoryDefinitions", "MenuDefinitions"
    ).selectExpr(
        "section",
        "id",
        "entry",
        "entry_type",
        "name",
        "coalesce(description, '') AS description",
        "weight",
        "members.id AS bundle_ids",
        "members.weight AS bundle_weights",
    )


def export_content_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return the JSON entries that list each menu's categories, each category's items and each item's groups."""
    section_names = (
        "MenuContentDefinition",
        "CategoryItemContentDefinition",
        "ItemSelectionGroupsDefinition",
    )
    return _union_sections(spark, location, *section_names).selectExpr(
        "section", "id", "entry", "members AS contents"
    )


def export_menu_document(
    spark: SparkSession,
    location: str,
    store_dir: str | None = None,
    version: int = 1,
    created_at: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Write the full menu document, and return its table of contents as read back from the files."""
    store = Store(spark, store_dir, export=location)
    write_menu_document(store, version, created_at)
    schema = (
        "type string, id bigint, menuID bigint, categoryID bigint, itemID bigint,"
        " contents array<string>, prices array<string>"
    )
    entries = read_menu_document(store).selectExpr(
        "*", f"from_json(entry, '{schema}') AS e"
    )
    return entries.selectExpr(
        "section_no",
        "position",
        "section",
        "coalesce(e.id, e.menuID, e.categoryID, e.itemID) AS id",
        "IF(section_no = 1, NULL, e.type) AS entry_type",
        "CAST(coalesce(array_size(e.contents), array_size(e.prices), 0) AS bigint) AS children",
    )


def edits_to_warehouse(
    spark: SparkSession, location: str, store_dir: str | None = None, version: int = 1
) -> DataFrame:
    """Apply all edit commands and propagate the changes to the warehouse and the menu document.

    Pending outbox events are published with the first command's timestamp. The commands are then
    replayed in call order and their events published with the last command's timestamp. Finally, the
    full change feed is applied to the dimensions, and the document is written from the edited catalog.

    Returns each command with its `outcome` and its counts of events emitted (`events`), events applied
    to the warehouse (`applied`) and versions affected (`reached`).
    """
    store = Store(spark, store_dir, export=location)
    commands = Export(spark, location).dataset("edit_commands")
    first_called_at, last_called_at = commands.selectExpr(
        "min(called_at)", "max(called_at)"
    ).collect()[0]

    if not store.files("command_outcomes").changed_in:
        publish(store, first_called_at or PUBLISHED_AT)
    apply_edits(store, commands, in_call_order=True)
    publish(store, last_called_at or PUBLISHED_AT, coalesce=False)
    apply_feed(store, store["change_feed"])
    write_menu_document(store, version, last_called_at or PUBLISHED_AT)

    command_stats = (
        store.written("change_feed")
        .filter("command_seq IS NOT NULL")
        .join(store["change_outcomes"], "seq")
        .groupBy(*exprs("command_seq AS seq"))
        .agg(
            *exprs(
                "count(*) AS events",
                "count_if(outcome = 'applied') AS applied",
                "sum(reached) AS reached",
            )
        )
    )
    return store["command_outcomes"].join(command_stats, "seq", "left").fillna(0)


def _published_events(store: Store) -> DataFrame:
    events = store.written("change_feed").selectExpr(
        "*", f"{read_envelope('content')} AS event"
    )
    return events.selectExpr(
        "*",
        f"{leaf_texts('event.primaryKey')} AS key",
        f"{leaf_texts('event.values')} AS patch",
    )


def _union_sections(
    spark: SparkSession, location: str, *section_names: str
) -> DataFrame:
    tables = open_tables(spark, location)
    return union_all(menu_entries.build_section(tables, name) for name in section_names)
