"""Bulk catalog edits driven by the export's `edit_commands`.

Each job writes the edited tables, the rejected commands with their outcomes and the emitted change
events in one commit. `last_seq` in a result identifies the last accepted command for the row.
"""

from pyspark.sql import DataFrame, SparkSession

from servery.catalog import families
from servery.catalog.addresses import load_addresses
from servery.catalog.edits import apply_edits, insert_new_rows, validate_commands
from servery.catalog.families import CommandFamily
from servery.catalog.families.items import target_dimension
from servery.catalog.purge import purge
from servery.catalog.views import PERSON_COLUMNS, join_category_hierarchy
from servery.functions.events import leaf_texts, read_envelope
from servery.functions.sql import literals
from servery.operators.joins import lookup, union_all, with_child_count
from servery.sources.export import Export
from servery.sources.store import Store


def check_edit_constraints(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Split commands into valid and invalid by the column constraints, and return each violation."""
    return validate_commands(
        Store(spark, store_dir, export=location), _commands(spark, location)
    )


def apply_edit_commands(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Apply all command families independently and return each command's outcome and event count."""
    store = Store(spark, store_dir, export=location)
    apply_edits(store, _commands(spark, location))
    return _command_report(store)


def replay_edit_commands(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Like `apply_edit_commands`, but each command sees the effects of earlier commands from all families."""
    store = Store(spark, store_dir, export=location)
    apply_edits(store, _commands(spark, location), in_call_order=True)
    return _command_report(store)


def insert_with_generated_ids(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Insert person and catalog rows with per-table auto-increment ids, and return each insert's `new_id`."""
    store = Store(spark, store_dir, export=location)
    insert_new_rows(store, _commands(spark, location))
    report = _command_report(store).join(store["generated_ids"], "seq", "left")
    return report.select("seq", "op", "outcome", "new_id", "events")


def manage_customers(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete customers without modifying employees. Return all persons."""
    store = _apply_catalog_edits(spark, location, store_dir, families.CUSTOMERS)
    name_columns = ("last_name", "first_name", "middle_names")
    return store["persons"].selectExpr(
        "pers_id", *name_columns, "gender", "email", "ptype", "birthdate", "last_seq"
    )


def manage_employees(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete employees, validating job and manager references. Return the employees."""
    store = _apply_catalog_edits(spark, location, store_dir, families.EMPLOYEES)
    job_titles = store["jobs"].select("job_id", "job_title")
    employees = (
        store["persons"].filter("ptype = 'E'").join(job_titles, "job_id", "left")
    )
    employee_columns = (
        "manager_id",
        "job_id",
        "job_title",
        "social_sec_num",
        "warnings",
        "salary",
    )
    return employees.selectExpr(
        "pers_id", *PERSON_COLUMNS, *employee_columns, "last_seq"
    )


def manage_menu_types(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Edit menu types. Types referenced by a menu cannot be deleted."""
    return _apply_catalog_edits(spark, location, store_dir, families.MENU_TYPES)[
        "menu_types"
    ]


def manage_menus(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Edit menus and return them with their type name. Menus with categories or bundles cannot be deleted."""
    store = _apply_catalog_edits(spark, location, store_dir, families.MENUS)
    menus = store["menus"].join(
        store["menu_types"].selectExpr("mt_id", "name AS mt_name"), "mt_id", "left"
    )
    return menus.selectExpr(
        "menu_id", "mt_id", "mt_name", "name", "description", "last_seq"
    )


def manage_categories(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Edit categories. Categories that contain items cannot be deleted."""
    return _apply_catalog_edits(spark, location, store_dir, families.CATEGORIES)[
        "nested_categories"
    ]


def manage_items(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Edit items, cascading deletes to prices and links. `target` is the target dimension of an item's events."""
    store = _apply_catalog_edits(spark, location, store_dir, families.ITEMS)
    items = store["items"].join(
        join_category_hierarchy(store).select("cat_id", "weighted"), "cat_id", "left"
    )
    item_columns = (
        "item_id",
        "cat_id",
        "name",
        "subtitle",
        "description",
        "allergenes",
    )
    return with_child_count(
        items, store["item_prices"], "item_id", "price_count"
    ).selectExpr(
        *item_columns,
        "price_count",
        f"{target_dimension('weighted')} AS target",
        "last_seq",
    )


def assign_item_categories(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Assign or unassign item categories and return the emitted change events."""
    store = _apply_catalog_edits(spark, location, store_dir, families.ITEM_CATEGORIES)
    category_commands = store["command_outcomes"].filter(
        f"op IN ({literals(families.ITEM_CATEGORIES.actions)})"
    )
    events = store.written("outbox").selectExpr(
        "command_seq AS seq", f"{read_envelope('content')} AS event"
    )
    return (
        events.join(category_commands, "seq", "left_semi")
        .selectExpr("*", f"{leaf_texts('event.values')} AS fields")
        .selectExpr(
            "seq",
            "CAST(event.primaryKey['original_item_id'] AS bigint) AS item_id",
            "event.action AS action",
            "event.targetDimension AS target",
            "CAST(fields['original_cat_id'] AS bigint) AS cat_id",
            "CAST(fields['original_menu_id'] AS bigint) AS menu_id",
            "CAST(fields['price'] AS decimal(6, 2)) AS price",
        )
    )


def manage_item_prices(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete prices. `first_price` identifies a row across price changes."""
    return _apply_catalog_edits(spark, location, store_dir, families.ITEM_PRICES)[
        "item_prices"
    ]


def manage_weighted_menus(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Attach items with exactly one price to set menus as bundles, or detach them."""
    return _apply_catalog_edits(spark, location, store_dir, families.BUNDLES)[
        "w_menus_prices"
    ]


def manage_extra_items(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Edit paid extras. Extras referenced by an item cannot be deleted."""
    return _apply_catalog_edits(spark, location, store_dir, families.EXTRA_ITEMS)[
        "extra_items"
    ]


def manage_selections(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Edit selection groups and selections. `links` counts each row's remaining links, excluding prior orphans."""
    selections_before = Store(spark, store_dir, export=location)["selections"]
    store = _apply_catalog_edits(
        spark, location, store_dir, families.SELECTION_GROUPS, families.SELECTIONS
    )
    groups = store["selection_groups"]
    selections = store["selections"]
    links = store["selgs_sels"].join(selections_before, "sel_id", "left_semi")
    entries = union_all(
        with_child_count(df, links, key, "links", "bigint").selectExpr(
            "*", f"'{kind}' AS kind", f"{key} AS entry_id"
        )
        for kind, df, key in (
            ("selection_group", groups, "selg_id"),
            ("selection", selections, "sel_id"),
        )
    )
    return entries.selectExpr(
        "kind", "entry_id", "name", "description", "links", "last_seq"
    )


def link_selections(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Add selections to groups or remove them. Return all links with their group and selection names."""
    store = _apply_catalog_edits(spark, location, store_dir, families.GROUP_SELECTIONS)
    groups = store["selection_groups"].selectExpr("selg_id", "name AS selg_name")
    selections = store["selections"].selectExpr(
        "sel_id", "name AS sel_name", "description AS sel_description"
    )
    links = (
        store["selgs_sels"].join(groups, "selg_id").join(selections, "sel_id", "left")
    )
    return links.selectExpr(
        "selg_id", "sel_id", "selg_name", "sel_name", "sel_description", "last_seq"
    )


def link_item_options(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Attach extras and selection groups to items, or detach them. Return all links."""
    store = _apply_catalog_edits(
        spark, location, store_dir, families.ITEM_EXTRAS, families.ITEM_GROUPS
    )
    link_specs = (
        ("extra_item", "items_eitems", "exitem_id"),
        ("selection_group", "items_selgs", "selg_id"),
    )
    return union_all(
        store[table].selectExpr(
            "item_id", f"'{kind}' AS kind", f"{option_key} AS option_id", "last_seq"
        )
        for kind, table, option_key in link_specs
    )


def cascade_deletes(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Force-delete every requested menu, category, item, group and selection, cascading to dependent rows.

    Commit the remaining catalog and return each dependent row with the `effect` on it.
    """
    store = Store(spark, store_dir, export=location)
    commands = _commands(spark, location)
    cascade_families = (
        families.MENUS,
        families.CATEGORIES,
        families.ITEMS,
        families.SELECTION_GROUPS,
        families.SELECTIONS,
    )
    keys_to_delete = {}
    for family in cascade_families:
        requested_keys = (
            commands.filter(commands.op == family.op("DELETE"))
            .select(*family.key)
            .distinct()
        )
        keys_to_delete[family.table] = requested_keys.join(
            store[family.table], list(family.key), "left_semi"
        )
    flagged_tables = purge(store, keys_to_delete)
    report_columns = {
        "item_prices": ("item_id AS owner_id", "price"),
        "items_selgs": ("item_id AS owner_id", "selg_id AS other_id"),
        "items_eitems": ("item_id AS owner_id", "exitem_id AS other_id"),
        "selgs_sels": ("selg_id AS owner_id", "sel_id AS other_id"),
        "w_menus_prices": ("menu_id AS owner_id", "weight AS other_id"),
        "items": ("item_id AS owner_id", "cat_id AS other_id"),
        "nested_categories": ("cat_id AS owner_id", "menu_id AS other_id"),
    }
    child_rows = union_all(
        flagged_tables[child].selectExpr(f"'{child}' AS child", *columns, "effect")
        for child, columns in report_columns.items()
    )
    return child_rows.filter("effect IS NOT NULL").selectExpr(
        "child", "owner_id", "other_id", "price", "effect"
    )


def load_employee_addresses(
    spark: SparkSession, location: str, store_dir: str | None = None
) -> DataFrame:
    """Load the export's countries and addresses. Return each distinct row with its rejection reasons, if any."""
    store = Store(spark, store_dir, export=location)
    export = Export(spark, location)
    load_addresses(store, export.dataset("countries"), export.dataset("addresses"))
    country_names = store["countries"].selectExpr("country_id", "nicename AS country")
    countries = union_all([store["countries"], store["rejected_countries"]])
    addresses = union_all(
        [
            lookup(store["addresses"], country_names, "country_id"),
            store["rejected_addresses"],
        ]
    )
    reports = [
        countries.selectExpr(
            "*", "'countries' AS source", "country_id AS id", "nicename AS label"
        ),
        addresses.selectExpr(
            "*", "'addresses' AS source", "address_id AS id", "address_street AS label"
        ),
    ]
    errors_expr = "coalesce(faults, array()) AS faults"
    return union_all(reports).selectExpr(
        "source", "id", "emp_id", "label", "copies", errors_expr, "country"
    )


def _command_report(store: Store) -> DataFrame:
    """Return every command recorded in the store, with its outcome and outbox event count."""
    events = store.written("outbox").selectExpr("command_seq AS seq")
    return with_child_count(
        store["command_outcomes"], events, "seq", "events", "bigint"
    )


def _commands(spark: SparkSession, location: str) -> DataFrame:
    return Export(spark, location).dataset("edit_commands")


def _apply_catalog_edits(
    spark: SparkSession,
    location: str,
    store_dir: str | None,
    *command_families: CommandFamily,
) -> Store:
    store = Store(spark, store_dir, export=location)
    apply_edits(store, _commands(spark, location), command_families)
    return store
