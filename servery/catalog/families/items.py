"""Command families for items, their categories and prices, and set menu bundles.

An item is published to the warehouse only once it can be sold: a regular item once per price, a
set menu's course choice as a custom item, and a bundle when a set menu lists it.
"""

from pyspark.sql import DataFrame

from servery.catalog.families.base import (
    CommandFamily,
    RowCommandFamily,
    event,
    row_ops,
    identity_mapping,
)
from servery.catalog.families.lists import BundleList, PriceList
from servery.catalog.state import ITEM_CATEGORIES, SnapshotCatalog
from servery.catalog.views import item_class
from servery.functions.events import write_envelope, write_leaves
from servery.functions.sql import first_true_name
from servery.model.commands import NO_PARENT, NO_PRICE, NOT_FOUND, OK, SEVERAL_PRICES
from servery.model.dimensions import CUSTOM_ITEMS, ITEMS
from servery.model.members import NO_NATURAL_ID
from servery.operators.joins import union_all
from servery.operators.lanes import Slots
from servery.operators.ordering import running_by_seq, top_per_group
from servery.operators.replay import replay
from servery.sources.scratch import stage

ITEM_KEY = {"original_item_id": "item_id"}
DESCRIPTION_FIELDS = identity_mapping(*CUSTOM_ITEMS.attributes)
PRICE_FIELDS = identity_mapping("price", "price_name")
PLACEMENT_FIELDS = {"original_cat_id": "cat_id", "original_menu_id": "menu_id"}
CUSTOM_ITEM_FIELDS = DESCRIPTION_FIELDS | PLACEMENT_FIELDS
ITEM_FIELDS = CUSTOM_ITEM_FIELDS | PRICE_FIELDS
BUNDLE_FIELDS = ITEM_FIELDS | {"original_cat_id": str(NO_NATURAL_ID)}

# A price update links its old and new prices, and a bundle links its item and weight.
PRICE_SLOTS = Slots(
    ("price", "NULL"), ("price", "IF(action = 'UPDATE', old_price, NULL)")
)
_WEIGHT = "concat('weight ', weight)"
BUNDLE_SLOTS = Slots(
    ("item_id", _WEIGHT), ("item_id", f"IF(action = 'INSERT', {_WEIGHT}, NULL)")
)


def target_dimension(weighted_col: str) -> str:
    """Build the SQL expression for the dimension that an item's events target."""
    return f"IF({weighted_col} = 1, '{CUSTOM_ITEMS.name}', '{ITEMS.name}')"


def _with_placement(
    commands: DataFrame, catalog: SnapshotCatalog, prefix: str = ""
) -> DataFrame:
    """Look up `<prefix>menu_id` by `<prefix>cat_id`, then the `<prefix>weighted` flag of that menu's type."""
    for table, key, column in (
        ("nested_categories", "cat_id", "menu_id"),
        ("menus", "menu_id", "mt_id"),
        ("menu_types", "mt_id", "weighted"),
    ):
        commands = catalog.attach(
            commands, table, key, f"{column} AS {prefix}{column}", on=f"{prefix}{key}"
        )
    return commands


def _with_item_placement(commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
    return _with_placement(
        catalog.attach(commands, ITEM_CATEGORIES, "item_id", "cat_id"), catalog
    )


def _with_description(commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
    return catalog.attach(commands, "items", "item_id", *DESCRIPTION_FIELDS)


def _outcome_schema(commands: DataFrame, extra_fields: str) -> str:
    return ", ".join(
        [
            *(f"{name} {sql_type}" for name, sql_type in commands.dtypes),
            "outcome string",
            extra_fields,
        ]
    )


def _item_source_row(weighted_col: str) -> str:
    """Build an item's source row id. It includes the dimension so that a class change's events never cancel out."""
    return f"'items', item_id, {target_dimension(weighted_col)}"


class Items(RowCommandFamily):
    """Item edits. Inserts emit no events because a new item has no category, prices or options yet."""

    table = "items"
    actions = row_ops("item")

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        # A reinserted item does not retain its previous category.
        last_insert = ("max", "IF(action = 'INSERT', seq, NULL)")
        changes = running_by_seq(accepted, self.key, inserted_by=last_insert).filter(
            "action <> 'INSERT'"
        )
        with_category = catalog.attach(
            changes,
            ITEM_CATEGORIES,
            "item_id",
            "cat_id AS assigned",
            catalog.written_by,
        )
        category_expr = "IF(inserted_by IS NULL OR written_by > inserted_by, assigned, NULL) AS cat_id"
        enriched = _with_placement(
            with_category.selectExpr("*", category_expr), catalog
        )
        key = write_leaves(ITEM_KEY)
        values = write_leaves(DESCRIPTION_FIELDS)
        return self.emit(
            enriched,
            write_envelope("action", target_dimension("weighted"), key, values),
            _item_source_row("weighted"),
        )


class ItemCategories(CommandFamily):
    """Item category assignments.

    A move within an item class emits one UPDATE; any other deletes from one dimension and inserts into the other.
    """

    table = "items"
    timeline = ITEM_CATEGORIES
    actions = {"add_item_to_category": "INSERT", "remove_item_from_category": "DELETE"}

    def judge(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        commands = commands.selectExpr(
            "* EXCEPT (cat_id)", "IF(action = 'INSERT', cat_id, NULL) AS cat_id"
        )
        commands = catalog.attach(commands, "items", "item_id", "true AS item_found")
        commands = catalog.attach(
            commands, "nested_categories", "cat_id", "true AS category_found"
        )
        rejection_rules = {
            NOT_FOUND: "item_found IS NULL",
            NO_PARENT: "action = 'INSERT' AND category_found IS NULL",
        }
        return commands.selectExpr(
            "*", f"{first_true_name(rejection_rules, OK)} AS outcome"
        )

    def changes(self, accepted: DataFrame) -> DataFrame:
        return accepted.selectExpr(
            "seq", "'UPDATE' AS action", "item_id", "cat_id", "array('cat_id') AS named"
        )

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        stored = catalog.stored("items").selectExpr(
            "item_id", "struct(cat_id) AS as_stored"
        )
        moves = (
            running_by_seq(accepted, self.key, as_left=("last", "struct(cat_id)"))
            .join(stored, "item_id", "left")
            .selectExpr(
                *accepted.columns, "coalesce(as_left, as_stored).cat_id AS old_cat_id"
            )
        )
        moves = stage(_with_placement(_with_placement(moves, catalog), catalog, "old_"))
        same_dimension = (
            "coalesce(old_weighted = weighted AND weighted IN (0, 1), false)"
        )
        deletes = moves.filter(f"NOT {same_dimension} AND old_weighted IN (0, 1)")
        inserts = _with_description(moves.filter(f"NOT {same_dimension}"), catalog)
        priced = catalog.attach(
            inserts.filter("weighted = 0"),
            "item_prices",
            "item_id",
            "first_price",
            *PRICE_FIELDS,
        )

        key = write_leaves(ITEM_KEY)
        update_event = write_envelope(
            "'UPDATE'",
            target_dimension("weighted"),
            key,
            write_leaves(PLACEMENT_FIELDS),
        )
        delete_event = write_envelope("'DELETE'", target_dimension("old_weighted"), key)
        custom_insert_event = event(CUSTOM_ITEMS, ITEM_KEY, CUSTOM_ITEM_FIELDS)
        regular_insert_event = event(ITEMS, ITEM_KEY, ITEM_FIELDS)
        return union_all(
            [
                self.emit(
                    moves.filter(same_dimension),
                    update_event,
                    _item_source_row("weighted"),
                ),
                self.emit(deletes, delete_event, _item_source_row("old_weighted")),
                self.emit(
                    inserts.filter("weighted = 1"),
                    custom_insert_event,
                    _item_source_row("weighted"),
                    part="0",
                ),
                self.emit(
                    priced.filter("price IS NOT NULL"),
                    regular_insert_event,
                    ItemPrices.row,
                    part="price",
                ),
            ]
        )


class ItemPrices(CommandFamily):
    """Item price edits. The price is a mutable part of the key, so events identify a row by its previous price."""

    table = "item_prices"
    actions = row_ops("item_price")
    row = "'item_prices', item_id, first_price"

    def judge(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        commands = catalog.attach(commands, "items", "item_id", "true AS item_found")
        commands = _with_item_placement(commands, catalog)
        prices = catalog.stored(self.table).select("item_id", "price", "first_price")
        outcome_schema = _outcome_schema(commands, "first_price decimal(6,2)")
        _, outcomes = replay(
            prices, commands, ["item_id"], PriceList, outcome_schema, slots=PRICE_SLOTS
        )
        return outcomes

    def changes(self, accepted: DataFrame) -> DataFrame:
        delete_insert_pair = (
            "array(struct('DELETE' AS action, IF(action = 'UPDATE', nullif(old_price, price), old_price) AS price),"
            " struct('INSERT' AS action, IF(action = 'DELETE', NULL, price) AS price))"
        )
        changes = accepted.selectExpr(
            "seq",
            "item_id",
            "price_name",
            "first_price",
            f"inline({delete_insert_pair})",
        )
        return changes.filter("price IS NOT NULL")

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        change_event = event(ITEMS, ITEM_KEY | {"price": "old_price"}, PRICE_FIELDS)
        inserts = accepted.filter("action = 'INSERT'")
        inserts = catalog.attach(
            inserts, "w_menus_prices", "item_id", "menu_id AS set_menu"
        )
        inserts = _with_description(
            top_per_group(inserts, ["seq"], ["set_menu"], 1, "rank"), catalog
        )
        insert_event = f"""
            CASE {item_class("weighted", "set_menu IS NOT NULL")}
                WHEN 'regular' THEN {event(ITEMS, ITEM_KEY, ITEM_FIELDS)}
                WHEN 'bundle' THEN {event(ITEMS, ITEM_KEY, BUNDLE_FIELDS | {"original_menu_id": "set_menu"})}
            END"""
        return self.emit(
            accepted.filter("action <> 'INSERT'"), change_event, self.row
        ).unionByName(
            self.emit(inserts, insert_event, self.row).filter("content IS NOT NULL")
        )


class Bundles(CommandFamily):
    """Bundle edits. A set menu sells one bundle item per course combination, and that item has exactly one price."""

    table = "w_menus_prices"
    actions = {"insert_weighted_menu": "INSERT", "delete_weighted_menu": "DELETE"}

    def judge(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        commands = catalog.count(
            commands, {"item_prices": "item_id"}, "item_id", "prices"
        )
        commands = catalog.attach(commands, "menus", "menu_id", "true AS menu_found")
        rejection_rules = {
            NO_PRICE: "prices = 0",
            SEVERAL_PRICES: "prices > 1",
            NO_PARENT: "menu_found IS NULL",
        }
        commands = commands.selectExpr(
            "*", f"{first_true_name(rejection_rules)} AS refusal"
        )
        bundles = catalog.stored(self.table).select("menu_id", "weight", "item_id")
        outcome_schema = _outcome_schema(commands, "weights array<bigint>")
        _, outcomes = replay(
            bundles,
            commands,
            ["menu_id"],
            BundleList,
            outcome_schema,
            slots=BUNDLE_SLOTS,
        )
        return outcomes

    def changes(self, accepted: DataFrame) -> DataFrame:
        return accepted.selectExpr(
            "seq", "action", "menu_id", "item_id", "explode(weights) AS weight"
        )

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        inserts = _with_description(accepted.filter("action = 'INSERT'"), catalog)
        priced = catalog.attach(inserts, "item_prices", "item_id", *PRICE_FIELDS)
        commands = union_all([priced, accepted.filter("action = 'DELETE'")])
        return self.emit(
            commands,
            event(ITEMS, ITEM_KEY, BUNDLE_FIELDS),
            row="'w_menus_prices', menu_id, item_id",
        )
