"""Commands for menu types, menus and categories. Deletes are rejected while child rows exist."""

from pyspark.sql import DataFrame

from servery.catalog.families.base import (
    RowCommandFamily,
    event,
    row_ops,
    identity_mapping,
)
from servery.catalog.state import ITEM_CATEGORIES, SnapshotCatalog
from servery.model.commands import IN_USE, NO_PARENT
from servery.model.dimensions import CATEGORIES, MENUS

MENU_FIELDS = {
    "menu_name": "name",
    "menu_description": "description",
    "mt_name": "mt_name",
    "original_mt_id": "mt_id",
}
CATEGORY_FIELDS = identity_mapping(*CATEGORIES.attributes) | {
    "original_menu_id": "menu_id"
}

_DELETES_REFERENCED_ROW = "action = 'DELETE' AND uses > 0"


class MenuTypes(RowCommandFamily):
    """Menu type commands. Inserts emit no event because the warehouse stores types only as menu attributes."""

    table = "menu_types"
    actions = row_ops("menu_type")
    refusals = {IN_USE: _DELETES_REFERENCED_ROW}

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return catalog.count(commands, {"menus": "mt_id"}, "mt_id", "uses")

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        content = event(MENUS, {"original_mt_id": "mt_id"}, {"mt_name": "name"})
        return self.emit(accepted.filter("action <> 'INSERT'"), content)


class Menus(RowCommandFamily):
    """Menu commands. An insert requires an existing menu type; an update may set the type to null."""

    table = "menus"
    actions = row_ops("menu")
    refusals = {
        NO_PARENT: "mt_name IS NULL AND (action = 'INSERT' OR action = 'UPDATE' AND mt_id IS NOT NULL)",
        IN_USE: _DELETES_REFERENCED_ROW,
    }

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        references = {"nested_categories": "menu_id", "w_menus_prices": "menu_id"}
        commands = catalog.count(commands, references, "menu_id", "uses")
        return catalog.attach(commands, "menu_types", "mt_id", "name AS mt_name")

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return self.emit(
            accepted, event(MENUS, {"original_menu_id": "menu_id"}, MENU_FIELDS)
        )


class Categories(RowCommandFamily):
    """Category commands. The caller supplies the nested-set bounds; other categories are not renumbered."""

    table = "nested_categories"
    actions = row_ops("nested_category")
    refusals = {
        NO_PARENT: "action <> 'DELETE' AND menu_id IS NOT NULL AND menu_found IS NULL",
        IN_USE: _DELETES_REFERENCED_ROW,
    }

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        commands = catalog.count(
            commands, {ITEM_CATEGORIES: "cat_id"}, "cat_id", "uses"
        )
        return catalog.attach(commands, "menus", "menu_id", "true AS menu_found")

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return self.emit(
            accepted, event(CATEGORIES, {"original_cat_id": "cat_id"}, CATEGORY_FIELDS)
        )
