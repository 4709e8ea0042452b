"""Commands for extras, selections, selection groups, and the tables linking them to each other and to items."""

from pyspark.sql import DataFrame

from servery.catalog.families.base import (
    RowCommandFamily,
    event,
    row_ops,
    identity_mapping,
)
from servery.catalog.state import SnapshotCatalog
from servery.model.commands import IN_USE, NO_PARENT, NOT_FOUND, OK
from servery.model.dimensions import EXTRA_ITEMS, SELECTIONS

EXTRA_FIELDS = identity_mapping(*EXTRA_ITEMS.attributes)
SELECTION_KEY = {"original_selg_id": "selg_id", "original_sel_id": "sel_id"}
SELECTION_FIELDS = identity_mapping(*SELECTIONS.attributes)


class ExtraItems(RowCommandFamily):
    """Commands for paid extras. An extra cannot be deleted while an item references it."""

    table = "extra_items"
    actions = row_ops("extra_item")
    refusals = {IN_USE: "action = 'DELETE' AND uses > 0"}

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return catalog.count(
            commands, {"items_eitems": "exitem_id"}, "exitem_id", "uses"
        )

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return self.emit(
            accepted,
            event(EXTRA_ITEMS, {"original_exitem_id": "exitem_id"}, EXTRA_FIELDS),
        )


class SelectionGroups(RowCommandFamily):
    """Selection group commands. Events carry a partial key, as the dimension is keyed by (group, selection)."""

    table = "selection_groups"
    actions = row_ops("selection_group")

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        content = event(
            SELECTIONS, {"original_selg_id": "selg_id"}, {"selg_name": "name"}
        )
        return self.emit(accepted.filter("action <> 'INSERT'"), content)


class Selections(RowCommandFamily):
    """Selection commands. Inserts emit no event because the warehouse stores only selections linked to a group."""

    table = "selections"
    actions = row_ops("selection")

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        values = {"sel_name": "name", "sel_description": "description"}
        content = event(SELECTIONS, {"original_sel_id": "sel_id"}, values)
        return self.emit(accepted.filter("action <> 'INSERT'"), content)


class GroupSelections(RowCommandFamily):
    """Commands that link selections to groups. Each link is one member of the selection dimension."""

    table = "selgs_sels"
    actions = {
        "add_selection_to_selectiongroup": "INSERT",
        "remove_selection_from_selectiongroup": "DELETE",
    }
    first_refusals = {
        NOT_FOUND: "action = 'INSERT' AND (selg_name IS NULL OR sel_name IS NULL)"
    }

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        commands = catalog.attach(
            commands, "selection_groups", "selg_id", "name AS selg_name"
        )
        return catalog.attach(
            commands,
            "selections",
            "sel_id",
            "name AS sel_name",
            "description AS sel_description",
        )

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return self.emit(accepted, event(SELECTIONS, SELECTION_KEY, SELECTION_FIELDS))


class _ItemOptions(RowCommandFamily):
    """Base class for commands that link options to items. Removing a missing link is a no-op."""

    option_table: str
    first_refusals = {
        NO_PARENT: "action = 'INSERT' AND (item_found IS NULL OR option_found IS NULL)"
    }
    if_absent = OK

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        commands = catalog.attach(commands, "items", "item_id", "true AS item_found")
        return catalog.attach(
            commands, self.option_table, self.key[-1], "true AS option_found"
        )


class ItemGroups(_ItemOptions):
    """Commands that link selection groups to items."""

    table = "items_selgs"
    option_table = "selection_groups"
    actions = {
        "add_selectiongroup_to_item": "INSERT",
        "remove_selectiongroup_from_item": "DELETE",
    }


class ItemExtras(_ItemOptions):
    """Commands that link extras to items."""

    table = "items_eitems"
    option_table = "extra_items"
    actions = {
        "add_extraitem_to_item": "INSERT",
        "remove_extraitem_from_item": "DELETE",
    }
