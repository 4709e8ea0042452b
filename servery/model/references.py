"""Primary keys and foreign key constraints of the catalog tables."""

from enum import Enum
from typing import NamedTuple

CATALOG_KEYS = {
    "persons": ("pers_id",),
    "phone_numbers": ("pers_id", "phone_number"),
    "jobs": ("job_id",),
    "menu_types": ("mt_id",),
    "menus": ("menu_id",),
    "nested_categories": ("cat_id",),
    "items": ("item_id",),
    "item_prices": ("item_id", "price"),
    "w_menus_prices": ("menu_id", "weight"),
    "selection_groups": ("selg_id",),
    "selections": ("sel_id",),
    "extra_items": ("exitem_id",),
    "selgs_sels": ("selg_id", "sel_id"),
    "items_selgs": ("item_id", "selg_id"),
    "items_eitems": ("item_id", "exitem_id"),
}


class OnDelete(Enum):
    """The referential action to take when a parent row is deleted."""

    CASCADE = "deleted"
    SET_NULL = "set_null"
    RESTRICT = "blocks"


class ForeignKey(NamedTuple):
    """A column of the child table that references the parent table's primary key."""

    child: str
    column: str
    parent: str
    on_delete: OnDelete


REFERENCES = (
    ForeignKey("persons", "manager_id", "persons", OnDelete.RESTRICT),
    ForeignKey("persons", "job_id", "jobs", OnDelete.RESTRICT),
    ForeignKey("phone_numbers", "pers_id", "persons", OnDelete.RESTRICT),
    ForeignKey("jobs", "parent_job_id", "jobs", OnDelete.RESTRICT),
    ForeignKey("menus", "mt_id", "menu_types", OnDelete.RESTRICT),
    ForeignKey("nested_categories", "menu_id", "menus", OnDelete.RESTRICT),
    ForeignKey("items", "cat_id", "nested_categories", OnDelete.SET_NULL),
    ForeignKey("item_prices", "item_id", "items", OnDelete.CASCADE),
    ForeignKey("w_menus_prices", "menu_id", "menus", OnDelete.CASCADE),
    ForeignKey("w_menus_prices", "item_id", "items", OnDelete.CASCADE),
    ForeignKey("selgs_sels", "selg_id", "selection_groups", OnDelete.CASCADE),
    ForeignKey("selgs_sels", "sel_id", "selections", OnDelete.CASCADE),
    ForeignKey("items_selgs", "item_id", "items", OnDelete.CASCADE),
    ForeignKey("items_selgs", "selg_id", "selection_groups", OnDelete.CASCADE),
    ForeignKey("items_eitems", "item_id", "items", OnDelete.CASCADE),
    ForeignKey("items_eitems", "exitem_id", "extra_items", OnDelete.RESTRICT),
)
