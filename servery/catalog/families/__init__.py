"""Edit commands, grouped into families that each modify one table."""

from servery.catalog.families.base import CommandFamily
from servery.catalog.families.items import Bundles, ItemCategories, ItemPrices, Items
from servery.catalog.families.menus import Categories, Menus, MenuTypes
from servery.catalog.families.options import (
    ExtraItems,
    GroupSelections,
    ItemExtras,
    ItemGroups,
    SelectionGroups,
    Selections,
)
from servery.catalog.families.people import Customers, Employees

CUSTOMERS = Customers()
EMPLOYEES = Employees()
MENU_TYPES = MenuTypes()
MENUS = Menus()
CATEGORIES = Categories()
ITEMS = Items()
ITEM_CATEGORIES = ItemCategories()
ITEM_PRICES = ItemPrices()
BUNDLES = Bundles()
EXTRA_ITEMS = ExtraItems()
SELECTION_GROUPS = SelectionGroups()
SELECTIONS = Selections()
GROUP_SELECTIONS = GroupSelections()
ITEM_GROUPS = ItemGroups()
ITEM_EXTRAS = ItemExtras()

ALL: tuple[CommandFamily, ...] = (
    CUSTOMERS,
    EMPLOYEES,
    MENU_TYPES,
    MENUS,
    CATEGORIES,
    ITEMS,
    ITEM_CATEGORIES,
    ITEM_PRICES,
    BUNDLES,
    EXTRA_ITEMS,
    SELECTION_GROUPS,
    SELECTIONS,
    GROUP_SELECTIONS,
    ITEM_GROUPS,
    ITEM_EXTRAS,
)

# Families whose rows have their own id, which can be auto-generated on insert.
AUTO_ID_FAMILIES = (
    CUSTOMERS,
    EMPLOYEES,
    MENU_TYPES,
    MENUS,
    CATEGORIES,
    ITEMS,
    EXTRA_ITEMS,
    SELECTION_GROUPS,
    SELECTIONS,
)
