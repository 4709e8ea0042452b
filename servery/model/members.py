"""Reserved dimension members: placeholder rows that facts reference when no real member applies."""

from datetime import date

from servery.model.dimensions import (
    CATEGORIES,
    CUSTOM_ITEMS,
    CUSTOMERS,
    EMPLOYEES,
    EXTRA_ITEMS,
    ITEMS,
    MENUS,
    SELECTIONS,
)

UNKNOWN = -404
NONE_CHOSEN = -1
SET_MENU = -2
SELF_SERVICE = -10

# Sentinel natural id meaning "none", e.g. for the category of a set menu's bundle.
NO_NATURAL_ID = -1

# The ids of the two menu types that are sold.
REGULAR_MENU_TYPE = 1
SET_MENU_TYPE = 2

# Payment methods by key.
PAYMENT_METHODS = {
    1: "Cash",
    2: "VISA",
    3: "Credit Card",
    UNKNOWN: "Payment not recognized",
}

# The reserved members of each dimension, with their display labels for reports.
RESERVED_MEMBERS = {
    MENUS: {
        UNKNOWN: {
            "menu_name": "Unknown Menu",
            "mt_name": "No Menu Type Information Available",
        },
        SET_MENU: {
            "original_menu_id": -2,
            "menu_name": "Weighted Menu",
            "mt_name": "Check Weighted Menu",
        },
    },
    CATEGORIES: {
        UNKNOWN: {"name": "Unknown Category"},
        SET_MENU: {
            "original_cat_id": -2,
            "name": "Weighted Menu",
            "prod_menus_id": SET_MENU,
        },
    },
    ITEMS: {UNKNOWN: {"name": "Unknown Item"}},
    CUSTOM_ITEMS: {
        UNKNOWN: {"name": "Unknown Custom Item"},
        NONE_CHOSEN: {"name": "No Custom Item Selected"},
    },
    SELECTIONS: {
        UNKNOWN: {
            "selg_name": "Unknown Selection Group",
            "sel_name": "Unknown Selection",
        },
        NONE_CHOSEN: {"selg_name": "No Selection Group", "sel_name": "No Selection"},
    },
    EXTRA_ITEMS: {
        UNKNOWN: {"name": "Unknown Extra Item"},
        NONE_CHOSEN: {"name": "No Extra Item Selected"},
    },
    EMPLOYEES: {
        UNKNOWN: {
            "last_name": "Unknown Employee",
            "first_name": "Unknown",
            "job_title": "Unknown",
        },
        SELF_SERVICE: {
            "original_emp_id": -2,
            "last_name": "Tablet PC",
            "first_name": "Tablet PC",
            "job_title": "Tablet PC",
        },
    },
    CUSTOMERS: {
        UNKNOWN: {
            "last_name": "N/A",
            "first_name": "N/A",
            "email": "nobody@example.com",
        }
    },
}

# Defaults for the columns that a reserved member does not specify; all remaining columns are null.
COLUMN_DEFAULTS = {
    "original_menu_id": NO_NATURAL_ID,
    "original_mt_id": NO_NATURAL_ID,
    "original_cat_id": NO_NATURAL_ID,
    "original_item_id": NO_NATURAL_ID,
    "original_selg_id": NO_NATURAL_ID,
    "original_sel_id": NO_NATURAL_ID,
    "original_exitem_id": NO_NATURAL_ID,
    "original_emp_id": NO_NATURAL_ID,
    "original_job_id": NO_NATURAL_ID,
    "original_pers_id": NO_NATURAL_ID,
    "prod_cat_id": UNKNOWN,
    "prod_menus_id": UNKNOWN,
    "lft": 0,
    "rgt": 0,
    "price": 0,
    "allergenes": 0,
    "gender": "I",
    "birthdate": date(1900, 1, 1),
}
