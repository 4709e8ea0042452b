"""Dictionary-based reference model of the catalogue. Applies commands sequentially, independently of the library."""

import re
from copy import deepcopy
from datetime import date
from decimal import Decimal

from servery.model.commands import SIGNATURES

PERSON_FIELDS = ("last_name", "first_name", "middle_names", "gender", "birthdate")
DESCRIPTION_FIELDS = ("name", "subtitle", "description", "allergenes")
MAX_LENGTHS = {
    "social_sec_num": 20,
    "middle_names": 150,
    "email": 150,
    "subtitle": 200,
    "description": 1000,
}
MAX_LENGTHS |= dict.fromkeys(
    ("name", "last_name", "first_name", "json_tag", "price_name"), 50
)

# The ops that do not follow the pattern <action>_<entity>.
LINK_OPS = {
    "add_item_to_category": ("INSERT", "item_category"),
    "remove_item_from_category": ("DELETE", "item_category"),
    "add_selection_to_selectiongroup": ("INSERT", "group_link"),
    "remove_selection_from_selectiongroup": ("DELETE", "group_link"),
    "add_selectiongroup_to_item": ("INSERT", "item_link"),
    "remove_selectiongroup_from_item": ("DELETE", "item_link"),
    "add_extraitem_to_item": ("INSERT", "item_link"),
    "remove_extraitem_from_item": ("DELETE", "item_link"),
}


class CommandRejectedError(Exception):
    pass


def reject_if(condition: object, outcome: str) -> None:
    if condition:
        raise CommandRejectedError(outcome)


def parameters(command: dict) -> dict:
    return {
        name: None if command[name] == "" else command[name]
        for name in SIGNATURES[command["op"]]
    }


def find_violations(command: dict) -> list[tuple[str, str]]:
    op = command["op"]
    if op not in SIGNATURES:
        return [("op", "code")]
    params, violations = parameters(command), []
    ranges = {
        "allergenes": (0, 16383),
        "price": (0, Decimal("9.99" if op.endswith("extra_item") else "9999.99")),
        "salary": (Decimal("-9999.99"), Decimal("9999.99")),
        "weight": (int(op == "insert_weighted_menu"), 2**63),
    }
    for name, value in params.items():
        if value is None:
            violations += [(name, "required")] if SIGNATURES[op][name] else []
            continue
        min_length = (
            3
            if name == "name"
            and op.endswith(("extra_item", "selection", "selection_group"))
            else 0
        )
        violated_by_rule = {
            "length": name in MAX_LENGTHS
            and not min_length <= len(value) <= MAX_LENGTHS[name],
            "code": (name == "gender" and value.upper() not in ("I", "M", "F"))
            or (name == "weighted" and value not in (0, 1)),
            "pattern": name == "email"
            and not re.search(
                r"[A-Z0-9._%-]+@[A-Z0-9._%-]+\.[A-Z]{2,4}", value.upper()
            ),
            "range": (
                name in ranges and not ranges[name][0] <= value <= ranges[name][1]
            )
            or (name == "rgt" and params["lft"] is not None and value <= params["lft"]),
        }
        violations += [
            (name, rule)
            for rule, is_violated in violated_by_rule.items()
            if is_violated
        ]
    return violations


def event(action: str, target: str, key: dict, values: dict) -> dict:
    def format_fields(fields: dict) -> dict:
        formats = {Decimal: ".2f", date: "%d.%m.%Y"}
        return {
            name: "" if value is None else format(value, formats.get(type(value), ""))
            for name, value in fields.items()
        }

    envelope = {
        "action": action,
        "targetDimension": target,
        "primaryKey": format_fields(key),
    }
    return (
        envelope if action == "DELETE" else envelope | {"values": format_fields(values)}
    )


def select_fields(row: dict, *names: str, **aliases: str) -> dict:
    return {name: row.get(name) for name in names} | {
        name: row.get(source) for name, source in aliases.items()
    }


class Catalog:
    """In-memory catalogue. Each entity method applies one command, reading related tables from `lookup`."""

    def __init__(self, read):
        def index_by(rows: list[dict], key: str) -> dict:
            return {row[key]: row for row in deepcopy(rows)}

        self.persons = index_by(read("persons"), "pers_id")
        self.menus = index_by(read("menus"), "menu_id")
        self.categories = index_by(read("nested_categories"), "cat_id")
        self.items = index_by(read("menu_items"), "item_id")
        self.jobs, self.types, self.groups, self.selections, self.extras = (
            index_by(
                [row for row in read("catalog_lists") if row["kind"] == kind],
                "entry_id",
            )
            for kind in (
                "job",
                "menu_type",
                "selection_group",
                "selection",
                "extra_item",
            )
        )

        def explode(parents: dict, column: str) -> list[tuple]:
            return [
                (parent_id, child)
                for parent_id, row in parents.items()
                for child in row[column] or []
            ]

        self.prices = {
            (item_id, p["price"]): p | {"first_price": p["price"]}
            for item_id, p in explode(self.items, "prices")
        }
        self.bundles = {
            (menu_id, bundle["weight"]): bundle
            for menu_id, bundle in explode(self.menus, "bundles")
        }
        self.stored_selections = set(self.selections)
        self.group_links = {link: {} for link in explode(self.groups, "sel_ids")}
        self.item_groups = {link: {} for link in explode(self.items, "selg_ids")}
        self.item_extras = {link: {} for link in explode(self.items, "exitem_ids")}

    def place(self, cat_id: int | None) -> tuple[int | None, int | None]:
        """Return a category's menu ID and that menu's `weighted` flag."""
        menu_id = self.categories.get(cat_id, {}).get("menu_id")
        return menu_id, self.types.get(
            self.menus.get(menu_id, {}).get("mt_id"), {}
        ).get("weighted")

    def target(self, cat_id: int | None) -> str:
        return "PROD_CUSTOM_ITEMS" if self.place(cat_id)[1] == 1 else "PROD_ITEMS"

    def prices_of(self, item_id: int) -> list[dict]:
        return [
            self.prices[key]
            for key in sorted(key for key in self.prices if key[0] == item_id)
        ]

    def menus_selling(self, item_id: int) -> list[int]:
        return sorted(
            {
                menu_id
                for (menu_id, _), bundle in self.bundles.items()
                if bundle["item_id"] == item_id
            }
        )

    def item_insert(
        self, item_id: int, cat_id: int, menu_id: int, price: dict | None
    ) -> dict:
        values = select_fields(self.items[item_id], *DESCRIPTION_FIELDS) | {
            "original_cat_id": cat_id,
            "original_menu_id": menu_id,
        }
        values |= select_fields(price, "price", "price_name") if price else {}
        return event(
            "INSERT",
            "PROD_ITEMS" if price else "PROD_CUSTOM_ITEMS",
            {"original_item_id": item_id},
            values,
        )

    def customer(self, action, row, lookup):
        _validate_action(self.persons, row["pers_id"], action)
        reject_if(
            action != "INSERT" and self.persons[row["pers_id"]]["ptype"] != "C",
            "-20006",
        )
        _apply_action(self.persons, row["pers_id"], action, row, ptype="C")
        change = event(
            action,
            "DIM_CUSTOMERS",
            select_fields(row, original_pers_id="pers_id"),
            select_fields(row, *PERSON_FIELDS, "email"),
        )
        return [] if action == "DELETE" else [change]

    def employee(self, action, row, lookup):
        person_id = row["pers_id"]
        _validate_action(self.persons, person_id, action)
        reject_if(
            action != "INSERT" and self.persons[person_id]["ptype"] != "E", "-20006"
        )
        if action == "DELETE":
            is_manager = any(
                other.get("manager_id") == person_id != other["pers_id"]
                for other in lookup.persons.values()
            )
            reject_if(
                is_manager or lookup.persons.get(person_id, {}).get("phone_numbers"),
                "-20001",
            )
        else:
            reject_if(row["job_id"] not in lookup.jobs, "-20007")
            manager_id = row["manager_id"]
            reject_if(
                manager_id is not None
                and lookup.persons.get(manager_id, {}).get("job_id") is None,
                "no_parent",
            )
        _apply_action(self.persons, person_id, action, row, ptype="E", warnings=0)
        values = select_fields(
            row, *PERSON_FIELDS, original_job_id="job_id"
        ) | select_fields(lookup.jobs.get(row.get("job_id"), {}), job_title="name")
        return [event(action, "DIM_EMPLOYEES", {"original_emp_id": person_id}, values)]

    def menu_type(self, action, row, lookup):
        _validate_action(self.types, row["mt_id"], action)
        reject_if(
            action == "DELETE" and _is_referenced(lookup.menus, "mt_id", row), "-20001"
        )
        _apply_action(self.types, row["mt_id"], action, row)
        change = event(
            action,
            "PROD_MENUS",
            select_fields(row, original_mt_id="mt_id"),
            select_fields(row, mt_name="name"),
        )
        return [] if action == "INSERT" else [change]

    def menu(self, action, row, lookup):
        _validate_action(self.menus, row["menu_id"], action)
        if action == "DELETE":
            has_bundles = any(
                menu_id == row["menu_id"] for menu_id, _ in lookup.bundles
            )
            reject_if(
                has_bundles or _is_referenced(lookup.categories, "menu_id", row),
                "-20001",
            )
        else:
            reject_if(
                row["mt_id"] not in lookup.types
                and (action == "INSERT" or row["mt_id"] is not None),
                "no_parent",
            )
        _apply_action(self.menus, row["menu_id"], action, row)
        values = select_fields(
            row,
            menu_name="name",
            menu_description="description",
            original_mt_id="mt_id",
        )
        values |= select_fields(lookup.types.get(row.get("mt_id"), {}), mt_name="name")
        return [
            event(
                action,
                "PROD_MENUS",
                select_fields(row, original_menu_id="menu_id"),
                values,
            )
        ]

    def nested_category(self, action, row, lookup):
        _validate_action(self.categories, row["cat_id"], action)
        reject_if(
            row.get("menu_id") is not None and row["menu_id"] not in lookup.menus,
            "no_parent",
        )
        reject_if(
            action == "DELETE" and _is_referenced(lookup.items, "cat_id", row), "-20001"
        )
        _apply_action(self.categories, row["cat_id"], action, row)
        values = select_fields(
            row, "name", "description", "lft", "rgt", original_menu_id="menu_id"
        )
        return [
            event(
                action,
                "PROD_CATEGORIES",
                select_fields(row, original_cat_id="cat_id"),
                values,
            )
        ]

    def item(self, action, row, lookup):
        item_id = row["item_id"]
        _validate_action(self.items, item_id, action)
        target = lookup.target(self.items.get(item_id, {}).get("cat_id"))
        _apply_action(self.items, item_id, action, row)
        if action == "DELETE":
            for table in (self.prices, self.item_groups, self.item_extras):
                _unlink(table, 0, item_id)
            self.bundles = {
                key: bundle
                for key, bundle in self.bundles.items()
                if bundle["item_id"] != item_id
            }
        return (
            []
            if action == "INSERT"
            else [
                event(
                    action,
                    target,
                    {"original_item_id": item_id},
                    select_fields(row, *DESCRIPTION_FIELDS),
                )
            ]
        )

    def item_category(self, action, row, lookup):
        item_id = row["item_id"]
        cat_id = row.get("cat_id")
        reject_if(item_id not in self.items, "-20003")
        reject_if(action == "INSERT" and cat_id not in lookup.categories, "no_parent")
        old_cat_id = self.items[item_id].get("cat_id")
        key = {"original_item_id": item_id}
        self.items[item_id].update(cat_id=cat_id, last_seq=row["last_seq"])
        (_, old_weighted), (menu_id, new_weighted) = lookup.place(
            old_cat_id
        ), lookup.place(cat_id)
        if old_weighted == new_weighted and new_weighted in (0, 1):
            return [
                event(
                    "UPDATE",
                    lookup.target(cat_id),
                    key,
                    {"original_cat_id": cat_id, "original_menu_id": menu_id},
                )
            ]
        prices = {0: lookup.prices_of(item_id), 1: [None]}.get(new_weighted, [])
        inserts = [
            lookup.item_insert(item_id, cat_id, menu_id, price) for price in prices
        ]
        return (
            [event("DELETE", lookup.target(old_cat_id), key, {}), *inserts]
            if old_weighted in (0, 1)
            else inserts
        )

    def item_price(self, action, row, lookup):
        item_id, price = row["item_id"], row["price"]
        old_price = row.get("old_price", price)
        reject_if(
            item_id not in lookup.items
            or (action != "INSERT" and (item_id, old_price) not in self.prices),
            "-20003",
        )
        reject_if(
            (action == "INSERT" or old_price != price)
            and (item_id, price) in self.prices,
            "duplicate",
        )
        if action != "INSERT":
            old_row = self.prices.pop((item_id, old_price))
            if action == "UPDATE":
                self.prices[item_id, price] = old_row | row
            return [
                event(
                    action,
                    "PROD_ITEMS",
                    {"original_item_id": item_id, "price": old_price},
                    select_fields(row, "price", "price_name"),
                )
            ]
        cat_id = lookup.items[item_id].get("cat_id")
        menu_id, weighted = lookup.place(cat_id)
        reject_if(weighted == 1, "-20004")
        self.prices[item_id, price] = row | {"first_price": price}
        if weighted == 0:
            return [lookup.item_insert(item_id, cat_id, menu_id, row)]
        return [
            lookup.item_insert(item_id, -1, menu_id, row)
            for menu_id in lookup.menus_selling(item_id)[:1]
        ]

    def weighted_menu(self, action, row, lookup):
        menu_id, item_id = row["menu_id"], row["item_id"]
        if action == "DELETE":
            matched_keys = [
                key
                for key, bundle in self.bundles.items()
                if (key[0], bundle["item_id"]) == (menu_id, item_id)
            ]
            reject_if(not matched_keys, "-20003")
            for key in matched_keys:
                del self.bundles[key]
            return [event(action, "PROD_ITEMS", {"original_item_id": item_id}, {})]
        prices = lookup.prices_of(item_id)
        reject_if(len(prices) != 1, "-20005" if prices else "-20002")
        reject_if(menu_id not in lookup.menus, "no_parent")
        reject_if((menu_id, row["weight"]) in self.bundles, "duplicate")
        self.bundles[menu_id, row["weight"]] = row
        return [lookup.item_insert(item_id, -1, menu_id, prices[0])]

    def extra_item(self, action, row, lookup):
        _validate_action(self.extras, row["exitem_id"], action)
        reject_if(
            action == "DELETE"
            and any(extra_id == row["exitem_id"] for _, extra_id in lookup.item_extras),
            "-20001",
        )
        _apply_action(self.extras, row["exitem_id"], action, row)
        key = select_fields(row, original_exitem_id="exitem_id")
        return [
            event(
                action,
                "DIM_EXTRA_ITEMS",
                key,
                select_fields(row, "name", "price", "allergenes"),
            )
        ]

    def selection_group(self, action, row, lookup):
        _validate_action(self.groups, row["selg_id"], action)
        _apply_action(self.groups, row["selg_id"], action, row)
        if action == "DELETE":
            _unlink(self.group_links, 0, row["selg_id"])
            _unlink(self.item_groups, 1, row["selg_id"])
        change = event(
            action,
            "DIM_SELECTIONS",
            select_fields(row, original_selg_id="selg_id"),
            select_fields(row, selg_name="name"),
        )
        return [] if action == "INSERT" else [change]

    def selection(self, action, row, lookup):
        _validate_action(self.selections, row["sel_id"], action)
        _apply_action(self.selections, row["sel_id"], action, row)
        if action == "DELETE":
            _unlink(self.group_links, 1, row["sel_id"])
        values = select_fields(row, sel_name="name", sel_description="description")
        return (
            []
            if action == "INSERT"
            else [
                event(
                    action,
                    "DIM_SELECTIONS",
                    select_fields(row, original_sel_id="sel_id"),
                    values,
                )
            ]
        )

    def group_link(self, action, row, lookup):
        group_id, selection_id = link = row["selg_id"], row["sel_id"]
        reject_if(
            action == "INSERT"
            and not (group_id in lookup.groups and selection_id in lookup.selections),
            "-20003",
        )
        _validate_action(self.group_links, link, action)
        _apply_action(self.group_links, link, action, row)
        values = select_fields(lookup.groups.get(group_id, {}), selg_name="name")
        values |= select_fields(
            lookup.selections.get(selection_id, {}),
            sel_name="name",
            sel_description="description",
        )
        return [
            event(
                action,
                "DIM_SELECTIONS",
                {"original_selg_id": group_id, "original_sel_id": selection_id},
                values,
            )
        ]

    def item_link(self, action, row, lookup):
        links, options = (
            (self.item_groups, lookup.groups)
            if "selg_id" in row
            else (self.item_extras, lookup.extras)
        )
        link = row["item_id"], row.get("selg_id", row.get("exitem_id"))
        if action == "INSERT":
            reject_if(
                link[0] not in lookup.items or link[1] not in options, "no_parent"
            )
            reject_if(link in links, "duplicate")
        _apply_action(links, link, action, row)
        return []


def run_commands(
    initial: Catalog, commands: list[dict], in_call_order: bool
) -> tuple[list[dict], dict[str, Catalog]]:
    """Return each command with its `outcome` and `emitted` events, plus the resulting catalogue per entity group."""
    catalogs: dict[str, Catalog] = {}
    results = []
    for command in sorted(commands, key=lambda command: command["seq"]):
        outcome, emitted = "ok", []
        try:
            reject_if(find_violations(command), "invalid")
            action, entity = LINK_OPS.get(command["op"]) or command["op"].split("_", 1)
            entity_group = (
                "all"
                if in_call_order
                else entity.replace("selection_group", "selection")
            )
            catalog = catalogs.get(entity_group) or catalogs.setdefault(
                entity_group, deepcopy(initial)
            )
            row = parameters(command) | {"last_seq": command["seq"]}
            emitted = getattr(catalog, entity)(
                action.upper(), row, catalog if in_call_order else initial
            )
        except CommandRejectedError as error:
            outcome = error.args[0]
        results.append(
            command | {"outcome": outcome, "emitted": emitted, "events": len(emitted)}
        )
    return results, catalogs


def _validate_action(table: dict, key: object, action: str) -> None:
    reject_if(action == "INSERT" and key in table, "duplicate")
    reject_if(action != "INSERT" and key not in table, "-20003")


def _apply_action(
    table: dict, key: object, action: str, row: dict, **insert_defaults: object
) -> None:
    if action == "DELETE":
        table.pop(key, None)
    else:
        table[key] = table.get(key, insert_defaults) | row


def _is_referenced(children: dict, column: str, row: dict) -> bool:
    return any(child.get(column) == row[column] for child in children.values())


def _unlink(links: dict, key_index: int, entity_id: int) -> None:
    for link in [link for link in links if link[key_index] == entity_id]:
        del links[link]
