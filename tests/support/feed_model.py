"""Reference model of the change feed. Applies events sequentially to lists of rows, independently of the library."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

OPEN_END = datetime(2999, 12, 31)

# Per target: the natural key, other accepted key column sets, and the value fields (`*` marks required ones).
TARGETS = {
    "PROD_MENUS": (
        "original_menu_id",
        ["original_mt_id", "original_menu_id original_mt_id"],
        "menu_name* menu_description original_mt_id* mt_name*",
    ),
    "PROD_CATEGORIES": (
        "original_cat_id",
        [],
        "name* description lft* rgt* original_menu_id*",
    ),
    "PROD_ITEMS": (
        "original_item_id price",
        ["original_item_id"],
        "name* subtitle description price* price_name allergenes* original_cat_id original_menu_id",
    ),
    "PROD_CUSTOM_ITEMS": (
        "original_item_id",
        [],
        "name* subtitle description allergenes* original_cat_id original_menu_id",
    ),
    "DIM_SELECTIONS": (
        "original_selg_id original_sel_id",
        ["original_selg_id", "original_sel_id"],
        "selg_name* sel_name* sel_description",
    ),
    "DIM_EXTRA_ITEMS": ("original_exitem_id", [], "name* price* allergenes*"),
    "DIM_EMPLOYEES": (
        "original_emp_id",
        [],
        "last_name* first_name* middle_names gender birthdate* original_job_id* job_title*",
    ),
    "DIM_CUSTOMERS": (
        "original_pers_id",
        [],
        "last_name* first_name* middle_names gender email* birthdate",
    ),
}
DEFAULTS = {"DIM_EXTRA_ITEMS": {"allergenes": 0}, "DIM_CUSTOMERS": {"gender": "I"}}
KEY_PER_VERSION = ("PROD_CUSTOM_ITEMS", "DIM_SELECTIONS", "DIM_EXTRA_ITEMS")
BACKDATED_DIMENSION_KEYS = {
    "PROD_CUSTOM_ITEMS": "prod_custom_items_id",
    "DIM_SELECTIONS": "dim_selections_id",
}
OVERWRITTEN_COLUMNS = {
    "PROD_MENUS": ["original_mt_id"],
    "DIM_EMPLOYEES": ["gender", "birthdate", "original_job_id"],
}


def parse_json_object(text: str | None) -> dict | None:
    try:
        parsed = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_time_strict(
    text: object, time_format: str = "%Y-%m-%d %H:%M:%S"
) -> datetime | None:
    try:
        parsed = datetime.strptime(text, time_format)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.strftime(time_format) == text else None


def time_text(time: datetime) -> str:
    return time.strftime("%Y-%m-%d %H:%M:%S")


def _cast_field(field: str, value: object) -> object:
    if value is None or value == "":
        return None
    if not isinstance(value, str):
        raise ValueError(field)
    if field == "birthdate":
        if parsed := parse_time_strict(value, "%d.%m.%Y"):
            return parsed.date()
    elif field == "price":
        if (
            re.fullmatch(r"-?([0-9]+(\.[0-9]{1,2})?|\.[0-9]{1,2})", value)
            and abs(Decimal(value)) < 10**8
        ):
            return Decimal(value)
    elif field.endswith("_id") or field in ("lft", "rgt", "allergenes"):
        limit = 2 ** (31 if field == "allergenes" else 63)
        if re.fullmatch("-?[0-9]+", value) and -limit <= int(value) < limit:
            return int(value)
    else:
        return value
    raise ValueError(field)


def _cast_fields(raw_fields: object) -> dict | None:
    try:
        return {field: _cast_field(field, value) for field, value in raw_fields.items()}
    except (AttributeError, ValueError):
        return None


def decode(content: str | None) -> dict:
    document = parse_json_object(content)
    if document is None:
        return {"status": "unreadable"}
    action = document.get("action")
    target = document.get("targetDimension")
    time = parse_time_strict(document.get("timestamp"), "%Y.%m.%d %H:%M:%S")
    if (
        action not in ("INSERT", "UPDATE", "DELETE")
        or target not in list(TARGETS)
        or not time
    ):
        return {"status": "bad_envelope"}
    event = {"action": action, "target": target, "event_time": time}
    natural_key, other_keys, fields = TARGETS[target]
    key = _cast_fields(document.get("primaryKey"))
    if (
        not key
        or None in key.values()
        or set(key) not in [set(cols.split()) for cols in (natural_key, *other_keys)]
    ):
        return event | {"status": "bad_key"}
    values = {} if action == "DELETE" else _cast_fields(document.get("values"))
    required = [field[:-1] for field in fields.split() if field.endswith("*")]
    if (
        values is None
        or not set(values) <= set(fields.replace("*", "").split())
        or any(values.get(field, "absent") is None for field in required)
        or (
            action == "INSERT"
            and not {*natural_key.split(), *required}
            <= {*key, *values, *DEFAULTS.get(target, {})}
        )
    ):
        return event | {"status": "bad_value"}
    return event | {"status": "ok", "key": key, "values": values}


class FeedModel:
    """Expected dimension versions and per-event outcomes after applying a change log's feed events."""

    def __init__(self, versions: list[dict], change_log: list[dict]):
        self.versions = defaultdict(list)
        for row in versions:
            self.versions[row["dimension"]].append(row | {"seq": None, "root": row})
        self.stored_latest = {
            dimension: self.latest(dimension) for dimension in TARGETS
        }
        self.last_stored_id = {
            dimension: max([0, *self.stored_latest[dimension]]) for dimension in TARGETS
        }
        self._last_id = dict(self.last_stored_id)
        self.events = []
        for seq, row in sorted(
            {row["seq"]: row for row in change_log if row["stage"] == "feed"}.items()
        ):
            event = row | decode(row["content"])
            outcome, affected_count = (
                self._apply(seq, event)
                if event["status"] == "ok"
                else (event["status"], 0)
            )
            self.events.append(event | {"outcome": outcome, "reached": affected_count})

    def latest(self, dimension: str) -> dict[int, dict]:
        return {
            row["member_id"]: row
            for row in sorted(
                self.versions[dimension], key=lambda row: row["from_date"]
            )
        }

    def all_versions(self) -> list[dict]:
        return [
            row | {"dimension": dimension}
            for dimension, rows in self.versions.items()
            for row in rows
        ]

    def history(self, dimension: str) -> list[dict]:
        """Return a dimension's user-facing history, with SCD Type 1 overwrites and parent natural keys resolved."""
        latest, menus, categories = (
            self.latest(target)
            for target in (dimension, "PROD_MENUS", "PROD_CATEGORIES")
        )
        history_rows = []
        for row in self.versions[dimension]:
            latest_row = latest[row["member_id"]]
            row = (
                row
                | {
                    field: latest_row.get(field)
                    for field in OVERWRITTEN_COLUMNS.get(dimension, [])
                }
                | {"is_latest": row is latest_row}
            )
            if dimension in ("PROD_CATEGORIES", "PROD_ITEMS", "PROD_CUSTOM_ITEMS"):
                row["original_menu_id"] = menus.get(row["prod_menus_id"], {}).get(
                    "original_menu_id"
                )
            if dimension in ("PROD_ITEMS", "PROD_CUSTOM_ITEMS"):
                row["original_cat_id"] = categories.get(row["prod_cat_id"], {}).get(
                    "original_cat_id"
                )
            history_rows.append(
                row
                | {
                    "from_date": time_text(row["from_date"]),
                    "end_date": time_text(row["end_date"]),
                }
            )
        return history_rows

    def _new_id(self, dimension: str) -> int:
        self._last_id[dimension] += 1
        return self._last_id[dimension]

    def _sole(
        self, dimension: str, field: str, value: int, open_only: bool = False
    ) -> int | None:
        rows = [
            row
            for row in self.versions[dimension]
            if row[field] == value and (row["end_date"] == OPEN_END or not open_only)
        ]
        member_ids = {row["member_id"] for row in rows}
        return member_ids.pop() if len(member_ids) == 1 else None

    def _parents(self, dimension: str, values: dict) -> dict:
        foreign_keys = {}
        if (
            dimension != "PROD_MENUS"
            and (menu_id := values.pop("original_menu_id", None)) is not None
        ):
            foreign_keys["prod_menus_id"] = self._sole(
                "PROD_MENUS",
                "original_menu_id",
                menu_id,
                dimension == "PROD_CATEGORIES",
            )
        if "original_cat_id" in values:
            cat_id = values.pop("original_cat_id")
            surrogate_key = self._sole("PROD_CATEGORIES", "original_cat_id", cat_id)
            foreign_keys["prod_cat_id"] = (
                -404 if cat_id in (None, -1) else surrogate_key
            )
        return foreign_keys

    def _apply(self, seq: int, event: dict) -> tuple[str, int]:
        dimension, action, time, patch = (
            event["target"],
            event["action"],
            event["event_time"],
            dict(event["values"]),
        )
        foreign_keys = self._parents(dimension, patch)
        if None in foreign_keys.values():
            return "no_parent", 0
        patch |= foreign_keys
        is_customer = dimension == "DIM_CUSTOMERS"
        rows = [
            row
            for row in (
                self.latest(dimension).values()
                if is_customer
                else self.versions[dimension]
            )
            if row["member_id"] >= 0
        ]

        if action == "INSERT":
            new_row = (
                {"prod_cat_id": -404, "prod_menus_id": -404}
                | DEFAULTS.get(dimension, {})
                | event["key"]
                | patch
            )
            same_key_rows = [
                row
                for row in rows
                if all(
                    row[field] == new_row[field]
                    for field in TARGETS[dimension][0].split()
                )
            ]
            if any(is_customer or row["end_date"] > time for row in same_key_rows):
                return "duplicate", 0
            self.versions[dimension].append(
                new_row
                | {
                    "member_id": self._new_id(dimension),
                    "from_date": time,
                    "end_date": OPEN_END,
                    "seq": seq,
                    "root": None,
                }
            )
            return "applied", 1

        matched_rows = [
            row
            for row in rows
            if all(row[field] == value for field, value in event["key"].items())
        ]
        if is_customer:
            affected_rows = matched_rows if action == "UPDATE" else []
            for row in affected_rows:
                row.update(patch, seq=seq)
            return "applied" if affected_rows else "no_match", len(affected_rows)

        open_rows = [row for row in matched_rows if row["end_date"] == OPEN_END]
        candidates = (
            matched_rows
            if dimension in BACKDATED_DIMENSION_KEYS and action == "UPDATE"
            else open_rows
        )
        affected_rows = [
            row for row in candidates if row["from_date"] <= time < row["end_date"]
        ]
        for row in affected_rows:
            if action == "UPDATE":
                if dimension == "PROD_ITEMS" and all(
                    row.get(field) == value for field, value in patch.items()
                ):
                    continue
                member_id = (
                    self._new_id(dimension)
                    if dimension in KEY_PER_VERSION
                    else row["member_id"]
                )
                self.versions[dimension].append(
                    row
                    | patch
                    | {"member_id": member_id, "from_date": time, "seq": seq}
                )
            row["end_date"] = time
            if row["from_date"] == time:
                self.versions[dimension] = [
                    other for other in self.versions[dimension] if other is not row
                ]
        return "applied" if affected_rows else "late" if open_rows else "no_match", len(
            affected_rows
        )
