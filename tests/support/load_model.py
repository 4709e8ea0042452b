"""Reference model of the live document load. Processes snapshots sequentially, independently of the library."""

import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal

from tests.support.feed_model import (
    OPEN_END,
    parse_json_object,
    parse_time_strict,
    time_text,
)

PAYMENT_METHODS = {"Cash": 1, "VISA": 2, "Credit Card": 3}


def object_entries(collection: object) -> list[tuple[str, dict]]:
    if isinstance(collection, list):
        collection = dict(enumerate(collection))
    pairs = collection.items() if isinstance(collection, dict) else []
    return [(str(key), entry) for key, entry in pairs if isinstance(entry, dict)]


def number(value: object, scale: int = 0, limit: int = 2**63) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        value = Decimal(value)
    if (
        isinstance(value, bool)
        or not isinstance(value, int | Decimal)
        or abs(value) >= limit
    ):
        return None
    return Decimal(value) if value == round(value, scale) else None


def fact_keys(time: datetime, session: dict) -> dict:
    return {
        "dim_date_id": (time - datetime(2010, 1, 1)).days + 1,
        "dim_time_id": time.hour * 60 + time.minute + 1,
        "dim_sessions_id": session["dim_sessions_id"],
        "dim_employees_id": -10,
        "dim_customers_id": -404,
    }


class LoadModel:
    """Expected sessions, facts, pending lines and receipts after loading all snapshots."""

    def __init__(
        self, snapshots: list[dict], versions: list[dict], sessions: list[dict]
    ):
        self.use_versions(versions)
        self.sessions = {row["session_guid"]: dict(row) for row in sessions}
        self._last_id = max([0, *(row["dim_sessions_id"] for row in sessions)])
        self.readings = []
        self.line_copies = []
        self.payment_copies = []
        self.transitions = []
        self.options = []
        self.receipts = []
        self.lines = {}
        self.pending = {}
        self.payments = {}
        self.failed_payments = set()
        for _, snapshot in sorted({row["seq"]: row for row in snapshots}.items()):
            self._read(snapshot)

    def use_versions(self, versions: list[dict]) -> None:
        self._versions = defaultdict(list)
        natural_keys = {
            "PROD_ITEMS": ("original_item_id", "price"),
            "PROD_CUSTOM_ITEMS": ("original_item_id",),
            "DIM_SELECTIONS": ("original_selg_id", "original_sel_id"),
        }
        for row in versions:
            key = tuple(row[field] for field in natural_keys.get(row["dimension"], ()))
            if row["member_id"] >= 0 and None not in key:
                self._versions[row["dimension"], *key].append(row)

    def check(self, line: dict) -> str | None:
        """Return the reason an order line cannot currently be loaded, or None if it is valid."""
        time = line["order_time"]
        if not time or not 2010 <= time.year <= 2030:
            return "bad_time"
        if line["session_guid"] not in self.sessions:
            return "no_session"
        if line["quantity"] is None:
            return "bad_quantity"
        member_ids = {
            row["member_id"]
            for row in self._valid(time, "PROD_ITEMS", line["item_key"], line["price"])
        }
        return {0: "no_item", 1: None}.get(len(member_ids), "ambiguous_item")

    def _valid(self, time: datetime, *key: object) -> list[dict]:
        def get_versions_as_of(timestamp: datetime) -> list[dict]:
            return [
                row
                for row in self._versions[key]
                if row["from_date"] <= timestamp < row["end_date"]
            ]

        return get_versions_as_of(time.replace(second=0)) or get_versions_as_of(time)

    def _read(self, raw_snapshot: dict) -> None:
        document = parse_json_object(raw_snapshot["session_json"])
        fields = document or {}
        snapshot = raw_snapshot | {
            "session_guid": raw_snapshot["session_guid"].upper(),
            "spelled": raw_snapshot["session_guid"],
            "readable": document is not None,
            "created": parse_time_strict(fields.get("Created")),
            "expires": parse_time_strict(fields.get("Expires")),
            "active": {"True": True, "False": False}.get(fields.get("Active")),
            "unfinished": document is not None
            and fields.get("ClosingTransmitted") is None,
        }
        self.readings.append(snapshot)
        self._track(snapshot)
        for line in self._lines(snapshot):
            self.line_copies.append(line)
            if line["due"]:
                self._load_line(line)
        for time_key, payment in object_entries(
            parse_json_object(raw_snapshot["payments_json"])
        ):
            self._load_payment(snapshot, time_key, payment)

    def _track(self, snapshot: dict) -> None:
        guid = snapshot["session_guid"]
        expires = snapshot["expires"]
        read_at = snapshot["read_at"]
        if guid not in self.sessions and snapshot["created"]:
            self._last_id += 1
            state = {
                "session_start": snapshot["created"],
                "session_closed": OPEN_END,
                "session_status": "O",
            }
            self.sessions[guid] = {
                "session_guid": guid,
                "dim_sessions_id": self._last_id,
                "is_new": True,
            } | state
            self.transitions.append(
                snapshot | {"status": "O", "changed_at": snapshot["created"]}
            )
        if self.sessions.get(guid, {}).get("session_status") != "O" or not (
            snapshot["unfinished"] and expires
        ):
            return
        if status := {(True, True): "E", (False, False): "P"}.get(
            (snapshot["active"], expires < read_at)
        ):
            self.sessions[guid].update(session_status=status, session_closed=read_at)
            self.transitions.append(
                snapshot | {"status": status, "changed_at": read_at}
            )
            path = f"Sessions/{snapshot['spelled']}"
            self._confirm(path, Closed=time_text(read_at), ClosingTransmitted="True")
            if status == "E":
                self._confirm(path, Active="False")

    def _lines(self, snapshot: dict) -> Iterator[dict]:
        for time_key, lines in (
            parse_json_object(snapshot["orders_json"]) or {}
        ).items():
            for line_key, line in object_entries(lines):
                yield snapshot | {
                    "time_key": time_key,
                    "line_key": line_key,
                    "source": line,
                    "order_time": parse_time_strict(time_key),
                    "item_key": number(line.get("ItemKey")),
                    "price": number(line.get("PriceKey"), 2, 10**8),
                    "quantity": number(line.get("Amount")),
                    "selections": len(object_entries(line.get("Selections"))),
                    "customizations": len(object_entries(line.get("Customizations"))),
                    "due": snapshot["unfinished"]
                    and line.get("Transferred") in (None, "False"),
                }

    def _load_line(self, line: dict) -> None:
        key = (line["session_guid"], line["time_key"], line["line_key"])
        time = line["order_time"]
        if key in self.lines:
            return
        attempts = self.pending.pop(key, {"attempts": 0})["attempts"] + 1
        if reason := self.check(line):
            self.pending[key] = line | {
                "attempts": attempts,
                "last_seq": line["seq"],
                "reason": reason,
            }
            return
        item = max(
            self._valid(time, "PROD_ITEMS", line["item_key"], line["price"]),
            key=lambda row: row["from_date"],
        )
        fact = line | fact_keys(time, self.sessions[key[0]])
        fact |= {
            "prod_items_id": item["member_id"],
            "original_item_id": line["item_key"],
            "item_name": item["name"],
        }
        options = list(self._options(fact))
        self.options += options
        amount = line["quantity"] * line["price"]
        self.lines[key] = fact | {
            "quantity_sold": line["quantity"],
            "amount": amount,
            "options": len(options),
        }
        self._confirm(
            f"Orders/{line['spelled']}/{key[1]}/{key[2]}",
            Transferred="True",
            TransferGUID=None,
        )

    def _options(self, fact: dict) -> Iterator[dict]:
        default_keys = {
            "dim_selections_id": -1,
            "prod_custom_items_id": -1,
            "dim_extra_items_id": -1,
        }
        for kind, field, dimension, column, keys in (
            (
                "selection",
                "Selections",
                "DIM_SELECTIONS",
                "dim_selections_id",
                ("GroupKey", "SelectionKey"),
            ),
            (
                "custom",
                "Customizations",
                "PROD_CUSTOM_ITEMS",
                "prod_custom_items_id",
                ("CustomItemKey",),
            ),
        ):
            for option_key, option in object_entries(fact["source"].get(field)):
                if matches := self._valid(
                    fact["order_time"],
                    dimension,
                    *(number(option.get(key)) for key in keys),
                ):
                    member_id = max(row["member_id"] for row in matches)
                    yield fact | default_keys | {
                        "kind": kind,
                        "option_key": option_key,
                        column: member_id,
                    }

    def _load_payment(self, snapshot: dict, time_key: str, payment: dict) -> None:
        key = (snapshot["session_guid"], time_key)
        time = parse_time_strict(time_key)
        price_paid, discount = (
            number(payment.get(field), 2, 10**16)
            for field in ("TotalAmount", "Discount")
        )
        record = snapshot | {
            "time_key": time_key,
            "paid_at": time,
            "price_paid": price_paid,
            "discount": discount,
        }
        record |= {
            "payment_method": payment.get("PaymentMethod"),
            "due": snapshot["unfinished"] and snapshot["active"] is False,
        }
        self.payment_copies.append(record)
        if not record["due"] or key in self.payments:
            return
        method_id = PAYMENT_METHODS.get(record["payment_method"])
        session = self.sessions.get(key[0])
        if (
            None in (time, session, price_paid, discount, method_id)
            or not 2010 <= time.year <= 2030
        ):
            self.failed_payments.add(key)
            return
        self.failed_payments.discard(key)
        self.payments[key] = (
            record
            | fact_keys(time, session)
            | {"bonus_points": price_paid / 20, "dim_payment_methods_id": method_id}
        )
        self._confirm(f"Payments/{snapshot['spelled']}/{time_key}", PaymentGUID=None)

    def _confirm(self, path: str, **fields: str | None) -> None:
        self.receipts += [
            {"path": path, "field": field, "value": value}
            for field, value in fields.items()
        ]
