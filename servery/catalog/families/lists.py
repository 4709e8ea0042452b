"""Apply individual commands to an item's prices or a menu's bundles. Runs inside Spark tasks.

Both lists need sequential replay because one command affects multiple keys: a price update
removes one price and adds another, and detaching an item removes all of its weights.
"""

from collections.abc import Iterable

from servery.model.commands import CUSTOM_ITEM_PRICED, DUPLICATE, NOT_FOUND, OK
from servery.operators.replay_task import pickle_module_by_value

pickle_module_by_value(__name__)


class PriceList:
    """Replay state for one item's prices. `first_price` is a row's stable identifier across price updates."""

    def __init__(self, rows: list[dict]):
        self._rows = {row["price"]: row for row in rows}

    def rows(self) -> Iterable[dict]:
        return self._rows.values()

    def apply(self, command: dict) -> dict:
        action = command["action"]
        price = command["price"]
        old_price = {"INSERT": None, "UPDATE": command["old_price"], "DELETE": price}[
            action
        ]
        new_price = None if action == "DELETE" else price
        if not command["item_found"] or (
            old_price is not None and old_price not in self._rows
        ):
            return command | {"outcome": NOT_FOUND}
        if new_price != old_price and new_price in self._rows:
            return command | {"outcome": DUPLICATE}
        if action == "INSERT" and command["weighted"] == 1:
            return command | {"outcome": CUSTOM_ITEM_PRICED}
        row = self._rows.pop(
            old_price, {"item_id": command["item_id"], "first_price": price}
        )
        if new_price is not None:
            self._rows[new_price] = row | {"price": new_price}
        return command | {
            "outcome": OK,
            "old_price": old_price,
            "first_price": row["first_price"],
        }


class BundleList:
    """Replay state for one set menu's bundles, indexed by weight and by item."""

    def __init__(self, rows: list[dict]):
        self._by_weight: dict[int, dict] = {}
        self._weights_of: dict[int, list[int]] = {}
        for row in rows:
            self._add(row)

    def rows(self) -> Iterable[dict]:
        return self._by_weight.values()

    def apply(self, command: dict) -> dict:
        if command["action"] == "DELETE":
            weights = self._weights_of.pop(command["item_id"], [])
            for weight in weights:
                del self._by_weight[weight]
            return command | {
                "outcome": OK if weights else NOT_FOUND,
                "weights": weights,
            }
        outcome = command["refusal"] or (
            DUPLICATE if command["weight"] in self._by_weight else OK
        )
        if outcome == OK:
            self._add(command)
        return command | {"outcome": outcome, "weights": [command["weight"]]}

    def _add(self, row: dict) -> None:
        self._by_weight[row["weight"]] = row
        self._weights_of.setdefault(row["item_id"], []).append(row["weight"])
