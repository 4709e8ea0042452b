"""Generate a small synthetic export with frequent collisions. All data, including people and garbled text, is fake.

IDs, prices and timestamps are drawn from small pools to produce many events per key, timestamp ties and
dangling references. One timestamp falls in a daylight-saving gap.
"""

import json
import random
from collections.abc import Callable, Iterator, Mapping
from copy import deepcopy
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servery.model.commands import SIGNATURES
from servery.model.dimensions import DIMENSIONS, ScdType
from servery.plans.predictions import CUT_OFF, FORECAST_START
from servery.sources.export import ADDRESS_DATASETS, DATASETS
from tests.support.feed_model import OPEN_END, time_text

IDS = [0, 1, 1, 1, 2, 2, 3, 4, 5, 2**40]
PRICES = [Decimal(price) for price in ("0.50", "3.00", "3.00", "7.25")]
TEXTS = ["Soup", "Soup", "Stew", ' "Odd" \\ name\n', "Größe 🍲", "a=b"]
TIMES = [
    datetime(2024, 3, 31, 2, 30) + timedelta(days=9 * step, seconds=step % 3 * 20)
    for step in range(-12, 13)
]
NOT_AN_OBJECT = [None, "", "[{}]", "null", '{"cut": "of', '{"a": 1} trailing']


def write_export(export_dir: Path, datasets: Mapping[str, list[dict]]) -> str:
    """Write an export as Parquet files. Omitted datasets are empty and omitted columns are null."""
    for name, table in (DATASETS | ADDRESS_DATASETS).items():
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        pq.write_table(
            pa.Table.from_pylist(datasets.get(name, []), schema),
            export_dir / f"{name}.parquet",
        )
    return str(export_dir)


def generate_datasets(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    return {name: list(getattr(generator, name)()) for name in DATASETS}


def with_altered_holdout(
    read_rows: Callable[[str], list[dict]],
) -> dict[str, list[dict]]:
    """Return sales and sessions with the items sold and session outcomes altered in the holdout periods."""
    forecast_start_id = (FORECAST_START - date(2009, 12, 31)).days
    lines = deepcopy(read_rows("item_sales_fact"))
    sessions = deepcopy(read_rows("dim_sessions"))
    for line in lines:
        if line["dim_date_id"] >= forecast_start_id:
            line["prod_items_id"] = 3
    for session in sessions:
        if session["session_start"].date() >= CUT_OFF:
            swapped_status = {"P": "E", "E": "P", "O": "O"}[session["session_status"]]
            session.update(
                session_status=swapped_status, session_closed=datetime(2030, 1, 1)
            )
    return {"item_sales_fact": lines, "dim_sessions": sessions}


class _DataGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def mostly(
        self, default: object, *alternatives: object, probability: float = 0.08
    ) -> object:
        return self.choice(alternatives) if self.chance(probability) else default

    def some_ids(self, fraction: float = 0.8) -> list[int]:
        return [key for key in sorted(set(IDS)) if self.chance(fraction)]

    def value(self, column: str) -> object:
        if column.endswith("mt_id"):
            return self.choice([1, 1, 2, 2, 3])
        if column.endswith("_id"):
            return self.choice(IDS)
        pools = {
            **dict.fromkeys(("price", "old_price", "salary"), PRICES),
            "lft": range(-2, 6),
            "rgt": range(4, 12),
            "weight": range(4),
            "weighted": [0, 0, 1],
            "allergenes": [0, 16383],
            "gender": ["F", "m", "I"],
            "email": ["ann@example.com", "see bo@example.org!"],
            "birthdate": [date(1990, 2, 28), date(2000, 12, 1)],
        }
        return self.choice(pools.get(column, TEXTS))

    def row(self, required: str, optional: str = "") -> dict:
        values = {column: self.value(column) for column in required.split()}
        return values | {
            column: self.mostly(self.value(column), None) for column in optional.split()
        }

    def numbered(self, count: int, start: int = 0) -> Iterator[tuple[int, datetime]]:
        """Yield sparse, increasing sequence numbers with timestamps that are occasionally out of order."""
        for index in range(count):
            start += self.randint(1, 60_000)
            yield start, self.mostly(
                TIMES[8 + index * 17 // count], *TIMES, probability=0.25
            )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            rows + self.sample(rows, len(rows) // 10), len(rows) + len(rows) // 10
        )

    def persons(self):
        for person_id in [*self.some_ids(), *range(10, 45)]:
            row = self.row(
                "last_name first_name email", "middle_names gender birthdate"
            )
            row |= {"pers_id": person_id, "ptype": self.choice("CCEEEe")}
            if row["ptype"] != "C" or person_id >= 10:
                manager_id = self.mostly(
                    person_id - 1, person_id + 3, person_id, None, probability=0.2
                )
                phones = self.mostly(
                    None,
                    [],
                    [{"phone_number": "555-0100", "phone_type": "pager"}],
                    probability=0.3,
                )
                row |= self.row("job_id salary") | {
                    "manager_id": manager_id,
                    "warnings": 2,
                    "phone_numbers": phones,
                }
            yield row

    def menus(self):
        for menu_id in self.some_ids():
            bundles = [
                {"weight": weight, "item_id": self.choice(IDS)}
                for weight in (1, 2, 3)
                if self.chance(0.2)
            ]
            yield self.row("name", "mt_id description") | {
                "menu_id": menu_id,
                "bundles": bundles or None,
            }

    def nested_categories(self):
        for category_id in self.some_ids():
            yield self.row("name lft rgt weight", "menu_id description") | {
                "cat_id": category_id
            }

    def menu_items(self):
        for item_id in [*self.some_ids(), *range(10, 20)]:
            prices = [
                {"price": price, "price_name": self.choice([None, "", "Cup"])}
                for price in sorted(set(PRICES))
            ]
            option_ids = {
                "selg_ids": self.some_ids(0.2) or None,
                "exitem_ids": self.some_ids(0.04),
            }
            row = self.row("name allergenes", "subtitle description") | {
                "item_id": item_id,
                "cat_id": self.choice([*IDS, None]),
            }
            yield row | option_ids | {
                "prices": self.sample(prices, self.choice([0, 1, 1, 2]))
            }

    def catalog_lists(self):
        columns_by_kind = {
            "job": "parent_job_id",
            "selection": "description",
            "extra_item": "allergenes price",
            "selection_group": "",
        }
        for kind, columns in columns_by_kind.items():
            for entry_id in self.some_ids():
                selection_ids = (
                    self.some_ids(0.3) if kind == "selection_group" else None
                )
                yield self.row("name", columns) | {
                    "kind": kind,
                    "entry_id": entry_id,
                    "sel_ids": selection_ids,
                }
        for entry_id, weighted in ((1, 0), (2, 1), (4, None)):
            yield self.row("name json_tag") | {
                "kind": "menu_type",
                "entry_id": entry_id,
                "weighted": weighted,
            }

    def edit_commands(self):
        edge_cases = {
            "name": ["", "ab", "x" * 51],
            "email": ["none", ""],
            "gender": ["X", ""],
            "weighted": [2],
            "weight": [-1],
        }
        edge_cases |= {
            "price": [Decimal(-1), Decimal(10), Decimal(10000)],
            "allergenes": [16384],
            "description": [""],
        }
        for index, (seq, _) in enumerate(self.numbered(500)):
            op = self.choice(list(SIGNATURES))
            command = {
                "seq": seq,
                "called_at": datetime(2024, 10, 2) + timedelta(minutes=index),
            } | self.row("", "cat_id")
            for name, required in SIGNATURES[op].items():
                command[name] = self.mostly(
                    self.value(name),
                    None,
                    *edge_cases.get(name, []),
                    probability=0.03 if required else 0.15,
                )
            yield command | {"op": self.mostly(op, op.upper(), probability=0.01)}

    def dim_versions(self):
        for dimension in DIMENSIONS:
            is_parent = any(dimension in other.parents for other in DIMENSIONS)
            for member in [-404, -1, *self.some_ids(0.9), 77]:
                key = {column: self.value(column) for column in dimension.natural_key}
                if is_parent and member != 77:
                    key[dimension.natural_id] = member
                count = (
                    self.randint(1, 4)
                    if dimension.history is ScdType.DURABLE_KEY
                    else self.mostly(1, 2)
                )
                starts = sorted(self.sample([datetime(2022, 1, 1), *TIMES[:10]], count))
                ends = [
                    self.mostly(start, *TIMES, probability=0.3) for start in starts[1:]
                ]
                for start, end in zip(
                    starts, [*ends, self.mostly(OPEN_END, *TIMES, probability=0.15)]
                ):
                    row = {
                        column: self.mostly(key.get(column, self.value(column)), None)
                        for column in dimension.columns
                    }
                    yield row | {
                        "dimension": dimension.name,
                        "member_id": member,
                        "from_date": start,
                        "end_date": end,
                    }

    def change_log(self):
        rows = []
        for seq, time in self.numbered(900):
            timestamp = self.mostly(
                f"{time:%Y.%m.%d %H:%M:%S}",
                None,
                "2024.02.30 10:00:00",
                time_text(time),
                probability=0.02,
            )
            rows.append(
                {
                    "seq": seq,
                    "stage": "feed",
                    "content": self.event({"timestamp": timestamp}),
                }
            )
        for seq, _ in self.numbered(150, start=rows[-1]["seq"]):
            source_rowid = self.mostly(f"R{self.choice(IDS)}", None)
            rows.append(
                {
                    "seq": seq,
                    "stage": "outbox",
                    "current_rowid": source_rowid,
                    "content": self.event({}),
                }
            )
        return self.with_repeats(
            [
                row | {"filename": self.mostly(f"{self.getrandbits(56):018}", None)}
                for row in rows
            ]
        )

    def event(self, extra_fields: dict) -> str | None:
        def generate_fields(fields: list[str], required: tuple[str, ...]) -> dict:
            formats = {"price": "g", "birthdate": "%d.%m.%Y"}
            formatted = {
                field: format(self.value(field), formats.get(field, "")).replace(
                    "0.50", ".5"
                )
                for field in fields
            }
            with_missing = {
                f: (
                    text
                    if f in required
                    else self.mostly(text, "", None, "-1", probability=0.2)
                )
                for f, text in formatted.items()
            }
            return {
                f: self.mostly(text, 7, "", "1,5", "1\n", "9" * 20, probability=0.015)
                for f, text in with_missing.items()
            }

        target = self.choice(DIMENSIONS)
        action = self.choice(["INSERT"] * 2 + ["UPDATE"] * 5 + ["DELETE"])
        key_cols = self.mostly(target.natural_key, *target.key_shapes, probability=0.5)
        fields = [
            field
            for field in target.value_fields
            if self.chance(0.96 if action == "INSERT" else 0.4)
        ]
        event = {
            "action": self.mostly(action, action.lower(), None, probability=0.02),
            "targetDimension": self.mostly(target.name, "DIM_TABLES", probability=0.01),
            "primaryKey": self.mostly(
                generate_fields(key_cols, key_cols),
                {},
                {"row": "1"},
                [],
                probability=0.02,
            ),
            "values": self.mostly(
                generate_fields(fields, target.required),
                None,
                {"colour": "red"},
                probability=0.03,
            ),
        }
        return self.mostly(
            json.dumps(event | extra_fields), *NOT_AN_OBJECT, probability=0.03
        )

    def dim_sessions(self):
        for session in [-404, *range(1, 40)]:
            start = self.choice(TIMES) + timedelta(hours=self.choice([0, 1, 22]))
            closed_at = self.mostly(
                start + timedelta(hours=self.choice([1, 3, 300])),
                OPEN_END,
                start,
                TIMES[0],
                probability=0.2,
            )
            row = {
                "dim_sessions_id": session,
                "session_guid": f"GUID-{session}",
                "session_status": self.choice("OOPE"),
            }
            yield row | {"session_start": start, "session_closed": closed_at}

    def fact(self) -> dict:
        event_time = self.choice(TIMES) + timedelta(
            minutes=self.choice([0, 0, 1, 28 * 1440])
        )
        return {
            "dim_date_id": (event_time - datetime(2010, 1, 1)).days + 1,
            "dim_time_id": event_time.hour * 60 + event_time.minute + 1,
            "dim_sessions_id": self.mostly(
                self.randint(1, 42), 1, -404, probability=0.35
            ),
            "dim_employees_id": self.choice([*IDS, -404]),
            "dim_customers_id": self.choice([*IDS, -404]),
            "load_timestamp": event_time + timedelta(days=self.choice([0, 1, 200])),
        }

    def with_reloads(self, facts: list[dict], guid_column: str) -> Iterator[dict]:
        for fact in self.with_repeats(facts):
            loaded_at = fact["load_timestamp"] + timedelta(
                seconds=self.choice([0, 0, 1.5])
            )
            yield fact | {
                guid_column: f"{self.getrandbits(128):032X}",
                "load_timestamp": loaded_at,
            }

    def item_sales_fact(self):
        sales = [
            self.fact()
            | self.row("price prod_items_id")
            | {"quantity_sold": self.randint(-1, 4)}
            for _ in range(500)
        ]
        option_keys = (
            "prod_custom_items_id",
            "dim_selections_id",
            "dim_extra_items_id",
        )
        for line in self.with_reloads(sales, "isf_guid"):
            guids = [f"{self.getrandbits(128):032X}" for _ in range(self.randint(0, 3))]
            details = [
                {key: self.choice([*IDS, -1]) for key in option_keys}
                | {"disf_guid": guid}
                for guid in guids
            ]
            yield line | {"details": self.mostly(details, None)}

    def payment_fact(self):
        payments = [
            self.fact()
            | {
                column: self.choice(PRICES) * self.randint(-1, 9)
                for column in ("price_paid", "discount", "bonus_points")
            }
            | {"dim_payment_methods_id": self.choice([1, 2, 3, -404, 9])}
            for _ in range(120)
        ]
        return self.with_reloads(payments, "pf_guid")

    def session_snapshots(self):
        rows = []
        for seq, read_at in self.numbered(260):
            session_id = self.mostly(self.randint(25, 70), 50, probability=0.3)
            times = [
                self.mostly(
                    time_text(time), "2024-02-30 10:00:00", "2031-01-01 00:00:00"
                )
                for time in TIMES[session_id % 8 + 5 :: 8]
            ]
            session = {
                "Created": self.mostly(times[0], "", None, 5, probability=0.4),
                "Expires": self.mostly(time_text(self.choice([read_at, *TIMES])), None),
                "Active": self.mostly(
                    self.choice(["True", "False"]), None, "true", False
                ),
                "ClosingTransmitted": self.mostly(
                    None, "True", "False", "", probability=0.15
                ),
            }
            orders = {
                time: self.collection([self.line() for _ in range(self.randint(0, 3))])
                for time in times
            }
            payments = {
                time: self.mostly(self.payment(), None, []) for time in times[:2]
            }
            documents = {
                "session_json": session,
                "orders_json": orders,
                "payments_json": payments,
            }
            row = {
                name: self.mostly(json.dumps(document), *NOT_AN_OBJECT)
                for name, document in documents.items()
            }
            rows.append(
                row
                | {
                    "seq": seq,
                    "read_at": read_at,
                    "session_guid": f"{self.choice(['guid', 'GUID'])}-{session_id}",
                }
            )
        return self.with_repeats(rows)

    def number(self, value: int | Decimal) -> object:
        json_value = self.choice(
            [
                float(value),
                str(value),
                value if isinstance(value, int) else float(value),
            ]
        )
        return self.mostly(
            json_value, None, "two", "1,5", 1.125, 10**30, True, " 1", [1], "3e0"
        )

    def collection(self, elements: list[dict]) -> object:
        variants = [
            elements,
            [None, *elements, 3],
            {f"k{index}": element for index, element in enumerate(elements)},
        ]
        return self.mostly(self.choice(variants), None, "[{}]")

    def line(self) -> dict:
        def generate_options(*keys: str) -> object:
            return self.collection(
                [
                    {key: self.number(self.choice(IDS)) for key in keys}
                    for _ in range(self.randint(0, 3))
                ]
            )

        return {
            "ItemKey": self.number(self.choice(IDS)),
            "PriceKey": self.number(self.choice(PRICES)),
            "Amount": self.number(self.randint(-1, 3)),
            "Selections": generate_options("GroupKey", "SelectionKey"),
            "Customizations": generate_options("CustomItemKey"),
            "Transferred": self.mostly(
                "False", None, "True", "false", False, probability=0.3
            ),
        }

    def payment(self) -> dict:
        method = self.mostly(
            self.choice(["Cash", "VISA", "Credit Card"]),
            "cash",
            None,
            "Payment not recognized",
        )
        return {
            "TotalAmount": self.number(self.choice(PRICES)),
            "Discount": self.number(0),
            "PaymentMethod": method,
        }
