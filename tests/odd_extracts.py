"""Small extracts, all made up for the tests, that are as awkward as their rules allow.

Values come from tiny pools, so ties and repeats are the norm. A third of the rows share one key,
and any field may be null, empty, mistyped or far out of range.
"""

from __future__ import annotations

import hashlib
import random
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.events import Row, to_json_payload, at, day
from tillworks.contracts import Contract, Field
from tillworks.contracts.shop import ORDERS, SHOP_CONTRACTS
from tillworks.sources.bronze import READY_MARKER_SCHEMA
from tillworks.sources.extracts import (
    LANDING_FIELDS,
    MANIFEST_SCHEMA,
    STORE_SCHEMA,
    STREAM_RECORD_SCHEMA,
)

WEB_EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"

# Days on both sides of the dates at which the ready-made runs cut the history.
DAYS = (0, 7, 9, 14, 15, 21, 31, 32, 33, 34)
EDGE_CASE_TIMESTAMPS = (
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    datetime(2026, 1, 1, tzinfo=UTC),
)
AMOUNTS = ("0.00", "0.01", "10.00", "10.00", "20.00", "9999999999999999.99")
EMAILS = ("a@example.com", " A@Example.com ", "é@example.com", "", "  ", None)


class EdgeCaseExtractGenerator:
    """Makes the rows of every table; `size` is about how many each has."""

    def __init__(self, size: int, seed: int = 0) -> None:
        self.size = size
        self.random = random.Random(seed)

    def write(self, folder: Path) -> None:
        tables = {
            "stream_records": (STREAM_RECORD_SCHEMA, self._stream_records()),
            "stored_orders": (ORDERS.silver_schema, self._stored_orders()),
            "manifest_files": (MANIFEST_SCHEMA, self._manifest()),
            "ready_markers": (READY_MARKER_SCHEMA, self._markers()),
            "stores": (STORE_SCHEMA, self._stores()),
            "events": (WEB_EVENT_SCHEMA, self._web_events()),
        }
        for contract in SHOP_CONTRACTS:
            schema = StructType([*contract.read_schema, *LANDING_FIELDS])
            tables[f"bronze_{contract.dataset}"] = (schema, self._bronze(contract))
        for name, (schema, rows) in tables.items():
            typed = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            table = pa.Table.from_pylist(rows, to_arrow_schema(typed))
            pq.write_table(table, folder / f"{name}.parquet")

    def _one_of(self, *choices: Any) -> Any:
        return self.random.choice(choices)

    def _with_copies(self, rows: list[Row]) -> list[Row]:
        return self.random.sample([*rows, *rows[::9]], len(rows) + len(rows[::9]))

    def _time(self) -> datetime:
        if self.random.random() < 0.03:
            return self._one_of(*EDGE_CASE_TIMESTAMPS)
        minutes = self._one_of(0, 0, 30, 61, 24 * 60 - 1)
        return at(
            self._one_of(*DAYS), minutes=minutes, seconds=self._one_of(0, 0, 59.5)
        )

    def _key(self, name: str) -> str:
        pool = {"event_id": self.size // 2, "sku": 14, "store_id": 4, "location_id": 2}
        if self.random.random() < 1 / 3:
            return "hot"
        number = self.random.randrange(pool.get(name, self.size // 6))
        return {0: "", 1: " Hot", 2: "ｈ", 3: "😀"}.get(number, f"k{number}")

    def _value(self, field: Field) -> Any:
        if field.name == "customer_email":
            return self._one_of(
                *EMAILS, *(f"{n}@example.com" for n in range(self.size // 4))
            )
        if field.allowed_values:
            return self._one_of(*field.allowed_values)
        if not field.required and self.random.random() < 0.3:
            return None
        makers = {
            "string": lambda: self._key(field.name),
            "timestamp": self._time,
            "date": lambda: day(self._one_of(*DAYS)),
            "integer": lambda: self._one_of(1, 2, 2**31 - 1)
            * self._one_of(1, field.minimum or -1),
        }
        return makers.get(field.type, lambda: Decimal(self._one_of(*AMOUNTS)))()

    def _flaw(self, field: Field) -> Any:
        if field.allowed_values:
            return self._one_of(
                None, "", "ON_HOLD", "CAD", f" {field.allowed_values[0].lower()}"
            )
        return None if field.minimum is None else self._one_of(None, -1)

    def _delivery(self, contract: Contract, flaws: float = 0.02) -> Row:
        return {
            field.name: (
                self._flaw(field)
                if self.random.random() < flaws
                else self._value(field)
            )
            for field in contract.fields
        }

    def _bronze(self, contract: Contract) -> list[Row]:
        rows = [self._delivery(contract) if n % 100 else {} for n in range(self.size)]
        # Corrections that the sequence cannot tell from their originals.
        last = contract.fields[-1]
        rows += [row | {last.name: self._value(last)} for row in rows[::7]]
        # Every dataset lacks one of the days.
        days = [
            number for number in DAYS if number != DAYS[SHOP_CONTRACTS.index(contract)]
        ]
        return [
            row
            | {
                "batch_date": day(self._one_of(*days)),
                "file_id": self.random.randrange(40),
            }
            for row in self._with_copies(rows)
        ]

    def _payload(self, contract: Contract) -> str:
        row = self._delivery(contract)
        typed = self._one_of(*(f.name for f in contract.fields if f.type != "string"))
        damaged = (
            to_json_payload(row)[:-9],
            "not JSON",
            to_json_payload(row | {typed: self._one_of("soon", True, {"nested": 1})}),
            to_json_payload(
                {name.upper() if name == typed else name: v for name, v in row.items()}
            ),
            to_json_payload(row | {"extra": {"event_id": "nested"}}),
        )
        return self._one_of(*damaged, *[to_json_payload(row)] * 15)

    def _stream_records(self) -> list[Row]:
        contracts = (self._one_of(*SHOP_CONTRACTS) for _ in range(2 * self.size))
        rows = [
            {
                "record_id": number,
                "shard": self.random.randrange(2),
                "shard_key": self._key("store_id"),
                "dataset": self._one_of(None, "Orders", *[contract.dataset] * 20),
                "arrived_at": self._time(),
                "payload": self._payload(contract),
            }
            for number, contract in enumerate(contracts)
        ]
        return self._with_copies(rows)

    def _stored_orders(self) -> list[Row]:
        digest = hashlib.sha256(b"a@example.com").hexdigest()
        emails = (
            digest,
            digest,
            digest.upper(),
            f"{digest}\n",
            "a@example.com",
            "",
            None,
        )
        lineage = {
            "source_system": "order-service",
            "contract_version": 1,
            "processed_at": at(),
        }
        events = {}
        for _ in range(self.size // 2):
            row = self._delivery(ORDERS, flaws=0) | {
                "customer_email": self._one_of(*emails)
            }
            events[row["event_id"]] = (
                row | lineage | {"event_date": row["event_time"].date()}
            )
        return list(events.values())

    def _manifest(self) -> list[Row]:
        rows = [
            {
                "file_id": number,
                "dataset": self._one_of("orders", "orders", "payments", "Orders"),
                "batch_date": day(self._one_of(7, 7, 7, 8, -2)),
                "declared_rows": self._one_of(None, 0, 1, 1, 2),
                "size_bytes": self._one_of(
                    None, -1, 0, 1000, 1000, 2**28 - 1, 2**28, 2**29
                ),
            }
            for number in range(self.size // 3)
        ]
        return self._with_copies(rows)

    def _markers(self) -> list[Row]:
        days = [number for number in (*DAYS, 8) if number != 9][: self.size]
        return [
            {"batch_date": day(n), "ready_at": at(n + 1, 3, seconds=n % 2)}
            for n in days
        ]

    def _stores(self) -> list[Row]:
        listed = [
            ("hot", "North", None),
            ("", None, "Mall"),
            ("closed", "UNKNOWN", "Mall"),
        ]
        names = ("store_id", "region", "store_format")
        return [dict(zip(names, store, strict=True)) for store in listed[: self.size]]

    def _web_events(self) -> list[Row]:
        return [
            {
                "event_id": self.random.randrange(self.size // 2),
                "ts": self._one_of(None, *[self._time().replace(tzinfo=None)] * 20),
                "user_id": self._one_of(None, -1, *range(9)),
                "event_type": self._one_of(
                    None, "error", "View", *["view", "click"] * 6
                ),
                "value": self._one_of(None, float("nan"), float("inf"), 0.5, 1.0, 2.5),
                "props": "{}",
            }
            for _ in range(self.size)
        ]
