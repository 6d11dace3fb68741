"""Builders for test events. All customers, addresses and amounts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.contracts import Contract
from tillworks.operators.frames import literal_frame

Row = dict[str, Any]

FIRST_DAY = date(2025, 3, 3)


def day(offset: int) -> date:
    """Return the date `offset` days after `FIRST_DAY`."""
    return FIRST_DAY + timedelta(days=offset)


def at(days: int = 0, hours: int = 0, minutes: int = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on `FIRST_DAY`."""
    start = datetime.combine(FIRST_DAY, datetime.min.time(), UTC)
    return start + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def _delivery(event_id: str | None, fields: Row, changes: Row) -> Row:
    envelope = {
        "event_id": event_id,
        "event_time": at(hours=8),
        "ingested_at": at(hours=9),
    }
    return envelope | fields | changes


def order(event_id: str | None, **changes: Any) -> Row:
    fields = {
        "order_id": f"order-of-{event_id}",
        "customer_id": "C-1",
        "customer_email": "buyer@example.com",
        "store_id": "ST-1",
        "order_status": "PAID",
        "currency": "EUR",
        "gross_amount": Decimal("100.00"),
        "discount_amount": Decimal("10.00"),
    }
    return _delivery(event_id, fields, changes)


def payment(event_id: str | None, **changes: Any) -> Row:
    fields = {
        "payment_id": f"payment-of-{event_id}",
        "order_id": "O-1",
        "payment_status": "CAPTURED",
        "payment_method": "CARD",
        "currency": "EUR",
        "amount": Decimal("90.00"),
    }
    return _delivery(event_id, fields, changes)


def movement(event_id: str | None, **changes: Any) -> Row:
    fields = {
        "movement_id": f"movement-of-{event_id}",
        "sku": "SKU-1",
        "location_id": "ST-1",
        "movement_type": "SALE",
        "quantity_delta": -1,
    }
    return _delivery(event_id, fields, changes)


def shipment(event_id: str | None, **changes: Any) -> Row:
    fields = {
        "shipment_id": f"shipment-of-{event_id}",
        "order_id": "O-1",
        "carrier": "Swift",
        "shipment_status": "CREATED",
        "promised_date": None,
        "delivered_at": None,
    }
    return _delivery(event_id, fields, changes)


def return_(event_id: str | None, **changes: Any) -> Row:
    fields = {
        "return_id": f"return-of-{event_id}",
        "order_id": "O-1",
        "sku": "SKU-1",
        "return_status": "RECEIVED",
        "reason_code": "DAMAGED",
        "quantity": 1,
        "refund_amount": Decimal("20.00"),
    }
    return _delivery(event_id, fields, changes)


def frame(
    spark: SparkSession, rows: Iterable[Row], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with `schema`, filling missing fields with null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return literal_frame(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def raw(
    spark: SparkSession, contract: Contract, rows: Iterable[Row], extra_ddl: str = ""
) -> DataFrame:
    """Deliveries of a dataset, with `more` columns such as `batch_date date`."""
    extra_fields = StructType.fromDDL(extra_ddl) if extra_ddl else ()
    return frame(spark, rows, StructType([*contract.read_schema, *extra_fields]))


def to_json_payload(row: Mapping[str, Any]) -> str:
    """Serialize an event to JSON in the producer's format."""
    return json.dumps(
        row, default=lambda v: float(v) if isinstance(v, Decimal) else v.isoformat()
    )


def make_stream_record(
    record_id: int, dataset: str | None, payload: Row | str, arrived_at=at(hours=9)
) -> Row:
    """Build a stream record whose payload is a serialized event or an arbitrary string."""
    text = payload if isinstance(payload, str) else to_json_payload(payload)
    metadata = {
        "record_id": record_id,
        "shard": 0,
        "shard_key": "ST-1",
        "dataset": dataset,
    }
    return metadata | {"arrived_at": arrived_at, "payload": text}


def write_json_lines(path: Path, lines: Iterable[Row | str]) -> str:
    """Write a JSON Lines file and return its parent directory. Strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else to_json_payload(line) for line in lines)
    path.write_text("".join(f"{text}\n" for text in texts), "utf-8")
    return str(path.parent)
