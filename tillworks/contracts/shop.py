"""Data contracts for the retail chain's five core datasets.

Field names, allowed values and minimums are agreed with each upstream service.
"""

from __future__ import annotations

from tillworks.contracts.model import Contract, Field

MONEY_TYPE = "decimal(18,2)"

# Allowed values for enumerated fields.
CURRENCIES = ("INR", "USD", "GBP", "EUR")
ORDER_STATUSES = ("CREATED", "PAID", "FULFILLED", "CANCELLED", "RETURNED")
PAYMENT_STATUSES = ("AUTHORIZED", "CAPTURED", "FAILED", "REFUNDED")
PAYMENT_METHODS = ("CARD", "UPI", "WALLET", "BANK_TRANSFER", "COD")
MOVEMENT_TYPES = (
    "RECEIPT",
    "SALE",
    "RETURN",
    "ADJUSTMENT",
    "TRANSFER_IN",
    "TRANSFER_OUT",
)
SHIPMENT_STATUSES = ("CREATED", "DISPATCHED", "IN_TRANSIT", "DELIVERED", "LOST")
RETURN_STATUSES = ("REQUESTED", "APPROVED", "RECEIVED", "REJECTED", "REFUNDED")

# Order statuses that count as a sale, and return statuses that mean the goods were received.
SOLD_STATUSES = ("PAID", "FULFILLED", "RETURNED")
RETURN_RECEIVED_STATUSES = ("RECEIVED", "REFUNDED")

ENVELOPE_FIELDS = (
    Field("event_id", "string", required=True),
    Field("event_time", "timestamp", required=True),
    Field("ingested_at", "timestamp", required=True),
)


def _required_string_field(name: str, allowed_values: tuple[str, ...] = ()) -> Field:
    return Field(name, "string", required=True, allowed_values=allowed_values)


def _event_contract(
    dataset: str, source_system: str, key: Field, *other_fields: Field
) -> Contract:
    return Contract(
        dataset, 1, source_system, (key.name,), (*ENVELOPE_FIELDS, key, *other_fields)
    )


ORDERS = _event_contract(
    "orders",
    "order-service",
    _required_string_field("order_id"),
    _required_string_field("customer_id"),
    Field("customer_email", "string", pii_action="sha256"),
    _required_string_field("store_id"),
    _required_string_field("order_status", ORDER_STATUSES),
    _required_string_field("currency", CURRENCIES),
    Field("gross_amount", MONEY_TYPE, required=True, minimum=0),
    Field("discount_amount", MONEY_TYPE, required=True, minimum=0),
)

PAYMENTS = _event_contract(
    "payments",
    "payment-service",
    _required_string_field("payment_id"),
    _required_string_field("order_id"),
    _required_string_field("payment_status", PAYMENT_STATUSES),
    _required_string_field("payment_method", PAYMENT_METHODS),
    _required_string_field("currency", CURRENCIES),
    Field("amount", MONEY_TYPE, required=True, minimum=0),
)

INVENTORY_MOVEMENTS = _event_contract(
    "inventory_movements",
    "inventory-service",
    _required_string_field("movement_id"),
    _required_string_field("sku"),
    _required_string_field("location_id"),
    _required_string_field("movement_type", MOVEMENT_TYPES),
    Field("quantity_delta", "integer", required=True),
)

SHIPMENTS = _event_contract(
    "shipments",
    "fulfillment-service",
    _required_string_field("shipment_id"),
    _required_string_field("order_id"),
    _required_string_field("carrier"),
    _required_string_field("shipment_status", SHIPMENT_STATUSES),
    Field("promised_date", "date"),
    Field("delivered_at", "timestamp"),
)

RETURNS = _event_contract(
    "returns",
    "returns-service",
    _required_string_field("return_id"),
    _required_string_field("order_id"),
    _required_string_field("sku"),
    _required_string_field("return_status", RETURN_STATUSES),
    _required_string_field("reason_code"),
    Field("quantity", "integer", required=True, minimum=1),
    Field("refund_amount", MONEY_TYPE, minimum=0),
)

SHOP_CONTRACTS = (ORDERS, PAYMENTS, INVENTORY_MOVEMENTS, SHIPMENTS, RETURNS)

# The datasets whose events belong to an order.
ORDER_CHILDREN = (PAYMENTS, SHIPMENTS, RETURNS)
