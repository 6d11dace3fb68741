"""Tests for data contract validation, parsing and schema evolution."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tillworks.contracts import (
    BreakingChangeError,
    Contract,
    ContractError,
    Field,
    Registry,
    parse_contract,
    read_contract,
    require_compatible,
)
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    RETURNS,
    SHOP_CONTRACTS,
)
from tillworks.names import UnsafeNameError, table_name_parts

COUPONS_YAML = """
dataset: coupons
version: 1
owner: marketing
source_system: coupon-service
business_keys: [code]
fields:
  - {name: event_id, type: string, required: true}
  - {name: event_time, type: TIMESTAMP, required: true}
  - {name: ingested_at, type: timestamp, required: true}
  - {name: code, type: string, required: true}
  - {name: worth, type: "decimal(18,2)", minimum: 0.5}
"""


def test_core_datasets_are_registered_as_v1():
    assert [contract.key for contract in Registry(SHOP_CONTRACTS)] == [
        "orders:v1",
        "payments:v1",
        "inventory_movements:v1",
        "shipments:v1",
        "returns:v1",
    ]


@pytest.mark.parametrize(
    "contract", SHOP_CONTRACTS, ids=lambda contract: contract.dataset
)
def test_contract_round_trips_through_json(contract):
    assert parse_contract(json.dumps(contract.to_dict()), "stored.json") == contract


def test_yaml_parsing_applies_defaults_and_ignores_extra_metadata(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "coupons.yaml").write_text(COUPONS_YAML)
    contract = read_contract(spark, str(tmp_path / "coupons.yaml"))
    assert contract.field("event_time").type == "timestamp"
    assert contract.field("worth") == Field("worth", "decimal(18,2)", minimum=0.5)
    assert (contract.sequence, contract.partition_by) == (
        "ingested_at",
        ("event_date",),
    )


@pytest.mark.parametrize(
    ("make", "complaint"),
    [
        (lambda: ORDERS.with_field(Field("Order_Id", "string")), "declared 2 times"),
        (lambda: ORDERS.with_field(Field("event_date", "date")), "reserved"),
        (lambda: ORDERS.changing_field("order_id", required=False), "must be required"),
        (lambda: ORDERS.without_field("event_id"), "event_id is not declared"),
        (
            lambda: ORDERS.changing_field("event_id", pii_action="drop"),
            "privacy action",
        ),
        (
            lambda: ORDERS.changing_field("event_time", type="string"),
            "date or a timestamp",
        ),
        (lambda: replace(ORDERS, version=0), "whole number"),
        (lambda: replace(ORDERS, version=True), "whole number"),
        (lambda: replace(ORDERS, business_keys=()), "business key"),
        (lambda: replace(ORDERS, business_keys="order_id"), "must be a list"),
        (lambda: replace(ORDERS, partition_by=("gross_amount",)), "cannot partition"),
        (lambda: replace(ORDERS, dataset="../orders"), "unsafe"),
        (lambda: Field("price", "float"), "unknown type"),
        (lambda: Field("email", "string", pii_action="mask"), "unknown privacy action"),
        (lambda: Field("name", "string", minimum=1), "numeric field"),
        (lambda: Field("size", "integer", allowed_values=("S",)), "must be numbers"),
        (lambda: Field("a; DROP TABLE b", "string"), "unsafe name"),
        (lambda: Contract.from_dict({"dataset": "orders"}), "version is missing"),
        (lambda: Contract.from_dict(["orders"]), "expected a mapping"),
    ],
)
def test_rejects_invalid_contract(make, complaint):
    with pytest.raises(ContractError, match=complaint):
        make()


def test_registry_rejects_duplicate_version():
    registry = Registry(SHOP_CONTRACTS)
    registry.register(replace(RETURNS, version=2))
    assert registry.latest("returns").table_name == "returns_v2"
    with pytest.raises(ContractError, match="already registered"):
        registry.register(RETURNS)


def test_registry_rejects_folder_without_contracts(tmp_path):
    with pytest.raises(ContractError, match="no contract files"):
        Registry.from_folder(tmp_path)


@pytest.mark.parametrize(
    "changed",
    [
        INVENTORY_MOVEMENTS.with_field(Field("note", "string")),
        INVENTORY_MOVEMENTS.changing_field("quantity_delta", type="long"),
        INVENTORY_MOVEMENTS.changing_field("sku", required=False),
        INVENTORY_MOVEMENTS.allowing("movement_type", "SHRINKAGE"),
    ],
)
def test_accepts_backward_compatible_change(changed):
    require_compatible(INVENTORY_MOVEMENTS, changed)


@pytest.mark.parametrize(
    ("changed", "reason"),
    [
        (
            RETURNS.with_field(Field("note", "string", required=True)),
            "note is required",
        ),
        (RETURNS.changing_field("quantity", name="units"), "removed or renamed"),
        (RETURNS.without_field("reason_code"), "removed or renamed"),
        (RETURNS.changing_field("refund_amount", type="integer"), "cannot go from"),
        (RETURNS.changing_field("refund_amount", required=True), "became required"),
        (RETURNS.changing_field("quantity", minimum=2), "higher minimum"),
        (
            RETURNS.changing_field("return_status", allowed_values=("RECEIVED",)),
            "fewer values",
        ),
        (RETURNS.changing_field("sku", pii_action="sha256"), "another privacy action"),
        (replace(RETURNS, business_keys=("order_id",)), "business_keys changed"),
    ],
)
def test_breaking_change_requires_version_bump(changed, reason):
    with pytest.raises(BreakingChangeError, match=reason):
        require_compatible(RETURNS, changed)


@pytest.mark.parametrize(
    "name", ["silver.orders; DROP TABLE x", "silver..orders", "../up", "1st"]
)
def test_rejects_unsafe_table_name(name):
    with pytest.raises(UnsafeNameError):
        table_name_parts(name)
