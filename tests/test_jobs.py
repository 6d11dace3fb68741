"""End-to-end tests for loads, daily runs, backfills and contract changes."""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql.functions import col

from tests.comparing import values
from tests.events import (
    at,
    day,
    frame,
    movement,
    order,
    payment,
    raw,
    make_stream_record,
    return_,
    shipment,
    write_json_lines,
)
from tillworks.contracts import BreakingChangeError, ContractError, Field, Registry
from tillworks.contracts.shop import (
    INVENTORY_MOVEMENTS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
    SHOP_CONTRACTS,
)
from tillworks.jobs import load
from tillworks.jobs.backfill import backfill, load_days
from tillworks.jobs.contract_changes import migrate, replay_quarantine
from tillworks.jobs.daily import RunStatus, run_day
from tillworks.jobs.load import (
    LOAD_AUDIT_TABLE,
    with_load_id,
    by_day,
    load_batch,
    load_files,
    read_audit_counts,
)
from tillworks.jobs.marts import MaterializedMart, publish_marts
from tillworks.jobs.pauses import PauseRegistry
from tillworks.jobs.privacy_repair import PiiRepairResult, repair_pii_values
from tillworks.jobs.sign_off import sign_off_backfill
from tillworks.names import UnsafeNameError
from tillworks.operators.reconcile import ReconciliationError, count_batches
from tillworks.operators.standardize import silver_rows
from tillworks.runtime import run_concurrently
from tillworks.sinks.quarantine import Quarantine
from tillworks.sinks.silver import CatalogSilverTable, SilverTable
from tillworks.sources.bronze import BronzeFolders
from tillworks.sources.extracts import STREAM_RECORD_SCHEMA
from tillworks.streaming.micro_batches import MicroBatch
from tillworks.streaming.silver import SilverStream

BUILDERS = {
    ORDERS: order,
    PAYMENTS: payment,
    INVENTORY_MOVEMENTS: movement,
    SHIPMENTS: shipment,
    RETURNS: return_,
}

# One valid order, one redelivered with an updated status, and one with an unsupported status.
SAMPLE = [
    order("first", order_status="CREATED"),
    order("second"),
    order("second", order_status="FULFILLED", ingested_at=at(hours=10)),
    order("third", order_status="UNKNOWN"),
]


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeFolders(spark, str(tmp_path / "lake"))


@pytest.fixture
def land(tmp_path):
    def write_partition(contract, day_offset, lines):
        partition_dir = f"lake/bronze/dataset={contract.dataset}/event_date={day(day_offset)}/hour=08"
        write_json_lines(tmp_path / partition_dir / "part.jsonl", lines)

    return write_partition


def merge_rows(warehouse, contract, rows, load_id="load"):
    silver = warehouse.silver(contract)
    quarantine = warehouse.quarantine(contract)
    raw_df = raw(warehouse.spark, contract, rows)
    return load_batch(raw_df, load_id, contract, silver.merge, quarantine, at(days=1))


def test_file_load_publishes_quarantines_and_reports_counts(spark, tmp_path, capsys):
    input_path = write_json_lines(tmp_path / "in" / "orders.jsonl", SAMPLE)
    silver_path = str(tmp_path / "silver")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        load_files(
            spark,
            ORDERS,
            input_path,
            quarantine_path,
            silver_path=silver_path,
            load_id="daily",
        )

    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "dataset": "orders",
        "load_id": "daily",
        "input_rows": 4,
        "valid_rows_before_deduplication": 3,
        "published_rows": 2,
        "duplicate_rows": 1,
        "quarantined_rows": 1,
        "reconciled": True,
    }
    silver_df = SilverTable(spark, silver_path, ORDERS).read()
    quarantine_df = Quarantine(spark, quarantine_path, ORDERS).read()
    assert dict(values(silver_df, "event_id", "order_status")) == {
        "first": "CREATED",
        "second": "FULFILLED",
    }
    assert values(quarantine_df, "dq_errors") == [["order_status:unsupported_value"]]
    for df in (silver_df, quarantine_df):
        assert all(f"/event_date={day(0)}/" in file for file in df.inputFiles())
        assert "buyer@example.com" not in values(df, "customer_email")


def test_new_files_at_same_path_append_to_quarantine(spark, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    for event_id in ("monday", "tuesday"):
        input_path = write_json_lines(
            tmp_path / "in" / "orders.jsonl", [order(event_id, currency=None)]
        )
        for _ in range(2):
            load_files(
                spark,
                ORDERS,
                input_path,
                quarantine_path,
                silver_path=str(tmp_path / "silver"),
            )
    assert values(Quarantine(spark, quarantine_path, ORDERS).read(), "event_id") == [
        "monday",
        "tuesday",
    ]


def test_rerun_after_late_file_does_not_duplicate_quarantined_rows(spark, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    for name in ("early", "late"):
        input_path = write_json_lines(
            tmp_path / "in" / f"{name}.jsonl", [order(name, currency=None)] * 2
        )
        load_files(
            spark,
            ORDERS,
            input_path,
            quarantine_path,
            silver_path=str(tmp_path / "silver"),
        )
    rejected_ids = values(Quarantine(spark, quarantine_path, ORDERS).read(), "event_id")
    assert rejected_ids == ["early", "early", "late", "late"]


@pytest.mark.parametrize("targets", [{}, {"target_table": "a", "silver_path": "b"}])
def test_load_requires_exactly_one_target(spark, targets):
    with pytest.raises(ValueError, match="either a target table or a silver folder"):
        load_files(spark, ORDERS, "in", "quarantine", **targets)


def test_unsafe_target_name_is_rejected_before_reading_input(spark):
    with pytest.raises(UnsafeNameError):
        load_files(
            spark, ORDERS, "nowhere", "quarantine", target_table="orders; DROP TABLE x"
        )


def test_catalog_table_is_created_from_contract(spark):
    CatalogSilverTable(spark, "catalog_orders", ORDERS).adopt_contract()
    columns = spark.catalog.listColumns("catalog_orders")
    assert {column.name for column in columns} == set(ORDERS.silver_schema.names)
    assert [column.name for column in columns if column.isPartition] == ["event_date"]


def test_catalog_table_accepts_optional_field_and_rejects_breaking_change(spark):
    extended_contract = ORDERS.with_field(Field("channel", "string"))
    for contract in (ORDERS, extended_contract):
        CatalogSilverTable(spark, "growing_orders", contract).adopt_contract()
    assert "channel" in spark.table("growing_orders").columns
    with pytest.raises(BreakingChangeError):
        CatalogSilverTable(spark, "growing_orders", ORDERS).adopt_contract()


def test_file_load_upserts_into_table_by_name(spark, tmp_path):
    for status in ("CREATED", "PAID"):
        input_path = write_json_lines(
            tmp_path / status / "part.jsonl", [order("a", order_status=status)]
        )
        load_files(
            spark,
            ORDERS,
            input_path,
            str(tmp_path / "held"),
            target_table="by_name.orders",
        )
        assert values(spark.newSession().table("by_name.orders"), "order_status") == [
            status
        ]


def test_catalog_merge_fails_on_unsupported_table_format(spark):
    table = CatalogSilverTable(spark, "default.plain_orders", ORDERS)
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        table.merge(silver_rows(raw(spark, ORDERS, SAMPLE), ORDERS))


def test_nothing_is_written_unless_counts_reconcile(warehouse, monkeypatch):
    def inflate_input_count(*args):
        return count_batches(*args).withColumn("input_rows", col("input_rows") + 1)

    monkeypatch.setattr(load, "count_batches", inflate_input_count)
    with pytest.raises(ReconciliationError):
        merge_rows(warehouse, ORDERS, SAMPLE)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("step", ["silver_rows_in_turn", "quarantine_rows"])
def test_load_aborts_when_transformation_drops_rows(warehouse, monkeypatch, step):
    original_step = getattr(load, step)
    monkeypatch.setattr(
        load, step, lambda *args: original_step(*args).filter("event_id = 'first'")
    )
    with pytest.raises(ReconciliationError):
        merge_rows(warehouse, ORDERS, SAMPLE)
    assert not Path(warehouse.root).exists()


def test_rerun_completes_load_that_failed_between_writes(warehouse, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    invalid_rows = [payment(None, event_time=None)] * 2
    merge_rows(warehouse, PAYMENTS, invalid_rows, "earlier")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Quarantine, "commit", raise_connection_error)
        merge_rows(warehouse, PAYMENTS, [payment("a"), *invalid_rows])
    assert warehouse.quarantine(PAYMENTS).read().count() == 2

    for _ in range(2):
        merge_rows(warehouse, PAYMENTS, [payment("a"), *invalid_rows])
    assert values(warehouse.silver(PAYMENTS).read(), "event_id") == ["a"]
    quarantined = values(warehouse.quarantine(PAYMENTS).read(), "load_id", "event_date")
    assert quarantined == [("earlier", None)] * 2 + [("load", None)] * 2


def test_daily_run_writes_nothing_without_ready_marker(bronze, land, warehouse):
    land(ORDERS, 0, SAMPLE)
    assert run_day(bronze, warehouse, day(0)).outcome == RunStatus.NOT_READY
    assert not Path(warehouse.root).exists()


def test_stale_source_blocks_mart_publishing(bronze, land, warehouse):
    land(ORDERS, 0, SAMPLE)
    bronze.mark_ready(day(0), at(days=1))
    run = run_day(bronze, warehouse, day(0), [ORDERS, PAYMENTS])
    assert (run.outcome, run.stale_datasets) == (RunStatus.STALE_SOURCES, ["payments"])
    assert warehouse.table("marts.fct_daily_sales").current() is None


def test_daily_run_reads_only_its_date_partition_and_is_idempotent(
    bronze, land, warehouse
):
    for contract, build_event in BUILDERS.items():
        land(contract, 0, [build_event("today"), "made up, and not JSON"])
        land(contract, 1, [build_event("tomorrow")])
    bronze.mark_ready(day(0), at(days=1))
    tables = ["marts.fct_daily_sales", "marts.fct_order_fulfillment", "silver.returns"]
    tables += [LOAD_AUDIT_TABLE, "audit.data_tests"]

    def run_and_read():
        run = run_day(
            bronze, warehouse, day(0), load_time=at(1, 1), refresh_time=at(1, 2)
        )
        assert run.outcome == RunStatus.PUBLISHED
        assert values(run.test_results, "passed") == [True] * 10
        assert warehouse.quarantine(SHIPMENTS).read().count() == 1
        return [values(warehouse.table(name).read()) for name in tables]

    first_results = run_and_read()
    assert first_results[0] == [(day(0), "ST-1", "EUR", 1, 100, 10, 90, at(1, 2))]
    assert values(warehouse.silver(ORDERS).read(), "event_id") == ["today"]
    assert run_and_read() == first_results


@pytest.mark.parametrize(
    ("contract", "tested"), [(PAYMENTS, 0), (INVENTORY_MOVEMENTS, 2)]
)
def test_daily_run_builds_marts_for_selected_datasets(
    bronze, land, warehouse, contract, tested
):
    land(contract, 0, [BUILDERS[contract]("a")])
    bronze.mark_ready(day(0), at(days=1))
    run = run_day(bronze, warehouse, day(0), [contract])
    assert (run.outcome, run.test_results.count()) == (RunStatus.PUBLISHED, tested)


def test_marts_can_be_built_from_catalog_silver_tables(spark, warehouse):
    contract = INVENTORY_MOVEMENTS
    catalog_warehouse = replace(warehouse, catalog="default")
    silver_df = silver_rows(raw(spark, contract, [movement("a")]), contract)
    silver_df.write.saveAsTable("default.inventory_movements", partitionBy="event_date")
    results = publish_marts(
        catalog_warehouse, catalog_warehouse.read_silver([contract]), at(1)
    )
    assert values(results, "model", "model_rows") == [("fct_inventory_position", 1)] * 2


def test_long_backfill_is_applied_in_date_order(bronze, land, warehouse):
    for day_offset in range(9):
        land(PAYMENTS, day_offset, [payment("tied", amount=Decimal(10 - day_offset))])
        bronze.mark_ready(day(day_offset), at(days=day_offset + 1))
    report = backfill(bronze, warehouse, day(0), day(8), [PAYMENTS])
    assert values(report, "outcome") == ["LOADED"] * 9
    assert values(warehouse.silver(PAYMENTS).read(), "amount") == [2]


def test_failing_dataset_does_not_block_other_datasets(bronze, land, warehouse):
    warehouse.silver(ORDERS.with_field(Field("channel", "string"))).adopt_contract()
    land(ORDERS, 0, SAMPLE)
    land(PAYMENTS, 0, [payment("a")])
    with pytest.raises(BreakingChangeError):
        load_days(bronze, warehouse, [day(0)], [ORDERS, PAYMENTS])
    assert values(warehouse.silver(PAYMENTS).read(), "event_id") == ["a"]
    assert values(warehouse.table(LOAD_AUDIT_TABLE).read(), "dataset") == ["payments"]


def test_backfill_does_not_overwrite_newer_records(bronze, land, warehouse):
    newer_row = payment("a", amount=Decimal("2.00"), ingested_at=at(days=9))
    merge_rows(warehouse, PAYMENTS, [newer_row])
    land(PAYMENTS, 0, [payment("a"), payment("b"), payment("b"), payment(None)])
    land(PAYMENTS, 2, [payment("unmarked")])
    for day_offset in (0, 1):
        bronze.mark_ready(day(day_offset), at(days=day_offset + 1))

    for _ in range(2):
        report = backfill(bronze, warehouse, day(0), day(2), [PAYMENTS])
    assert values(report) == [
        ("payments", day(0), "LOADED", 4, 2, 1, 1, 2),
        ("payments", day(1), "MISSING", 0, 0, 0, 0, 0),
        ("payments", day(2), "NOT_READY", 0, 0, 0, 0, 0),
    ]
    assert values(warehouse.silver(PAYMENTS).read(), "event_id", "amount") == [
        ("a", 2),
        ("b", 90),
    ]
    assert warehouse.quarantine(PAYMENTS).read().count() == 1


def test_bronze_rows_round_trip_exactly(spark, bronze):
    event = shipment(
        "a", delivered_at=at(seconds=0.000123), promised_date=day(2), carrier=" é\n"
    )
    raw_df = raw(spark, SHIPMENTS, [event | {"batch_date": day(1)}], "batch_date date")
    bronze.land(SHIPMENTS, raw_df)
    assert values(bronze.batches(SHIPMENTS, [day(0), day(1)])) == values(raw_df)


def test_quarantine_replay_recovers_rows_valid_under_new_contract(spark, warehouse):
    on_hold = {"order_status": "ON_HOLD"}
    rows = [
        order("inserted", **on_hold),
        order("updated"),
        order("updated", ingested_at=at(days=1), **on_hold),
        order("unchanged"),
        order("unchanged", ingested_at=at(), **on_hold),
        order("invalid", currency=None, **on_hold),
        order(None, **on_hold),
    ]
    merge_rows(warehouse, ORDERS, rows)
    email_hashes = set(values(warehouse.silver(ORDERS).read(), "customer_email"))
    relaxed_contract = ORDERS.allowing("order_status", "ON_HOLD")
    bronze_df = with_load_id(raw(spark, ORDERS, rows), "load")

    outcomes = replay_quarantine(bronze_df, warehouse, relaxed_contract, at(days=2))
    assert values(outcomes, "event_id", "outcome", "invalid_rows_left") == [
        ("inserted", "INSERTED", 0),
        ("invalid", "STILL_INVALID", 1),
        ("unchanged", "UNCHANGED", 0),
        ("updated", "UPDATED", 0),
    ]
    after_first_replay = values(warehouse.silver(relaxed_contract).read())
    replay_quarantine(bronze_df, warehouse, relaxed_contract, at(days=2))
    assert values(warehouse.silver(relaxed_contract).read()) == after_first_replay
    assert (
        set(values(warehouse.silver(relaxed_contract).read(), "customer_email"))
        == email_hashes
    )
    quarantined = values(
        warehouse.quarantine(relaxed_contract).read(), "event_id", "dq_errors"
    )
    assert [event_id for event_id, _ in quarantined] == [None, "invalid"]
    assert quarantined[1][1] == ["currency:required"]


@pytest.mark.parametrize("entry_point", ["files", "stream", "day"])
def test_replay_finds_rows_rejected_by_any_loader(
    spark, bronze, warehouse, tmp_path, entry_point
):
    on_hold = {"order_status": "ON_HOLD"}
    rows = [
        order("repaired", **on_hold),
        *[order("invalid", currency=None, **on_hold)] * 2,
    ]
    partition_dir = tmp_path / f"lake/bronze/dataset=orders/event_date={day(0)}"
    input_path = write_json_lines(partition_dir / "part.jsonl", rows)
    if entry_point == "files":
        quarantine_path = warehouse.quarantine_path(ORDERS)
        load_files(
            spark,
            ORDERS,
            input_path,
            quarantine_path,
            target_table="silver.orders",
            warehouse=warehouse,
        )
    elif entry_point == "stream":
        records_df = frame(
            spark,
            [make_stream_record(0, "orders", row) for row in rows],
            STREAM_RECORD_SCHEMA,
        )
        SilverStream(warehouse, [ORDERS]).apply(MicroBatch(records_df, "a", 0))
    else:
        load_days(bronze, warehouse, [day(0)], [ORDERS])
    merge_rows(warehouse, ORDERS, [order("repaired", store_id=None)], "another-day")

    relaxed_contract = ORDERS.allowing("order_status", "ON_HOLD")
    replay_quarantine(
        by_day(bronze.batches(relaxed_contract, [day(0)])), warehouse, relaxed_contract
    )
    assert values(warehouse.silver(relaxed_contract).read(), "event_id") == ["repaired"]
    assert values(
        warehouse.quarantine(relaxed_contract).read(), "event_id", "dq_errors"
    ) == [
        *[("invalid", ["currency:required"])] * 2,
        ("repaired", ["store_id:required"]),
    ]
    assert values(read_audit_counts(warehouse), "input_rows", "quarantined_rows") == [
        (3, 3)
    ]


def test_concurrent_loads_match_sequential_loads(spark, bronze, land, warehouse):
    for day_offset in (0, 1):
        shared_key_row = payment(
            "both", amount=Decimal(day_offset), ingested_at=at(day_offset)
        )
        land(
            PAYMENTS,
            day_offset,
            [shared_key_row, payment(f"only-{day_offset}"), payment(None)],
        )
    run_concurrently(
        spark,
        lambda offset: load_days(bronze, warehouse, [day(offset)], [PAYMENTS]),
        (0, 1),
    )
    merged_rows = values(warehouse.silver(PAYMENTS).read(), "event_id", "amount")
    assert merged_rows == [("both", 1), ("only-0", 90), ("only-1", 90)]
    for df in (warehouse.quarantine(PAYMENTS).read(), read_audit_counts(warehouse)):
        assert values(df, "load_id") == [str(day(0)), str(day(1))]


def test_mart_catches_up_after_pause_longer_than_lookback_window(
    bronze, land, warehouse
):
    def land_and_run(day_offset):
        land(ORDERS, day_offset, [order(f"of-{day_offset}", event_time=at(day_offset))])
        bronze.mark_ready(day(day_offset), at(day_offset + 1))
        return run_day(
            bronze, warehouse, day(day_offset), [ORDERS], *[at(day_offset + 1, 1)] * 2
        ).outcome

    land_and_run(0)
    PauseRegistry(warehouse).pause("orders")
    assert [land_and_run(day_offset) for day_offset in (1, 2, 9)] == [
        RunStatus.ALL_PAUSED
    ] * 3
    assert [
        len(PauseRegistry(warehouse).resume(bronze, ORDERS, at(10, 12)))
        for _ in range(2)
    ] == [3, 0]
    assert land_and_run(10) == RunStatus.PUBLISHED
    sales_df = warehouse.table("marts.fct_daily_sales").read()
    assert values(sales_df, "order_date") == [
        day(day_offset) for day_offset in (0, 1, 2, 9, 10)
    ]
    assert list(PauseRegistry(warehouse).marts_behind) == ["fct_order_fulfillment"]


def test_sign_off_retry_restates_previous_date_of_moved_event(
    bronze, land, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    history = [order("moved", event_time=at(-20)), order("stays", event_time=at(-9))]
    merge_rows(warehouse, ORDERS, history)
    publish_marts(warehouse, warehouse.read_silver([ORDERS]), at(1))
    land(ORDERS, 0, [order("moved", ingested_at=at(1))])
    bronze.mark_ready(day(0), at(1))
    sign_off = partial(
        sign_off_backfill, bronze, warehouse, day(0), day(0), None, [ORDERS]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MaterializedMart, "restate_affected", raise_connection_error)
        sign_off(at(30), at(30))

    result = sign_off(at(30), at(30))
    sales_df = warehouse.table("marts.fct_daily_sales").read()
    assert values(sales_df, "order_date", "refreshed_at") == [
        (day(-9), at(1)),
        (day(0), at(30)),
    ]
    assert result.signed
    assert values(result.checks.filter("check_name = 'tests'"), "checked", "total") == [
        (1, 90)
    ]


def test_pii_repair_hashes_once_and_reports_affected_versions(spark, warehouse):
    email_hash = hashlib.sha256(b"buyer@example.com").hexdigest()
    # Synthetic values that simulate the output of a faulty loader.
    stored_emails = {
        "cut": email_hash[:20],
        "fine": email_hash,
        "raw": " Buyer@example.com",
        "up": email_hash.upper(),
    }
    silver_df = silver_rows(raw(spark, ORDERS, map(order, stored_emails)), ORDERS, at())
    silver = warehouse.silver(ORDERS)
    placeholder_df = silver_df.withColumn("customer_email", col("event_id"))
    silver.replace(placeholder_df.replace(stored_emails, subset="customer_email"))
    for _ in range(2):
        assert repair_pii_values(silver) == PiiRepairResult(True, [0])
    assert silver.table.version().number == 1
    assert values(silver.read(), "customer_email") == [
        None,
        email_hash,
        email_hash,
        email_hash,
    ]


def test_schema_evolution_accepts_compatible_changes_and_rejects_downgrade(warehouse):
    original = INVENTORY_MOVEMENTS
    merge_rows(warehouse, original, [movement("old"), movement(None)])
    evolved = original.changing_field("quantity_delta", type="long")
    evolved = evolved.with_field(Field("note", "string"))
    merge_rows(
        warehouse,
        evolved,
        [movement("new", quantity_delta=2**40, note="x"), {}],
        "next",
    )

    silver_df = warehouse.silver(evolved).read()
    assert values(silver_df, "event_id", "quantity_delta", "note") == [
        ("new", 2**40, "x"),
        ("old", -1, None),
    ]
    assert values(warehouse.quarantine(evolved).read(), "quantity_delta") == [None, -1]
    with pytest.raises(BreakingChangeError):
        merge_rows(warehouse, original, [movement("later")], "last")


def test_changing_partition_columns_repartitions_and_preserves_rows(warehouse):
    merge_rows(warehouse, PAYMENTS, [payment("a"), payment("b", currency="GBP")])
    rows_before = values(warehouse.silver(PAYMENTS).read())
    silver = warehouse.silver(
        replace(PAYMENTS, partition_by=("event_date", "currency"))
    )
    assert silver.adopt_contract().partitions == {
        (str(day(0)), "EUR"),
        (str(day(0)), "GBP"),
    }
    assert values(silver.read()) == rows_before


def test_new_contract_version_migrates_to_separate_tables(spark, warehouse):
    rows = [return_("a", quantity=3), return_("b", reason_code=None)]
    merge_rows(warehouse, RETURNS, rows)
    original_table_version = warehouse.silver(RETURNS).table.version()
    contract_v2 = replace(RETURNS, version=2).without_field("reason_code")
    contract_v2 = contract_v2.changing_field(
        "quantity", name="units", sent_as="quantity"
    )
    history_df = with_load_id(raw(spark, contract_v2, rows), "load")
    registry = Registry(SHOP_CONTRACTS)

    migrate(history_df, warehouse, registry, contract_v2)
    migrated_df = warehouse.silver(contract_v2).read()
    assert values(migrated_df, "event_id", "units", "contract_version") == [
        ("a", 3, 2),
        ("b", 1, 2),
    ]
    assert warehouse.silver(RETURNS).table.version() == original_table_version
    with pytest.raises(ContractError, match="already registered"):
        migrate(history_df, warehouse, registry, contract_v2)
