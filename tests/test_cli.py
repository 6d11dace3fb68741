"""End-to-end tests for the CLI, invoked as a scheduler or operator would."""

from __future__ import annotations

import json
import shlex
from dataclasses import replace

import pytest

from tests.comparing import values
from tests.events import (
    day,
    frame,
    movement,
    order,
    payment,
    make_stream_record,
    write_json_lines,
)
from tillworks.cli import main
from tillworks.cli.options import Call
from tillworks.contracts.shop import ORDERS
from tillworks.runtime import get_shared_folder
from tillworks.sources.extracts import STREAM_RECORD_SCHEMA


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout lines."""

    def run_cli(command_line: str) -> tuple[int, list[str]]:
        return main(shlex.split(command_line)), capsys.readouterr().out.splitlines()

    return run_cli


@pytest.fixture
def contract_file(tmp_path):
    """Provide a function that writes a contract to its own directory and returns the file path."""

    def write_contract(dir_name, contract):
        (tmp_path / dir_name).mkdir()
        path = tmp_path / dir_name / "contract.json"
        path.write_text(json.dumps(contract.to_dict()))
        return path

    return write_contract


@pytest.fixture
def inbox(spark, tmp_path):
    """Write sample stream records as Parquet and return their directory."""
    events = [
        *[("orders", order("paid", order_id="O-1"))] * 2,
        ("orders", order("held", order_status="ON_HOLD")),
        ("payments", payment("capture")),
        ("inventory_movements", movement("sale")),
    ]
    records = [
        make_stream_record(record_id, *event) for record_id, event in enumerate(events)
    ]
    frame(spark, records, STREAM_RECORD_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "inbox")
    )
    return tmp_path / "inbox"


def test_bad_load_appears_in_history_and_can_be_rolled_back(run, warehouse, tmp_path):
    (tmp_path / "orders.json").write_text(json.dumps(ORDERS.to_dict()))
    for event_id in ("good", "bad"):
        input_path = write_json_lines(
            tmp_path / event_id / "part.jsonl", [order(event_id)]
        )
        exit_code, stdout_lines = run(
            f"load --contract {tmp_path}/orders.json --input {input_path} --quarantine {tmp_path}/held "
            f"--warehouse {warehouse.root} --target-table silver.orders"
        )
        assert (exit_code, json.loads(stdout_lines[0])["published_rows"]) == (0, 1)

    table_path = warehouse.path("silver.orders")
    assert [line.split()[-1] for line in run(f"history {table_path}")[1]] == [
        "create",
        "merge",
        "merge",
    ]
    assert run(f"rollback {table_path} --version 1") == (0, ["now at version 3"])
    assert values(warehouse.silver(ORDERS).read(), "event_id") == ["good"]
    assert run(f"expire {table_path} --keep-last 1")[1][-1] == "1 rows in all"


def test_failed_readiness_and_freshness_checks_exit_nonzero(run, warehouse, tmp_path):
    exit_code, stdout_lines = run(
        f"daily --bronze {tmp_path} --warehouse {warehouse.root} --day {day(0)}"
    )
    assert (exit_code, json.loads(stdout_lines[0])["outcome"]) == (1, "NOT_READY")
    assert run(f"freshness --warehouse {warehouse.root}")[0] == 1


def test_validate_contracts_rejects_duplicate_versions(run, tmp_path, capsys):
    (tmp_path / "orders.json").write_text(json.dumps(ORDERS.to_dict()))
    assert run(f"validate-contracts {tmp_path}")[0] == 0
    (tmp_path / "copy.json").write_text(json.dumps(ORDERS.to_dict()))
    with pytest.raises(SystemExit, match="2"):
        run(f"validate-contracts {tmp_path}")
    assert "orders:v1 is already registered" in capsys.readouterr().err


def test_validate_contracts_rejects_breaking_change_without_version_bump(
    run, contract_file, capsys
):
    deployed_path = contract_file("deployed", ORDERS)
    breaking_contract = ORDERS.without_field("store_id")
    deployed_args = f"--deployed {deployed_path.parent}"
    v2_path = contract_file("second", replace(breaking_contract, version=2))
    assert run(f"validate-contracts {v2_path.parent} {deployed_args}")[0] == 0
    with pytest.raises(SystemExit, match="2"):
        run(
            f"validate-contracts {contract_file('in-place', breaking_contract).parent} {deployed_args}"
        )
    assert "store_id was removed" in capsys.readouterr().err


def test_landed_records_can_be_backfilled_replayed_and_queried(
    spark, run, inbox, contract_file, warehouse, tmp_path
):
    bronze_args = f"--bronze {tmp_path}/lake"
    warehouse_args = f"--warehouse {warehouse.root}"
    range_args = f"{bronze_args} --format records --first {day(0)} --last {day(0)}"
    dataset_args = "--dataset orders"
    run(f"stream-landing --input {inbox} {bronze_args}")
    assert run(f"verify {range_args} {warehouse_args} {dataset_args}")[0] == 1
    for _ in range(2):
        run(f"mark-ready {bronze_args} --day {day(0)}")
    run(f"backfill {range_args} {warehouse_args} {dataset_args}")
    for check in (f"verify {range_args}", "objectives", "backlog"):
        assert run(f"{check} {warehouse_args} {dataset_args}")[0] == 0

    widened_path = contract_file("widened", ORDERS.allowing("order_status", "ON_HOLD"))
    run(
        f"--output {tmp_path}/impact try-contract {range_args} --contract orders --proposed {widened_path}"
    )
    assert values(spark.read.parquet(f"{tmp_path}/impact"), "newly_accepted") == [1]
    run(f"replay {range_args} {warehouse_args} --contract {widened_path}")
    daily_command = f"daily {bronze_args} --format records --day {day(0)} {warehouse_args} {dataset_args}"
    assert run(f"{daily_command} --contracts {widened_path.parent}")[0] == 0
    run(f"catch-up {warehouse_args} --mart fct_daily_sales")

    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}"
        for view in ("stg_orders", "quarantine_orders", "fct_daily_sales")
    )
    run(f"--output {tmp_path}/counts sql {warehouse_args} 'SELECT {count_subqueries}'")
    assert values(spark.read.parquet(f"{tmp_path}/counts")) == [(2, 0, 1)]


def test_streamed_tables_support_marts_change_feed_and_maintenance(
    spark, run, inbox, warehouse, tmp_path
):
    warehouse_args = f"--warehouse {warehouse.root}"
    silver_path = warehouse.path("silver.orders")
    run(f"stream-silver --input {inbox} {warehouse_args} --dataset orders")
    run(f"marts {warehouse_args} --dataset orders")
    run(
        f"restate {warehouse_args} --mart fct_daily_sales --first {day(0)} --last {day(1)}"
    )
    assert values(warehouse.table("marts.fct_daily_sales").read(), "net_sales") == [90]

    run(
        f"--output {tmp_path}/changes changes {warehouse_args} --contract orders --since 0"
    )
    assert values(spark.read.parquet(f"{tmp_path}/changes"), "change") == ["INSERTED"]
    assert run(f"compact {silver_path}") == (0, ["now at version 1"])
    assert run(f"unused {silver_path} --hours 0")[1][-1] == "0 rows in all"


def test_signed_off_backfill_is_registered_in_catalog_and_verified(
    spark, run, warehouse, tmp_path
):
    write_json_lines(
        tmp_path / f"bronze/dataset=orders/event_date={day(0)}/part.jsonl", [order("a")]
    )
    run(f"mark-ready --bronze {tmp_path} --day {day(0)}")
    warehouse_args = (
        f"--warehouse {warehouse.root} --catalog cli_silver --analytics cli_marts"
    )
    range_args = f"--bronze {tmp_path} {warehouse_args} --dataset orders --first {day(0)} --last {day(0)}"
    assert [run(f"{job} {range_args}")[0] for job in ("sign-off", "verify")] == [0, 0]
    assert values(
        spark.newSession().table("cli_marts.fct_daily_sales"), "net_sales"
    ) == [90]
    assert run(f"repair-privacy {warehouse_args} --contract orders")[0] == 0
    run(f"pause --warehouse {warehouse.root} --contract orders")
    assert (
        run(
            f"daily --bronze {tmp_path} {warehouse_args} --dataset orders --day {day(0)}"
        )[0]
        == 1
    )
    assert (
        len(run(f"resume --bronze {tmp_path} {warehouse_args} --contract orders")[1])
        == 1
    )


def test_check_prints_failing_rows_first(spark, capsys):
    assert Call(output=None).conclude(spark.range(1000), "id = 777") == 1
    stdout_lines = capsys.readouterr().out.splitlines()
    assert ("777" in stdout_lines[3], stdout_lines[-2:]) == (
        True,
        ["1000 rows in all", "1 failing rows"],
    )


def test_migrate_accepts_edited_show_contract_output(run, warehouse, tmp_path):
    v2_contract = json.loads("".join(run("show-contract --contract orders")[1])) | {
        "version": 2
    }
    (tmp_path / "second.json").write_text(json.dumps(v2_contract))
    write_json_lines(
        tmp_path / f"bronze/dataset=orders/event_date={day(0)}/part.jsonl", [order("a")]
    )
    run(f"mark-ready --bronze {tmp_path} --day {day(0)}")
    run(
        f"migrate --bronze {tmp_path} --warehouse {warehouse.root} "
        f"--contract {tmp_path}/second.json --first {day(0)} --last {day(0)}"
    )
    assert values(warehouse.table("silver.orders_v2").read(), "contract_version") == [2]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("stream-accounts", "published_rows", [1, 1, 1]),
        ("stream-arrivals", "late_records", [1, 1, 3]),
        ("stream-distinct --contract orders", "event_id", ["paid"]),
        ("stream-latest --contract orders", "deliveries", [2]),
        ("stream-inventory", "net_quantity_change", [-1]),
        ("stream-matches", "confirmed", [True]),
    ],
)
def test_streaming_job_processes_all_available_input(
    spark, run, inbox, tmp_path, job, column, expected
):
    run(
        f"--output {tmp_path}/out {job} --input {inbox} --warehouse {tmp_path}/warehouse"
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), column) == expected


def test_query_writes_full_result(spark, run, data_root, tmp_path):
    assert (
        run(f"--output {tmp_path}/out query source_freshness {data_root}/sf0.001")[0]
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-host:7077")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_folder(spark)
