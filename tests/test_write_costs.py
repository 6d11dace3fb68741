"""Tests that table writes avoid unnecessary shuffles while producing the same results."""

from __future__ import annotations

import random
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import (
    assert_same_rows,
    count_shuffled_bytes,
    count_shuffled_rows,
    values,
)
from tests.conftest import settings_changed
from tests.events import at, day, raw, return_, shipment
from tillworks.contracts.shop import RETURNS, SHIPMENTS, SHOP_CONTRACTS
from tillworks.jobs.marts import store_test_results
from tillworks.operators.data_tests import ModelTests
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.latest import ROWS_PER_FILE_SETTING
from tillworks.operators.skew import HOT_KEY_ROWS_SETTING
from tillworks.operators.standardize import silver_rows
from tillworks.operators.upsert import upsert
from tillworks.queries.loads import store_silver
from tillworks.sinks.writes import delete_insert, merge
from tillworks.sources.extracts import ExtractSource

SCHEMA = "id string, seq int, note string, day date"


@pytest.mark.parametrize(
    "change",
    [partial(merge, order=["seq"]), delete_insert],
    ids=["merge", "delete_insert"],
)
def test_unchanged_rows_in_large_files_are_not_shuffled(spark, warehouse, change):
    rng = random.Random(1)
    table = warehouse.table("test.rows", ["day"])
    # Random notes don't compress, so each day partition's file is about 2 MB.
    history = [(f"k{n}", 1, rng.randbytes(500).hex(), day(n % 2)) for n in range(4000)]
    table.replace(literal_frame(spark, [*history, (None, 1, "no key", day(0))], SCHEMA))
    small_file_rows = [(key, 1, "in a tiny file", day(2)) for key in ("a", "b")]
    change(table, literal_frame(spark, small_file_rows, SCHEMA), ["id"])

    updates = [
        ("k0", 2, "corrected", day(0)),
        *((key, 2, "new", day(2)) for key in ("k1", "a", "c")),
    ]
    batch_df = literal_frame(spark, updates, SCHEMA)
    expected = values(upsert(table.read(), batch_df, ["id"], ["seq"]))
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            count_shuffled_rows(spark, partial(change, table, batch_df, ["id"])) < 200
        )
    assert values(table.read()) == expected
    assert len(table.files_in(table.version().only({(str(day(2)),)}).paths)) == 1


def test_historical_load_shuffles_rows_once(spark, warehouse, tmp_path):
    rng = random.Random(2)
    extracts = ExtractSource(spark, str(tmp_path / "extracts"))
    # Random reason codes don't compress and dominate the row size.
    reasons = [rng.randbytes(500).hex() for _ in range(1000)]
    events = [
        return_(
            f"r{n}", reason_code=reason, event_time=at(days=n % 3), batch_date=day(3)
        )
        for n, reason in enumerate(reasons)
    ]
    for contract in SHOP_CONTRACTS:
        bronze_df = raw(
            spark, contract, events if contract == RETURNS else [], "batch_date date"
        )
        bronze_df.write.parquet(extracts.bronze_path(contract))

    shuffled_bytes = count_shuffled_bytes(
        spark, partial(store_silver, extracts, warehouse)
    )
    assert shuffled_bytes < 1.5 * sum(map(len, reasons))
    for contract in SHOP_CONTRACTS:
        expected_df = extracts.silver(contract).drop("batch_date")
        assert_same_rows(warehouse.silver(contract).read(), expected_df)
    table = warehouse.silver(RETURNS).table
    assert len(table.files_in(table.version().paths)) == 3


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    "layout", [("event_date",), ("source_system", "promised_date")]
)
def test_repartitioning_for_write_preserves_rows_with_one_partition_per_task(
    spark, layout
):
    rng = random.Random(3)
    contract = replace(SHIPMENTS, partition_by=layout)
    events = [
        shipment(
            rng.choice([f"s{rng.randrange(300)}"] * 8 + ["resent", None]),
            event_time=at(days=rng.choice([0, 0, 0, 0, 1, 2])),
            ingested_at=at(days=3, hours=rng.randrange(2)),
            carrier=rng.choice(["Swift", "Slow"]),
            promised_date=rng.choice([None, None, day(5)]),
            batch_date=day(rng.randrange(3, 5)),
        )
        for _ in range(900)
    ]
    bronze_df = raw(spark, contract, events, "batch_date date")
    build_silver = partial(silver_rows, bronze_df, contract, at(days=5), ["batch_date"])
    with settings_changed(spark, {ROWS_PER_FILE_SETTING: 50}):
        silver_df = build_silver(laid_out=True)
    assert_same_rows(silver_df, build_silver())
    rows_per_file_df = (
        silver_df.withColumn("task", spark_partition_id())
        .groupBy("task", *layout)
        .count()
    )
    task_ids, row_counts = zip(*values(rows_per_file_df, "task", "count"), strict=True)
    assert len(set(task_ids)) == len(task_ids)
    assert max(row_counts) <= 50


def test_hot_keys_are_deduplicated_before_repartitioning(spark):
    bronze_df = raw(spark, SHIPMENTS, [shipment("once"), *[shipment("resent")] * 3000])
    with settings_changed(spark, {HOT_KEY_ROWS_SETTING: 100}):
        silver_df = silver_rows(bronze_df, SHIPMENTS, laid_out=True)
    assert count_shuffled_rows(spark, silver_df.collect) < 100
    assert values(silver_df, "event_id") == ["once", "resent"]


def test_data_tests_run_once_when_their_results_are_stored(spark, warehouse):
    row_counts = {"first": 1000, "second": 2000}
    results_df = union_by_name(
        ModelTests(model, ("id",), ()).run(
            spark.range(count).select((-col("id")).alias("id"))
        )
        for model, count in row_counts.items()
    )
    store_test_results(warehouse, results_df, at())
    store_results = partial(store_test_results, warehouse, results_df, at(days=1))
    assert count_shuffled_rows(spark, store_results) < 1.5 * sum(row_counts.values())
    assert values(store_results(), "model", "model_rows") == list(row_counts.items())
