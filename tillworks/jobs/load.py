"""Shared load pipeline for all datasets: validate, reconcile, publish, quarantine."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tillworks.contracts import Contract
from tillworks.functions.times import timestamp_literal, week_start
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.reconcile import (
    COUNT_COLUMNS,
    BatchCounts,
    ReconciliationError,
    count_batches,
)
from tillworks.operators.standardize import (
    ProcessedAt,
    quarantine_rows,
    silver_rows_in_turn,
    get_valid_deliveries,
)
from tillworks.runtime import cached, run_concurrently
from tillworks.sinks.quarantine import SOURCE_FILE, Quarantine
from tillworks.sinks.silver import SilverTable, resolve_silver_table
from tillworks.sinks.warehouse import Warehouse
from tillworks.sinks.writes import delete_insert
from tillworks.sources.raw import compute_listing_digest, read_raw

LOAD_AUDIT_TABLE = "audit.loads"
STREAM_AUDIT_TABLE = "audit.stream_loads"

# Writes one row per event: a silver table's `merge` or `replace` method.
PublishFn = Callable[[DataFrame], object]


@dataclass(frozen=True)
class ReconciledLoad:
    """The silver and rejected rows to write, and the batch counts they were reconciled against."""

    counts: list[BatchCounts]
    silver: DataFrame
    rejected: DataFrame

    @property
    def ids(self) -> list[str]:
        """The load ID of each batch."""
        return [batch.load_id for batch in self.counts]


@contextmanager
def reconciled(
    raw: DataFrame, contract: Contract, processed_at: ProcessedAt = None
) -> Iterator[ReconciledLoad]:
    """Split `raw` into silver and rejected rows, and raise if the row counts do not reconcile.

    Batches are identified by the `load_id` column. The input is counted independently of the
    outputs, which stay cached inside the context so that the rows written are the rows counted.
    """
    lineage_columns = [name for name in ("load_id", SOURCE_FILE) if name in raw.columns]
    input_counts_df = count_batches(raw, contract, ["load_id"]).select(
        "load_id", *COUNT_COLUMNS
    )
    with (
        cached(
            silver_rows_in_turn(raw, contract, "load_id", processed_at)
        ) as silver_df,
        cached(
            quarantine_rows(raw, contract, processed_at, lineage_columns)
        ) as rejected_df,
    ):
        steps = [input_counts_df.collect, silver_df.count, rejected_df.count]
        batches, *actual = run_concurrently(raw.sparkSession, operator.call, steps)
        counts = [BatchCounts(contract.dataset, *batch) for batch in sorted(batches)]
        num_events = sum(batch.published_rows for batch in counts)
        if len(counts) > 1:
            # An event that appears in multiple batches is written only once.
            num_events = (
                get_valid_deliveries(raw, contract)
                .select(contract.event_id)
                .distinct()
                .count()
            )
        expected = [num_events, sum(batch.quarantined_rows for batch in counts)]
        if actual != expected:
            raise ReconciliationError(
                f"{contract.dataset}: {actual} rows for silver and quarantine instead of {expected}"
            )
        yield ReconciledLoad(counts, silver_df, rejected_df)


def load_batches(
    raw: DataFrame,
    contract: Contract,
    publish: PublishFn,
    quarantine: Quarantine,
    processed_at: ProcessedAt = None,
) -> list[BatchCounts]:
    """Load the batches in `raw` as if sequentially, ordered by the string column `load_id`.

    Nothing is written unless every batch reconciles. Both writes are atomic and idempotent, so
    an interrupted load can be recovered by rerunning it.

    `raw` is scanned three times. For columnar files this is cheaper than caching, since the counts
    read few columns and the other scans filter early. Callers cache input that needs parsing.
    """
    with reconciled(raw, contract, processed_at) as load:

        def stage_rejected() -> list[str]:
            has_rejected = any(batch.quarantined_rows for batch in load.counts)
            return quarantine.stage(load.rejected) if has_rejected else []

        steps = [partial(publish, load.silver), stage_rejected]
        _, staged_paths = run_concurrently(raw.sparkSession, operator.call, steps)
    quarantine.commit(load.ids, staged_paths)
    return load.counts


def load_batch(
    raw: DataFrame,
    load_id: str,
    contract: Contract,
    publish: PublishFn,
    quarantine: Quarantine,
    processed_at: ProcessedAt = None,
) -> BatchCounts:
    """Load all of `raw` as a single batch identified by `load_id`."""
    counts = load_batches(
        with_load_id(raw, load_id), contract, publish, quarantine, processed_at
    )
    return counts[0] if counts else BatchCounts(contract.dataset, load_id)


def by_day(bronze: DataFrame) -> DataFrame:
    """Add a `load_id` derived from `batch_date`, so that all daily load jobs use the same IDs."""
    return bronze.withColumn("load_id", col("batch_date").cast("string"))


def with_weekly_load_id(bronze: DataFrame) -> DataFrame:
    """Add a `load_id` derived from the week of `batch_date`."""
    return bronze.withColumn("load_id", concat(lit("week-"), week_start("batch_date")))


def with_load_id(bronze: DataFrame, load_id: str) -> DataFrame:
    """Add a constant `load_id` column."""
    return bronze.withColumn("load_id", lit(load_id))


class _FileQuarantine(Quarantine):
    """A quarantine that replaces rows by source file, regardless of which load wrote them."""

    def __init__(self, path: str, contract: Contract, raw: DataFrame) -> None:
        super().__init__(raw.sparkSession, path, contract)
        self._files = raw.select(SOURCE_FILE).distinct()

    def commit(self, load_ids: Collection[str], folders: Sequence[str]) -> None:
        file_lookup = Lookup.computed(self._files, [SOURCE_FILE])
        self.revise(file_lookup, lambda df: file_lookup.join(df, "left_anti"), folders)


def load_files(
    spark: SparkSession,
    contract: Contract,
    input_path: str,
    quarantine_path: str,
    *,
    target_table: str | None = None,
    silver_path: str | None = None,
    warehouse: Warehouse | None = None,
    input_format: str = "json",
    strict: bool = False,
    load_id: str | None = None,
    processed_at: ProcessedAt = None,
) -> BatchCounts:
    """Load the files under `input_path` as one batch, and print its counts as a JSON line.

    The batch is either merged into `target_table` or overwrites the table at `silver_path`.
    `target_table` is resolved in `warehouse` if given, and otherwise in the session catalog.
    If `warehouse` is given, the counts are also written to its audit table.

    Quarantined rows are replaced per source file, so rerunning after a late-arriving file creates
    no duplicates and loading new files removes no existing rows. If `load_id` is given, all rows
    quarantined under that ID are replaced instead.
    """
    if (target_table is None) == (silver_path is None):
        raise ValueError(
            "a load needs either a target table or a silver folder, and not both"
        )
    if silver_path is not None:
        publish = SilverTable(spark, silver_path, contract).replace
    elif warehouse is not None:
        publish = SilverTable(spark, warehouse.path(target_table), contract).merge
    else:
        publish = resolve_silver_table(spark, target_table, contract).merge

    file_col = None if load_id else SOURCE_FILE
    raw = read_raw(
        spark, contract, [input_path], input_format, strict=strict, file_column=file_col
    )
    if load_id:
        quarantine = Quarantine(spark, quarantine_path, contract)
    else:
        quarantine = _FileQuarantine(quarantine_path, contract, raw)
        load_id = compute_listing_digest(spark, input_path)
    with cached(raw) if input_format == "json" else nullcontext():
        counts = load_batch(raw, load_id, contract, publish, quarantine, processed_at)
    if warehouse is not None:
        write_audit_counts(warehouse, [counts], processed_at)
    # Use a single write so that output from concurrent loads does not interleave.
    print(f"{counts.json_line()}\n", end="", flush=True)
    return counts


def counts_to_dataframe(
    spark: SparkSession, counts: Sequence[BatchCounts]
) -> DataFrame:
    """Convert batch counts to a DataFrame with one row per batch."""
    counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    rows = [astuple(batch) for batch in counts]
    return literal_frame(spark, rows, f"dataset string, load_id string, {counts_ddl}")


def audit_rows(
    spark: SparkSession, counts: Sequence[BatchCounts], processed_at: ProcessedAt = None
) -> DataFrame:
    """Return the output of `counts_to_dataframe` with the run time added as `recorded_at`."""
    run_time = processed_at if isinstance(processed_at, datetime) else datetime.now(UTC)
    return counts_to_dataframe(spark, counts).withColumn(
        "recorded_at", timestamp_literal(run_time)
    )


def write_audit_counts(
    warehouse: Warehouse,
    counts: Sequence[BatchCounts],
    processed_at: ProcessedAt = None,
) -> None:
    """Upsert the counts into the audit table, keyed by dataset and load ID."""
    audit_df = audit_rows(warehouse.spark, counts, processed_at)
    delete_insert(warehouse.table(LOAD_AUDIT_TABLE), audit_df, ["dataset", "load_id"])


def read_audit_counts(warehouse: Warehouse) -> DataFrame:
    """Read the counts of all daily, file and micro-batch loads. Empty if none are recorded."""
    audit_tables = map(warehouse.table, (LOAD_AUDIT_TABLE, STREAM_AUDIT_TABLE))
    audit_dfs = (table.read() for table in audit_tables if table.current())
    return union_by_name([audit_rows(warehouse.spark, []), *audit_dfs])
