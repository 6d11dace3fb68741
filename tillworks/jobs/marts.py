"""Build, refresh, restate and test materialized marts."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from tillworks.contracts import Contract, Datasets
from tillworks.functions.times import date_range, timestamp_literal
from tillworks.operators.data_tests import RESULT_SCHEMA, ModelTests
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.lookup import Lookup
from tillworks.operators.parity import find_differing_rows
from tillworks.plans.marts import MARTS, Mart, changed_order_histories
from tillworks.plans.staging import (
    VIEW_COLUMNS,
    VIEW_TESTS,
    Staging,
    publish_views,
    stage,
)
from tillworks.runtime import checkpoint_frame, run_concurrently
from tillworks.sinks.catalog import create_or_alter_view
from tillworks.sinks.silver import SilverTable
from tillworks.sinks.table import Partition, TableVersion, get_distinct_partitions
from tillworks.sinks.warehouse import Warehouse
from tillworks.sinks.writes import delete_insert

TEST_RESULTS_TABLE = "audit.data_tests"


class MaterializedMart:
    """A mart stored as a warehouse table. A failed run leaves the previous version intact."""

    def __init__(self, warehouse: Warehouse, mart: Mart) -> None:
        self.warehouse = warehouse
        self.mart = mart
        self.table = warehouse.mart(mart.name, [mart.partition_by])

    def read(self) -> DataFrame:
        """Read the mart without its layout-only columns."""
        return self.table.read().drop(*self.mart.layout_only)

    def rebuild(self, staging: Staging, run_time: datetime) -> DataFrame:
        """Fully rebuild the mart and return its rows."""
        self.table.replace(self._compute(staging, run_time))
        return self.read()

    def refresh(
        self, staging: Staging, run_time: datetime, since: datetime | None = None
    ) -> DataFrame:
        """Recompute and upsert the lookback window, or fully build the mart if it does not exist.

        Pass `since` to anchor the lookback earlier after missed refreshes. Events before the window
        are ignored, and a key with no remaining events keeps its stale row. `restate` fixes both
        cases and `catch_up` avoids them. Returns the contents of the newly written files, which
        include all rows for each recomputed key.
        """
        before = self.table.current()
        if before is None:
            return self.rebuild(staging, run_time)
        recent = self.mart.recent(staging, since or run_time)
        after = delete_insert(
            self.table, self._compute(recent, run_time), self.mart.key
        )
        previous_writes = before.writes
        new_paths = [
            path
            for path in after.paths
            if path.partition("/")[0] not in previous_writes
        ]
        return self.table.read(replace(after, paths=new_paths))

    def restate_affected(
        self, staging: Staging, changes: Staging, run_time: datetime
    ) -> DataFrame:
        """Recompute the dates or orders affected by `changes` so the mart matches a full rebuild.

        `changes` holds the staging rows added or removed since the mart last matched one. Only
        dates or orders that differ from the stored data are replaced. Returns their rows.
        """
        if self.table.current() is None:
            return self.rebuild(staging, run_time)
        key_col = self.mart.unit
        views = [f"stg_{source.dataset}" for source in self.mart.sources]
        filter_changed = self._rows_of(
            union_by_name(changes[view].select(key_col) for view in views)
        )
        inputs = {view: filter_changed(staging[view]) for view in views}
        new_df = checkpoint_frame(self._compute(inputs, run_time))
        old_df = filter_changed(self.table.read())
        ignored_columns = ("refreshed_at", *self.mart.layout_only)
        diff_df = find_differing_rows(
            old_df.drop(*ignored_columns), new_df.drop(*ignored_columns)
        )
        keys_df = checkpoint_frame(diff_df.select(key_col).distinct())
        filter_affected = self._rows_of(keys_df)
        delete_insert(self.table, filter_affected(new_df), [key_col], deleted=keys_df)
        return filter_affected(self.read())

    def restate(
        self, staging: Staging, start: date, end: date, run_time: datetime
    ) -> DataFrame:
        """Overwrite a daily mart from `start` to `end` inclusive, and test those dates."""
        self._require_daily()
        in_range = col(self.mart.partition_by).between(start, end)
        partitions = {(str(day),) for day in date_range(start, end)}
        mart_df = self._compute(staging, run_time).filter(in_range)
        self.table.write(self.table.version().without(partitions), mart_df, "restate")
        results = self.mart.tests.run(self.read().filter(in_range))
        return store_test_results(self.warehouse, results, run_time)

    def catch_up(self, run_time: datetime) -> None:
        """Recompute only the dates that changed in silver so a daily mart matches a full rebuild.

        The source silver version is stored in the table properties. The mart is fully rebuilt if
        that version has expired or another operation has since modified the mart.
        """
        self._require_daily()
        silver = self.warehouse.silver(self.mart.sources[0])
        latest = silver.table.version()
        mart_df = self._compute(
            stage({silver.contract: silver.table.read(latest)}), run_time
        )
        base = self.table.create_if_absent(mart_df.schema)
        stale = base.partitions
        if (
            base.operation == "catch_up"
            and base.properties["shows"] >= latest.oldest_kept
        ):
            stale = _find_changed_partitions(silver, base.properties["shows"], latest)
            # Cast from strings, since Python dates with extreme years convert incorrectly to Spark.
            days = [lit(day).cast("date") for (day,) in stale]
            mart_df = mart_df.filter(col(self.mart.partition_by).isin(days))
        self.table.write(
            base.without(stale).noting({"shows": latest.number}), mart_df, "catch_up"
        )

    def _rows_of(self, keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Build a filter for the dates or orders in `keys_df`. Date filters prune partitions."""
        key_col = self.mart.unit
        if self.mart.is_daily:
            days = [
                lit(day).cast("date")
                for (day,) in get_distinct_partitions(keys_df, [key_col])
            ]
            return lambda df: df.filter(col(key_col).isin(days))
        return partial(
            Lookup.computed(keys_df.distinct(), [key_col]).join, how="left_semi"
        )

    def _require_daily(self) -> None:
        if not self.mart.is_daily:
            raise ValueError(f"{self.mart.name} is not kept by day; rebuild it instead")

    def _compute(self, staging: Staging, run_time: datetime) -> DataFrame:
        return self.mart.compute(staging).withColumn(
            "refreshed_at", timestamp_literal(run_time)
        )


def _find_changed_partitions(
    silver: SilverTable, since: int, until: TableVersion
) -> set[Partition]:
    """Return the date partitions in which events were added, updated or removed."""
    day = explode(array("before.event_date", "after.event_date")).alias("day")
    return get_distinct_partitions(
        silver.changes(since, until.number).select(day).dropna(), ["day"]
    )


def store_test_results(
    warehouse: Warehouse, results: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert a run's test results into the audit table and return the stored rows."""
    table = warehouse.table(TEST_RESULTS_TABLE)
    run_timestamp = timestamp_literal(run_time)
    # The write scans its input several times, so checkpoint to avoid rerunning the tests.
    audit_df = checkpoint_frame(results.withColumn("run_time", run_timestamp))
    delete_insert(table, audit_df, ["run_time", "model", "test_name"])
    return table.read().filter(col("run_time") == run_timestamp).drop("run_time")


def publish_staging(warehouse: Warehouse, contracts: Iterable[Contract]) -> None:
    """Create persistent staging views if the warehouse has a staging schema configured.

    The views reference silver tables by name, so they reflect later merges without republishing.
    """
    staged = (contract for contract in contracts if contract.dataset in VIEW_COLUMNS)
    for contract in staged if warehouse.staging else ():
        warehouse.silver_target(contract).adopt_contract()
        columns = ", ".join(VIEW_COLUMNS[contract.dataset])
        query = f"SELECT {columns} FROM {warehouse.catalog}.{contract.table_name}"
        create_or_alter_view(
            warehouse.spark, f"{warehouse.staging}.stg_{contract.dataset}", query
        )


def publish_marts(
    warehouse: Warehouse,
    silver: Datasets,
    run_time: datetime,
    marts: Sequence[Mart] = MARTS,
    full_rebuild: bool = False,
    behind: Mapping[str, datetime] | None = None,
) -> DataFrame:
    """Publish the staging views and their downstream marts, then run data tests on both.

    Returns the test results. Initial builds and full rebuilds test all rows; a refresh tests only
    the affected dates and orders. Test failures are reported but non-blocking. Marts with a source
    missing from `silver` are skipped. `behind` maps lagging marts to their lookback anchor times.
    """
    staging = publish_views(silver)
    publish_staging(warehouse, silver)
    targets = [
        MaterializedMart(warehouse, mart)
        for mart in marts
        if mart.can_be_built_from(silver)
    ]
    is_refresh = not full_rebuild and all(target.table.current() for target in targets)

    def update_and_test(target: MaterializedMart) -> DataFrame:
        since = (behind or {}).get(target.mart.name)
        update = (
            target.rebuild if full_rebuild else partial(target.refresh, since=since)
        )
        return target.mart.tests.run(update(staging, run_time))

    def run_view_tests(tests: ModelTests) -> DataFrame:
        since = min((behind or {}).values(), default=run_time)
        views = (
            changed_order_histories(staging, since, [tests.model])
            if is_refresh
            else staging
        )
        return tests.run(views[tests.model])

    steps = [
        partial(run_view_tests, tests) for tests in VIEW_TESTS if tests.model in staging
    ]
    steps += [partial(update_and_test, target) for target in targets]
    results = run_concurrently(warehouse.spark, operator.call, steps)
    if not results:
        return literal_frame(warehouse.spark, [], RESULT_SCHEMA)
    return store_test_results(warehouse, union_by_name(results), run_time)


def register_views(warehouse: Warehouse, contracts: Sequence[Contract]) -> None:
    """Register temporary views over the current snapshot of the warehouse.

    The views are `silver_<dataset>`, `quarantine_<dataset>`, `stg_<dataset>` and the built marts.
    """
    silver = warehouse.read_silver(contracts)
    publish_views(silver)
    views = {f"silver_{contract.dataset}": df for contract, df in silver.items()}
    views |= {
        f"quarantine_{c.dataset}": warehouse.quarantine(c).read() for c in contracts
    }
    materialized_marts = (MaterializedMart(warehouse, mart) for mart in MARTS)
    views |= {m.mart.name: m.read() for m in materialized_marts if m.table.current()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
