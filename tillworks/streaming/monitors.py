"""Row count reconciliation and arrival latency monitoring for the raw stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.contracts import Contract
from tillworks.functions.privacy import protected
from tillworks.functions.rules import is_valid
from tillworks.functions.times import period_start, utc_date, week_start
from tillworks.functions.totals import total
from tillworks.operators.frames import union_by_name
from tillworks.operators.payloads import parse_routed, per_dataset
from tillworks.operators.reconcile import ReconciliationError, is_reconciled
from tillworks.reports.timeliness import ARRIVAL_OBJECTIVE, arrival_lag
from tillworks.runtime import cached
from tillworks.sinks.warehouse import Warehouse
from tillworks.sinks.writes import fold_in
from tillworks.streaming.duplicates import filter_new_rows
from tillworks.streaming.micro_batches import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    read_entries_for_events,
    for_each_batch,
    is_new_key,
    with_batch_time,
)

OUTCOME_COUNTS = ("input_rows", "published_rows", "duplicate_rows", "quarantined_rows")
ENTRY_SCHEMA = (
    "dataset string, arrival_date date, input_rows bigint, published_rows bigint, "
    "duplicate_rows bigint, quarantined_rows bigint, load_id string"
)
MONITOR_PERIOD = timedelta(minutes=15)


class StreamReconciler:
    """Counts every routed record as published, duplicate or quarantined, by arrival date.

    Each event counts as published once, on the arrival date of its earliest valid record, which is
    tracked in Spark's state store. If a later micro-batch contains an earlier record, it looks up
    the publication in the event's date partitions and moves it with an adjustment entry. Both
    tables are append-only.
    """

    def __init__(self, warehouse: Warehouse, contracts: Sequence[Contract]) -> None:
        self.contracts = contracts
        self.entries = warehouse.table("audit.stream_accounts")
        self.publications = warehouse.table(
            "audit.stream_publications", ["arrival_date"]
        )
        self._checkpoint = warehouse.path("streams.accounts")

    def start(
        self, records: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start reconciling `records`, resuming from the checkpoint if one exists."""
        valid_event_id = per_dataset(
            self.contracts,
            lambda c: when(is_valid(c), protected(c.field(c.event_id)).cast("string")),
        )
        validated_df = parse_routed(
            records, self.contracts, ["dataset", "arrived_at"]
        ).select(
            "dataset",
            utc_date("arrived_at").alias("arrival_date"),
            valid_event_id.alias("event_id"),
        )
        self.entries.create_if_absent(ENTRY_SCHEMA)
        self.publications.create_if_absent(validated_df.schema)
        tables = [self.entries, self.publications]
        totals = _aggregate_by_day_and_event(validated_df)
        return for_each_batch(
            totals, self.apply, self._checkpoint, tables, trigger, "update"
        )

    def apply(self, batch: MicroBatch) -> None:
        """Record a micro-batch's row counts, failing the stream if they do not reconcile."""
        if not batch.is_new_to(self.publications):
            batch.skip()
            return
        is_daily_count = isnull("event_id")
        daily_counts = batch.rows.filter(is_daily_count)
        events = batch.rows.filter(~is_daily_count)
        with cached(batch.rows):
            published_df = self._earliest_so_far(events)
            if batch.is_new_to(self.entries):
                with cached(_entries(daily_counts, published_df)) as entries:
                    _require_reconciled_counts(entries, batch)
                    audit_df = entries.withColumn("load_id", lit(batch.load_id))
                    self.entries.append(audit_df, batch.mark)
            self.publications.append(published_df.drop("booked_on"), batch.mark)

    def read(self) -> DataFrame:
        """Return row counts and reconciliation status per dataset and arrival date."""
        daily_counts = _sum_outcome_counts(
            self.entries.read(), "dataset", "arrival_date"
        )
        return daily_counts.withColumn("reconciled", is_reconciled())

    def _earliest_so_far(self, events: DataFrame) -> DataFrame:
        """Return events that are new or arrived before their recorded date, `booked_on`."""
        join_keys = ["dataset", "event_id"]
        out_of_order_df = events.filter("is_overtaken")
        existing = read_entries_for_events(
            out_of_order_df, join_keys, self.publications
        ).groupBy(*join_keys)
        existing = existing.agg(F.min("arrival_date").alias("booked_on"))
        backdated_df = out_of_order_df.join(existing, join_keys).filter(
            "arrival_date < booked_on"
        )
        return union_by_name([events.filter("is_new"), backdated_df]).select(
            *join_keys, "arrival_date", "booked_on"
        )


def _aggregate_by_day_and_event(validated_df: DataFrame) -> DataFrame:
    """Compute daily counts and per-event state in one aggregation, as a stream has one output.

    Rows with a null `event_id` hold the counts for one arrival date in one micro-batch. The other
    rows each track an event, with `is_overtaken` set if its earliest arrival date was not in its
    first micro-batch.
    """
    is_count = col("is_count")
    is_valid_record = isnotnull("valid_id")
    df = with_batch_time(validated_df.withColumnRenamed("event_id", "valid_id"))
    df = df.withColumn("is_count", explode(lit([True, False])))
    arrival_key = struct("arrival_date", "batch_time")
    groups = df.filter(is_count | is_valid_record).groupBy(
        "dataset",
        when(~is_count, col("valid_id")).alias("event_id"),
        when(is_count, arrival_key).alias("counted"),
    )
    return groups.agg(
        count("*").alias("input_rows"),
        count_if(is_valid_record).alias("valid_rows"),
        collect_set("arrival_date").alias("dates"),
        is_new_key().alias("is_new"),
        (F.min(arrival_key).batch_time != F.min("batch_time")).alias("is_overtaken"),
        F.min(arrival_key).arrival_date.alias("arrival_date"),
    )


def _entries(days: DataFrame, published_df: DataFrame) -> DataFrame:
    """Build audit entries per dataset and arrival date.

    All valid records start as duplicates; each publication reclassifies one as published.
    """
    valid_count = col("valid_rows")
    base_counts = days.withColumns(
        {
            "duplicate_rows": valid_count,
            "quarantined_rows": col("input_rows") - valid_count,
        }
    )
    adjustments = (
        published_df.filter(isnotnull(date_col)).select(
            "dataset",
            col(date_col).alias("arrival_date"),
            lit(sign).alias("published_rows"),
            lit(-sign).alias("duplicate_rows"),
        )
        for date_col, sign in (("arrival_date", +1), ("booked_on", -1))
    )
    return _sum_outcome_counts(
        union_by_name([base_counts, *adjustments]), "dataset", "arrival_date"
    )


def _sum_outcome_counts(entries: DataFrame, *by: str) -> DataFrame:
    return entries.groupBy(*by).agg(
        *(total(name).alias(name) for name in OUTCOME_COUNTS)
    )


def _require_reconciled_counts(entries: DataFrame, batch: MicroBatch) -> None:
    unreconciled = (
        _sum_outcome_counts(entries, "dataset").filter(~is_reconciled()).collect()
    )
    if unreconciled:
        raise ReconciliationError(
            f"rows of {batch.load_id} are unaccounted for: {unreconciled}"
        )


class ArrivalMonitor:
    """Counts records that missed the arrival SLO, per dataset and 15-minute window."""

    def __init__(self, warehouse: Warehouse, contracts: Sequence[Contract]) -> None:
        self.contracts = contracts
        self.periods = warehouse.table("audit.arrival_periods", ["week"])
        self.counted = warehouse.table("audit.arrival_records", ["arrival_date"])
        self._checkpoint = warehouse.path("streams.arrivals")

    def start(
        self, records: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start monitoring `records`, resuming from the checkpoint if one exists."""
        lags = parse_routed(
            records, self.contracts, ["record_id", "dataset", "arrived_at"]
        ).select(
            "record_id",
            "dataset",
            period_start("arrived_at", MONITOR_PERIOD).alias("period_start"),
            arrival_lag(self.contracts).alias("lag"),
            utc_date("arrived_at").alias("arrival_date"),
        )
        self.counted.create_if_absent(lags.schema)
        self.periods.create_if_absent(
            _aggregate_by_period(_to_arrival_metrics(lags)).schema
        )
        return for_each_batch(
            lags, self.apply, self._checkpoint, [self.counted], trigger
        )

    def apply(self, batch: MicroBatch) -> None:
        """Update the arrival metrics from a micro-batch, skipping records already counted."""
        if not batch.is_new_to(self.counted):
            return
        with cached(batch.rows), cached(
            filter_new_rows(batch.rows, self.counted, "record_id")
        ) as new_df:
            if batch.is_new_to(self.periods):
                fold_in(
                    self.periods,
                    _to_arrival_metrics(new_df),
                    _aggregate_by_period,
                    batch.mark,
                )
            self.counted.append(new_df, batch.mark)

    def read(self) -> DataFrame:
        """Return metrics for every non-empty 15-minute window, including those still open."""
        periods = self.periods.read().drop("week")
        return periods.withColumn("objective_met", col("late_records") == 0)


def _to_arrival_metrics(lags: DataFrame) -> DataFrame:
    is_late = col("lag") >= ARRIVAL_OBJECTIVE.total_seconds()
    return lags.select(
        "dataset",
        "period_start",
        week_start("arrival_date").alias("week"),
        lit(1).alias("records"),
        isnull("lag").cast("int").alias("untimed_records"),
        is_late.cast("int").alias("late_records"),
        col("lag").alias("max_lag_seconds"),
    )


def _aggregate_by_period(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("dataset", "period_start", "week").agg(
        *(
            total(name).alias(name)
            for name in ("records", "untimed_records", "late_records")
        ),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )
