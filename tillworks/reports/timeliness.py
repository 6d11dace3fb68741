"""Freshness and latency reports for the silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    percentile_approx,
    when,
)

from tillworks.contracts import Contract, Datasets
from tillworks.functions.privacy import protected
from tillworks.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
    to_micros,
    period_start,
    seconds_between,
    week_start,
)
from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.operators.payloads import parse_routed, per_dataset
from tillworks.operators.percentiles import exact_percentiles
from tillworks.plans.current_state import dataset_name
from tillworks.plans.marts import LOOK_BACK, MARTS
from tillworks.runtime import checkpoint_frame

# Freshness thresholds at which a silver table triggers a warning and blocks the marts.
WARN_AFTER = timedelta(minutes=30)
ERROR_AFTER = timedelta(minutes=90)

# SLO for the latency between event time and arrival.
ARRIVAL_OBJECTIVE = timedelta(minutes=15)

# The stream alarm fires when lag exceeds five minutes in three consecutive five-minute periods.
LAG_LIMIT = timedelta(minutes=5)
ALARM_CONSECUTIVE_PERIODS = 3

# An arrival lag that is negative or greater than this is attributed to clock skew.
MAX_DELAY = timedelta(days=365)

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / ESTIMATE_ACCURACY.
ESTIMATE_ACCURACY = 2_000


def freshness(
    silver: Datasets,
    check_time: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each table's age since its latest `processed_at` and a pass, warn or error status.

    An empty table gets the error status.
    """
    last_processed_df = union_by_name(
        df.agg(dataset_name(contract), F.max("processed_at").alias("last_processed_at"))
        for contract, df in silver.items()
    )
    age = seconds_between("last_processed_at", timestamp_literal(check_time))
    status = (
        when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return last_processed_df.withColumns({"age_seconds": age, "status": status})


def arrival_lag(contracts: Sequence[Contract]) -> Column:
    """Return the lag in seconds between a parsed record's event time and its arrival."""
    event_time = per_dataset(contracts, lambda c: protected(c.field(c.event_time)))
    return seconds_between(event_time, "arrived_at")


def delayed_periods(records_df: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Return the periods in which a shard's minimum lag exceeds `LAG_LIMIT`.

    `alarm` is true once `ALARM_CONSECUTIVE_PERIODS` consecutive periods are delayed. The minimum
    is used because one late event does not mean the shard is lagging. Records with clock skew are
    ignored, and a period with no measurable lag resets the consecutive count.
    """
    delay = arrival_lag(contracts)
    max_delay_seconds = MAX_DELAY.total_seconds()
    periods_df = (
        parse_routed(records_df, contracts, ["shard", "dataset", "arrived_at"])
        .groupBy("shard", period_start("arrived_at", LAG_LIMIT).alias("period_start"))
        .agg(
            F.min(when(delay.between(0, max_delay_seconds), delay)).alias(
                "least_delay_seconds"
            )
        )
        .filter(col("least_delay_seconds") > LAG_LIMIT.total_seconds())
    )
    # Window partitions are small: one row per period.
    shard_window = Window.partitionBy("shard").orderBy("period_start")
    span = micros_between(
        lag("period_start", ALARM_CONSECUTIVE_PERIODS - 1).over(shard_window),
        "period_start",
    )
    consecutive_span = to_micros((ALARM_CONSECUTIVE_PERIODS - 1) * LAG_LIMIT)
    return periods_df.withColumn("alarm", span.eqNullSafe(consecutive_span))


def lateness_in_days(silver: Datasets, look_back: timedelta = LOOK_BACK) -> DataFrame:
    """Count events by days late for each mart and dataset, to help size the look-back window.

    `share_so_far` is the cumulative share of events. A batch is loaded the next day, and
    `refresh_sees_them` indicates whether that day's refresh includes the events. Daily marts look
    back by event date. The fulfillment mart looks back by load time, so it includes every event.
    """
    days_late = datediff("batch_date", "event_date").alias("days_late")
    histogram_df = (
        union_by_name(
            df.select(dataset_name(contract), days_late)
            for contract, df in silver.items()
        )
        .groupBy("dataset", "days_late")
        .agg(count("*").alias("event_count"))
    )
    # Window partitions are small: one row per `days_late` value.
    dataset_window = Window.partitionBy("dataset")
    event_sum = F.sum("event_count")
    cumulative_share = event_sum.over(
        dataset_window.orderBy("days_late")
    ) / event_sum.over(dataset_window)
    mart_sources = [
        (mart.name, source.dataset, mart.is_daily)
        for mart in MARTS
        for source in mart.sources
    ]
    schema = "mart string, dataset string, daily boolean"
    marts_df = literal_frame(histogram_df.sparkSession, mart_sources, schema)
    per_mart_df = histogram_df.withColumn("share_so_far", cumulative_share).join(
        broadcast(marts_df), "dataset"
    )
    is_in_refresh = ~col("daily") | (col("days_late") < look_back.days)
    return per_mart_df.select(
        "mart",
        *histogram_df.columns,
        "share_so_far",
        is_in_refresh.alias("refresh_sees_them"),
    )


def exact_latencies(silver: Datasets) -> DataFrame:
    """Compute exact ingest and publish latency statistics (seconds) per dataset and batch date."""
    group_cols = ["dataset", "batch_date", "stage"]
    durations_df = union_by_name(
        df.select(
            dataset_name(contract),
            "batch_date",
            micros_between(contract.event_time, contract.sequence).alias("ingest"),
            micros_between(contract.sequence, "processed_at").alias("publish"),
        )
        for contract, df in silver.items()
    )
    latencies_df = checkpoint_frame(durations_df).unpivot(
        ["dataset", "batch_date"], None, "stage", "micros"
    )
    summary_df = latencies_df.groupBy(*group_cols).agg(
        count("*").alias("event_count"),
        (F.max("micros") / MICROS_PER_SECOND).alias("max_seconds"),
        count_if(col("micros") < to_micros(ARRIVAL_OBJECTIVE)).alias(
            "under_15_minutes"
        ),
    )
    return summary_df.join(
        exact_percentiles(latencies_df, group_cols, "micros", PERCENTILES), group_cols
    ).select(
        *group_cols,
        "event_count",
        *((col(name) / MICROS_PER_SECOND).alias(name) for name in PERCENTILES),
        "max_seconds",
        "under_15_minutes",
    )


def estimated_latencies(bronze: Datasets) -> DataFrame:
    """Compute approximate latency percentiles over all deliveries, per dataset and week.

    Only the quantile sketches are shuffled.
    """
    latencies_df = union_by_name(
        df.select(
            dataset_name(contract),
            week_start("batch_date").alias("week_start"),
            seconds_between(contract.event_time, contract.sequence).alias("seconds"),
        )
        for contract, df in bronze.items()
    )
    approx_percentiles = percentile_approx(
        "seconds", list(PERCENTILES.values()), ESTIMATE_ACCURACY
    )
    return (
        latencies_df.filter(isnotnull("seconds"))
        .groupBy("dataset", "week_start")
        .agg(
            count("*").alias("row_count"),
            *(
                approx_percentiles[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )
