"""Temporal joins that use one ordered scan over both sides to avoid a per-key cross product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tillworks.functions.times import to_micros
from tillworks.operators.frames import union_by_name
from tillworks.operators.ordered import OrderedGroups, PreviousValue, RunningTotal
from tillworks.operators.skew import HotKeys


def as_of_join(
    probes_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    state_order: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each probe row to its key's latest state at or before `probe_time_col`.

    `state_order` starts with the state timestamp. The remaining columns break ties; highest wins.
    """
    state_cols = [name for name in states_df.columns if name not in keys]
    state_rows_df = states_df.select(
        *keys,
        col(state_order[0]).alias("_time"),
        struct(*state_order).alias("_rank"),
        struct(*state_cols).alias("_state"),
    )
    probe_rows_df = probes_df.select(
        *keys,
        col(probe_time_col).alias("_time"),
        struct(*probes_df.columns).alias("_probe"),
    )
    # State rows have a null `_probe`, so they sort before probe rows with the same timestamp.
    order = ["_time", "_probe", "_rank"]
    timeline = OrderedGroups.of(
        union_by_name([state_rows_df, probe_rows_df]), keys, order, hot
    )
    matched_df = timeline.scan(_match=PreviousValue(col("_state"))).rows
    return matched_df.filter(isnotnull("_probe")).select("_probe.*", "_match.*")


def count_nearby(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Count the events at most `tolerance` before or after each distinct probe key and timestamp.

    Adds `nearby_count` and `first_nearby_at`. The scan keeps a running event count in reverse time
    order; a probe's result is the difference between the counts at the bounds of its interval.
    """
    reverse_time = -unix_micros(time_col)
    # Bounds are inclusive: on ties, intervals open (-1) before events (0) and close (+1) after.
    bounds_df = (
        probes_df.select(*keys, time_col)
        .distinct()
        .withColumn("_side", explode(lit([-1, 1])))
    )
    offset = col("_side").cast("long") * to_micros(tolerance)
    bounds_df = bounds_df.withColumns(
        {"_countdown": reverse_time + offset, "_events": lit(0)}
    )
    counts_df = events_df.groupBy(*keys, time_col).agg(F.count("*").alias("_events"))
    counts_df = counts_df.withColumns({"_countdown": reverse_time, "_side": lit(0)})

    timeline = OrderedGroups.of(
        union_by_name([bounds_df, counts_df]), keys, ["_countdown", "_side"]
    ).scan(
        _passed=RunningTotal(col("_events")),
        _nearest=PreviousValue(when(col("_side") == 0, col(time_col))),
    )
    count = F.sum(col("_side") * col("_passed"))
    earliest_time = F.max(when(col("_side") == 1, col("_nearest")))
    return (
        timeline.rows.filter(col("_side") != 0)
        .groupBy(*keys, time_col)
        .agg(
            count.alias("nearby_count"),
            when(count > 0, earliest_time).alias("first_nearby_at"),
        )
    )
