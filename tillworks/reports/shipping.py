"""Carrier delivery performance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, trim, try_divide, when

from tillworks.functions.times import (
    HOUR,
    micros_between,
    to_micros,
    utc_date,
    week_start,
)
from tillworks.plans.current_state import last_event
from tillworks.plans.marts import SHIPMENT_COLUMNS


def normalize_carrier_name(carrier: Column | str) -> Column:
    """Trim and lowercase a carrier name, since case and padding vary between events."""
    return lower(trim(carrier))


def carrier_scorecard(shipments: DataFrame) -> DataFrame:
    """Report lost shipments, on-time rate and mean delivery hours per carrier and start week."""
    latest_states = shipments.groupBy("shipment_id").agg(
        last_event(*SHIPMENT_COLUMNS).alias("last"),
        F.min("event_time").alias("started_at"),
    )
    is_delivered = col("last.shipment_status") == "DELIVERED"
    is_on_time = when(
        is_delivered, utc_date("last.delivered_at") <= col("last.promised_date")
    )
    micros = micros_between("started_at", "last.delivered_at")
    # Sum as a decimal so the total is exact and the mean doesn't depend on row order.
    transit_micros = when(is_delivered & (micros >= 0), micros.cast("decimal(38,0)"))
    mean_micros = try_divide(
        F.sum(transit_micros).cast("double"), count(transit_micros)
    )
    return latest_states.groupBy(
        normalize_carrier_name("last.carrier").alias("carrier"),
        week_start(utc_date("started_at")).alias("week_start"),
    ).agg(
        count("*").alias("shipments"),
        count_if(is_delivered).alias("delivered"),
        count_if(col("last.shipment_status") == "LOST").alias("lost"),
        count(is_on_time).alias("judged"),
        count_if(is_on_time).alias("on_time"),
        try_divide(count_if(is_on_time), count(is_on_time)).alias("on_time_rate"),
        (mean_micros / to_micros(HOUR)).alias("mean_delivery_hours"),
    )
