"""Forecast next week's daily unit sales per location."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    median,
    nullif,
    percentile_approx,
    try_divide,
    weekday,
)

from tillworks.functions.times import DAY, explode_date_range
from tillworks.functions.totals import zero_if_null
from tillworks.reports.inventory import units_sold
from tillworks.runtime import checkpoint_frame

HORIZON = timedelta(days=7)

# Daily units above this multiple of the location's median are capped as likely data entry errors.
OUTLIER_FACTOR = 10


def forecast_demand(
    movements: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return forecast and actual units for the week after `end_date`.

    History runs from `start_date` through `end_date`. A single location has too little data to
    estimate weekly seasonality, so it is estimated chain-wide: a location's forecast is its share
    of chain units times the chain's median for that weekday, which is robust to one-off promotions.
    """
    event_date = col("event_date")
    movements_in_range = movements.filter(
        event_date.between(start_date, end_date + HORIZON)
    )
    daily_sales = checkpoint_frame(
        units_sold(movements_in_range, "location_id", "event_date")
    )

    # Each location has one row per day, so the window partitions stay small.
    units = greatest("units_sold", lit(0))
    location_window = Window.partitionBy("location_id")
    median_units = percentile_approx(nullif(units, lit(0)), 0.5).over(location_window)
    history = daily_sales.filter(event_date <= end_date).withColumn(
        "units", least(units, median_units * OUTLIER_FACTOR)
    )

    daily_totals = history.groupBy("event_date").agg(F.sum("units").alias("units"))
    weekday_stats = daily_totals.groupBy(weekday(event_date).alias("weekday")).agg(
        median("units").alias("typical"), F.sum("units").alias("units")
    )
    chain_units = F.sum("units").over(Window.partitionBy())
    seasonality = weekday_stats.select(
        "weekday", try_divide("typical", chain_units).alias("weekday_share")
    )

    actuals = daily_sales.withColumnRenamed("event_date", "forecast_date")
    return (
        history.groupBy("location_id")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "forecast_date", explode_date_range(end_date + DAY, end_date + HORIZON)
        )
        .withColumn("weekday", weekday("forecast_date"))
        .join(broadcast(seasonality), "weekday", "left")
        .join(actuals, ["location_id", "forecast_date"], "left")
        .select(
            "location_id",
            "forecast_date",
            zero_if_null("units_sold").alias("actual_units"),
            zero_if_null(col("units") * col("weekday_share")).alias("forecast_units"),
        )
    )
