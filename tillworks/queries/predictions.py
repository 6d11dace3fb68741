"""Models trained on the earlier weeks of the extracts, and applied to the later ones."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.contracts.shop import INVENTORY_MOVEMENTS, ORDERS, RETURNS, SHIPMENTS
from tillworks.models.demand import forecast_demand
from tillworks.models.risks import score_late_delivery_risk, score_return_risk
from tillworks.queries.schedule import FIRST_BATCH
from tillworks.runtime import new_scratch_path
from tillworks.sources.extracts import ExtractSource


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability of late delivery for each shipment created at or after `cutoff`."""
    shipments = ExtractSource(spark, data_dir).silver(SHIPMENTS)
    return score_late_delivery_risk(
        shipments, cutoff, new_scratch_path(spark, "late-delivery")
    )


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability of a return for each order placed at or after `cutoff`."""
    extracts = ExtractSource(spark, data_dir)
    orders = extracts.silver(ORDERS)
    returns = extracts.silver(RETURNS)
    return score_return_risk(
        orders, returns, cutoff, new_scratch_path(spark, "return-risk")
    )


def location_demand_forecast(
    spark: SparkSession, data_dir: str, last_training_day: date = date(2025, 3, 30)
) -> DataFrame:
    """Return forecast and actual units per location for the week after the training period."""
    movements = ExtractSource(spark, data_dir).silver(INVENTORY_MOVEMENTS)
    return forecast_demand(movements, FIRST_BATCH, last_training_day)
