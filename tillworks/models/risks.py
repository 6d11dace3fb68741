"""Score new shipments for late delivery risk and new orders for return risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    try_divide,
    weekday,
    when,
)

from tillworks.functions.times import timestamp_literal, utc_date, utc_hour
from tillworks.models.classifier import Classifier
from tillworks.plans.current_state import first_event, last_event
from tillworks.reports.shipping import normalize_carrier_name
from tillworks.runtime import checkpoint_frame

# Statuses an order's first event can have without leaking the label.
INITIAL_STATUSES = ("CREATED", "PAID", "FULFILLED")

# The promised lead time feature is capped at this many days.
MAX_PROMISED_DAYS = 10


def score_late_delivery_risk(
    shipments: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on shipments created before `cutoff` and score the rest from their creation event."""
    creation_event = first_event(
        "carrier", "promised_date", where=col("shipment_status") == "CREATED"
    )
    shipment_summaries = shipments.groupBy("shipment_id").agg(
        creation_event.alias("created"),
        last_event("shipment_status", "delivered_at").alias("last"),
    )
    is_late = when(
        col("last.shipment_status") == "DELIVERED",
        utc_date("last.delivered_at") > col("created.promised_date"),
    )
    examples = shipment_summaries.filter(isnotnull("created.promised_date")).select(
        "shipment_id",
        "created.event_time",
        "created.carrier",
        "created.promised_date",
        is_late.alias("late"),
    )

    created_date = utc_date("event_time")
    promised_days = datediff("promised_date", created_date)
    features = {
        "carrier": normalize_carrier_name("carrier"),
        "weekday": weekday(created_date).cast("string"),
        "days_allowed": greatest(least(promised_days, lit(MAX_PROMISED_DAYS)), lit(-1)),
        "time_of_day": utc_hour("event_time") / 12,
    }
    scored = _train_and_score(
        Classifier("late", features), examples, cutoff, model_path
    )
    return scored.select("shipment_id", "late", col("score").alias("late_probability"))


def score_return_risk(
    orders: DataFrame, returns: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on orders placed before `cutoff` and score the rest from their first event."""
    input_columns = ("store_id", "currency", "gross_amount", "discount_amount")
    first_events = orders.groupBy("order_id").agg(
        first_event("order_status", *input_columns).alias("first")
    )
    returned_orders = returns.select("order_id", lit(True).alias("returned")).distinct()
    examples = (
        first_events.filter(col("first.order_status").isin(*INITIAL_STATUSES))
        .join(returned_orders, "order_id", "left")
        .select(
            "order_id",
            *(f"first.{name}" for name in ("event_time", *input_columns)),
            isnotnull("returned").alias("has_return"),
        )
    )

    gross, discount = (
        col(name).cast("double") for name in ("gross_amount", "discount_amount")
    )
    discount_rate = least(coalesce(try_divide(discount, gross), lit(0)), lit(0.6))
    features = {
        "store": col("store_id"),
        "currency": col("currency"),
        # Binning lets similar orders aggregate into one training row; the caps limit outliers.
        "size": F.round(least(log1p(gross), lit(14)) * 4) / 4,
        "discount": F.round(discount_rate * 20) / 4,
    }
    model = Classifier("has_return", features, shrinkage=8.0)
    scored = _train_and_score(model, examples, cutoff, model_path)
    return scored.select(
        "order_id", "has_return", col("score").alias("return_probability")
    )


def _train_and_score(
    model: Classifier, examples: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    examples = checkpoint_frame(examples)
    is_before_cutoff = col("event_time") < timestamp_literal(cutoff)
    model.train(examples.filter(is_before_cutoff), model_path)
    return model.score(examples.filter(~is_before_cutoff), model_path, "score")
