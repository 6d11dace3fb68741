"""Payment and refund reconciliation, and payment method outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tillworks.functions.totals import money_total, total
from tillworks.operators.frames import union_by_name
from tillworks.operators.skew import HotKeys, salted_join
from tillworks.plans.current_state import (
    first_event,
    net_amount,
    get_received_returns,
    get_sold_orders,
)


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each sold order's net amount with the payments captured in its currency."""
    # At most one row per order and allowed currency, however many payments the order has.
    captures = (
        payments.filter(col("payment_status") == "CAPTURED")
        .groupBy("order_id", col("currency").alias("paid_in"))
        .agg(count("*").alias("captures"), money_total("amount").alias("amount"))
    )
    sold_orders = get_sold_orders(orders).select(
        "order_id", "store_id", "currency", net_amount()
    )
    currency_mismatch = col("paid_in") != col("currency")
    order_totals = (
        sold_orders.join(captures, "order_id", "left")
        .groupBy(*sold_orders.columns)
        .agg(
            total("captures").alias("capture_count"),
            total("captures", currency_mismatch).alias("foreign_captures"),
            money_total("amount", ~currency_mismatch).alias("captured_amount"),
        )
    )
    difference = col("captured_amount") - col("net_amount")
    match_status = (
        when(col("capture_count") == 0, "NO_CAPTURE")
        .when(col("foreign_captures") > 0, "CURRENCY_MISMATCH")
        .when(difference < 0, "UNDERPAID")
        .when(difference > 0, "OVERPAID")
        .otherwise("MATCHED")
    )
    return order_totals.withColumns({"difference": difference, "verdict": match_status})


def reconcile_refunds(returns: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile refunds owed for received returns with refunds paid, per order."""
    owed = get_received_returns(returns).select(
        "order_id", lit(1).alias("returned"), "refund_amount"
    )
    paid = payments.filter(col("payment_status") == "REFUNDED").select(
        "order_id", "amount"
    )
    order_totals = (
        union_by_name([owed, paid])
        .groupBy("order_id")
        .agg(
            count("returned").alias("return_count"),
            (count("returned") - count("refund_amount")).alias("unpriced_returns"),
            money_total("refund_amount").alias("owed_amount"),
            count("amount").alias("refund_count"),
            money_total("amount").alias("paid_amount"),
        )
    )
    match_status = (
        when(col("return_count") == 0, "NO_RETURN")
        .when(col("refund_count") == 0, "NOT_PAID")
        .when(col("unpriced_returns") > 0, "UNPRICED")
        .when(col("owed_amount") == col("paid_amount"), "MATCHED")
        .otherwise("AMOUNT_DIFFERS")
    )
    return order_totals.withColumn("verdict", match_status)


def method_outcomes(payments: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Count captured, failed and recovered payment attempts per day, method and currency.

    A failed attempt is recovered if its order has a later capture. `hot` optionally supplies the
    skewed order ids.
    """
    is_capture = col("payment_status") == "CAPTURED"
    attempt_cols = ("event_date", "payment_method", "currency", "order_id")
    initial_event = first_event(*attempt_cols)
    attempts = payments.groupBy("payment_id").agg(
        *(initial_event[name].alias(name) for name in ("event_time", *attempt_cols)),
        bool_or(is_capture).alias("captured"),
        (bool_or(col("payment_status") == "FAILED") & ~bool_or(is_capture)).alias(
            "failed"
        ),
    )
    # The order's latest capture is enough to tell whether any capture follows an attempt.
    last_captures = payments.groupBy("order_id").agg(
        F.max(when(is_capture, col("event_time"))).alias("last_capture_at")
    )
    has_later_capture = col("last_capture_at") > col("event_time")
    return (
        salted_join(attempts, last_captures, ["order_id"], "left", hot)
        .groupBy(col("event_date").alias("attempt_date"), "payment_method", "currency")
        .agg(
            count("*").alias("attempts"),
            count_if("captured").alias("captured"),
            count_if("failed").alias("failed"),
            count_if(col("failed") & has_later_capture).alias("recovered"),
            (count_if("failed") / count("*")).alias("failure_rate"),
        )
    )
