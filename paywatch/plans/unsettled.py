"""TRY orders that still owe their follow-up charge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import CAPTURE_FOLLOW_UP, DEFAULT_CONFIG, PAYPAL, FunnelConfig
from paywatch.functions.columns import attempt_key, try_stage
from paywatch.operators.attempts import eligible, reconciled_attempts
from paywatch.operators.joins import skew_safe_join
from paywatch.sources.tables import PaymentSources

# Gateway stages that mean the follow-up charge.
FOLLOW_UP_STAGES = (CAPTURE_FOLLOW_UP, "FORCE_CAPTURE")


def unpaid_try_orders(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per TRY order whose follow-up charge was attempted but never
    succeeded: customer, number of attempts, first and last one, the amount of
    the last one, and whether the outcome of any is still open.

    A receipt is a follow-up by its stage or, for PayPal, by being at the
    order's latest time among receipts over the shipping cutoff.  Only receipts
    meet the gateway's reports; which orders are TRY orders, and that latest
    time, follow from the ledger alone.
    """
    ledger = eligible(src.ledger, "try", cfg)
    is_receipt = F.col("TransactionType") == cfg.receipt_type
    big = F.col("Sum") > F.lit(cfg.shipping_cutoff)
    orders = ledger.groupBy("OrderID").agg(
        F.max(F.col("TransactionType") == cfg.auth_type).alias("_try"),
        F.max(F.when(is_receipt & big, F.col("TransactionTime"))).alias("_last_big")).filter("_try").drop("_try")
    receipts = reconciled_attempts(src.ledger.filter(is_receipt), src.gateway, funnel="try", dedupe=False, cfg=cfg)
    rows = skew_safe_join(receipts, orders, "OrderID", counted=ledger)
    follow_up = try_stage(cfg=cfg).isin(*FOLLOW_UP_STAGES) | (
        (F.col("provider") == PAYPAL) & big & (F.col("TransactionTime") == F.col("_last_big"))).eqNullSafe(True)
    # One row per attempt: replays and repeated reports fall together.
    attempts = rows.groupBy("OrderID", "txn_id", "TransactionTime", "Sum").agg(
        F.max(follow_up).alias("_follow_up"), F.max(F.col("succeeded").eqNullSafe(True)).alias("_paid"),
        F.max(F.col("succeeded").isNull()).alias("_open")).filter("_follow_up")
    due = attempts.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("TransactionTime").alias("first_attempt"),
        F.max("TransactionTime").alias("last_attempt"), F.max_by("Sum", attempt_key()).alias("amount_due"),
        F.max("_open").alias("pending"), F.max("_paid").alias("_paid")).filter(~F.col("_paid"))
    customers = src.order_sites.select(F.col("ID").alias("OrderID"), "CustomerID")
    return due.join(customers, "OrderID", "left").select(
        "OrderID", "CustomerID", "attempts", "first_attempt", "last_attempt", "amount_due", "pending")
