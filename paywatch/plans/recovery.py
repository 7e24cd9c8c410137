"""Orders that were lost or late: renewals paid after retries, and good
customers turned away by fraud rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import CAPTURE_FULL, DEFAULT_CONFIG, FunnelConfig
from paywatch.functions.columns import attempt_key, countable, rate
from paywatch.operators.attempts import reconciled_attempts
from paywatch.operators.purchases import classified_receipts, first_attempt_subscriptions
from paywatch.operators.sequence import running_before
from paywatch.sources.tables import PaymentSources

CURVE_DAYS = 30


def renewal_recovery_curve(src: PaymentSources, days: int = CURVE_DAYS, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per week of first charges, the share of renewals paid at most 0 to
    ``days`` days after their first charge.  A point is only given once the
    ledger covers it for the whole week."""
    firsts = first_attempt_subscriptions(src.recurring)
    ledger = src.ledger.join(firsts, src.ledger["OrderID"] == firsts["RecurringOrderId"], "left_semi")
    charges = classified_receipts(ledger, src.gateway, src.order_sites, None, cfg=cfg).filter(
        (F.col("order_type") == "SUB") & (F.col("sub_type") == CAPTURE_FULL))
    ok = F.col("succeeded").eqNullSafe(True)
    orders = charges.groupBy("OrderID").agg(
        F.min("txn_date").alias("start"), F.min(F.when(ok, F.col("txn_date"))).alias("paid"), F.max(countable()).alias("_counts")).filter("_counts")
    lags = orders.groupBy(F.trunc("start", "week").alias("week"), F.datediff("paid", "start").alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    known = src.ledger.agg(F.to_date(F.max("TransactionTime"))).scalar()
    points = lags.withColumn("days_after", F.explode(F.sequence(F.lit(0), F.lit(days))))
    return (points.filter(F.date_add(F.date_add("week", 6), F.col("days_after")) <= known).groupBy("week", "days_after")
            .agg(F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("lag") <= F.col("days_after"), F.col("n"))), F.lit(0)).alias("paid"))
            .withColumn("rate", rate("paid", "orders")))


def good_customers_blocked(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders lost to a fraud block whose customer paid for other orders: when
    and for how much they were blocked first, and how many orders the customer
    paid before that and since."""
    rows = reconciled_attempts(src.ledger, src.gateway, funnel="try", dedupe=False, cfg=cfg)
    ok = F.col("succeeded").eqNullSafe(True)
    blocked = F.when((F.col("succeeded") == F.lit(False)) & F.col("fraud_flag"), attempt_key())
    orders = rows.groupBy("OrderID").agg(
        F.max(ok).alias("_ok"), F.min_by("TransactionTime", blocked).alias("blocked_at"), F.min_by("Sum", blocked).alias("amount"),
        F.min(F.when(ok & (F.col("TransactionType") == cfg.receipt_type), F.col("TransactionTime"))).alias("_paid_at"))
    lost = F.when(~F.col("_ok"), F.col("blocked_at"))
    owned = orders.withColumn("at", F.coalesce("_paid_at", lost)).filter(F.col("at").isNotNull()).join(
        src.order_sites.select(F.col("ID").alias("OrderID"), "CustomerID"), "OrderID").withColumn("_paid", F.col("_paid_at").isNotNull().cast("int"))
    # A block comes before a payment of the same moment, which so counts as later.
    counted = running_before(owned, ["CustomerID"], ["at", "_paid", "OrderID"], {"paid_before": ("sum", F.col("_paid"))}, ts="at", unit="day")
    payers = owned.groupBy("CustomerID").agg(F.sum("_paid").alias("_all")).filter("_all > 0")
    return counted.filter("_paid = 0").join(payers, "CustomerID").select(
        "OrderID", "CustomerID", "blocked_at", "amount", F.col("paid_before").cast("long").alias("paid_before"),
        (F.col("_all") - F.col("paid_before")).alias("paid_after"))
