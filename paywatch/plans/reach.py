"""How many orders and customers tried to pay over any range of days, from
small stored summaries instead of the ledger.

A day's summary holds sketches, which can be merged: someone who pays on
several days of a range counts once.  Late rows only touch the summaries of
the days on which they happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import DEFAULT_CONFIG, FunnelConfig
from paywatch.functions.columns import payment_method, wall_clock
from paywatch.operators.attempts import distinct_attempts, eligible
from paywatch.operators.periods import reporting_periods
from paywatch.operators.rollups import OVERALL
from paywatch.sources.history import overwrite_partitions
from paywatch.sources.tables import PaymentSources

# 4096 registers: distinct counts with a standard error of 1.6%.
COUNT_PRECISION = 12
# Quantiles with a rank error of about 0.4%.
QUANTILE_PRECISION = 800


def day_summaries(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and payment method: number of eligible attempts, and sketches
    of their orders, of these orders' customers and of the amounts."""
    rows = eligible(src.ledger, "try", cfg).select(
        "txn_id", "OrderID", F.col("Sum").cast("double").alias("amount"), F.to_date("TransactionTime").alias("day"),
        payment_method().alias("method"))
    amounts = distinct_attempts(rows).groupBy("day", "method").agg(
        F.count(F.lit(1)).alias("attempts"), F.kll_sketch_agg_double("amount", QUANTILE_PRECISION).alias("amounts"))
    customers = src.order_sites.select(F.col("ID").alias("OrderID"), "CustomerID")
    payers = rows.select("day", "method", "OrderID").distinct().join(customers, "OrderID", "left").groupBy("day", "method").agg(
        F.hll_sketch_agg("OrderID", COUNT_PRECISION).alias("orders"), F.hll_sketch_agg("CustomerID", COUNT_PRECISION).alias("customers"))
    return amounts.join(payers, ["day", "method"])


def update_day_summaries(src: PaymentSources, path: str, loaded_since=None, cfg: FunnelConfig = DEFAULT_CONFIG) -> int:
    """Bring the summaries at ``path`` (partitioned by day) up to date with
    the ledger rows loaded from ``loaded_since`` on, or with all rows.  Only
    the days on which such rows happened are computed again.  Returns their
    number."""
    ledger, day = src.ledger, F.to_date("TransactionTime")
    if loaded_since is not None:
        days = [r[0] for r in ledger.filter(F.col("LoadedAt") >= wall_clock(loaded_since)).select(day).distinct().collect()]
        ledger = ledger.filter(day.isin(days))
        if not days:
            return 0
    summaries = day_summaries(PaymentSources(ledger, src.gateway, src.order_sites, src.recurring), cfg)
    overwrite_partitions(summaries.repartition("day"), path, "day")
    return len(days) if loaded_since is not None else ledger.select(day).distinct().count()


def reach(summaries: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Attempts, approximate orders and customers, and median amount per
    method (and over all) for each of ``ranges`` (``keys``, d_start, d_end),
    from day summaries alone."""
    days = summaries.withColumn("method", F.explode(F.array("method", F.lit(OVERALL))))
    inside = days.join(F.broadcast(ranges), F.col("day").between(F.col("d_start"), F.col("d_end")))

    def estimate(sketches):
        return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("long")

    return inside.groupBy(*keys, "method").agg(
        F.sum("attempts").alias("attempts"), estimate("orders").alias("approx_orders"), estimate("customers").alias("approx_customers"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("amounts"), F.lit(0.5)).alias("median_amount"))


def period_reach(summaries: DataFrame, dates: DataFrame) -> DataFrame:
    """``reach`` for the four comparison periods of each of ``dates``
    (report_date)."""
    return reach(summaries, reporting_periods(dates), ["report_date", "period"])
