"""From order-level flags to funnel rates per period.

Flags arrive at (order, payment method) grain in a long layout:
``range_start, funnel, OrderID, pmt_method, day, row_d, att_d, ok_d`` where
``day`` dates the order and the three milestones are the first dates on
which the order had a flag row, an attempt and a success (``ALWAYS`` when the
funnel has no date cut; NULL when never).  Each order has a single ``day``,
so orders are first counted per day and milestone (a tiny histogram) and only
that histogram meets the periods: the range join never sees order rows.

Per method, rows/attempts/successes count (order, method) flag rows; for
``Overall`` each order counts once across methods, and a success needs the
attempt too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import FUNNELS, METRIC_CODES
from paywatch.functions.columns import rate
from paywatch.operators.periods import ALWAYS, range_start

OVERALL = "Overall"


def milestone(cond) -> F.Column:
    """ALWAYS when ``cond`` holds, else NULL: a flag with no date cut."""
    return F.when(cond, F.lit(ALWAYS))


def milestone_histogram(flags: DataFrame) -> DataFrame:
    """Count flag rows per (range_start, funnel, day, method, milestones),
    with the order-level ``Overall`` rows alongside the per-method ones.

    Each order is visited once: its (at most a few) method rows are gathered
    into one row, which then yields the per-method entries and the Overall
    entry together.
    """
    m = F.struct(F.col("pmt_method").alias("method"), "row_d", "att_d", "ok_d")
    orders = flags.groupBy("range_start", "funnel", "OrderID", "day").agg(
        F.collect_list(m).alias("_methods"),
        F.min("row_d").alias("_row"), F.min("att_d").alias("_att"), F.min("ok_d").alias("_ok"))
    both = F.when(F.col("_att").isNotNull() & F.col("_ok").isNotNull(), F.greatest("_att", "_ok"))
    overall = F.struct(F.lit(OVERALL).alias("method"), F.col("_row").alias("row_d"), F.col("_att").alias("att_d"),
                       both.alias("ok_d"))
    entries = orders.select("range_start", "funnel", "day",
                            F.inline(F.concat("_methods", F.array(overall))))
    return entries.groupBy("range_start", "funnel", "day", "method", "row_d", "att_d", "ok_d").count()


def period_counts(hist: DataFrame, periods: DataFrame, key_is_report_date: bool = False) -> DataFrame:
    """rows / attempts / successes per report date, period, funnel and method,
    for the groups that have at least one flag row by the report date.

    ``range_start`` of the histogram names the snapshot a row belongs to: the
    report's range start, NULL for any report, or (``key_is_report_date``)
    the report date itself."""
    key = F.col("report_date") if key_is_report_date else range_start(F.col("report_date"))
    p = periods.withColumn("_start", key)
    j = hist.join(
        F.broadcast(p),
        (hist["range_start"].isNull() | (hist["range_start"] == p["_start"]))
        & hist["day"].between(p["d_start"], p["d_end"]))
    d = F.col("report_date")

    def upto(c):
        return F.coalesce(F.sum(F.when(F.col(c) <= d, F.col("count"))), F.lit(0)).cast("long")

    return (j.groupBy("report_date", "period", "sort_order", "funnel", "method")
            .agg(upto("row_d").alias("rows"), upto("att_d").alias("attempts"), upto("ok_d").alias("successes"))
            .filter(F.col("rows") > 0))


def day_counts(hist: DataFrame) -> DataFrame:
    """rows / attempts / successes per day, funnel and method, no date cut."""
    def total(c):
        return F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("count"))), F.lit(0)).cast("long")

    return (hist.groupBy("day", "funnel", "method")
            .agg(total("row_d").alias("rows"), total("att_d").alias("attempts"), total("ok_d").alias("successes"))
            .filter(F.col("rows") > 0))


def funnel_rates(counts: DataFrame, keys: list[str], funnel: str) -> DataFrame:
    """One funnel's Total, Overall, CC, AP, PP per ``keys`` group."""
    c = counts.filter(F.col("funnel") == funnel)
    cols = [F.max(F.when(F.col("method") == OVERALL, F.col("attempts"))).alias("Total")]
    for code, method in METRIC_CODES:
        m = F.col("method") == method
        cols.append(rate(F.max(F.when(m, F.col("successes"))), F.max(F.when(m, F.col("attempts")))).alias(code))
    return c.groupBy(*keys).agg(*cols)


def wide_report(counts: DataFrame, spine: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot long period counts to the 21-column report layout on ``spine``
    (every period of every report date, empty funnels giving NULLs)."""
    cols = []
    for funnel in FUNNELS:
        f = F.col("funnel") == funnel
        cols.append(F.max(F.when(f & (F.col("method") == OVERALL), F.col("attempts"))).alias(f"{funnel}_Total"))
        for code, method in METRIC_CODES:
            m = f & (F.col("method") == method)
            cols.append(rate(F.max(F.when(m, F.col("successes"))),
                             F.max(F.when(m, F.col("attempts")))).alias(f"{funnel}_{code}"))
    wide = counts.groupBy(*keys).agg(*cols)
    return spine.join(wide, keys, "left")
