"""The TRY deep dive for the dates on which the daily report shows a drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import DEFAULT_CONFIG, P3_DEEP, P3_LAST_7D, P4_YESTERDAY, FunnelConfig
from paywatch.functions.columns import rate
from paywatch.operators.rollups import OVERALL
from paywatch.plans.monitoring import delta_pp, level
from paywatch.plans.reports import DEEP_COLUMNS, deep_dive_backfill, funnel_period_counts
from paywatch.sources.history import written
from paywatch.sources.tables import PaymentSources


def _rates_and_orders() -> list[tuple[str, str]]:
    """Each percentage of the deep dive with the order count of its part."""
    pairs, orders = [], ""
    for column in DEEP_COLUMNS:
        if column.endswith("_Orders"):
            orders = column
        else:
            pairs.append((column, orders))
    return pairs


def flagged_dates(src: PaymentSources, first, last, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report dates whose overall TRY authorization or shipping rate fell by
    enough for an alert, with both levels."""
    _, counts = funnel_period_counts(src, first, last, cfg, "TryAuth")
    overall = counts.filter(F.col("method") == OVERALL).withColumn("rate", rate("successes", "attempts"))

    def in_period(period):
        return F.max(F.when(F.col("period") == period, F.col("rate")))

    levels = overall.groupBy("report_date", "funnel").agg(
        in_period(P4_YESTERDAY).alias("yesterday"), in_period(P3_LAST_7D).alias("last_7d")).withColumn("level", level(delta_pp(), cfg))

    def of(funnel):
        return F.max(F.when(F.col("funnel") == funnel, F.col("level")))

    dates = levels.groupBy("report_date").agg(of("TryAuth").alias("auth_level"), of("TryShip").alias("ship_level"))
    return dates.filter(F.col("auth_level").isin("yellow", "red") | F.col("ship_level").isin("yellow", "red"))


def try_drop_deep_dive(src: PaymentSources, first, last, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each flagged date of first..last, every percentage of the deep dive
    yesterday against the last seven days, to tell fraud rules from declines.
    The deep dive only runs from the first to the last flagged date."""
    flagged = written(flagged_dates(src, first, last, cfg), "flagged-dates")
    start, end = flagged.agg(F.min("report_date"), F.max("report_date")).first()
    deep = deep_dive_backfill(src, start or first, end or first, cfg).join(flagged, "report_date")

    def in_period(column, period):
        return F.max(F.when(F.col("Period") == period, F.col(column)))

    rows = deep.groupBy("report_date", "auth_level", "ship_level").agg(F.array(*[
        F.struct(F.lit(metric).alias("metric"), in_period(orders, P4_YESTERDAY).alias("orders_yesterday"),
                 in_period(metric, P4_YESTERDAY).alias("yesterday"), in_period(metric, P3_DEEP).alias("last_7d"))
        for metric, orders in _rates_and_orders()]).alias("_rows"))
    return rows.select("report_date", "auth_level", "ship_level", F.inline("_rows")).withColumn("delta_pp", delta_pp())
