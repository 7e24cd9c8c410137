"""Where a funnel's orders and its drops sit: by payment method, gateway
route and country.

An order's flags are kept per (method, route) of the attempts behind them.
Orders are then counted per start day and cell, and only these counts meet
the reporting periods, as in the daily report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.config import DEFAULT_CONFIG, P3_LAST_7D, P4_YESTERDAY, FunnelConfig
from paywatch.functions.columns import country, rate
from paywatch.operators.periods import report_dates, reporting_periods, tag_periods
from paywatch.plans.reports import order_flags
from paywatch.sources.tables import PaymentSources

ALL = "(all)"
NO_REPORT = "(none)"
SEVERAL = "(several)"


def order_cells(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per funnel, order, method and route of the attempts behind the order's
    flags: the order's start day, and whether there was an attempt and a
    success."""
    route = F.coalesce("gw_route", F.lit(NO_REPORT))
    flags = order_flags(src, report_date, report_date, cfg, by=F.concat_ws("\n", "pmt_method", route))
    cell = F.split("pmt_method", "\n", 2)
    return flags.select(
        "funnel", "OrderID", "day", cell[0].alias("method"), cell[1].alias("route"),
        F.col("att_d").isNotNull().cast("int").alias("attempt"), F.col("ok_d").isNotNull().cast("int").alias("success"))


def _with_country(orders: DataFrame, order_sites: DataFrame) -> DataFrame:
    sites = order_sites.select(F.col("ID").alias("OrderID"), "CountryCode")
    return orders.join(sites, "OrderID", "left").withColumn("country", country()).drop("CountryCode")


def _periods(src: PaymentSources, report_date) -> DataFrame:
    return reporting_periods(report_dates(src.ledger.sparkSession, report_date, report_date))


def funnel_cube(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders, successes and rate per funnel and period for every combination
    of method, route and country, each of them also as '(all)'.  An order
    that used several methods or routes counts in each of their cells, and
    once where they are taken together."""
    def either(column):
        return F.explode(F.array(F.col(column), F.lit(ALL)))

    def any_of(column):
        return F.explode(F.array_distinct(F.array_append(f"cells.{column}", F.lit(ALL)))).alias(column)

    def inside(cell):
        return F.col("method").isin(ALL, cell["method"]) & F.col("route").isin(ALL, cell["route"])

    # An order has few cells. They stay together in one row until orders are counted, so no task holds a group for
    # each order and combination.
    order = Window.partitionBy("OrderID", "funnel", "day").orderBy("method", "route")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    orders = order_cells(src, report_date, cfg).repartition("OrderID").select(
        "funnel", "OrderID", "day", F.collect_list(F.struct("method", "route", "attempt", "success")).over(whole).alias("cells"),
        F.row_number().over(order).alias("n")).filter("n = 1")
    combined = (_with_country(orders, src.order_sites).select("*", any_of("method")).select("*", any_of("route"))
                .withColumn("cells", F.filter("cells", inside)).filter(F.size("cells") > 0))
    attempt, success = F.array_max("cells.attempt"), F.array_max("cells.success")
    counts = (combined.groupBy("funnel", "day", "method", "route", "country")
              .agg(F.sum(attempt).alias("orders"), F.sum(attempt * success).alias("successes")))
    tagged = tag_periods(counts.withColumn("country", either("country")), _periods(src, report_date), "day")
    return (tagged.groupBy("funnel", "period", "method", "route", "country")
            .agg(F.sum("orders").alias("orders"), F.sum("successes").alias("successes"))
            .withColumn("rate", rate("successes", "orders")))


def rate_drop_attribution(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each method, route and country contributed to a funnel's change
    from the last seven days to yesterday, in percentage points.

    ``rate_pp`` is the change of the segment's own rate at its share of
    yesterday's orders; ``mix_pp`` is the change of its share, at the distance
    of its earlier rate from the funnel's.  Per funnel and dimension both add
    up to the funnel's change.  Funnels without orders in one of the two
    periods have no rows.
    """
    def one(column):
        return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(F.lit(SEVERAL)).alias(column)

    orders = order_cells(src, report_date, cfg).groupBy("funnel", "OrderID", "day").agg(
        F.max("attempt").alias("attempt"), F.max("success").alias("success"), one("method"), one("route"))
    counts = (_with_country(orders.filter("attempt = 1"), src.order_sites)
              .groupBy("funnel", "day", "method", "route", "country")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("success").alias("successes")))
    tagged = tag_periods(counts, _periods(src, report_date).filter(F.col("period").isin(P4_YESTERDAY, P3_LAST_7D)), "day")
    segments = tagged.select("funnel", "period", "orders", "successes", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in ("method", "route", "country")])))

    def in_period(column, period):
        return F.coalesce(F.sum(F.when(F.col("period") == period, F.col(column))), F.lit(0))

    sides = segments.groupBy("funnel", "dimension", "segment").agg(
        in_period("orders", P4_YESTERDAY).alias("orders_yesterday"), in_period("successes", P4_YESTERDAY).alias("successes_yesterday"),
        in_period("orders", P3_LAST_7D).alias("orders_last_7d"), in_period("successes", P3_LAST_7D).alias("successes_last_7d"))

    funnel = Window.partitionBy("funnel", "dimension")

    def percent(successes, orders):
        return F.try_divide(F.lit(100.0) * successes, orders)

    share, own, whole = {}, {}, {}
    for side in ("yesterday", "last_7d"):
        n, ok = F.col(f"orders_{side}"), F.col(f"successes_{side}")
        total = F.sum(n).over(funnel)
        share[side], whole[side] = F.try_divide(n.cast("double"), total), percent(F.sum(ok).over(funnel), total)
        own[side] = percent(ok, n)
    before = F.coalesce(own["last_7d"], whole["last_7d"])
    rate_pp = F.when(F.col("orders_yesterday") == 0, F.lit(0.0)).otherwise(share["yesterday"] * (own["yesterday"] - before))
    mix_pp = (share["yesterday"] - share["last_7d"]) * (before - whole["last_7d"])
    # Without orders in one of the periods a funnel has no share there, and so no effect.
    return sides.withColumns({"rate_pp": F.round(rate_pp, 6), "mix_pp": F.round(mix_pp, 6)}).filter(F.col("mix_pp").isNotNull())
