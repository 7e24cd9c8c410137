"""Authorization success per gateway route and hour, to catch a failing route
within the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.config import DEFAULT_CONFIG, FunnelConfig
from paywatch.functions.columns import micros, reconciled_outcome, start_of
from paywatch.operators.attempts import with_reports
from paywatch.sources.tables import PaymentSources

BASE_HOURS = 24
ALERT_Z = -3.0
_HOUR = 3_600_000_000


def route_hours(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Authorizations and successes per route and hour.  An attempt counts
    once on each route that reported it, with success if any of that route's
    reports means success; attempts without a report are on route '(none)'."""
    auths = src.ledger.filter((F.col("TransactionType") == cfg.auth_type) & (F.col("Sum") > 0))
    reported = with_reports(auths, src.gateway, ("Succeeded", "GatewayType"))
    # Replayed ledger rows and repeated reports fall together here.
    attempts = reported.groupBy("txn_id", F.coalesce("gw_route", F.lit("(none)")).alias("route"), start_of("hour").alias("hour")).agg(
        F.max(reconciled_outcome().eqNullSafe(True).cast("int")).alias("ok"))
    return attempts.groupBy("route", "hour").agg(F.count(F.lit(1)).alias("attempts"), F.sum("ok").alias("successes"))


def route_outage_alerts(hours: DataFrame, base_hours: int = BASE_HOURS, alert_z: float = ALERT_Z) -> DataFrame:
    """Each hour of a route (``route_hours``) against the ``base_hours`` before
    it: a two-sample test of proportions.  An alert is a rate at least
    ``-alert_z`` standard errors below the route's own recent rate.  Only
    earlier hours are looked at, so later attempts never change a row."""
    at = micros("hour")
    before = Window.partitionBy("route").orderBy(at).rangeBetween(-base_hours * _HOUR, -1)
    rows = hours.withColumns({"base_attempts": F.coalesce(F.sum("attempts").over(before), F.lit(0)),
                              "base_successes": F.coalesce(F.sum("successes").over(before), F.lit(0))})
    n, m = F.col("attempts").cast("double"), F.col("base_attempts").cast("double")
    both = F.try_divide(F.col("successes") + F.col("base_successes"), n + m)
    spread = F.sqrt(both * (1 - both) * (1 / n + F.try_divide(F.lit(1.0), m)))
    z = F.try_divide(F.col("successes") / n - F.try_divide(F.col("base_successes"), m), spread)
    return rows.select(
        "route", "hour", "attempts", "successes", (100 * F.col("successes") / n).alias("rate"), "base_attempts", "base_successes",
        F.try_divide(100 * F.col("base_successes"), m).alias("base_rate"), F.round(z, 4).alias("z"),
    ).withColumn("alert", F.coalesce(F.col("z") <= alert_z, F.lit(False)))
