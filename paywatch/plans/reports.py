"""The daily funnel report, the TRY deep dive, their backfills and timelines.

A single report date is a backfill of one date, so "the rows of a backfill
for one date equal that date's report" holds by construction.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.config import DEFAULT_CONFIG, STANDARD_PERIODS, FunnelConfig
from paywatch.functions.columns import rate
from paywatch.operators.attempts import attempts_since, reconciled_attempts
from paywatch.operators.periods import as_date, report_dates, reporting_periods
from paywatch.operators.purchases import range_starts, starts_frame
from paywatch.operators.rollups import day_counts, milestone_histogram, period_counts, wide_report
from paywatch.plans.funnels import deep_dive_order_flags, purchase_funnel_flags, try_funnel_flags
from paywatch.plans.monitoring import report_board
from paywatch.sources.history import (
    export_report_rows, finished_dates, overwrite_partitions, write_report_history, written,
)
from paywatch.sources.tables import REPORT_METRIC_COLUMNS, PaymentSources

DEEP_COLUMNS = [
    "SPL_Auth_Orders", "SPL_AO_Rate_Pct", "SPL_Combined_Auth_Rate_Pct", "SPL_Shipping_Orders",
    "SPL_Shipping_Success_Pct", "SPL_Shipping_Fraud_Fail_Pct", "SPL_Shipping_Payment_Fail_Pct",
    "PP_Auth_Orders", "PP_Auth_Rate_Pct", "PP_Shipping_Orders", "PP_Shipping_Success_Pct",
]


# What the funnels read of an attempt once it has met the gateway's reports.
_ATTEMPT_COLUMNS = [
    "txn_id", "OrderID", "TransactionTime", "TransactionType", "Sum", "succeeded", "fraud_flag", "pmt_method",
    "provider", "gw_sub_type", "gw_order_type", "gw_route",
]


def _shared_attempts(src: PaymentSources, since, cfg: FunnelConfig) -> DataFrame:
    """Attempts from ``since`` on with their gateway reports, written once:
    all funnels of a report read them there, each only its own columns, and
    the gateway's history is joined once."""
    rows = reconciled_attempts(attempts_since(src.ledger, since), src.gateway, funnel="try", dedupe=False, cfg=cfg)
    return written(rows.select(*_ATTEMPT_COLUMNS), "attempts")


def order_flags(src: PaymentSources, first, last, cfg: FunnelConfig = DEFAULT_CONFIG,
                by: Column | None = None) -> DataFrame:
    """Flags of all four funnels in the long layout, for the report dates
    first..last, from one join with the gateway's reports.  ``by`` is an
    expression over attempts whose values take the method's place."""
    ranges = range_starts(first, last)
    bounds = (min(r[1] for r in ranges), max(r[2] for r in ranges))
    shared = _shared_attempts(src, bounds[0], cfg)
    if by is not None:
        shared = shared.withColumn("_by", by)
    group = "pmt_method" if by is None else "_by"
    starts = starts_frame(src.ledger.sparkSession, first, last)
    return try_funnel_flags(src, cfg=cfg, reconciled=shared, since=bounds[0], by=group).unionByName(
        purchase_funnel_flags(src, starts, bounds=bounds, cfg=cfg, reconciled=shared, by=group))


def funnel_period_counts(src: PaymentSources, first, last, cfg: FunnelConfig = DEFAULT_CONFIG, funnel: str | None = None):
    """(periods, counts): the reporting periods of every report date in
    first..last and the long rows/attempts/successes per report date,
    period, funnel and method.  With ``funnel`` only what that funnel needs is
    computed."""
    spark = src.ledger.sparkSession
    periods = reporting_periods(report_dates(spark, first, last))
    ranges = range_starts(first, last)
    bounds = (min(r[1] for r in ranges), max(r[2] for r in ranges))
    since, starts = bounds[0], starts_frame(spark, first, last)
    if funnel in ("TryAuth", "TryShip"):
        flags = try_funnel_flags(src, cfg=cfg, since=since)
    elif funnel:
        flags = purchase_funnel_flags(src, starts, bounds=bounds, cfg=cfg)
    else:
        flags = order_flags(src, first, last, cfg)
    return periods, period_counts(milestone_histogram(flags), periods)


def report_backfill(src: PaymentSources, first, last, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily report for every report date first..last: report_date,
    Period and the 20 metric columns, four rows per date."""
    periods, counts = funnel_period_counts(src, first, last, cfg)
    keys = ["report_date", "period", "sort_order"]
    wide = wide_report(counts, periods.select(*keys), keys)
    return wide.select("report_date", F.col("period").alias("Period"), *REPORT_METRIC_COLUMNS, "sort_order")


def daily_funnel_report(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily report for one date: four rows, P4 first."""
    return (report_backfill(src, report_date, report_date, cfg)
            .orderBy(F.col("sort_order").desc()).drop("report_date", "sort_order"))


def single_funnel_rates(src: PaymentSources, report_date, funnel: str,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One funnel of the daily report: period, Total, Overall, CC, AP, PP for
    the periods where the funnel has order rows."""
    from paywatch.operators.rollups import funnel_rates

    _, counts = funnel_period_counts(src, report_date, report_date, cfg, funnel)
    return funnel_rates(counts, ["period", "sort_order"], funnel).orderBy(
        F.col("sort_order").desc()).drop("sort_order")


def _deep_sums():
    s = {}
    for c in ["spl_auth_row", "spl_ao_attempt", "spl_ao_success", "spl_pass", "spl_ship_row",
              "pp_auth_row", "pp_auth_attempt", "pp_auth_success", "pp_ship_row", "pp_ship_attempt",
              "pp_ship_success"]:
        s[c] = F.col(c)
    att, ok, fr = F.col("spl_ship_attempt") == 1, F.col("spl_ship_success") == 1, F.col("spl_ship_fraud") == 1
    s["spl_ship_orders"] = F.col("spl_ship_attempt")
    s["spl_ship_ok"] = F.when(att & ok, 1).otherwise(0)
    s["spl_ship_fraud_fail"] = F.when(att & ~ok & fr, 1).otherwise(0)
    s["spl_ship_pay_fail"] = F.when(att & ~ok & ~fr, 1).otherwise(0)
    return s


def deep_dive_day_sums(src: PaymentSources, day_col: str = "first_date_local",
                       cfg: FunnelConfig = DEFAULT_CONFIG, since=None) -> DataFrame:
    """Per order-start day, counts of orders for every deep-dive part."""
    f = deep_dive_order_flags(src, day_col, cfg, since)
    return f.groupBy("day").agg(*[F.sum(c).cast("long").alias(n) for n, c in _deep_sums().items()])


def deep_dive_columns(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The 11 deep-dive metric columns from summed counts; a part with no
    order rows gives NULL counts and rates."""
    def part(row_col, value):
        return F.when(F.col(row_col) > 0, value)

    c = F.col
    return sums.select(
        *keys,
        part("spl_auth_row", c("spl_ao_attempt")).alias("SPL_Auth_Orders"),
        part("spl_auth_row", rate("spl_ao_success", "spl_ao_attempt")).alias("SPL_AO_Rate_Pct"),
        part("spl_auth_row", rate("spl_pass", "spl_ao_attempt")).alias("SPL_Combined_Auth_Rate_Pct"),
        part("spl_ship_row", c("spl_ship_orders")).alias("SPL_Shipping_Orders"),
        part("spl_ship_row", rate("spl_ship_ok", "spl_ship_orders")).alias("SPL_Shipping_Success_Pct"),
        part("spl_ship_row", rate("spl_ship_fraud_fail", "spl_ship_orders")).alias("SPL_Shipping_Fraud_Fail_Pct"),
        part("spl_ship_row", rate("spl_ship_pay_fail", "spl_ship_orders")).alias("SPL_Shipping_Payment_Fail_Pct"),
        part("pp_auth_row", c("pp_auth_attempt")).alias("PP_Auth_Orders"),
        part("pp_auth_row", rate("pp_auth_success", "pp_auth_attempt")).alias("PP_Auth_Rate_Pct"),
        part("pp_ship_row", c("pp_ship_attempt")).alias("PP_Shipping_Orders"),
        part("pp_ship_row", rate("pp_ship_success", "pp_ship_attempt")).alias("PP_Shipping_Success_Pct"),
    )


def deep_dive_period_sums(src: PaymentSources, first, last, cfg: FunnelConfig = DEFAULT_CONFIG):
    """(periods, sums): deep-dive periods of every report date first..last
    and the summed order counts of each part per report date and period."""
    spark = src.ledger.sparkSession
    periods = reporting_periods(report_dates(spark, first, last), variant="deep")
    # Days are those of the report zone, so an order of the first day may have
    # begun the day before by the ledger's clock.
    since = range_starts(first, last)[0][0] - _dt.timedelta(days=1)
    days = deep_dive_day_sums(src, cfg=cfg, since=since)
    j = days.join(F.broadcast(periods), days["day"].between(periods["d_start"], periods["d_end"]))
    names = list(_deep_sums())
    sums = j.groupBy("report_date", "period", "sort_order").agg(*[F.sum(n).alias(n) for n in names])
    return periods, sums


def deep_dive_backfill(src: PaymentSources, first, last, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The TRY deep dive for every report date first..last, four rows per
    date: report_date, Period and the 11 metric columns."""
    periods, sums = deep_dive_period_sums(src, first, last, cfg)
    keys = ["report_date", "period", "sort_order"]
    wide = deep_dive_columns(sums, keys)
    out = periods.select(*keys).join(wide, keys, "left")
    return out.select("report_date", F.col("period").alias("Period"), *DEEP_COLUMNS, "sort_order")


def try_deep_dive_report(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The on-demand TRY deep dive for one date: four rows, P4 first."""
    return (deep_dive_backfill(src, report_date, report_date, cfg)
            .orderBy(F.col("sort_order").desc()).drop("report_date", "sort_order"))


def try_deep_dive_timeline(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deep-dive metrics with each local order-start day as its own period,
    for days on which some part has orders."""
    days = deep_dive_day_sums(src, cfg=cfg)
    out = deep_dive_columns(days, ["day"])
    return out.filter(F.coalesce(*[F.col(c) for c in DEEP_COLUMNS if c.endswith("Orders")]).isNotNull())


def daily_funnel_timeline(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per order-start day, funnel and method (or Overall): orders,
    successes and rate, with BUY/SUB read from the whole ledger."""
    flags = try_funnel_flags(src, cfg=cfg).unionByName(purchase_funnel_flags(src, None, cfg=cfg))
    counts = day_counts(milestone_histogram(flags))
    return counts.select("day", "funnel", "method", F.col("attempts").alias("orders"), "successes",
                         rate("successes", "attempts").alias("rate"))


def run_history_backfill(src: PaymentSources, first, last, path: str, deep: bool = False, resume: bool = True,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> list[_dt.date]:
    """Compute the daily report (or the deep dive) for first..last in one job
    and upsert it into the history table at ``path``.

    Each date replaces its own partition, so a rerun never duplicates rows;
    with ``resume`` dates already in the table are left alone.  Returns the
    dates written.
    """
    spark = src.ledger.sparkSession
    done = finished_dates(spark, path) if resume else set()
    a, b = as_date(first), as_date(last)
    days = [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]
    open_days = [d for d in days if d not in done]
    if open_days:
        job = deep_dive_backfill if deep else report_backfill
        reports = job(src, open_days[0], open_days[-1], cfg).drop("sort_order")
        write_report_history(reports.filter(F.col("report_date").isin(open_days)), path)
    return open_days


class IncompleteReport(ValueError):
    """A report that lacks one of its four periods."""


def publish_report(report: DataFrame, report_date, history_path: str, export_path: str | None = None) -> str:
    """Publish one day's report rows: replace that date in the history table
    at ``history_path`` and in the exports below ``export_path``, if given.
    Returns the rows, P4 first, as a JSON array of objects keyed by column
    name.  A report that lacks a period is not published at all."""
    spark, day = report.sparkSession, as_date(report_date)
    rows = report.orderBy(F.col("Period").desc()).take(len(STANDARD_PERIODS) + 1)
    missing = set(STANDARD_PERIODS) - {r["Period"] for r in rows}
    if missing:
        raise IncompleteReport(f"report for {day} lacks {sorted(missing)}")
    fixed = spark.createDataFrame(rows, report.schema)
    exported = export_report_rows(fixed.orderBy(F.col("Period").desc()))
    write_report_history(fixed.select(F.lit(day).alias("report_date"), "*"), history_path)
    if export_path:
        text = spark.createDataFrame([(exported, day)], "value string, report_date date")
        overwrite_partitions(text, export_path, "report_date", "text")
    return exported


def publish_daily_report(src: PaymentSources, report_date, history_path: str,
                         cfg: FunnelConfig = DEFAULT_CONFIG, export_path: str | None = None) -> str:
    """Compute the daily report for ``report_date`` and publish it (see
    ``publish_report``)."""
    return publish_report(daily_funnel_report(src, report_date, cfg), report_date, history_path, export_path)


def report_date_at(run_time: _dt.datetime, cfg: FunnelConfig = DEFAULT_CONFIG) -> _dt.date:
    """The report date of a run at the instant ``run_time``: the day before
    its calendar day in the report zone.  A time without zone is UTC."""
    instant = run_time if run_time.tzinfo else run_time.replace(tzinfo=_dt.timezone.utc)
    return instant.astimezone(ZoneInfo(cfg.report_zone)).date() - _dt.timedelta(days=1)


def run_daily_report(src: PaymentSources, run_time: _dt.datetime, history_path: str, export_path: str | None = None,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scheduled run: publish the report of the day before ``run_time``
    and return its board of rates and alerts (``monitoring.report_board``),
    read from the history.  A second run on the same day replaces the first."""
    day = report_date_at(run_time, cfg)
    publish_daily_report(src, day, history_path, cfg, export_path)
    history = src.ledger.sparkSession.read.parquet(history_path)
    return report_board(history.filter(F.col("report_date") == F.lit(day)), cfg)
