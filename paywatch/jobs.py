"""Runnable jobs: each takes a SparkSession and the folder holding the
Parquet tables and returns the job's result as a DataFrame.

Parameters default to the values a scheduled run uses for the bundled
history: report date 2024-03-14 and backfill range 2024-02-01..2024-03-31.
Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.operators.periods import as_date, report_dates
from paywatch.plans import attribution, drop_deep_dive, lost_reports, outages, reach, recovery, unsettled
from paywatch.plans import diagnostics as diag
from paywatch.plans import inspection as ins
from paywatch.plans import monitoring as mon
from paywatch.plans import reports as rep
from paywatch.sources.history import scratch_path
from paywatch.sources.order_starts import load_order_starts, read_order_starts
from paywatch.sources.publication_log import log_publications
from paywatch.sources.tables import PaymentSources, read_table

REPORT_DATE = "2024-03-14"
FIRST_DATE = "2024-02-01"
LAST_DATE = "2024-03-31"
# Half past midnight of 2024-03-15 in the report zone.
RUN_TIME = dt.datetime(2024, 3, 14, 22, 30, tzinfo=dt.timezone.utc)


def _src(spark: SparkSession, base: str) -> PaymentSources:
    return PaymentSources.from_parquet(spark, base)


def _published(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "published_reports")


# Reports -------------------------------------------------------------------

def daily_funnel_report(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    """Publish the report into a history table and as JSON; returns its four
    rows as read back from the history, P4 first."""
    root = scratch_path(spark, "daily_report")
    rep.publish_daily_report(_src(spark, base), report_date, f"{root}/history", export_path=f"{root}/export")
    return spark.read.parquet(f"{root}/history").drop("report_date").orderBy(F.col("Period").desc())


def try_deep_dive_report(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return rep.try_deep_dive_report(_src(spark, base), report_date)


def report_backfill(spark: SparkSession, base: str, first=FIRST_DATE, last=LAST_DATE) -> DataFrame:
    return _history(spark, base, first, last, deep=False)


def deep_dive_backfill(spark: SparkSession, base: str, first=FIRST_DATE, last=LAST_DATE) -> DataFrame:
    return _history(spark, base, first, last, deep=True)


def _history(spark: SparkSession, base: str, first, last, deep: bool) -> DataFrame:
    """Write the reports of first..last into a history table and read it back."""
    path = scratch_path(spark, "report_history")
    rep.run_history_backfill(_src(spark, base), first, last, path, deep=deep)
    history = spark.read.parquet(path)
    return history.select("report_date", *[c for c in history.columns if c != "report_date"])


def daily_report_run(spark: SparkSession, base: str, run_time=RUN_TIME) -> DataFrame:
    """The scheduled run at the instant ``run_time``: bring the order-start
    table up to date, publish yesterday's report into the history and as JSON,
    and return the board of rates and alerts."""
    root = scratch_path(spark, "daily_run")
    src = _src(spark, base)
    load_order_starts(src.ledger, f"{root}/order_starts", f"{root}/progress", unit="month")
    src = replace(src, order_starts=read_order_starts(spark, f"{root}/order_starts"))
    return rep.run_daily_report(src, run_time, f"{root}/history", f"{root}/export")


def daily_funnel_timeline(spark: SparkSession, base: str) -> DataFrame:
    return rep.daily_funnel_timeline(_src(spark, base))


def try_deep_dive_timeline(spark: SparkSession, base: str) -> DataFrame:
    return rep.try_deep_dive_timeline(_src(spark, base))


def report_as_loaded(spark: SparkSession, base: str, report_date=REPORT_DATE, cutoff=None) -> DataFrame:
    if cutoff is None:
        cutoff = dt.datetime.combine(as_date(report_date) + dt.timedelta(days=1), dt.time(6, 0))
    return rep.daily_funnel_report(_src(spark, base).as_loaded(cutoff), report_date)


def try_auth_rates(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.funnel_rates_for(_src(spark, base), report_date, "TryAuth")


def try_shipping_rates(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.funnel_rates_for(_src(spark, base), report_date, "TryShip")


def buy_rates(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.funnel_rates_for(_src(spark, base), report_date, "Buy")


def sub_rates(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.funnel_rates_for(_src(spark, base), report_date, "Sub")


def gateway_auth_split(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.gateway_auth_split(_src(spark, base), report_date)


def gateway_shipping_failures(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.gateway_shipping_failures(_src(spark, base), report_date)


def paypal_auth_rates(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.paypal_auth_rates(_src(spark, base), report_date)


def paypal_shipping_rates(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.paypal_shipping_rates(_src(spark, base), report_date)


# Pipeline steps --------------------------------------------------------------

def scan_sources(spark: SparkSession, base: str) -> DataFrame:
    return diag.scan_sources({n: read_table(spark, base, n) for n in diag.SOURCE_TABLES})


def reporting_periods(spark: SparkSession, base: str, variant: str = "daily") -> DataFrame:
    return ins.periods_of_published_runs(_published(spark, base), variant)


def tag_periods(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.tag_try_periods(_src(spark, base), report_date)


def eligible_transactions(spark: SparkSession, base: str, funnel: str = "try") -> DataFrame:
    return ins.eligible_transactions(_src(spark, base), funnel)


def reconcile_outcome(spark: SparkSession, base: str) -> DataFrame:
    return ins.reconcile_outcome(_src(spark, base))


def flag_fraud(spark: SparkSession, base: str) -> DataFrame:
    return ins.flag_fraud(_src(spark, base))


def classify_method(spark: SparkSession, base: str) -> DataFrame:
    return ins.classify_method(_src(spark, base))


def classify_try_stage(spark: SparkSession, base: str) -> DataFrame:
    return ins.classify_try_stage(_src(spark, base))


def classify_order_type(spark: SparkSession, base: str) -> DataFrame:
    return ins.classify_order_type(_src(spark, base))


def bound_receipts(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.bound_receipts(_src(spark, base), report_date)


def first_attempt_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return ins.first_attempt_subscription_orders(_src(spark, base))


def identify_try_orders(spark: SparkSession, base: str) -> DataFrame:
    return ins.identify_try_orders(_src(spark, base))


def order_first_date(spark: SparkSession, base: str) -> DataFrame:
    return ins.order_first_date(_src(spark, base))


def order_first_date_local(spark: SparkSession, base: str) -> DataFrame:
    return ins.order_first_date(_src(spark, base), local=True)


def detect_modified_auth(spark: SparkSession, base: str) -> DataFrame:
    return ins.detect_modified_auth(_src(spark, base))


def detect_followup_capture(spark: SparkSession, base: str) -> DataFrame:
    return ins.detect_followup_capture(_src(spark, base))


def detect_upsell_by_amount(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.detect_upsell_by_amount(_src(spark, base), report_date)


def detect_upsell_by_delay(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.detect_upsell_by_delay(_src(spark, base), report_date)


def auth_order_flags(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.auth_order_flags(_src(spark, base), report_date)


def shipping_order_flags(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.shipping_order_flags(_src(spark, base), report_date)


def purchase_order_flags(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.purchase_order_flags(_src(spark, base), report_date)


def dedup_across_methods(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return ins.dedup_across_methods(_src(spark, base), report_date)


# Report history and alerts ---------------------------------------------------

def report_history_load(spark: SparkSession, base: str) -> DataFrame:
    return mon.report_history_load(_published(spark, base))


def report_metrics_long(spark: SparkSession, base: str) -> DataFrame:
    return mon.report_metrics_long(_published(spark, base))


def missing_periods(spark: SparkSession, base: str) -> DataFrame:
    return mon.missing_periods(_published(spark, base))


def rate_deltas(spark: SparkSession, base: str) -> DataFrame:
    return mon.rate_deltas(_published(spark, base))


def alert_levels(spark: SparkSession, base: str) -> DataFrame:
    return mon.alert_levels(_published(spark, base))


def daily_alert_board(spark: SparkSession, base: str) -> DataFrame:
    return mon.daily_alert_board(_published(spark, base))


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    return mon.alert_episodes(mon.daily_alert_board(_published(spark, base)))


def report_publication_log(spark: SparkSession, base: str) -> DataFrame:
    """The log of delivered report files, kept as a table."""
    return log_publications(read_table(spark, base, "report_runs"), scratch_path(spark, "publication_log"))


def report_restatements(spark: SparkSession, base: str) -> DataFrame:
    return mon.report_restatements(_published(spark, base))


def report_json_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    from paywatch.sources.history import read_report_json, scratch_path, write_report_json

    path = scratch_path(spark, "report_json")
    write_report_json(_published(spark, base), path)
    return read_report_json(spark, path)


def published_vs_recomputed(spark: SparkSession, base: str, first="2024-01-01", last="2024-03-31") -> DataFrame:
    delivered = mon.report_history_load(_published(spark, base)).filter(
        F.col("report_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    recomputed = rep.report_backfill(_src(spark, base), first, last)
    return mon.compare_reports(delivered, recomputed)


# Drops and open charges ----------------------------------------------------------

def rate_drop_attribution(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return attribution.rate_drop_attribution(_src(spark, base), report_date)


def funnel_cube(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return attribution.funnel_cube(_src(spark, base), report_date)


def route_outage_alerts(spark: SparkSession, base: str) -> DataFrame:
    return outages.route_outage_alerts(outages.route_hours(_src(spark, base)))


def unpaid_try_orders(spark: SparkSession, base: str) -> DataFrame:
    return unsettled.unpaid_try_orders(_src(spark, base))


def recover_lost_reports(spark: SparkSession, base: str) -> DataFrame:
    return lost_reports.recover_lost_reports(_src(spark, base))


def period_reach(spark: SparkSession, base: str, first=FIRST_DATE, last=LAST_DATE) -> DataFrame:
    path = scratch_path(spark, "day_summaries")
    reach.update_day_summaries(_src(spark, base), path)
    return reach.period_reach(spark.read.parquet(path), report_dates(spark, first, last))


def renewal_recovery_curve(spark: SparkSession, base: str) -> DataFrame:
    return recovery.renewal_recovery_curve(_src(spark, base))


def good_customers_blocked(spark: SparkSession, base: str) -> DataFrame:
    return recovery.good_customers_blocked(_src(spark, base))


def try_drop_deep_dive(spark: SparkSession, base: str, first=FIRST_DATE, last=LAST_DATE) -> DataFrame:
    return drop_deep_dive.try_drop_deep_dive(_src(spark, base), first, last)


# Diagnostics -------------------------------------------------------------------

def busiest_orders(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return diag.busiest_orders(_src(spark, base).ledger, k)


def top_decline_messages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return diag.top_decline_messages(_src(spark, base), k)


def decline_reasons(spark: SparkSession, base: str) -> DataFrame:
    return diag.decline_reasons(_src(spark, base))


def fraud_block_daily(spark: SparkSession, base: str) -> DataFrame:
    return diag.fraud_block_daily(_src(spark, base))


def outcome_disagreements(spark: SparkSession, base: str) -> DataFrame:
    return diag.outcome_disagreements(_src(spark, base))


def unmatched_tokens(spark: SparkSession, base: str) -> DataFrame:
    return diag.unmatched_tokens(_src(spark, base))


def repeated_gateway_reports(spark: SparkSession, base: str) -> DataFrame:
    return diag.repeated_gateway_reports(_src(spark, base).gateway)


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return diag.late_arrival_report(_src(spark, base).ledger)


def method_switches(spark: SparkSession, base: str) -> DataFrame:
    return diag.method_switches(_src(spark, base))


def attempt_sessions(spark: SparkSession, base: str) -> DataFrame:
    return diag.attempt_sessions(_src(spark, base))


def retry_depth(spark: SparkSession, base: str) -> DataFrame:
    return diag.retry_depth(_src(spark, base))


def time_to_auth_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return diag.time_to_auth_quantiles(_src(spark, base))


def approx_daily_orders(spark: SparkSession, base: str) -> DataFrame:
    return diag.approx_daily_orders(_src(spark, base).ledger)


def amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return diag.amount_quantiles(_src(spark, base).ledger)


def try_conversion_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return diag.try_conversion_cohorts(_src(spark, base))


def modified_auth_recovery(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return diag.modified_auth_recovery(_src(spark, base), report_date)


def dunning_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return diag.dunning_outcomes(_src(spark, base))


def upsell_summary(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return diag.upsell_summary(_src(spark, base), report_date)


def sub_same_day_success(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return diag.sub_same_day_success(_src(spark, base), report_date)


def customer_payment_health(spark: SparkSession, base: str) -> DataFrame:
    return diag.customer_payment_health(_src(spark, base))


def country_funnel_rates(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return diag.country_funnel_rates(_src(spark, base), report_date)


def funnel_rates_by_route(spark: SparkSession, base: str, report_date=REPORT_DATE) -> DataFrame:
    return diag.funnel_rates_by_route(_src(spark, base), report_date)


def audit_order_sample(spark: SparkSession, base: str, seed: int = 1, n: int = 50) -> DataFrame:
    return diag.audit_order_sample(_src(spark, base), seed, n)


# Incremental loads ---------------------------------------------------------------

def ledger_incremental_load(spark: SparkSession, base: str, unit: str = "month") -> DataFrame:
    from paywatch.sources.history import scratch_path
    from paywatch.sources.incremental import ledger_incremental_load as load, read_ledger_target

    root = scratch_path(spark, "ledger_load")
    load(_src(spark, base).ledger, f"{root}/attempts", f"{root}/progress", unit=unit)
    return read_ledger_target(spark, f"{root}/attempts")


def order_start_table(spark: SparkSession, base: str, unit: str = "month") -> DataFrame:
    root = scratch_path(spark, "order_starts")
    load_order_starts(_src(spark, base).ledger, f"{root}/table", f"{root}/progress", unit=unit)
    return read_order_starts(spark, f"{root}/table")


def gateway_report_current(spark: SparkSession, base: str, unit: str = "month") -> DataFrame:
    from paywatch.sources.history import scratch_path
    from paywatch.sources.incremental import gateway_current_load, read_gateway_current

    root = scratch_path(spark, "gateway_current")
    gateway_current_load(_src(spark, base).gateway, f"{root}/current", f"{root}/progress", unit=unit)
    return read_gateway_current(spark, f"{root}/current")


# Rate series ---------------------------------------------------------------------

def rate_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    from paywatch.plans.timeseries import rate_anomaly_scores as scores

    return scores(rep.daily_funnel_timeline(_src(spark, base)))


def rate_changepoints(spark: SparkSession, base: str) -> DataFrame:
    from paywatch.plans.timeseries import rate_changepoints as cps

    return cps(rep.daily_funnel_timeline(_src(spark, base)))


def daily_rate_forecast(spark: SparkSession, base: str) -> DataFrame:
    from paywatch.plans.timeseries import daily_rate_forecast as fc

    return fc(rep.daily_funnel_timeline(_src(spark, base)))


# Models --------------------------------------------------------------------------

def auth_success_model(spark: SparkSession, base: str) -> DataFrame:
    from paywatch.plans.models import auth_success_model as model

    return model(_src(spark, base))


def order_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    from paywatch.plans.models import order_outcome_model as model

    return model(_src(spark, base))


def fraud_message_topics(spark: SparkSession, base: str) -> DataFrame:
    return diag.fraud_message_topics(_src(spark, base).gateway)


# Quarantines -------------------------------------------------------------------

def alert_board_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return mon.board_quarantine(_published(spark, base))


def report_label_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return mon.quarantined_rows(_published(spark, base))


def late_data_restatement(spark: SparkSession, base: str, first=FIRST_DATE, last=LAST_DATE) -> DataFrame:
    from paywatch.plans.as_loaded import late_data_restatement as restatement

    return restatement(_src(spark, base), first, last)
