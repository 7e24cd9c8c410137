"""Row- and order-level views of each pipeline step, for audits and tests.

Each function exposes one operator of the report pipeline on its own, over
distinct ledger rows, so a reader can check a single rule against the data.
The reports themselves do not go through these views; they fold the same
rules into aggregates (see ``operators.try_orders``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import DEFAULT_CONFIG, FunnelConfig
from paywatch.functions.columns import rate
from paywatch.operators.attempts import eligible, distinct_attempts, reconciled_attempts
from paywatch.operators.periods import as_date, report_dates, reporting_periods, tag_periods
from paywatch.operators.purchases import (
    capture_rows, classified_receipts, first_attempt_subscriptions, purchase_milestones, range_starts,
    starts_frame,
)
from paywatch.operators.try_orders import (
    try_attempts, try_order_method_flags, try_order_profile, try_orders, try_stage_rows,
)
from paywatch.plans.reports import deep_dive_period_sums, order_flags, single_funnel_rates
from paywatch.sources.tables import PaymentSources


def eligible_transactions(src: PaymentSources, funnel: str = "try", cfg: FunnelConfig = DEFAULT_CONFIG):
    return distinct_attempts(eligible(src.ledger, funnel, cfg))


def reconcile_outcome(src: PaymentSources):
    return reconciled_attempts(src.ledger, src.gateway).select("txn_id", "OrderID", "report_created_at",
                                                               "succeeded")


def flag_fraud(src: PaymentSources):
    return reconciled_attempts(src.ledger, src.gateway).select("txn_id", "report_created_at", "fraud_flag")


def classify_method(src: PaymentSources):
    from paywatch.functions.columns import payment_method, provider

    return distinct_attempts(src.ledger).select("txn_id", payment_method().alias("pmt_method"),
                                                provider().alias("provider"))


def classify_try_stage(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG):
    return try_attempts(src.ledger, src.gateway, dedupe=True, cfg=cfg).select(
        "txn_id", "report_created_at", "sub_type")


def classify_order_type(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG):
    return classified_receipts(src.ledger, src.gateway, src.order_sites, None, dedupe=True, cfg=cfg).select(
        "txn_id", "report_created_at", "order_type", "sub_type")


def _single_start(src: PaymentSources, report_date):
    y = as_date(report_date)
    ((start, lo, hi),) = range_starts(y, y)
    return starts_frame(src.ledger.sparkSession, y, y), (lo, hi)


def bound_receipts(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    starts, bounds = _single_start(src, report_date)
    return classified_receipts(src.ledger, src.gateway, src.order_sites, starts, dedupe=True, cfg=cfg,
                               bounds=bounds).select("txn_id", "report_created_at", "txn_date", "order_type",
                                                     "sub_type")


def first_attempt_subscription_orders(src: PaymentSources):
    return first_attempt_subscriptions(src.recurring)


def identify_try_orders(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG):
    return try_orders(src.ledger, cfg)


def order_first_date(src: PaymentSources, local: bool = False, cfg: FunnelConfig = DEFAULT_CONFIG):
    rows = eligible(src.ledger, "try", cfg)
    prof = try_order_profile(rows.withColumn("succeeded", F.col("IsSuccessful")), cfg)
    return prof.select("OrderID", F.col("first_date_local" if local else "first_date").alias("first_date"))


def detect_modified_auth(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG):
    return try_stage_rows(src.ledger, src.gateway, cfg=cfg).select("txn_id", "report_created_at",
                                                                   "sub_type_final")


def detect_followup_capture(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG):
    return try_stage_rows(src.ledger, src.gateway, cfg=cfg).select("txn_id", "report_created_at", "is_followup")


def _capture_rows(src: PaymentSources, report_date, cfg):
    starts, bounds = _single_start(src, report_date)
    return capture_rows(src.ledger, src.gateway, src.order_sites, starts, dedupe=True, cfg=cfg, bounds=bounds)


def detect_upsell_by_amount(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _capture_rows(src, report_date, cfg).select(
        "txn_id", "report_created_at", F.col("amount_capture_type").alias("capture_type"))


def detect_upsell_by_delay(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _capture_rows(src, report_date, cfg).select(
        "txn_id", "report_created_at", F.col("delay_capture_type").alias("capture_type"))


def _daily_periods(src: PaymentSources, report_date, variant: str = "daily"):
    y = as_date(report_date)
    return reporting_periods(report_dates(src.ledger.sparkSession, y, y), variant=variant)


def tag_try_periods(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    firsts = order_first_date(src, cfg=cfg)
    return tag_periods(firsts, _daily_periods(src, report_date), "first_date").select(
        "OrderID", "first_date", "period", "sort_order")


def periods_of_published_runs(published: DataFrame, variant: str = "daily"):
    return reporting_periods(published.select("report_date").distinct(), variant=variant)


def _try_flags_tagged(src, report_date, cfg):
    f = try_order_method_flags(src.ledger, src.gateway, cfg, since=range_starts(report_date, report_date)[0][0])
    return tag_periods(f, _daily_periods(src, report_date), "first_date")


def auth_order_flags(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    return (_try_flags_tagged(src, report_date, cfg).filter(F.col("auth_row") == 1)
            .select("period", "OrderID", "pmt_method", "ao_attempt", "auth_success"))


def shipping_order_flags(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    return (_try_flags_tagged(src, report_date, cfg).filter(F.col("ship_row") == 1)
            .select("period", "OrderID", "pmt_method", F.col("ship_attempt").alias("attempt"),
                    F.col("ship_success").alias("success")))


def purchase_order_flags(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    starts, bounds = _single_start(src, report_date)
    m = purchase_milestones(src.ledger, src.gateway, src.order_sites, starts, cfg=cfg, bounds=bounds)
    tagged = tag_periods(m, _daily_periods(src, report_date), "first_date")
    return tagged.select("period", "OrderID", "pmt_method", "order_type",
                         F.col("att_d").isNotNull().cast("int").alias("attempt"),
                         F.col("ok_d").isNotNull().cast("int").alias("success"))


def dedup_across_methods(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    flags = order_flags(src, report_date, report_date, cfg)
    orders = flags.groupBy("funnel", "OrderID", "day").agg(
        F.max(F.col("att_d").isNotNull().cast("int")).alias("attempt"),
        F.max(F.col("ok_d").isNotNull().cast("int")).alias("success"))
    return tag_periods(orders, _daily_periods(src, report_date), "day").select(
        "funnel", "period", "OrderID", "attempt", "success")


def funnel_rates_for(src: PaymentSources, report_date, funnel: str, cfg: FunnelConfig = DEFAULT_CONFIG):
    return single_funnel_rates(src, report_date, funnel, cfg)


def _deep_part(src, report_date, row_col, cols, cfg):
    y = as_date(report_date)
    _, sums = deep_dive_period_sums(src, y, y, cfg)
    return sums.filter(F.col(row_col) > 0).orderBy(F.col("sort_order").desc()).select("period", *cols)


def gateway_auth_split(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _deep_part(src, report_date, "spl_auth_row", [
        F.col("spl_ao_attempt").alias("auth_orders"),
        rate("spl_ao_success", "spl_ao_attempt").alias("ao_rate"),
        rate("spl_pass", "spl_ao_attempt").alias("combined_rate")], cfg)


def gateway_shipping_failures(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _deep_part(src, report_date, "spl_ship_row", [
        F.col("spl_ship_orders").alias("shipping_orders"),
        rate("spl_ship_ok", "spl_ship_orders").alias("success_pct"),
        rate("spl_ship_fraud_fail", "spl_ship_orders").alias("fraud_fail_pct"),
        rate("spl_ship_pay_fail", "spl_ship_orders").alias("payment_fail_pct")], cfg)


def paypal_auth_rates(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _deep_part(src, report_date, "pp_auth_row", [
        F.col("pp_auth_attempt").alias("pp_auth_orders"),
        rate("pp_auth_success", "pp_auth_attempt").alias("pp_auth_rate")], cfg)


def paypal_shipping_rates(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _deep_part(src, report_date, "pp_ship_row", [
        F.col("pp_ship_attempt").alias("pp_ship_orders"),
        rate("pp_ship_success", "pp_ship_attempt").alias("pp_ship_rate")], cfg)
