"""Diagnostic views over the ledger and the gateway reports.

They answer the questions that follow a drop in the daily report: which
orders or messages dominate, where gateway and ledger disagree, how late data
arrives, how retries and method switches end.  All are grouped aggregates;
per-order sequence questions use the chunked helpers of
``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.config import AUTH_MODIFIED, AUTH_ORIGINAL, CAPTURE_POST_PURCHASE, DEFAULT_CONFIG, FunnelConfig
from paywatch.functions.columns import country, payment_method, rate, start_of
from paywatch.operators.attempts import attempt_outcomes, distinct_attempts, eligible, reconciled_attempts, with_reports
from paywatch.operators.joins import skew_safe_join
from paywatch.operators.periods import as_date, report_dates, reporting_periods, tag_periods
from paywatch.operators.purchases import capture_rows, purchase_milestones, range_starts, starts_frame
from paywatch.operators.sequence import running_before
from paywatch.operators.try_orders import try_order_method_flags, try_orders, try_stage_rows
from paywatch.sources.tables import TABLE_SCHEMAS, PaymentSources

SOURCE_TABLES = ("payment_transactions", "gateway_reports", "order_sites", "recurring_orders")


def _ok(c="succeeded"):
    return F.col(c).eqNullSafe(True)


def source_checks(name: str, df: DataFrame) -> DataFrame:
    """rows, null_key, repeated_key and exact_copies of one source table."""
    cols = [f.name for f in TABLE_SCHEMAS[name].fields]
    key = cols[0]
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    keys = rows.groupBy(key).agg(F.sum("n").alias("kn"), F.count(F.lit(1)).alias("distinct_rows"))
    s = keys.agg(
        F.sum("kn").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("kn"))).alias("null_key"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("kn") > 1), F.col("kn"))).alias("repeated_key"),
        (F.sum("kn") - F.sum("distinct_rows")).alias("exact_copies"),
    )
    return s.select(F.lit(name).alias("table"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n"))
        for c in ("rows", "null_key", "repeated_key", "exact_copies")])))


def scan_sources(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in SOURCE_TABLES:
        part = source_checks(name, tables[name])
        out = part if out is None else out.unionByName(part)
    return out


def busiest_orders(ledger: DataFrame, k: int = 20, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top-k orders by distinct attempts, with their share of all attempts."""
    rows = distinct_attempts(ledger)
    per_order = rows.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("TransactionType") == cfg.auth_type, 1)).alias("auths"),
        F.min("TransactionTime").alias("first_time"), F.max("TransactionTime").alias("last_time"))
    top = per_order.orderBy(F.col("attempts").desc(), F.col("OrderID").asc()).limit(k)
    total = rows.agg(F.count(F.lit(1))).scalar()
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("attempts").desc(), F.col("OrderID").asc())))
    return ranked.select("rank", "OrderID", "attempts", "auths", "first_time", "last_time",
                         F.round(F.col("attempts") * 100.0 / total, 4).alias("share"))


def _in_range(col, first=None, last=None):
    cond = F.lit(True)
    if first is not None:
        cond = cond & (col >= F.lit(as_date(first)))
    if last is not None:
        cond = cond & (col <= F.lit(as_date(last)))
    return cond


def decline_reason(message="gw_message") -> F.Column:
    """Message trimmed, lower-cased and cut to 100 characters; '(none)' for NULL."""
    trimmed = F.regexp_replace(F.col(message), r"^\s+|\s+$", "")
    return F.coalesce(F.substring(F.lower(trimmed), 1, 100), F.lit("(none)"))


def decline_pairs(src: PaymentSources, first=None, last=None, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = eligible(src.ledger, "try", cfg)
    rows = rows.filter(_in_range(F.to_date("TransactionTime"), first, last))
    r = reconciled_attempts(rows, src.gateway, cfg=cfg)
    return r.filter(F.col("report_created_at").isNotNull() & (F.col("succeeded") == F.lit(False))) \
        .withColumn("reason", decline_reason())


def decline_reasons(src: PaymentSources, first=None, last=None, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return (decline_pairs(src, first, last, cfg)
            .groupBy("reason", "TransactionType", "pmt_method")
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("OrderID").alias("orders"))
            .withColumn("fraud", F.col("reason").contains("fraud")))


def top_decline_messages(src: PaymentSources, k: int = 10, first=None, last=None,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    per = decline_pairs(src, first, last, cfg).groupBy("pmt_method", "reason").agg(
        F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy("pmt_method").orderBy(F.col("failures").desc(), F.col("reason").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("pmt_method", "rank", "reason", "failures"))


def _try_order_ids(src, cfg):
    return try_orders(src.ledger, cfg).select("OrderID")


def fraud_block_daily(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    from paywatch.functions.columns import try_stage

    rows = reconciled_attempts(src.ledger, src.gateway, funnel="try", cfg=cfg).withColumn("sub_type", try_stage(cfg=cfg))
    rows = skew_safe_join(rows, _try_order_ids(src, cfg), "OrderID", "left_semi", counted=eligible(src.ledger, "try", cfg))
    rows = rows.filter(F.col("pmt_method") == "Credit Card")
    blocked = F.col("fraud_flag") & ~_ok()
    return (rows.groupBy(F.to_date("TransactionTime").alias("txn_date"), "sub_type")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(blocked, 1)).alias("fraud_blocked"))
            .withColumn("share", rate("fraud_blocked", "attempts")))


def outcome_disagreements(src: PaymentSources) -> DataFrame:
    pairs = with_reports(distinct_attempts(src.ledger), src.gateway, ("Succeeded",), matched_only=True)
    s, l = F.col("gw_succeeded"), F.col("IsSuccessful")
    kind = (F.when((s == "True") & (l == F.lit(False)), "gateway_true_ledger_false")
            .when((s == "False") & (l == F.lit(True)), "gateway_false_ledger_true")
            .when(s.isin("True", "False") & l.isNull(), "gateway_clear_ledger_null")
            .when(~s.isin("True", "False") | s.isNull(), "gateway_unclear"))
    return (pairs.select(F.to_date("TransactionTime").alias("txn_date"), payment_method().alias("pmt_method"),
                         kind.alias("kind"))
            .filter(F.col("kind").isNotNull()).groupBy("txn_date", "pmt_method", "kind")
            .agg(F.count(F.lit(1)).alias("n")))


def unmatched_tokens(src: PaymentSources) -> DataFrame:
    tok = F.col("OrchestratorToken")
    led = (src.ledger.filter(tok.isNotNull() & (tok != ""))
           .groupBy(tok.alias("token")).agg(F.min(F.to_date("TransactionTime")).alias("event_date")))
    gw = src.gateway.groupBy("token").agg(F.min(F.to_date("CreatedAt")).alias("event_date"))
    ledger_only = led.join(gw.select("token"), "token", "left_anti").withColumn("side", F.lit("ledger_only"))
    all_led = src.ledger.filter(tok.isNotNull()).select(tok.alias("token")).distinct()
    gateway_only = gw.join(all_led, "token", "left_anti").withColumn("side", F.lit("gateway_only"))
    return ledger_only.unionByName(gateway_only).select("token", "side", "event_date")


def repeated_gateway_reports(gateway: DataFrame) -> DataFrame:
    s = F.col("Succeeded")
    return (gateway.groupBy("token").agg(
        F.count(F.lit(1)).alias("reports"),
        (F.count_distinct(s) + F.max(s.isNull().cast("int"))).cast("long").alias("outcomes"),
        (F.coalesce(F.max((s == "True").cast("int")), F.lit(0))
         + F.coalesce(F.max((s == "False").cast("int")), F.lit(0)) == 2).alias("conflicting"),
        F.min("CreatedAt").alias("first_created"), F.max("CreatedAt").alias("last_created"))
        .filter(F.col("reports") >= 2))


def late_arrival_report(ledger: DataFrame) -> DataFrame:
    rows = distinct_attempts(ledger)
    t, l = F.col("TransactionTime"), F.col("LoadedAt")
    delay_h = F.timestamp_diff("MICROSECOND", t, l).cast("double") / F.lit(3.6e9)
    return rows.groupBy(F.to_date(t).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(l > t + F.expr("INTERVAL 24 HOURS"), 1)).alias("late_rows"),
        F.max(delay_h).alias("max_delay_hours"),
        F.count(F.when(F.to_date(l) > F.date_add(F.to_date(t), 1), 1)).alias("loaded_after_next_day"))


def method_switches(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    r = reconciled_attempts(src.ledger, src.gateway, funnel="try", cfg=cfg)
    ends = r.groupBy("OrderID").agg(
        F.count_distinct("pmt_method").alias("_methods"),
        F.min(F.struct("TransactionTime", "txn_id", "pmt_method")).alias("_first"),
        F.max(F.struct("TransactionTime", "txn_id", _ok().cast("int").alias("ok"), "pmt_method")).alias("_last"))
    return (ends.filter(F.col("_methods") > 1)
            .groupBy(F.col("_first.pmt_method").alias("from_method"), F.col("_last.pmt_method").alias("to_method"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("_last.ok").cast("long").alias("ended_ok")))


def attempt_sessions(src: PaymentSources, gap_minutes: int = 30, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Checkout sessions of each order.  Attempts are first put together within
    an hour, then these few pieces across hours, so attempts move once and a
    busy order is spread over its hours."""
    def starts(begin: Column, previous_end: Column) -> Column:
        return (previous_end.isNull() | (begin > previous_end + F.make_dt_interval(mins=F.lit(gap_minutes)))).cast("int")

    t = F.col("TransactionTime")
    hour = Window.partitionBy("OrderID", "_hour").orderBy("TransactionTime", "txn_id")
    rows = attempt_outcomes(src.ledger, src.gateway, cfg=cfg).withColumn("_hour", start_of("hour"))
    rows = rows.withColumn("_new", starts(t, F.lag(t).over(hour))).withColumn("_piece", F.sum("_new").over(hour))
    pieces = rows.groupBy("OrderID", "_hour", "_piece").agg(
        F.min(t).alias("_start"), F.max(t).alias("_end"), F.count(F.lit(1)).alias("_attempts"), F.max("ok_any").alias("_ok"))
    order = Window.partitionBy("OrderID").orderBy("_hour", "_piece")
    pieces = pieces.withColumn("_new", starts(F.col("_start"), F.lag("_end").over(order))).withColumn(
        "session_no", F.sum("_new").over(order).cast("int"))
    return pieces.groupBy("OrderID", "session_no").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_attempts").alias("attempts"), (F.max("_ok") == 1).alias("succeeded"))


def _auth_txns_of_try_orders(src, cfg):
    txns = attempt_outcomes(src.ledger, src.gateway, cfg=cfg).filter(F.col("TransactionType") == cfg.auth_type)
    firsts = (eligible(src.ledger, "try", cfg).groupBy("OrderID")
              .agg(F.min(F.to_date("TransactionTime")).alias("first_date")))
    return skew_safe_join(txns, firsts, "OrderID", counted=eligible(src.ledger, "try", cfg))


def retry_depth(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    txns = _auth_txns_of_try_orders(src, cfg)
    pos = running_before(txns, ["OrderID"], ["TransactionTime", "txn_id"],
                         {"position": ("sum", F.lit(1))}, inclusive=True)
    per_order = pos.groupBy("OrderID", "first_date").agg(
        F.min(F.struct("TransactionTime", "txn_id", "pmt_method"))["pmt_method"].alias("pmt_method"),
        F.min(F.when(F.col("ok_any") == 1, F.col("position"))).alias("depth"))
    return (per_order.groupBy(F.date_trunc("week", "first_date").cast("date").alias("week"), "pmt_method",
                              F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))
            .agg(F.count(F.lit(1)).alias("orders")))


def time_to_auth_quantiles(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    txns = _auth_txns_of_try_orders(src, cfg)
    per_order = txns.groupBy("OrderID", "first_date").agg(
        F.min(F.struct("TransactionTime", "txn_id", "pmt_method")).alias("_first"),
        F.min(F.when(F.col("ok_any") == 1, F.col("TransactionTime"))).alias("_ok_time"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("_first.TransactionTime"), F.col("_ok_time")) / F.lit(6e7)
    p = (per_order.filter(F.col("_ok_time").isNotNull())
         .select(F.date_trunc("week", "first_date").cast("date").alias("week"),
                 F.col("_first.pmt_method").alias("pmt_method"), minutes.alias("minutes")))
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], 10000)
    return (p.groupBy("week", "pmt_method").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("week", "pmt_method", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_daily_orders(ledger: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact distinct attempts and a sketch estimate of distinct orders per
    day, type and method.  The HLL sketch keeps exact coupon lists for small
    groups and about 0.8% standard error for large ones."""
    rows = eligible(ledger, "try", cfg)
    return rows.groupBy(F.to_date("TransactionTime").alias("txn_date"), "TransactionType",
                        payment_method().alias("pmt_method")).agg(
        F.count_distinct("txn_id").alias("attempts"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("OrderID", 14))).cast("long").alias("approx_orders"))


def amount_quantiles(ledger: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = distinct_attempts(eligible(ledger, "try", cfg))
    q = F.percentile_approx(F.col("Sum").cast("double"), [0.1, 0.5, 0.9], 10000)
    return (rows.groupBy(F.trunc(F.to_date("TransactionTime"), "month").alias("month"), "TransactionType",
                         payment_method().alias("pmt_method"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), (F.sum("Sum").cast("double") / F.count("Sum")).alias("mean"))
            .select("month", "TransactionType", "pmt_method", "n", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"), "mean"))


def try_conversion_cohorts(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    f = try_order_method_flags(src.ledger, src.gateway, cfg)
    per_order = f.groupBy("OrderID", "first_date").agg(
        F.max("auth_success").alias("a"), F.max("ship_success").alias("s"), F.max("followup_success").alias("u"))
    return (per_order.groupBy(F.date_trunc("week", "first_date").cast("date").alias("week"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("a").cast("long").alias("authorized"),
                 F.sum("s").cast("long").alias("shipped"), F.sum("u").cast("long").alias("followed_up")))


def _daily_periods(spark, report_date):
    y = as_date(report_date)
    return reporting_periods(report_dates(spark, y, y))


def modified_auth_recovery(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = try_stage_rows(src.ledger, src.gateway, dedupe=False, cfg=cfg).filter(
        F.col("TransactionType") == cfg.auth_type)
    stf = F.col("sub_type_final")
    flags = rows.groupBy("OrderID", "pmt_method", "first_date").agg(
        F.max((stf == AUTH_ORIGINAL) & _ok()).alias("ao_success"),
        F.max(stf == AUTH_MODIFIED).alias("am_attempt"),
        F.max((stf == AUTH_MODIFIED) & _ok()).alias("am_success"))
    tagged = tag_periods(flags, _daily_periods(src.ledger.sparkSession, report_date), "first_date")
    return (tagged.groupBy("period", "pmt_method").agg(
        F.count(F.when(F.col("am_attempt"), 1)).alias("am_orders"),
        F.count(F.when(F.col("am_success") & ~F.col("ao_success"), 1)).alias("recovered"))
        .withColumn("recovery_rate", rate("recovered", "am_orders")))


def dunning_outcomes(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    attempt_no = (src.recurring.groupBy(F.col("RecurringOrderId").alias("OrderID"))
                  .agg(F.min("AttemptsAmount").alias("attempt_number"))
                  .filter(F.col("attempt_number").isNotNull()))
    r = reconciled_attempts(src.ledger, src.gateway, funnel="buy_sub", dedupe=False, cfg=cfg)
    per_order = r.groupBy("OrderID").agg(F.max(_ok()).alias("ok"), F.min(F.to_date("TransactionTime")).alias("d"))
    j = attempt_no.join(per_order, "OrderID", "left")
    charged = F.col("d").isNotNull()
    return (j.groupBy("attempt_number", F.trunc("d", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(charged, 1)).alias("charged_orders"),
                 F.count(F.when(F.col("ok").eqNullSafe(True), 1)).alias("succeeded_orders")))


def _single_start(src, report_date):
    y = as_date(report_date)
    ((_, lo, hi),) = range_starts(y, y)
    return starts_frame(src.ledger.sparkSession, y, y), (lo, hi)


def upsell_summary(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    starts, bounds = _single_start(src, report_date)
    rows = capture_rows(src.ledger, src.gateway, src.order_sites, starts, dedupe=False, cfg=cfg, bounds=bounds)
    ups = (rows.filter(F.col("capture_type") == CAPTURE_POST_PURCHASE)
           .groupBy("OrderID", "pmt_method", "order_type", "first_date").agg(F.max(_ok()).alias("ok")))
    tagged = tag_periods(ups, _daily_periods(src.ledger.sparkSession, report_date), "first_date")
    return (tagged.groupBy("period", "pmt_method", "order_type")
            .agg(F.count(F.lit(1)).alias("upsell_orders"), F.count(F.when(F.col("ok"), 1)).alias("upsell_success"))
            .withColumn("rate", rate("upsell_success", "upsell_orders")))


def sub_same_day_success(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    starts, bounds = _single_start(src, report_date)
    m = purchase_milestones(src.ledger, src.gateway, src.order_sites, starts, cfg=cfg, bounds=bounds)
    firsts = src.recurring.filter(F.col("AttemptsAmount") == 1).select("RecurringOrderId")
    sub = m.filter(F.col("order_type") == "SUB").join(firsts, m["OrderID"] == firsts["RecurringOrderId"],
                                                        "left_semi")
    per_order = sub.groupBy("OrderID", "first_date").agg(
        F.max(F.col("att_d").isNotNull()).alias("attempt"), F.max(F.col("ok_d").isNotNull()).alias("ok"),
        F.max(F.col("ok_d") == F.col("first_date")).alias("same_day"))
    tagged = tag_periods(per_order.filter("attempt"), _daily_periods(src.ledger.sparkSession, report_date),
                         "first_date")
    return (tagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("ok"), 1)).alias("any_day_success"),
        F.count(F.when(F.col("same_day").eqNullSafe(True), 1)).alias("same_day_success"))
        .withColumn("any_day_rate", rate("any_day_success", "orders"))
        .withColumn("same_day_rate", rate("same_day_success", "orders")))


def customer_payment_health(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    r = reconciled_attempts(src.ledger, src.gateway, funnel="try", dedupe=False, cfg=cfg)
    has_report = F.col("report_created_at").isNotNull()
    per_order = r.groupBy("OrderID").agg(
        F.max(_ok()).alias("ok"), F.max(has_report).alias("reported"),
        F.min(F.when(has_report, F.col("fraud_flag"))).alias("all_fraud"),
        F.min("TransactionTime").alias("first_attempt"), F.max("TransactionTime").alias("last_attempt"))
    j = per_order.join(src.order_sites.select(F.col("ID").alias("OrderID"), "CustomerID"), "OrderID")
    fraud_only = ~F.col("ok") & F.col("reported") & F.col("all_fraud").eqNullSafe(True)
    return j.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("ok"), 1)).alias("ok_orders"),
        F.count(F.when(fraud_only, 1)).alias("fraud_only_orders"),
        F.min("first_attempt").alias("first_attempt"), F.max("last_attempt").alias("last_attempt"))


def country_funnel_rates(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    from paywatch.plans.inspection import dedup_across_methods

    d = dedup_across_methods(src, report_date, cfg)
    sites = src.order_sites.select(F.col("ID").alias("OrderID"), "CountryCode")
    j = d.join(sites, "OrderID", "left")
    return (j.groupBy("funnel", "period", country().alias("country"))
            .agg(F.count(F.when(F.col("attempt") == 1, 1)).alias("orders"),
                 F.count(F.when((F.col("attempt") == 1) & (F.col("success") == 1), 1)).alias("successes"))
            .withColumn("rate", rate("successes", "orders")))


def funnel_rates_by_route(src: PaymentSources, report_date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    gw = src.gateway.withColumn("GatewayType", F.coalesce(F.col("GatewayType"), F.lit("(none)")))
    f = try_order_method_flags(src.ledger, gw, cfg, by="gw_route", since=range_starts(report_date, report_date)[0][0])
    f = f.withColumn("route", F.coalesce(F.col("pmt_method"), F.lit("(none)")))
    tagged = tag_periods(f, _daily_periods(src.ledger.sparkSession, report_date), "first_date")
    auth = tagged.filter(F.col("auth_row") == 1).select(
        "period", F.lit("TryAuth").alias("funnel"), "route", F.col("ao_attempt").alias("a"),
        F.col("auth_success").alias("s"))
    ship = tagged.filter(F.col("ship_row") == 1).select(
        "period", F.lit("TryShip").alias("funnel"), "route", F.col("ship_attempt").alias("a"),
        F.col("ship_success").alias("s"))
    return (auth.unionByName(ship).groupBy("period", "funnel", "route")
            .agg(F.sum("a").cast("long").alias("orders"), F.sum("s").cast("long").alias("successes"))
            .withColumn("rate", rate("successes", "orders")))


def audit_order_sample(src: PaymentSources, seed: int = 1, n: int = 50, cfg: FunnelConfig = DEFAULT_CONFIG):
    rows = eligible(src.ledger, "try", cfg)
    firsts = rows.groupBy("OrderID").agg(
        F.min(F.struct("TransactionTime", "txn_id", payment_method().alias("m")))["m"].alias("pmt_method"),
        F.max((F.col("TransactionType") == cfg.auth_type).cast("int")).alias("is_try"))
    subs = (src.order_sites.filter(F.col("SitePart").isin(list(cfg.subscription_site_parts)))
            .select(F.col("ID").alias("OrderID"), F.lit(1).alias("is_sub")))
    j = firsts.join(subs, "OrderID", "left")
    kind = (F.when(F.col("is_try") == 1, F.lit("TRY")).when(F.col("is_sub") == 1, F.lit("SUB"))
            .otherwise(F.lit("BUY")))
    h = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("OrderID").cast("string")), 256), 1, 16)
    w = Window.partitionBy("kind", "pmt_method").orderBy("_h", "OrderID")
    return (j.select(kind.alias("kind"), "pmt_method", "OrderID", h.alias("_h"))
            .withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("kind", "pmt_method", "position", "OrderID"))


def fraud_message_topics(gateway: DataFrame, least_share: float = 0.01, least_lift: float = 2.0) -> DataFrame:
    """Recurring themes of fraud and risk decline messages.

    A message's theme is the set of its telling words, from anywhere in its
    text: words that at least ``least_share`` of the fraud and risk reports
    use, and that are ``least_lift`` times as frequent there as in other
    messages.  So wordings that differ in case, order or filler fall together.
    Per theme: reports, distinct messages and tokens, first and last report.
    """
    message = F.lower(F.col("Message"))
    texts = gateway.filter(F.col("Message").isNotNull()).groupBy("Message").agg(
        F.count(F.lit(1)).alias("n"), F.first(message.rlike("fraud|risk")).alias("risky"))
    terms = texts.select("Message", "n", "risky", F.explode(F.array_distinct(F.split(F.lower("Message"), r"[^\p{L}]+"))).alias("term"))
    all_risky, all_other = texts.agg(F.sum(F.when(F.col("risky"), F.col("n"))),
                                     F.sum(F.when(~F.col("risky"), F.col("n")))).first()
    use = terms.filter(F.length("term") > 2).groupBy("term").agg(
        F.sum(F.when(F.col("risky"), F.col("n")).otherwise(0)).alias("in_risky"),
        F.sum(F.when(~F.col("risky"), F.col("n")).otherwise(0)).alias("in_other"))
    risky_share = F.col("in_risky") / (all_risky or 1)
    other_share = F.col("in_other") / (all_other or 1)
    telling = use.filter(
        (risky_share >= least_share) & (risky_share >= least_lift * other_share)).select("term")
    themes = terms.filter("risky").join(telling, "term").groupBy("Message").agg(
        F.array_join(F.array_sort(F.collect_set("term")), " ").alias("theme"))
    reports = gateway.join(texts.filter("risky").select("Message"), "Message").join(themes, "Message", "left")
    return reports.groupBy(F.coalesce("theme", F.lit("other")).alias("theme")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("Message").alias("distinct_messages"),
        F.count_distinct("token").alias("tokens"), F.min("CreatedAt").alias("first_seen"),
        F.max("CreatedAt").alias("last_seen"))
