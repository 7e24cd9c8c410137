"""One-off purchase (BUY) and subscription (SUB) receipts.

A report for date Y reads receipts from the first day of the previous month
(its *range start*) up to Y.  Within that range each order is dated by its
first receipt, and two rules relabel full captures as post-purchase upsells:

* a non-PayPal full capture whose amount is strictly above every earlier
  successful amount of the order (strictly earlier in (time, txn_id));
* a PayPal full capture more than 20 whole minutes after the order's first
  receipt.

The first rule is a running maximum, the one genuinely sequential rule here.
It is computed by a two-level scan: rows are split into (order, time chunk)
groups, each group computes its own running maximum, and a small per-chunk
table carries the maximum of all earlier chunks.  A very busy order is
therefore spread over as many tasks as it has chunks.

Every rule looks only backwards, so a receipt's label does not depend on how
far past it the range extends.  ``purchase_milestones`` exploits that: per
range start it records, for each (order, method, order type), the first date
on which the order had a flag row, an attempt and a success.  The flags for
any report date D sharing that range start are then "milestone <= D", so a
backfill over many dates reads each receipt at most twice (once per range
start covering it) rather than once per report date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywatch.config import (
    CAPTURE_FULL, CAPTURE_POST_PURCHASE, DEFAULT_CONFIG, PAYPAL, FunnelConfig,
)
from paywatch.functions.columns import attempt_key, countable, start_of, wall_clock
from paywatch.operators.attempts import classify, eligible, distinct_attempts, with_reports
from paywatch.operators.joins import skew_safe_join
from paywatch.operators.periods import ALWAYS, as_date


def _month_start(d: _dt.date) -> _dt.date:
    return d.replace(day=1)


def _add_months(d: _dt.date, n: int) -> _dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return _dt.date(y, m + 1, 1)


def range_starts(first, last) -> list[tuple[_dt.date, _dt.date, _dt.date]]:
    """(range_start, lo, hi) for the report dates first..last: each distinct
    range start with the receipt dates it needs.  One entry per calendar
    month spanned, so the list is bounded by the parameters, not the data."""
    first, last = as_date(first), as_date(last)
    out = []
    m = _month_start(first)
    while m <= last:
        start = _add_months(m, -1)
        month_end = _add_months(m, 1) - _dt.timedelta(days=1)
        out.append((start, start, min(month_end, last)))
        m = _add_months(m, 1)
    return out


def starts_frame(spark: SparkSession, first, last) -> DataFrame:
    rows = range_starts(first, last)
    return spark.createDataFrame(rows, "range_start date, lo date, hi date")


def classified_receipts(ledger: DataFrame, gateway: DataFrame, order_sites: DataFrame,
                        starts: DataFrame | None, dedupe: bool = False,
                        cfg: FunnelConfig = DEFAULT_CONFIG, bounds=None,
                        reconciled: DataFrame | None = None, labelled: bool = True) -> DataFrame:
    """Eligible receipts labelled BUY or SUB, copied into each range start
    whose [lo, hi] holds their date (no copy and no cut when ``starts`` is
    None; range_start is then the ALWAYS date).  ``bounds`` = (lo, hi) literal dates prunes the
    scan before the copy.  ``reconciled`` may pass attempts already joined
    to their reports and classified (a superset of the receipts), so a job
    computing several funnels joins the gateway once.  With
    ``labelled=False`` the storefront lookup is left out: rows keep only the
    gateway's order type (see ``unlabelled_receipts``)."""
    if reconciled is not None:
        rec = reconciled.filter(F.col("TransactionType") == cfg.receipt_type)
    else:
        rec = eligible(ledger, "buy_sub", cfg)
    if bounds is not None:
        lo, hi = bounds
        rec = rec.filter((F.col("TransactionTime") >= wall_clock(lo))
                         & (F.col("TransactionTime") < wall_clock(hi + _dt.timedelta(days=1))))
    if reconciled is None:
        if dedupe:
            rec = distinct_attempts(rec)
        rec = classify(with_reports(rec, gateway))
    rows = label_receipts(rec, order_sites, eligible(ledger, "buy_sub", cfg), cfg) if labelled else unlabelled_receipts(rec)
    if starts is None:
        return rows.withColumn("range_start", F.lit(ALWAYS))
    s = starts.select("range_start", "lo", "hi")
    return rows.join(F.broadcast(s), F.col("txn_date").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")


def unlabelled_receipts(rows: DataFrame) -> DataFrame:
    """Reconciled receipts that can be BUY or SUB, with txn_date and sub_type.

    Whether a receipt without a gateway order type is BUY or SUB depends on
    its order's storefront, but it is one of the two either way, so the set
    of receipts (and every per-order rule over them) is known without the
    storefront; ``purchase_milestones`` applies the label after aggregating.
    """
    t = F.col("gw_order_type")
    return (rows.filter(t.isNull() | t.isin("BUY", "SUB"))
            .withColumns({"txn_date": F.to_date("TransactionTime"),
                          "sub_type": F.coalesce(F.col("gw_sub_type"), F.lit(CAPTURE_FULL))}))


def _subscription_orders(order_sites: DataFrame, cfg: FunnelConfig) -> DataFrame:
    return (order_sites.filter(F.col("SitePart").isin(list(cfg.subscription_site_parts)))
            .select(F.col("ID").alias("_sub_order")))


def _order_type(gw_col: str = "gw_order_type") -> Column:
    return F.coalesce(F.col(gw_col), F.when(F.col("_sub_order").isNotNull(), F.lit("SUB")), F.lit("BUY"))


def label_receipts(rows: DataFrame, order_sites: DataFrame, ledger: DataFrame,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add txn_date, order_type (gateway label, else SUB for subscription
    storefronts, else BUY) and sub_type (gateway stage, else CAPTURE_FULL) to
    reconciled receipts, keeping BUY and SUB only.  ``ledger`` tells the busy
    orders, whose receipts are spread over several tasks."""
    subs = _subscription_orders(order_sites, cfg).withColumn("OrderID", F.col("_sub_order"))
    rows = skew_safe_join(unlabelled_receipts(rows), subs, "OrderID", "left", counted=ledger)
    return rows.withColumn("order_type", _order_type()).drop("_sub_order")


def with_prior_success_max(rows: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add prior_success_max: the largest Sum among the order's strictly
    earlier successful rows (same range start), NULL if there are none."""
    keys = ["range_start", "OrderID", "_chunk"]
    succ_amt = F.when(F.col("succeeded").eqNullSafe(True), F.col("Sum"))
    r = (rows.withColumns({"_chunk": start_of(cfg.scan_chunk), "_key": attempt_key()})
         .repartition(*keys))
    # Per-chunk maxima come from the partitioned rows before any window, so
    # the windows run once.
    chunks = r.groupBy(*keys).agg(F.max(succ_amt).alias("_chunk_max"))
    before = Window.partitionBy("range_start", "OrderID").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.select(*keys, F.max("_chunk_max").over(before).alias("_before"))
    # The attempt key is an integer, so a RANGE frame ending at key - 1
    # covers exactly the strictly earlier attempts (replayed copies and
    # repeated reports share a key and never see each other).
    within = Window.partitionBy(*keys).orderBy("_key").rangeBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_within", F.max(succ_amt).over(within))
    r = r.join(chunks, keys, "left")
    return (r.withColumn("prior_success_max", F.greatest("_within", "_before"))
            .drop("_chunk", "_key", "_within", "_before"))


def receipt_profile(rows: DataFrame) -> DataFrame:
    """Per (range_start, order): first_date and first_time of its receipts."""
    return rows.groupBy("range_start", "OrderID").agg(
        F.min("txn_date").alias("first_date"), F.min("TransactionTime").alias("first_time"))


def capture_rows(ledger: DataFrame, gateway: DataFrame, order_sites: DataFrame, starts: DataFrame | None,
                 dedupe: bool = True, cfg: FunnelConfig = DEFAULT_CONFIG, bounds=None) -> DataFrame:
    """Row-level receipts with first_date, first_time, prior_success_max,
    the label after each upsell rule alone (amount_capture_type,
    delay_capture_type) and after both (capture_type)."""
    rows = with_prior_success_max(
        classified_receipts(ledger, gateway, order_sites, starts, dedupe=dedupe, cfg=cfg, bounds=bounds), cfg)
    prof = receipt_profile(rows)
    j = skew_safe_join(rows, prof, "OrderID", counted=eligible(ledger, "buy_sub", cfg), also=("range_start",))
    is_pp = F.col("provider") == PAYPAL
    full = F.col("sub_type") == CAPTURE_FULL
    by_amount = (~is_pp & full & F.col("prior_success_max").isNotNull()
                 & (F.col("Sum") > F.col("prior_success_max")))
    by_delay = is_pp & full & (F.timestamp_diff("MINUTE", F.col("first_time"), F.col("TransactionTime"))
                               > F.lit(cfg.upsell_delay_minutes))
    upsell = F.lit(CAPTURE_POST_PURCHASE)
    return j.withColumns({
        "amount_capture_type": F.when(by_amount, upsell).otherwise(F.col("sub_type")),
        "delay_capture_type": F.when(by_delay, upsell).otherwise(F.col("sub_type")),
        "capture_type": F.when(by_amount | by_delay, upsell).otherwise(F.col("sub_type")),
    })


def purchase_milestones(ledger: DataFrame, gateway: DataFrame, order_sites: DataFrame,
                        starts: DataFrame | None, cfg: FunnelConfig = DEFAULT_CONFIG, bounds=None,
                        reconciled: DataFrame | None = None, by: str = "pmt_method") -> DataFrame:
    """Per (range_start, OrderID, pmt_method, order_type): first_date of the
    order and the first dates row_d / att_d / ok_d on which a full capture,
    a countable full capture and a successful full capture happened.

    For a report date D with this range start, the order has a flag row iff
    row_d <= D, attempt = 1 iff att_d <= D and success = 1 iff ok_d <= D.
    ``by`` names another receipt column whose values take the method's place.
    """
    rows = classified_receipts(ledger, gateway, order_sites, starts, cfg=cfg, bounds=bounds, reconciled=reconciled,
                               labelled=False)
    return milestones_from_receipts(rows, cfg, order_sites, by)


def milestones_from_receipts(rows: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG,
                             order_sites: DataFrame | None = None, by: str = "pmt_method") -> DataFrame:
    """``purchase_milestones`` from classified receipts keyed by
    range_start.  Given ``order_sites``, the rows are unlabelled
    (``unlabelled_receipts``) and BUY/SUB is decided on the aggregated
    (order, method, gateway order type) rows, so the storefront lookup joins
    a few rows per order instead of every receipt."""
    rows = with_prior_success_max(rows, cfg)
    is_pp = F.col("provider") == PAYPAL
    full = F.col("sub_type") == CAPTURE_FULL
    # Non-PayPal: the amount rule is decided per row here.
    card_full = ~is_pp & full & ~(F.col("prior_success_max").isNotNull()
                                  & (F.col("Sum") > F.col("prior_success_max"))).eqNullSafe(True)
    # PayPal: the delay rule keeps the earliest captures, so the first
    # qualifying time of each kind decides it once the order's first receipt
    # time is known.
    pp_full = is_pp & full
    cnt = countable()
    ok = F.col("succeeded").eqNullSafe(True)
    d, t = F.col("txn_date"), F.col("TransactionTime")
    type_col = "order_type" if order_sites is None else "gw_order_type"
    groups = rows.groupBy("range_start", "OrderID", F.col(by).alias("pmt_method"), type_col).agg(
        F.min(F.when(card_full, d)).alias("_c_row"),
        F.min(F.when(card_full & cnt, d)).alias("_c_att"),
        F.min(F.when(card_full & ok, d)).alias("_c_ok"),
        F.min(F.when(pp_full, t)).alias("_p_row"),
        F.min(F.when(pp_full & cnt, t)).alias("_p_att"),
        F.min(F.when(pp_full & ok, t)).alias("_p_ok"),
        F.min(d).alias("_first_date"), F.min(t).alias("_first_time"),
    )
    if order_sites is not None:
        subs = _subscription_orders(order_sites, cfg)
        labelled = groups.join(subs, groups["OrderID"] == subs["_sub_order"], "left").withColumn(
            "order_type", _order_type()).drop("_sub_order", "gw_order_type")
        cols = [c for c in labelled.columns if c.startswith("_")]
        groups = labelled.groupBy("range_start", "OrderID", "pmt_method", "order_type").agg(
            *[F.min(c).alias(c) for c in cols])
    # The order's first receipt over all its groups: a window over the few
    # group rows of each order, not a second pass over the receipts.
    order = Window.partitionBy("range_start", "OrderID")
    j = groups.select("*", F.min("_first_date").over(order).alias("first_date"),
                      F.min("_first_time").over(order).alias("first_time"))

    def pp_date(c):
        keep = F.timestamp_diff("MINUTE", F.col("first_time"), F.col(c)) <= F.lit(cfg.upsell_delay_minutes)
        return F.when(keep, F.to_date(F.col(c)))

    return j.select(
        "range_start", "OrderID", "pmt_method", "order_type", "first_date",
        F.coalesce("_c_row", pp_date("_p_row")).alias("row_d"),
        F.coalesce("_c_att", pp_date("_p_att")).alias("att_d"),
        F.coalesce("_c_ok", pp_date("_p_ok")).alias("ok_d"),
    ).filter(F.col("row_d").isNotNull())


def first_attempt_subscriptions(recurring: DataFrame) -> DataFrame:
    """Subscription orders with a first billing attempt (AttemptsAmount 1)."""
    return (recurring.filter(F.col("AttemptsAmount") == 1)
            .select("RecurringOrderId").distinct())
