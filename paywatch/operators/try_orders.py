"""Try-before-you-buy orders: stage classification and order-level flags.

An order is a TRY order when it has a positive-amount authorization.  Two
rules look at an attempt's place in its order's history:

* a PayPal original authorization becomes a *modified* authorization when an
  earlier authorization of the order failed and its amount is below the
  order's first authorization amount;
* a PayPal receipt over the shipping cutoff at the order's latest such time is
  the *follow-up capture*.

"Earlier" means strictly earlier in (TransactionTime, txn_id), so replayed
copies of a row and the rows a repeated gateway report fans out never count
as each other's history.

Both rules compare a row with a few order-wide values (first failed
authorization, first authorization amount, latest big receipt).  The report
flags are maxima over rows, so they are computed from per-(order, method)
aggregates joined with per-order aggregates: both use map-side partial
aggregation, and no step ever holds all rows of one order in one task, however
busy the order.  ``try_stage_rows`` gives the row-level view of the same rules
for inspection queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.config import (
    AUTH_MODIFIED, AUTH_ORIGINAL, CAPTURE_FOLLOW_UP, CAPTURE_SHIPPING, DEFAULT_CONFIG, PAYPAL,
    FunnelConfig,
)
from paywatch.functions.columns import attempt_key, countable, flag, micros, try_stage, wall_clock
from paywatch.operators.attempts import attempts_since, eligible, reconciled_attempts
from paywatch.operators.joins import skew_safe_join


def try_attempts(ledger: DataFrame, gateway: DataFrame, dedupe: bool = False,
                 cfg: FunnelConfig = DEFAULT_CONFIG, reconciled: DataFrame | None = None) -> DataFrame:
    """Eligible TRY-funnel attempts with reports, classified, with sub_type.

    Not yet restricted to TRY orders.  ``dedupe=False`` leaves replayed copies
    in: every order-level flag is a maximum and every history rule is strict,
    so copies cannot change a flag, and the report skips a shuffle.
    """
    rows = reconciled if reconciled is not None else reconciled_attempts(
        ledger, gateway, funnel="try", dedupe=dedupe, cfg=cfg)
    return rows.withColumn("sub_type", try_stage(cfg=cfg))


def local_date(ts: Column, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Calendar date of a zone-less UTC timestamp in the report zone."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(cfg.report_zone), ts))


def _profile_aggs(cfg: FunnelConfig) -> dict:
    t = F.col("TransactionTime")
    is_auth = F.col("TransactionType") == cfg.auth_type
    big_receipt = (F.col("TransactionType") == cfg.receipt_type) & (F.col("Sum") > F.lit(cfg.shipping_cutoff))
    return {
        "is_try": F.max(flag(is_auth)),
        "first_date": F.min(F.to_date(t)),
        "first_date_local": F.min(local_date(t, cfg)),
        "first_fail_key": F.min(F.when(is_auth & (F.col("succeeded") == F.lit(False)), attempt_key())),
        "first_auth_key": F.min(F.when(is_auth, attempt_key())),
        "first_auth_amt": F.min_by(F.col("Sum"), F.when(is_auth, attempt_key())),
        "last_big_receipt_t": F.max(F.when(big_receipt, t)),
    }


# How partial values of the profile combine: max, min, or the value at the
# smallest key of another column.
_PROFILE_KIND = {
    "is_try": "max", "first_date": "min", "first_date_local": "min", "first_fail_key": "min",
    "first_auth_key": "min", "first_auth_amt": ("min_by", "first_auth_key"), "last_big_receipt_t": "max",
}


def _combine(kind, col: str, prefix: str = "") -> Column:
    if kind == "max":
        return F.max(F.col(col))
    if kind == "min":
        return F.min(F.col(col))
    return F.min_by(F.col(col), F.col(prefix + kind[1]))


def try_order_profile(rows: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per TRY order: first_date (as stored), first_date_local (report
    zone), first_fail_key, first_auth_amt and last_big_receipt_t."""
    return (rows.groupBy("OrderID").agg(*[a.alias(n) for n, a in _profile_aggs(cfg).items()])
            .filter(F.col("is_try") == 1).drop("first_auth_key"))


def try_order_method_flags(ledger: DataFrame, gateway: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG,
                           by: str = "pmt_method", reconciled: DataFrame | None = None, since=None,
                           order_starts: DataFrame | None = None) -> DataFrame:
    """One row per TRY order and group (payment method by default, or any
    other attempt column such as the gateway route) with the flags of both
    reports.

    Daily report: auth_row / ao_attempt / auth_success over type-7 original or
    modified authorizations; ship_row / ship_attempt / ship_success over
    shipping captures.  Deep dive (per provider): spl_auth_row, ao_success,
    am_label_success, spl_ship_fraud_blocked, pp_auth_row, pp_ship_row,
    pp_ship_attempt, pp_ship_success.  Cohorts: followup_success.

    With ``since`` only orders that began on that day or later are returned.
    No older attempt can matter to them, so only attempts from then on meet
    the gateway; orders that began earlier are taken out of the aggregated
    flags.  They are told from ``order_starts`` (see ``sources.order_starts``)
    if given, otherwise from the ledger's history.
    """
    recent = ledger if since is None else attempts_since(ledger, since)
    rows = try_attempts(recent, gateway, cfg=cfg, reconciled=reconciled)
    flags = finalize_try_flags(try_group_partials(rows, by, cfg))
    if since is None:
        return flags
    if order_starts is None:
        earlier = eligible(ledger, "try", cfg).filter(F.col("TransactionTime") < wall_clock(since))
    else:
        earlier = order_starts.filter(F.col("first_time") < wall_clock(since))
    begun = earlier.select(F.col("OrderID").alias("_begun")).distinct()
    return flags.join(begun, flags["OrderID"].eqNullSafe(begun["_begun"]), "left_anti")


def _partial_aggs(cfg: FunnelConfig) -> dict:
    """Per (order, group) partial aggregates: every one is a max or a min, so
    partials of disjoint or overlapping row sets merge with the same
    function and re-merging a row set changes nothing."""
    t = F.col("TransactionTime")
    typ = F.col("TransactionType")
    st = F.col("sub_type")
    ok = F.col("succeeded").eqNullSafe(True)
    row_pp = F.col("provider") == PAYPAL
    is_auth = typ == cfg.auth_type
    is_receipt = typ == cfg.receipt_type
    auth_stage = is_auth & st.isin(AUTH_ORIGINAL, AUTH_MODIFIED)
    ao = is_auth & (st == AUTH_ORIGINAL)
    ship = st == CAPTURE_SHIPPING
    big_receipt = is_receipt & (F.col("Sum") > F.lit(cfg.shipping_cutoff))
    parts = {
        "auth_row": ("max", F.max(flag(auth_stage))),
        "auth_success": ("max", F.max(flag(auth_stage & ok))),
        "ao_fixed": ("max", F.max(flag(ao & ~row_pp))),
        "ao_pp_min_key": ("min", F.min(F.when(ao & row_pp, attempt_key()))),
        "ao_pp_max_amt": ("max", F.max(F.when(ao & row_pp, F.col("Sum")))),
        "ao_success": ("max", F.max(flag(ao & ok))),
        "am_label_success": ("max", F.max(flag(is_auth & (st == AUTH_MODIFIED) & ok))),
        "pp_auth_type_row": ("max", F.max(flag(is_auth & row_pp))),
        "ship_row": ("max", F.max(flag(ship))),
        "ship_attempt": ("max", F.max(flag(ship & countable()))),
        "ship_success": ("max", F.max(flag(ship & ok))),
        "ship_fraud_blocked": ("max", F.max(flag(ship & (F.col("succeeded") == F.lit(False)) & F.col("fraud_flag")))),
        "pp_receipt_row": ("max", F.max(flag(is_receipt & row_pp))),
        "pp_receipt_ship_row": ("max", F.max(flag(is_receipt & row_pp & ship))),
        "pp_receipt_ship_success": ("max", F.max(flag(is_receipt & row_pp & ship & ok))),
        "follow_up_label_success": ("max", F.max(flag((st == CAPTURE_FOLLOW_UP) & ok))),
        # Latest PayPal big receipt as micros * 2 + (1 if it succeeded): the
        # maximum gives the latest time and, among ties, any success.
        "big_receipt_last": ("max", F.max(F.when(big_receipt & row_pp, micros() * 2 + flag(ok)))),
    }
    # Parts of the order profile; combined across groups when finalizing.
    for name, agg in _profile_aggs(cfg).items():
        kind = _PROFILE_KIND[name]
        parts[f"_p_{name}"] = (kind if isinstance(kind, str) else (kind[0], f"_p_{kind[1]}"), agg)
    return parts


def try_group_partials(rows: DataFrame, by: str = "pmt_method", cfg: FunnelConfig = DEFAULT_CONFIG,
                       keys: tuple = ("OrderID",)) -> DataFrame:
    """Mergeable partial aggregates per (keys, _group) of classified TRY
    attempts (``try_attempts``); ``keys`` is the order key, optionally with a
    snapshot key in front."""
    return rows.withColumn("_group", F.col(by)).groupBy(*keys, "_group").agg(
        *[agg.alias(name) for name, (_, agg) in _partial_aggs(cfg).items()])


def merge_try_partials(partials: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge partial aggregates of the same (OrderID, _group)."""
    return partials.groupBy("OrderID", "_group").agg(
        *[_combine(kind, name).alias(name) for name, (kind, _) in _partial_aggs(cfg).items()])


def finalize_try_flags(per_group: DataFrame, keys: tuple = ("OrderID",)) -> DataFrame:
    """Flags per TRY order and group from merged partial aggregates."""
    # Order-wide values from the few group rows of each order: a window over
    # already aggregated rows, so no second pass over the attempts.
    order = Window.partitionBy(*keys)
    j = per_group.select(
        "*", *[_combine(kind, f"_p_{name}", "_p_").over(order).alias(name) for name, kind in _PROFILE_KIND.items()]
    ).filter(F.col("is_try") == 1).withColumnRenamed("_group", "pmt_method")

    # A PayPal original authorization stays original unless an earlier
    # authorization failed and its amount is below the first authorization's;
    # the order keeps an original attempt if any of its rows stays original.
    pp_stays_original = F.col("ao_pp_min_key").isNotNull() & (
        F.col("first_fail_key").isNull()
        | (F.col("ao_pp_min_key") <= F.col("first_fail_key"))
        | (F.col("ao_pp_max_amt") >= F.col("first_auth_amt"))
    )
    ao_attempt = flag((F.col("ao_fixed") == 1) | pp_stays_original)
    followup = (F.col("big_receipt_last").isNotNull()
                & (F.floor(F.col("big_receipt_last") / 2) == micros("last_big_receipt_t")))
    followup_ok = followup & (F.pmod(F.col("big_receipt_last"), F.lit(2)) == 1)
    is_spl_group = F.col("pmt_method") != PAYPAL
    extra = [k for k in keys if k != "OrderID"]
    return j.select(
        *extra, "OrderID", "pmt_method", "first_date", "first_date_local",
        "auth_row", ao_attempt.alias("ao_attempt"), "auth_success",
        "ship_row", "ship_attempt", "ship_success",
        flag(is_spl_group & (F.col("auth_row") == 1)).alias("spl_auth_row"),
        "ao_success", "am_label_success",
        F.when(is_spl_group, F.col("ship_fraud_blocked")).otherwise(F.lit(0)).alias("spl_ship_fraud_blocked"),
        F.col("pp_auth_type_row").alias("pp_auth_row"),
        F.col("pp_receipt_row").alias("pp_ship_row"),
        flag((F.col("pp_receipt_ship_row") == 1) | followup).alias("pp_ship_attempt"),
        flag((F.col("pp_receipt_ship_success") == 1) | followup_ok).alias("pp_ship_success"),
        flag((F.col("follow_up_label_success") == 1) | followup_ok).alias("followup_success"),
    )


def try_stage_rows(ledger: DataFrame, gateway: DataFrame, dedupe: bool = True,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row-level TRY attempts of TRY orders with first_date,
    first_date_local, sub_type_final and is_followup.

    Joins every attempt to its order's profile by OrderID; the rows of a very
    busy order are salted across tasks (``operators.joins``).
    """
    rows = try_attempts(ledger, gateway, dedupe=dedupe, cfg=cfg)
    orders = try_order_profile(rows, cfg)
    j = skew_safe_join(rows, orders, "OrderID", counted=eligible(ledger, "try", cfg))
    key = attempt_key()
    modified = (
        (F.col("provider") == PAYPAL) & (F.col("TransactionType") == cfg.auth_type)
        & (F.col("sub_type") == AUTH_ORIGINAL)
        & (F.col("first_fail_key") < key) & (F.col("Sum") < F.col("first_auth_amt"))
    ).eqNullSafe(True)
    followup = (
        (F.col("provider") == PAYPAL) & (F.col("TransactionType") == cfg.receipt_type)
        & (F.col("Sum") > F.lit(cfg.shipping_cutoff))
        & (F.col("TransactionTime") == F.col("last_big_receipt_t"))
    ).eqNullSafe(True)
    return j.withColumns({
        "sub_type_final": F.when(modified, F.lit(AUTH_MODIFIED)).otherwise(F.col("sub_type")),
        "is_followup": followup,
    }).drop("is_try", "first_fail_key", "first_auth_amt", "last_big_receipt_t")


def try_orders(ledger: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """TRY orders with counts of their distinct eligible attempts
    (n_eligible) and authorizations (n_auth), over all time."""
    rows = eligible(ledger, "try", cfg)
    is_auth = F.col("TransactionType") == cfg.auth_type
    return (rows.groupBy("OrderID")
            .agg(F.count_distinct("txn_id").alias("n_eligible"),
                 F.count_distinct(F.when(is_auth, F.col("txn_id"))).alias("n_auth"))
            .filter(F.col("n_auth") > 0))

