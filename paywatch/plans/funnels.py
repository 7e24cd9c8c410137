"""Order-level funnel flags in the long layout of ``operators.rollups``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import DEFAULT_CONFIG, FunnelConfig
from paywatch.operators.purchases import purchase_milestones
from paywatch.operators.rollups import milestone
from paywatch.operators.try_orders import try_order_method_flags
from paywatch.sources.tables import PaymentSources

FLAG_COLUMNS = ["range_start", "funnel", "OrderID", "pmt_method", "day", "row_d", "att_d", "ok_d"]


def try_funnel_flags(src: PaymentSources, day_col: str = "first_date",
                     cfg: FunnelConfig = DEFAULT_CONFIG, reconciled: DataFrame | None = None,
                     since=None, by: str = "pmt_method") -> DataFrame:
    """TryAuth and TryShip flags per TRY order and method.  TRY has no date
    cut: attempts after the report date still count for orders first dated
    within a period, so every milestone is ALWAYS or never.  ``since`` leaves
    out orders that began before that day.  ``by`` names another attempt column
    whose values take the method's place."""
    flags = try_order_method_flags(src.ledger, src.gateway, cfg, by, reconciled, since, src.order_starts)
    return try_flags_long(flags, day_col)


def try_flags_long(f: DataFrame, day_col: str = "first_date", key_col: str | None = None) -> DataFrame:
    """TryAuth and TryShip rows of the long flag layout from per-(order,
    method) flags; ``key_col`` (if given) becomes range_start."""
    def part(name, row, att, ok):
        return F.struct(F.lit(name).alias("funnel"), (F.col(row) == 1).alias("present"),
                        milestone(F.col(att) == 1).alias("att_d"), milestone(F.col(ok) == 1).alias("ok_d"))

    key = F.col(key_col) if key_col else F.lit(None).cast("date")
    stacked = f.select(
        key.alias("range_start"), "OrderID", "pmt_method", F.col(day_col).alias("day"),
        F.inline(F.array(part("TryAuth", "auth_row", "ao_attempt", "auth_success"),
                         part("TryShip", "ship_row", "ship_attempt", "ship_success"))))
    return stacked.filter("present").select(
        "range_start", "funnel", "OrderID", "pmt_method", "day",
        milestone(F.lit(True)).alias("row_d"), "att_d", "ok_d")


def purchase_funnel_flags(src: PaymentSources, starts: DataFrame | None, bounds=None,
                          cfg: FunnelConfig = DEFAULT_CONFIG, reconciled: DataFrame | None = None,
                          by: str = "pmt_method") -> DataFrame:
    """Buy and Sub flags per (range start, order, method) with milestone
    dates.  Sub keeps only orders that are first billing attempts."""
    m = purchase_milestones(src.ledger, src.gateway, src.order_sites, starts, cfg=cfg, bounds=bounds,
                            reconciled=reconciled, by=by)
    return purchase_flags_long(m, src.recurring)


def purchase_flags_long(m: DataFrame, recurring: DataFrame) -> DataFrame:
    """Buy and Sub rows of the long flag layout from purchase milestones."""
    first_attempts = recurring.filter(F.col("AttemptsAmount") == 1).select("RecurringOrderId")
    buy = m.filter(F.col("order_type") == "BUY").withColumn("funnel", F.lit("Buy"))
    sub = (m.filter(F.col("order_type") == "SUB")
           .join(first_attempts, m["OrderID"] == first_attempts["RecurringOrderId"], "left_semi")
           .withColumn("funnel", F.lit("Sub")))
    return buy.unionByName(sub).select(
        "range_start", "funnel", "OrderID", "pmt_method", F.col("first_date").alias("day"),
        "row_d", "att_d", "ok_d")


def deep_dive_order_flags(src: PaymentSources, day_col: str = "first_date_local",
                          cfg: FunnelConfig = DEFAULT_CONFIG, since=None) -> DataFrame:
    """Per TRY order, the deep dive's provider-level flags."""
    f = try_order_method_flags(src.ledger, src.gateway, cfg, since=since, order_starts=src.order_starts)
    spl = F.col("pmt_method") != "PayPal"

    def any_(cond):
        return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    return f.groupBy("OrderID", F.col(day_col).alias("day")).agg(
        any_(F.col("spl_auth_row") == 1).alias("spl_auth_row"),
        any_(spl & (F.col("auth_row") == 1) & (F.col("ao_attempt") == 1)).alias("spl_ao_attempt"),
        any_(spl & (F.col("ao_success") == 1)).alias("spl_ao_success"),
        any_(spl & ((F.col("ao_success") == 1) | (F.col("am_label_success") == 1))).alias("spl_pass"),
        any_(spl & (F.col("ship_row") == 1)).alias("spl_ship_row"),
        any_(spl & (F.col("ship_attempt") == 1)).alias("spl_ship_attempt"),
        any_(spl & (F.col("ship_success") == 1)).alias("spl_ship_success"),
        any_(spl & (F.col("spl_ship_fraud_blocked") == 1)).alias("spl_ship_fraud"),
        any_(F.col("pp_auth_row") == 1).alias("pp_auth_row"),
        any_((F.col("pmt_method") == "PayPal") & (F.col("auth_row") == 1)).alias("pp_auth_attempt"),
        any_((F.col("pmt_method") == "PayPal") & (F.col("auth_success") == 1)).alias("pp_auth_success"),
        any_(F.col("pp_ship_row") == 1).alias("pp_ship_row"),
        any_(F.col("pp_ship_attempt") == 1).alias("pp_ship_attempt"),
        any_(F.col("pp_ship_success") == 1).alias("pp_ship_success"),
    )
