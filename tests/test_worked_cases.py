"""Hand-worked cases for order flags, funnel rates and diagnostic views.

All orders, tokens and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paywatch.functions.columns import rate
from paywatch.plans import diagnostics, inspection
from paywatch.plans.reports import daily_funnel_report, publish_daily_report, try_deep_dive_report
from paywatch.sources.history import scratch_path
from tests.test_edge_cases import T0, Y, report_row, sources, txn, yesterday

JANUARY = dt.datetime(2024, 1, 15, 9)


def at(row, time):
    return dict(row, TransactionTime=time)


def test_order_that_began_before_the_periods_is_left_out(spark):
    src = sources(spark, [
        at(txn(1, 7, 100, True), dt.datetime(2023, 12, 31, 9)), txn(1, 7, 100, True), txn(1, 0, 5, True, minutes=1),
        txn(2, 7, 100, True), txn(2, 0, 5, False, minutes=1), at(txn(3, 7, 100, False), JANUARY), txn(3, 7, 100, True),
    ])
    got = {r["Period"][:2]: (r["TryAuth_Total"], r["TryAuth_Overall"], r["TryShip_Total"], r["TryShip_Overall"])
           for r in daily_funnel_report(src, Y).collect()}
    assert got == {"P4": (1, 100.0, 1, 0.0), "P3": (None,) * 4, "P2": (None,) * 4, "P1": (1, 100.0, None, None)}
    deep = {r["Period"][:2]: r["SPL_Auth_Orders"] for r in try_deep_dive_report(src, Y).collect()}
    assert deep == {"P4": 1, "P3": None, "P2": None, "P1": 1}
    flags = inspection.auth_order_flags(src, Y).collect()
    assert sorted((r["period"][:2], r["OrderID"], r["ao_attempt"], r["auth_success"]) for r in flags) == [
        ("P1", 3, 1, 1), ("P4", 2, 1, 1)]
    shipped = inspection.shipping_order_flags(src, Y).collect()
    assert [(r["period"][:2], r["OrderID"], r["attempt"], r["success"]) for r in shipped] == [("P4", 2, 1, 0)]


def test_rate_of_a_method_above_100(spark):
    # Order 1 only has a lowered retry on PayPal: a success without an original attempt of that method.
    src = sources(spark, [txn(1, 7, 100, False), txn(1, 7, 60, True, ec="PayPal", minutes=1), txn(2, 7, 50, True, ec="PayPal")])
    report = yesterday(spark, src)
    assert (report["TryAuth_PP"], report["TryAuth_CC"], report["TryAuth_Total"], report["TryAuth_Overall"]) == (200.0, 0.0, 2, 100.0)
    alone = [r for r in inspection.funnel_rates_for(src, Y, "TryAuth").collect() if r["period"].startswith("P4")]
    assert [(r["Total"], r["Overall"], r["CC"], r["PP"]) for r in alone] == [(2, 100.0, 0.0, 200.0)]


def test_exact_ties_round_up(spark):
    row = spark.range(1).select(rate(F.lit(23), F.lit(160)).alias("tie"), rate(F.lit(1), F.lit(0)).alias("none")).first()
    assert tuple(row) == (14.38, None)


def test_published_report_is_replaced_on_rerun(spark):
    root = scratch_path(spark, "published")
    for orders in (1, 2):
        src = sources(spark, [txn(i, 7, 100, True) for i in range(orders)])
        exported = publish_daily_report(src, Y, f"{root}/history", export_path=f"{root}/export-{orders}")
        assert spark.read.text(f"{root}/export-{orders}").first()[0] == exported
    history = spark.read.parquet(f"{root}/history")
    assert history.count() == 4 and history.agg(F.max("TryAuth_Total")).first()[0] == 2


def test_one_busy_order_keeps_every_row(spark):
    busy = [txn(1, 7, 100, i == 399, minutes=i) for i in range(400)]
    src = sources(spark, [*busy, txn(1, 0, 5, True, minutes=500), txn(2, 7, 10, True)])
    depth = {(r["depth"], r["orders"]) for r in diagnostics.retry_depth(src).collect()}
    assert depth == {(400, 1), (1, 1)}
    assert diagnostics.fraud_block_daily(src).agg(F.sum("attempts")).first()[0] == 402
    minutes = diagnostics.time_to_auth_quantiles(src).first()
    assert (minutes["orders"], minutes["p50"], minutes["p99"]) == (2, 0.0, 399.0)


def test_disagreements_pair_every_report_of_an_empty_token(spark):
    src = sources(spark, [txn(1, 7, 9, True, token=""), txn(2, 7, 9, True, token="a"), txn(3, 7, 9, None, token="b"),
                          txn(4, 7, 9, True), txn(5, 7, 9, True, token="unknown")],
                  [report_row("", "False"), report_row("", "False"), report_row("a", None), report_row("b", "True")])
    got = {r["kind"]: r["n"] for r in diagnostics.outcome_disagreements(src).collect()}
    assert got == {"gateway_false_ledger_true": 2, "gateway_unclear": 1, "gateway_clear_ledger_null": 1}


def test_amounts_by_month(spark):
    rows = diagnostics.amount_quantiles(sources(spark, [txn(i, 7, a, True) for i, a in enumerate((1, 1, 2))]).ledger).collect()
    assert [(r["month"], r["n"], r["p10"], r["p50"], r["p90"]) for r in rows] == [(dt.date(2024, 2, 1), 3, 1.0, 1.0, 2.0)]
    assert abs(rows[0]["mean"] - float(Decimal(4)) / 3) < 1e-9


def test_weekly_cohorts(spark):
    src = sources(spark, [txn(1, 7, 50, True, ec="PayPal"), txn(1, 0, 5, True, ec="PayPal", minutes=5),
                          txn(1, 0, 45, True, ec="PayPal", minutes=9), txn(2, 7, 50, False), txn(3, 0, 50, True)])
    rows = diagnostics.try_conversion_cohorts(src).collect()
    assert [tuple(r) for r in rows] == [(T0.date(), 2, 1, 1, 1)]


def test_audit_sample_is_repeatable_and_bounded(spark):
    src = sources(spark, [*(txn(i, 7, 50, True) for i in range(9)), txn(20, 0, 5, True, ec="PayPal")])
    one, again = (sorted(map(tuple, diagnostics.audit_order_sample(src, n=4).collect())) for _ in range(2))
    assert one == again and [r[:3] for r in one] == [("BUY", "PayPal", 1), *(("TRY", "Credit Card", k) for k in range(1, 5))]


def test_fraud_messages_fall_together_whatever_their_order(spark):
    fraud = ["Declined: suspected FRAUD", "Suspected fraud, declined", "suspected fraud declined"]
    gateway = [report_row(f"f{i}", "False", m) for i, m in enumerate(fraud)] + [
        report_row(f"o{i}", "False", "insufficient funds") for i in range(9)]
    rows = diagnostics.fraud_message_topics(sources(spark, [txn(1, 7, 9, True)], gateway).gateway).collect()
    assert [(r["theme"], r["reports"], r["distinct_messages"], r["tokens"]) for r in rows] == [("declined fraud suspected", 3, 3, 3)]
