"""Hand-computed cases for the rules that are easy to get wrong.

All orders, tokens and amounts below are made up for the tests.  Each case
is one order dated "yesterday" (2024-02-12 for report date 2024-02-12)
unless stated otherwise.
"""

import datetime as dt
from decimal import Decimal

from paywatch.plans.reports import daily_funnel_report, try_deep_dive_report
from paywatch.plans.inspection import detect_upsell_by_amount, detect_upsell_by_delay
from paywatch.plans.monitoring import level, trend
from paywatch.sources.tables import PaymentSources
from tests.helpers import tables_from_pandas

Y = "2024-02-12"
T0 = dt.datetime(2024, 2, 12, 10, 0, 0)
_ids = iter(range(1, 100000))


def txn(order, typ, amount, ok, ec="Visa", token=None, minutes=0, txn_id=None):
    return {"txn_id": txn_id or next(_ids), "OrderID": order, "TransactionTime": T0 + dt.timedelta(minutes=minutes),
            "TransactionType": typ, "Sum": None if amount is None else Decimal(str(amount)), "IsSuccessful": ok, "EcType": ec, "OrchestratorToken": token,
            "LoadedAt": T0 + dt.timedelta(days=1)}


def report_row(token, succeeded, message=None, sub=None, order_type=None):
    return {"token": token, "Succeeded": succeeded, "Message": message, "Metadata_sub_transaction_type": sub,
            "Metadata_order_type": order_type, "CreatedAt": T0, "GatewayType": "route-a",
            "PaymentMethodType": "credit_card"}


def sources(spark, ledger, gateway=(), sites=(), recurring=()):
    t = tables_from_pandas(spark, payment_transactions=list(ledger), gateway_reports=list(gateway) or [
        report_row("unused-token", "True")], order_sites=list(sites) or [
        {"ID": -1, "SitePart": 1, "CreatedAt": T0, "CustomerID": 1, "CountryCode": "US"}],
        recurring_orders=list(recurring) or [{"RecurringOrderId": -1, "AttemptsAmount": 2,
                                               "ScheduledDate": T0.date(), "SubscriptionId": 1}])
    return PaymentSources(t["payment_transactions"], t["gateway_reports"], t["order_sites"], t["recurring_orders"])


def yesterday(spark, src, y=Y):
    rows = daily_funnel_report(src, y).collect()
    return [r for r in rows if r["Period"] == "P4. Yesterday"][0]


def test_gateway_false_overrides_ledger_true_and_unknown_text_falls_back(spark):
    src = sources(spark, [txn(1, 7, 100, True, token="a"), txn(2, 7, 100, False, token="b")],
                  [report_row("a", "False"), report_row("b", "true")])
    r = yesterday(spark, src)
    assert r["TryAuth_Total"] == 2 and r["TryAuth_Overall"] == 0.0


def test_zero_amount_auth_does_not_make_a_try_order(spark):
    src = sources(spark, [txn(1, 7, 0, True), txn(1, 0, 5, True, minutes=1)])
    r = yesterday(spark, src)
    assert r["TryAuth_Total"] is None and r["Buy_Total"] == 1


def test_lower_paypal_retry_is_modified(spark):
    src = sources(spark, [txn(1, 7, 100, False, ec="PayPal"), txn(1, 7, 60, True, ec="PayPal", minutes=1)])
    r = yesterday(spark, src)
    assert (r["TryAuth_Total"], r["TryAuth_PP"]) == (1, 100.0)
    d = [x for x in try_deep_dive_report(src, Y).collect() if x["Period"] == "P4. Yesterday"][0]
    assert (d["PP_Auth_Orders"], d["PP_Auth_Rate_Pct"]) == (1, 100.0)


def test_null_outcome_is_not_a_prior_failure(spark):
    src = sources(spark, [txn(1, 7, 100, None, ec="PayPal"), txn(1, 7, 60, True, ec="PayPal", minutes=1)])
    assert yesterday(spark, src)["TryAuth_PP"] == 100.0


def test_method_switch_counts_once_overall(spark):
    src = sources(spark, [txn(1, 7, 100, False, ec="Visa"), txn(1, 7, 100, True, ec="ApplePay", minutes=1)])
    r = yesterday(spark, src)
    assert (r["TryAuth_Total"], r["TryAuth_Overall"], r["TryAuth_CC"], r["TryAuth_AP"], r["TryAuth_PP"]) == \
        (1, 100.0, 0.0, 100.0, None)


def test_per_method_rate_can_exceed_100(spark):
    src = sources(spark, [txn(1, 7, 100, False, ec="Visa"), txn(1, 7, 100, False, ec="PayPal", minutes=1),
                          txn(1, 7, 60, True, ec="PayPal", minutes=2), txn(2, 7, 50, True, ec="PayPal")])
    r = yesterday(spark, src)
    assert r["TryAuth_PP"] == 100.0 or r["TryAuth_PP"] >= 100.0
    assert 0 <= r["TryAuth_Overall"] <= 100


def test_fraud_only_card_shipping_is_not_attempted(spark):
    src = sources(spark, [txn(1, 7, 100, True), txn(1, 0, 5, False, token="f", minutes=5)],
                  [report_row("f", "False", "Suspected FRAUD")])
    r = yesterday(spark, src)
    assert (r["TryShip_Total"], r["TryShip_Overall"]) == (0, None)


def test_mixed_failure_counts_as_fraud_fail_in_deep_dive(spark):
    src = sources(spark, [txn(1, 7, 100, True), txn(1, 0, 5, False, token="f", minutes=5),
                          txn(1, 0, 5, False, minutes=6)], [report_row("f", "False", "fraud rule")])
    d = [x for x in try_deep_dive_report(src, Y).collect() if x["Period"] == "P4. Yesterday"][0]
    assert (d["SPL_Shipping_Orders"], d["SPL_Shipping_Fraud_Fail_Pct"]) == (1, 100.0)


def test_exactly_ten_is_neither_shipping_nor_followup(spark):
    src = sources(spark, [txn(1, 7, 100, True, ec="PayPal"), txn(1, 0, 10, True, ec="PayPal", minutes=5)])
    r = yesterday(spark, src)
    d = [x for x in try_deep_dive_report(src, Y).collect() if x["Period"] == "P4. Yesterday"][0]
    assert r["TryShip_Total"] is None and d["PP_Shipping_Orders"] == 0


def test_followup_capture_counts_in_deep_dive_only(spark):
    src = sources(spark, [txn(1, 7, 100, True, ec="PayPal"), txn(1, 0, 5, False, ec="PayPal", minutes=5),
                          txn(1, 0, 80, True, ec="PayPal", minutes=10)])
    r = yesterday(spark, src)
    d = [x for x in try_deep_dive_report(src, Y).collect() if x["Period"] == "P4. Yesterday"][0]
    assert r["TryShip_PP"] == 0.0 and d["PP_Shipping_Success_Pct"] == 100.0
    assert r["Buy_PP"] == 100.0


def test_card_upsell_by_amount(spark):
    src = sources(spark, [txn(1, 0, 50, True, txn_id=901), txn(1, 0, 50, None, minutes=1, txn_id=902),
                          txn(1, 0, 70, None, minutes=2, txn_id=903)])
    got = {r["txn_id"]: r["capture_type"] for r in detect_upsell_by_amount(src, Y).collect()}
    assert got == {901: "CAPTURE_FULL", 902: "CAPTURE_FULL", 903: "CAPTURE_POST_PURCHASE"}


def test_upsell_amount_ignores_replayed_copy(spark):
    # A replayed copy of the upsell row must not see the original as history.
    rows = [txn(1, 0, 50, True, txn_id=911), txn(1, 0, 70, True, minutes=2, txn_id=912)]
    rows.append(dict(rows[-1]))
    src = sources(spark, rows)
    got = sorted(r["capture_type"] for r in detect_upsell_by_amount(src, Y).collect())
    assert got == ["CAPTURE_FULL", "CAPTURE_POST_PURCHASE"]
    assert yesterday(spark, src)["Buy_Total"] == 1


def test_paypal_delay_boundary(spark):
    base = T0
    rows = [txn(1, 0, 30, True, ec="PayPal", txn_id=921),
            dict(txn(1, 0, 30, True, ec="PayPal", txn_id=922), TransactionTime=base + dt.timedelta(minutes=20, seconds=59)),
            dict(txn(1, 0, 30, True, ec="PayPal", txn_id=923), TransactionTime=base + dt.timedelta(minutes=21))]
    got = {r["txn_id"]: r["capture_type"] for r in detect_upsell_by_delay(sources(spark, rows), Y).collect()}
    assert got == {921: "CAPTURE_FULL", 922: "CAPTURE_FULL", 923: "CAPTURE_POST_PURCHASE"}


def test_midnight_auth_is_dated_differently_by_the_two_reports(spark):
    rows = [dict(txn(1, 7, 100, True), TransactionTime=dt.datetime(2024, 1, 31, 22, 30))]
    src = sources(spark, rows)
    daily = {r["Period"]: r["TryAuth_Total"] for r in daily_funnel_report(src, "2024-02-01").collect()}
    deep = {r["Period"]: r["SPL_Auth_Orders"] for r in try_deep_dive_report(src, "2024-02-01").collect()}
    assert daily["P1. Previous month"] == 1 and daily["P4. Yesterday"] is None
    assert deep["P4. Yesterday"] == 1 and deep["P1. Previous month"] is None


def test_range_edge_redates_order_to_first_receipt_in_range(spark):
    rows = [dict(txn(1, 0, 30, True), TransactionTime=dt.datetime(2023, 12, 31, 12)),
            dict(txn(1, 0, 30, True), TransactionTime=dt.datetime(2024, 1, 2, 12))]
    rep = {r["Period"]: r["Buy_Total"] for r in daily_funnel_report(sources(spark, rows), "2024-02-12").collect()}
    assert rep["P1. Previous month"] == 1


def test_dunning_only_subscription_is_in_neither_funnel(spark):
    src = sources(spark, [txn(5, 0, 30, True)],
                  sites=[{"ID": 5, "SitePart": 10, "CreatedAt": T0, "CustomerID": 1, "CountryCode": "US"}],
                  recurring=[{"RecurringOrderId": 5, "AttemptsAmount": 2, "ScheduledDate": T0.date(),
                              "SubscriptionId": 1}])
    r = yesterday(spark, src)
    assert r["Sub_Total"] is None and r["Buy_Total"] is None


def test_levels_and_trend_thresholds(spark):
    df = spark.createDataFrame([(-3.0,), (-2.99,), (-1.0,), (-0.99,), (None,), (-0.5,), (-0.51,)], "d double")
    from pyspark.sql import functions as F

    got = [(r[0], r[1]) for r in df.select(level(df["d"]), trend(df["d"], F.lit("Overall"))).collect()]
    assert [g[0] for g in got] == ["red", "yellow", "yellow", "green", None, "green", "green"]
    assert [g[1] for g in got] == ["red", "red", "red", "red", None, "green", "red"]


def test_empty_token_matches_every_empty_gateway_row_once(spark):
    from paywatch.operators.attempts import with_reports

    # Made-up ledger rows with an empty token and two made-up gateway rows
    # carrying the empty token: each attempt pairs with both, once.
    src = sources(spark, [txn(1, 7, 100, True, token=""), txn(2, 7, 100, True, token=""),
                          txn(3, 7, 100, True, token="x")],
                  [report_row("", "False"), report_row("", "True"), report_row("x", "False")])
    pairs = with_reports(src.ledger, src.gateway).groupBy("OrderID").count().collect()
    assert sorted((r[0], r[1]) for r in pairs) == [(1, 2), (2, 2), (3, 1)]
