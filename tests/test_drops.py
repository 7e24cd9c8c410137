"""Finding where and when a drop sits: attribution, cube, outages, episodes.

All orders, tokens and amounts are made up for the tests.
"""

import datetime as dt
import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from paywatch import jobs
from paywatch.plans.attribution import funnel_cube, rate_drop_attribution
from paywatch.plans.monitoring import alert_episodes
from paywatch.plans.outages import route_hours, route_outage_alerts
from paywatch.plans.reports import daily_funnel_report
from paywatch.sources.tables import PaymentSources
from tests.test_edge_cases import T0, Y, report_row, sources, txn

WEEK_AGO = -3 * 24 * 60


def site(order, country):
    return {"ID": order, "SitePart": 1, "CreatedAt": T0, "CustomerID": 1, "CountryCode": country}


def routed(token, succeeded, route):
    return dict(report_row(token, succeeded), GatewayType=route)


def test_effects_of_a_drop_worked_by_hand(spark):
    # Last week 2 of 2 card orders and 1 of 2 PayPal orders pass; yesterday 1 of 2 card orders and 1 of 1 PayPal order.
    src = sources(spark, [
        txn(1, 7, 50, True, minutes=WEEK_AGO), txn(2, 7, 50, True, minutes=WEEK_AGO),
        txn(3, 7, 50, True, ec="PayPal", minutes=WEEK_AGO), txn(4, 7, 50, False, ec="PayPal", minutes=WEEK_AGO),
        txn(5, 7, 50, True), txn(6, 7, 50, False), txn(7, 7, 50, True, ec="PayPal"),
    ], sites=[site(5, " us"), site(6, "US"), site(1, "US")])
    rows = {(r.dimension, r.segment): r for r in rate_drop_attribution(src, Y).collect()}
    card, paypal = rows["method", "Credit Card"], rows["method", "PayPal"]
    assert tuple(card)[3:7] == (2, 1, 2, 2) and tuple(paypal)[3:7] == (1, 1, 2, 1)
    # Card: 2/3 of orders fall from 100 to 50; its share grows by 1/6, at 25 points above the funnel's 75.
    assert (card.rate_pp, card.mix_pp) == (round(-100 / 3, 6), round(25 / 6, 6))
    assert (paypal.rate_pp, paypal.mix_pp) == (round(50 / 3, 6), round(25 / 6, 6))
    assert tuple(rows["country", "US"])[3:7] == (2, 1, 1, 1) and tuple(rows["country", "(unknown)"])[3:7] == (1, 1, 3, 2)
    assert set(rows) == {("method", "Credit Card"), ("method", "PayPal"), ("route", "(none)"), ("country", "US"), ("country", "(unknown)")}
    for dimension in ("method", "route", "country"):
        effect = sum(r.rate_pp + r.mix_pp for r in rows.values() if r.dimension == dimension)
        assert abs(effect - (200 / 3 - 75)) < 1e-5


def test_segments_of_switching_orders_and_missing_periods(spark):
    src = sources(spark, [
        txn(1, 7, 50, False, token="a"), txn(1, 7, 50, True, ec="ApplePay", token="b", minutes=1),
        txn(2, 7, 50, True, token="c", minutes=WEEK_AGO), txn(3, 0, 50, True),
    ], [routed("a", "False", "north"), routed("b", "True", "south"), routed("c", "True", "north"), routed("c", "True", "north")])
    rows = {(r.funnel, r.dimension, r.segment): r for r in rate_drop_attribution(src, Y).collect()}
    # The purchases of yesterday have no week before them to compare with.
    assert {key[0] for key in rows} == {"TryAuth"}
    assert {key[2] for key in rows if key[1] != "country"} == {"(several)", "Credit Card", "north"}
    assert rows["TryAuth", "route", "(several)"].rate_pp == 0.0 and rows["TryAuth", "route", "north"].rate_pp == 0.0


def test_effects_add_up_on_real_shapes(spark, root):
    src = PaymentSources.from_parquet(spark, f"{root}/sf0.01")
    totals = defaultdict(lambda: [0, 0, 0, 0, 0.0])
    for r in rate_drop_attribution(src, jobs.REPORT_DATE).collect():
        t = totals[r.funnel, r.dimension]
        for i, value in enumerate((r.orders_yesterday, r.successes_yesterday, r.orders_last_7d, r.successes_last_7d, r.rate_pp + r.mix_pp)):
            t[i] += value
    assert len(totals) == 12
    for n4, s4, n3, s3, effect in totals.values():
        assert abs(effect - (100 * s4 / n4 - 100 * s3 / n3)) < 1e-3


def test_cube_counts_an_order_once_where_cells_are_taken_together(spark):
    src = sources(spark, [txn(1, 7, 50, False, token="a"), txn(1, 7, 50, True, ec="ApplePay", token="b", minutes=1), txn(2, 7, 9, False)],
                  [routed("a", "False", "north"), routed("b", "True", "south")], sites=[site(1, "de")])
    cube = {tuple(r)[2:5]: tuple(r)[5:] for r in funnel_cube(src, Y).filter("funnel = 'TryAuth' AND period LIKE 'P4%'").collect()}
    assert cube["(all)", "(all)", "(all)"] == (2, 1, 50.0)
    assert cube["Credit Card", "(all)", "(all)"] == (2, 0, 0.0) and cube["Apple Pay", "(all)", "(all)"] == (1, 1, 100.0)
    assert cube["(all)", "(all)", "DE"] == (1, 1, 100.0) and cube["Credit Card", "north", "DE"] == (1, 0, 0.0)
    assert cube["(all)", "(none)", "(unknown)"] == (1, 0, 0.0) and ("Apple Pay", "north", "DE") not in cube


def test_cube_totals_equal_the_report(spark, root):
    src = PaymentSources.from_parquet(spark, f"{root}/sf0.01")
    report = {r.Period: r for r in daily_funnel_report(src, jobs.REPORT_DATE).collect()}
    whole = funnel_cube(src, jobs.REPORT_DATE).filter("method = '(all)' AND route = '(all)' AND country = '(all)'").collect()
    assert len(whole) == 16
    for r in whole:
        assert (r.orders, r.rate) == (report[r.period][f"{r.funnel}_Total"], report[r.period][f"{r.funnel}_Overall"])


def test_cube_holds_no_group_for_each_order_and_combination(spark):
    src = sources(spark, [txn(1, 7, 50, False, token="a")], [routed("a", "False", "north")])
    plan = funnel_cube(src, Y)._jdf.queryExecution().optimizedPlan().toString()
    keys = [{name.split("#")[0] for name in found.split(", ")} for found in re.findall(r"Aggregate \[([^\]]*)\]", plan)]
    assert {"method", "route", "country"} <= set.union(*keys) and not [k for k in keys if {"OrderID", "method"} <= k]


def test_outage_against_the_trailing_day(spark):
    day = [txn(i, 7, 10, i % 10 != 0, token=f"t{i}", minutes=-60 * (i % 24) - 60) for i in range(200)]
    now = [txn(1000 + i, 7, 10, False, token=f"n{i}") for i in range(5)]
    old = [txn(2000, 7, 10, False, token="old", minutes=-60 * 25)]
    reports = [routed(r["OrchestratorToken"], None, "north") for r in day + now + old] + [routed("n0", "True", "south")]
    src = sources(spark, [*day, *now, *old, now[0], txn(3000, 7, 10, True), txn(3001, 0, 10, True), txn(3002, 7, 0, True)], reports)
    rows = {(r.route, r.hour): r for r in route_outage_alerts(route_hours(src)).collect()}
    row = rows["north", T0]
    assert (row.attempts, row.successes, row.base_attempts, row.base_successes) == (5, 0, 200, 180)
    pooled = 180 / 205
    assert row.z == round(-0.9 / math.sqrt(pooled * (1 - pooled) * (1 / 5 + 1 / 200)), 4) and row.alert
    south, none = rows["south", T0], rows["(none)", T0]
    assert (south.attempts, south.successes, south.base_attempts, south.base_rate, south.z, south.alert) == (1, 1, 0, None, None, False)
    assert (none.attempts, none.rate) == (1, 100.0)


def test_later_attempts_never_change_an_hour(spark, root):
    src = PaymentSources.from_parquet(spark, f"{root}/sf0.01")
    until = F.lit("2024-02-10 07:00:00").cast("timestamp_ntz")
    early = PaymentSources(src.ledger.filter(F.col("TransactionTime") < until), src.gateway, src.order_sites, src.recurring)
    whole = route_outage_alerts(route_hours(src)).filter(F.col("hour") < until)
    assert sorted(map(str, whole.collect())) == sorted(map(str, route_outage_alerts(route_hours(early)).collect()))


def board(spark, levels, funnel="Buy"):
    first = dt.date(2024, 1, 1)
    delta = {"red": -4.0, "yellow": -2.0, "green": 0.0, None: None}
    rows = [(first + dt.timedelta(days=i), funnel, "CC", delta[level], level) for i, level in enumerate(levels)]
    return spark.createDataFrame(rows, "report_date date, funnel string, metric string, delta_pp double, level string")


def test_episodes_run_across_gaps_and_end_at_green(spark):
    rows = board(spark, ["yellow", None, "red", "red", "green", "green", "yellow", None]).unionByName(board(spark, ["green", None], "Sub"))
    got = sorted(tuple(r) for r in alert_episodes(rows).collect())
    day = dt.date(2024, 1, 1).replace
    assert got == [("Buy", "CC", day(day=1), day(day=4), 3, 2, -4.0, day(day=3), True),
                   ("Buy", "CC", day(day=7), day(day=7), 1, 0, -2.0, day(day=7), False)]


def test_episodes_hold_every_alert_of_the_board(spark, root):
    alerts = jobs.daily_alert_board(spark, f"{root}/odd").filter(F.col("level").isin("yellow", "red")).count()
    assert jobs.alert_episodes(spark, f"{root}/odd").agg(F.sum("alert_days")).first()[0] == alerts
