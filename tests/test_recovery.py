"""Late renewals, blocked customers and the deep dive of flagged dates.

All orders, customers and amounts are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from paywatch import jobs
from paywatch.plans.recovery import good_customers_blocked, renewal_recovery_curve
from tests.test_edge_cases import T0, report_row, sources, txn

DAY = 24 * 60


def test_renewals_mature_over_days(spark):
    # T0 is a Monday. Order 1 is paid at once, 2 after three days, 3 never; 4 is no first attempt, 5 is only fraud-blocked.
    src = sources(spark, [
        txn(1, 0, 20, True), txn(2, 0, 20, False), txn(2, 0, 20, True, minutes=3 * DAY), txn(3, 0, 20, False, minutes=DAY),
        txn(4, 0, 20, True), txn(5, 0, 20, False, token="f"), txn(9, 7, 20, True, minutes=10 * DAY),
    ], [report_row("f", "False", "Fraud")], sites=[{"ID": i, "SitePart": 10, "CreatedAt": T0, "CustomerID": i, "CountryCode": "US"} for i in range(1, 6)],
        recurring=[{"RecurringOrderId": i, "SubscriptionId": i, "AttemptsAmount": 2 if i == 4 else 1, "ScheduledDate": T0.date()} for i in range(1, 6)])
    curve = sorted(map(tuple, renewal_recovery_curve(src).collect()))
    # The ledger ends ten days later, four days after the week's Sunday.
    monday = dt.date(2024, 2, 12)
    assert curve == [(monday, d, 3, 1 if d < 3 else 2, 33.33 if d < 3 else 66.67) for d in range(5)]


def test_curve_never_falls(spark, root):
    weeks = {}
    for r in jobs.renewal_recovery_curve(spark, f"{root}/sf0.01").orderBy("week", "days_after").collect():
        weeks.setdefault(r.week, []).append(r)
    assert len(weeks) > 8
    for rows in weeks.values():
        assert [r.days_after for r in rows] == list(range(len(rows))) and len({r.orders for r in rows}) == 1
        assert [r.paid for r in rows] == sorted(r.paid for r in rows)


def test_blocked_orders_of_paying_customers(spark):
    owners = {1: 7, 2: 7, 3: 7, 4: 7, 5: 8, 6: 9, 7: 9}
    src = sources(spark, [
        txn(1, 0, 30, True, minutes=-9), txn(2, 0, 40, False, token="f"), txn(2, 0, 41, False, token="g", minutes=1),
        txn(3, 0, 50, True), txn(4, 7, 60, True, minutes=5),  # an authorization pays for nothing
        txn(5, 0, 70, False, token="h"),  # this customer never paid
        txn(6, 7, 80, False, token="i"), txn(6, 7, 80, True, minutes=1), txn(7, 0, 80, True),  # the block was overcome
        txn(8, 0, 90, False, token="k"),
    ], [report_row(t, "False", "Suspected FRAUD") for t in "fghik"],
        sites=[{"ID": i, "SitePart": 1, "CreatedAt": T0, "CustomerID": c, "CountryCode": "US"} for i, c in owners.items()])
    rows = [(r.OrderID, r.CustomerID, r.blocked_at, str(r.amount), r.paid_before, r.paid_after) for r in good_customers_blocked(src).collect()]
    assert rows == [(2, 7, T0, "40.00", 1, 1)]


def test_flagged_dates_get_the_deep_dives_figures(spark, root):
    base = f"{root}/sf0.01"
    rows = jobs.try_drop_deep_dive(spark, base, "2024-02-10", "2024-02-16").collect()
    reports = {}
    for r in jobs.report_backfill(spark, base, "2024-02-10", "2024-02-16").collect():
        reports.setdefault(r.report_date, {})[r.Period[:2]] = r
    flagged = {day for day, r in reports.items() if any(
        None not in (r["P4"][c], r["P3"][c]) and round(r["P4"][c] - r["P3"][c], 2) <= -1 for c in ("TryAuth_Overall", "TryShip_Overall"))}
    assert flagged and {r.report_date for r in rows} == flagged and len(rows) == 7 * len(flagged)
    day = min(flagged)
    deep = {r.Period[:2]: r for r in jobs.try_deep_dive_report(spark, base, day).collect()}
    for r in (r for r in rows if r.report_date == day):
        assert (r.yesterday, r.last_7d) == (deep["P4"][r.metric], deep["P3"][r.metric])
    fraud = next(r for r in rows if r.report_date == day and r.metric == "SPL_Shipping_Fraud_Fail_Pct")
    assert fraud.orders_yesterday == deep["P4"]["SPL_Shipping_Orders"]
    # A date's rows do not depend on the range asked for.
    alone = jobs.try_drop_deep_dive(spark, base, day, day)
    assert sorted(map(str, alone.collect())) == sorted(str(r) for r in rows if r.report_date == day)
    assert alone.filter(F.col("delta_pp").isNull() & F.col("yesterday").isNotNull() & F.col("last_7d").isNotNull()).isEmpty()
