"""Reach of comparison periods from stored summaries against exact counts."""

import datetime as dt
import statistics
from collections import defaultdict

from paywatch import jobs
from paywatch.operators.periods import report_dates
from paywatch.plans.reach import period_reach, update_day_summaries
from paywatch.sources.history import scratch_path
from tests.helpers import duck
from tests.test_edge_cases import T0, Y, sources, txn


def test_estimates_are_close_to_exact_counts(spark, root):
    got = jobs.period_reach(spark, f"{root}/sf0.01", "2024-02-27", "2024-03-03").collect()
    rows = duck(f"{root}/sf0.01").sql("""
        SELECT DISTINCT t.txn_id, t.OrderID, s.CustomerID, CAST(t."Sum" AS DOUBLE), CAST(t.TransactionTime AS DATE),
               CASE WHEN lower(t.EcType) LIKE '%paypal%' THEN 'PayPal' WHEN lower(t.EcType) LIKE '%applepay%' THEN 'Apple Pay' ELSE 'Credit Card' END
        FROM payment_transactions t LEFT JOIN order_sites s ON s.ID = t.OrderID
        WHERE t.TransactionType IN (0, 7) AND t."Sum" > 0""").fetchall()
    exact = defaultdict(list)
    for day in (dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(6)):
        start = day.replace(day=1)
        before = (start - dt.timedelta(days=1)).replace(day=1)
        one = dt.timedelta(days=1)
        for period, first, last in (("P1", before, start - one), ("P2", start, day - one), ("P3", day - 7 * one, day - one), ("P4", day, day)):
            for row in rows:
                if first <= row[4] <= last:
                    exact[day, period, row[5]].append(row)
                    exact[day, period, "Overall"].append(row)
    assert {(r.report_date, r.period[:2], r.method) for r in got} == set(exact)
    close = 0
    for r in got:
        want = exact[r.report_date, r.period[:2], r.method]
        assert r.attempts == len(want)
        orders, customers = len({w[1] for w in want}), len({w[2] for w in want if w[2] is not None})
        amounts = [w[3] for w in want]
        near = all(abs(a - b) <= max(2, b * 0.05) for a, b in ((r.approx_orders, orders), (r.approx_customers, customers)))
        middle = sum(a < r.median_amount for a in amounts) <= 0.52 * len(amounts) and sum(a <= r.median_amount for a in amounts) >= 0.48 * len(amounts)
        close += near and middle
    assert close >= 0.95 * len(got) and statistics.fmean(r.attempts for r in got) > 10


def test_late_rows_renew_their_day_only(spark):
    path = scratch_path(spark, "t_summaries")
    first = [txn(1, 7, 10, True), txn(1, 7, 10, True, minutes=-1440), txn(2, 7, 30, True, minutes=-1440)]
    update_day_summaries(sources(spark, first), path)
    late = dict(txn(3, 7, 50, True, minutes=-1440), LoadedAt=T0 + dt.timedelta(days=5))
    src = sources(spark, [*first, first[0], late])
    assert update_day_summaries(src, path, T0 + dt.timedelta(days=4)) == 1
    assert update_day_summaries(src, path, T0 + dt.timedelta(days=9)) == 0
    rows = {r.period[:2]: tuple(r)[3:] for r in period_reach(spark.read.parquet(path), report_dates(spark, Y, Y)).filter("method = 'Overall'").collect()}
    assert rows == {"P4": (1, 1, 0, 10.0), "P3": (3, 3, 0, 30.0), "P2": (3, 3, 0, 30.0)}
