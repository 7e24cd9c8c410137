"""The scheduled run, the tables it keeps, and independence of the session's
time zone.  All orders, tokens and payloads are made up for the tests."""

import datetime as dt
import hashlib
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paywatch.plans.inspection import detect_upsell_by_amount
from paywatch.plans.reports import IncompleteReport, daily_funnel_report, publish_report, report_date_at, run_daily_report
from paywatch.plans.unsettled import unpaid_try_orders
from paywatch.sources.history import read_if_exists, scratch_path
from paywatch.sources.incremental import ledger_incremental_load, write_progress
from paywatch.sources.order_starts import load_order_starts, order_starts, read_order_starts
from paywatch.sources.publication_log import log_publications
from paywatch.sources.tables import REPORT_RUNS_SCHEMA, PaymentSources, read_table
from tests.test_edge_cases import T0, Y, report_row, sources, txn

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 2, 12, 22, 30, tzinfo=UTC)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_report_date_is_the_day_before_in_the_report_zone():
    assert report_date_at(RUN) == dt.date(2024, 2, 12)
    assert report_date_at(dt.datetime(2024, 2, 12, 21, 30)) == dt.date(2024, 2, 11)
    assert report_date_at(dt.datetime(2024, 7, 1, 0, 30, tzinfo=dt.timezone(dt.timedelta(hours=-5)))) == dt.date(2024, 6, 30)


def test_a_second_run_replaces_the_first(spark, zone):
    root = scratch_path(spark, "t_run")
    for passed in (False, True):
        src = sources(spark, [txn(1, 7, 50, passed), txn(2, 7, 50, True, ec="PayPal", minutes=-3000)])
        board = run_daily_report(src, RUN, f"{root}/history", f"{root}/export").collect()
    assert len(board) == 16 and {r.report_date for r in board} == {dt.date(2024, 2, 12)}
    row = next(r for r in board if (r.funnel, r.metric) == ("TryAuth", "Overall"))
    assert tuple(row)[3:] == (100.0, 100.0, 100.0, None, 1, 0.0, "green", "green")
    assert next(tuple(r)[3:] for r in board if (r.funnel, r.metric) == ("TryAuth", "PP")) == (None, 100.0, 100.0, None, 1, None, None, None)
    assert spark.read.parquet(f"{root}/history").count() == 4
    (export,) = spark.read.text(f"{root}/export").collect()
    assert [r["Period"][:2] for r in json.loads(export[0])] == ["P4", "P3", "P2", "P1"]


def test_a_report_that_lacks_a_period_is_not_published(spark):
    root = scratch_path(spark, "t_incomplete")
    report = daily_funnel_report(sources(spark, [txn(1, 7, 50, True)]), Y)
    with pytest.raises(IncompleteReport):
        publish_report(report.filter("Period NOT LIKE 'P2%'"), Y, f"{root}/history", f"{root}/export")
    assert read_if_exists(spark, f"{root}/history") is None and read_if_exists(spark, f"{root}/export") is None


def test_order_starts_do_not_depend_on_the_loads(spark, root):
    ledger = read_table(spark, f"{root}/odd", "payment_transactions")
    want = sorted(map(str, order_starts(ledger).drop("auth_key").collect()))
    for unit in ("week", "month"):
        target, progress = scratch_path(spark, "t_starts"), scratch_path(spark, "t_progress")
        load_order_starts(ledger, target, progress, unit=unit, max_batches=2)
        # A stop after the data but before the progress: everything is loaded once more.
        write_progress(spark, progress, None)
        load_order_starts(ledger, target, progress, unit=unit)
        load_order_starts(ledger, target, progress, unit=unit)
        assert sorted(map(str, read_order_starts(spark, target).collect())) == want


def test_a_late_row_moves_an_orders_start_out_of_the_report(spark):
    target, progress = scratch_path(spark, "t_starts"), scratch_path(spark, "t_progress")
    rows = [txn(1, 0, 30, True), txn(2, 7, 40, True), txn(2, 7, 50, True, minutes=-1)]
    late = dict(txn(1, 7, 20, True, minutes=-200 * 24 * 60), LoadedAt=T0 + dt.timedelta(days=3))
    found = []
    for ledger in (rows, [*rows, late]):
        src = sources(spark, ledger)
        load_order_starts(src.ledger, target, progress)
        found.append({r.OrderID: tuple(r)[1:] for r in read_order_starts(spark, target).collect()})
        kept = replace(src, order_starts=read_order_starts(spark, target))
        assert daily_funnel_report(kept, Y).collect() == daily_funnel_report(src, Y).collect()
    assert found[0][1] == (T0, None, None) and str(found[0][2][2]) == "50.00"
    assert found[1][1] == (late["TransactionTime"], late["TransactionTime"], late["Sum"]) and found[1][2] == found[0][2]


def test_reports_read_order_starts_instead_of_old_ledger_rows(spark, root):
    src = PaymentSources.from_parquet(spark, f"{root}/sf0.01")
    target, progress = scratch_path(spark, "t_starts"), scratch_path(spark, "t_progress")
    load_order_starts(src.ledger, target, progress, unit="month")
    kept = replace(src, order_starts=read_order_starts(spark, target))
    assert daily_funnel_report(kept, "2024-03-14").collect() == daily_funnel_report(src, "2024-03-14").collect()
    # The ledger then only holds rows from the earliest period on.
    recent = src.ledger.filter(F.col("TransactionTime") >= F.lit("2024-02-01").cast("timestamp_ntz"))
    assert daily_funnel_report(replace(kept, ledger=recent), "2024-03-14").collect() == daily_funnel_report(src, "2024-03-14").collect()


def test_publications_are_logged_once(spark):
    payloads = ['[{"Period": "P4"}, {"Period": "P3"}]', " [\n 1 , [2, 3] ] ", "[]", "[1, 2", None, "", '{"a": 1}', "[1] [2]", "[1]]", "[1]}",
                "[1],", '[1],"b":[2]', "[1],[2]"]
    day = dt.datetime(2024, 1, 2)
    runs = spark.createDataFrame([(i, day.date(), day, p) for i, p in enumerate(payloads)], REPORT_RUNS_SCHEMA)
    path = scratch_path(spark, "t_log")
    log_publications(runs.filter("run_id < 4"), path)
    log = {r.run_id: r for r in log_publications(runs.union(runs), path).collect()}
    assert spark.read.parquet(path).count() == len(payloads)
    assert [log[i].row_count for i in range(len(payloads))] == [2, 2, 0] + [None] * 10
    assert all(log[i].checksum == (p if p is None else hashlib.sha256(p.encode()).hexdigest()) for i, p in enumerate(payloads))


def test_open_follow_up_charges(spark):
    def order(order, *charges):
        return [txn(order, 7, 90, True), txn(order, 0, 5, True, minutes=1), *charges]

    pending = txn(2, 0, 80, None, minutes=9, token="p")
    src = sources(spark, [
        *order(1, txn(1, 0, 80, False, minutes=5), txn(1, 0, 70, False, minutes=6)),
        *order(2, txn(2, 0, 85, False, minutes=5), pending, pending),
        *order(3, txn(3, 0, 80, False, minutes=5), txn(3, 0, 80, True, minutes=6)),
        *order(4, txn(4, 0, 80, False, minutes=5, token="t")), *order(5),
        txn(6, 0, 80, False),  # no authorization: not a TRY order
        *order(7, txn(7, 0, 80, False, ec="PayPal", token="s", minutes=5)),
    ], [report_row("t", "True"), report_row("p", "Pending"), report_row("p", None), report_row("s", "False", sub="OTHER")],
        sites=[{"ID": 1, "SitePart": 1, "CreatedAt": T0, "CustomerID": 77, "CountryCode": None}])
    got = {r.OrderID: (r.CustomerID, r.attempts, str(r.amount_due), r.pending) for r in unpaid_try_orders(src).collect()}
    assert got == {1: (77, 2, "70.00", False), 2: (None, 2, "80.00", True), 7: (None, 1, "80.00", False)}
