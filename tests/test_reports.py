"""The daily report and its loads on rows worked out by hand.

All orders, tokens and amounts are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paywatch.functions.columns import rate
from paywatch.plans.reports import daily_funnel_report
from paywatch.sources.history import export_report_rows, read_if_exists, scratch_path
from paywatch.sources.incremental import (
    gateway_current_load, ledger_incremental_load, read_gateway_current, read_ledger_target,
)
from paywatch.sources.tables import PaymentSources
from tests.test_edge_cases import T0, Y, report_row, sources, txn, yesterday


def test_empty_month_to_date_gives_nulls(spark, root):
    rows = daily_funnel_report(PaymentSources.from_parquet(spark, f"{root}/sf0.01"), "2024-03-01").collect()
    mtd = [r for r in rows if r["Period"].startswith("P2")][0]
    assert all(mtd[c] is None for c in mtd.asDict() if c != "Period")
    assert [r["Period"][:2] for r in rows] == ["P4", "P3", "P2", "P1"]


def test_late_evening_counts_in_any_session_zone(spark):
    late = 13 * 60 + 30  # 23:30
    src = sources(spark, [txn(1, 0, 20, True, minutes=late), txn(2, 0, 20, False, minutes=late)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = yesterday(spark, src)
            assert (row["Buy_Total"], row["Buy_Overall"]) == (2, 50.0), zone
            assert src.as_loaded(T0 + dt.timedelta(days=1)).ledger.count() == 2, zone
            assert src.as_loaded(T0 + dt.timedelta(hours=23)).ledger.count() == 0, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rates_round_exact_ties_up(spark):
    rows = spark.createDataFrame([(23, 160), (1, 3), (3, 2), (1, 0)], "n int, d int").select(rate("n", "d")).collect()
    assert [r[0] for r in rows] == [14.38, 33.33, 150.0, None]


def test_export_refuses_more_than_one_report(spark):
    four = spark.range(4).select(F.col("id").cast("string").alias("Period"))
    assert export_report_rows(four).count("Period") == 4
    with pytest.raises(ValueError):
        export_report_rows(four.union(four))


def test_rows_that_reach_a_loaded_month_later_are_not_lost(spark):
    first = sources(spark, [txn(1, 7, 10, True, txn_id=1)]).ledger
    both = sources(spark, [txn(1, 7, 10, True, txn_id=1), txn(2, 7, 10, True, txn_id=2)]).ledger
    for unit in ("hour", "month"):
        target, progress = scratch_path(spark, "t_ledger"), scratch_path(spark, "t_progress")
        assert ledger_incremental_load(first, target, progress, unit=unit) == 1
        assert ledger_incremental_load(both, target, progress, unit=unit) == 0
        assert sorted(r["txn_id"] for r in read_ledger_target(spark, target).collect()) == [1, 2]


def test_repeated_gateway_batches_do_not_count_twice(spark):
    gateway = sources(spark, [txn(1, 7, 10, True)], [report_row("a", "False"), report_row("a", "True"), report_row("b", "True")]).gateway
    target, progress = scratch_path(spark, "t_gateway"), scratch_path(spark, "t_progress")
    for _ in range(3):
        gateway_current_load(gateway, target, progress)
        found = {r["token"]: r["report_count"] for r in read_gateway_current(spark, target).collect()}
        assert found == {"a": 2, "b": 1}


def test_only_a_missing_table_reads_as_none(spark):
    path = scratch_path(spark, "t_missing")
    assert read_if_exists(spark, path) is None
    spark.range(0).write.parquet(path)
    assert read_if_exists(spark, path).count() == 0
    with pytest.raises(AnalysisException):
        read_if_exists(spark, path).select("no_such_column")
