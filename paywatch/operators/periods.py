"""Reporting periods and the report-date spine.

A report for date Y (the run's "yesterday") compares four inclusive date
ranges: the previous calendar month, month to date before Y, the seven days
before Y, and Y itself.  Periods are derived from a column of report dates so
one plan serves a single run and a backfill of many dates alike.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.config import P1_PREVIOUS_MONTH, P2_MTD, P3_DEEP, P3_LAST_7D, P4_YESTERDAY

# A date no attempt can precede: marks a milestone that is always reached.
ALWAYS = _dt.date(1900, 1, 1)


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def report_dates(spark: SparkSession, first, last) -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive, built on the
    executors (no driver-side list)."""
    first, last = as_date(first), as_date(last)
    if last < first:
        raise ValueError("last report date precedes the first")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("report_date"))


def range_start(report_date: Column) -> Column:
    """First day of the month before the report date's month: the earliest
    day any period of that report covers."""
    return F.add_months(F.trunc(report_date, "month"), -1)


def reporting_periods(dates: DataFrame, variant: str = "daily", date_col: str = "report_date") -> DataFrame:
    """Four periods per report date: report_date, period, d_start, d_end,
    sort_order.  ``variant='deep'`` labels the seven-day period as the deep
    dive does.  Month to date is empty (d_start > d_end) on the 1st."""
    if variant not in ("daily", "deep"):
        raise ValueError("variant must be 'daily' or 'deep'")
    y = F.col(date_col)
    month_start = F.trunc(y, "month")
    p3 = P3_DEEP if variant == "deep" else P3_LAST_7D

    def period(label, start, end, order):
        return F.struct(F.lit(label).alias("period"), start.alias("d_start"), end.alias("d_end"),
                        F.lit(order).alias("sort_order"))

    return dates.select(
        y.alias("report_date"),
        F.inline(F.array(
            period(P1_PREVIOUS_MONTH, F.add_months(month_start, -1), F.date_sub(month_start, 1), 1),
            period(P2_MTD, month_start, F.date_sub(y, 1), 2),
            period(p3, F.date_sub(y, 7), F.date_sub(y, 1), 3),
            period(P4_YESTERDAY, y, y, 4),
        )),
    )


def tag_periods(df: DataFrame, periods: DataFrame, date_col: str) -> DataFrame:
    """Copy each row into every period whose inclusive range holds
    ``date_col``; rows in no period drop out.  ``periods`` is small (four rows
    per report date) and is broadcast for the range join."""
    p = periods.select("period", "sort_order", "d_start", "d_end")
    return (df.join(F.broadcast(p), F.col(date_col).between(F.col("d_start"), F.col("d_end")))
            .drop("d_start", "d_end"))
