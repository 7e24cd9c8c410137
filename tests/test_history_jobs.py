"""History tables: publishing, delivered-row upserts and resumable backfills."""

import datetime as dt
import json

from pyspark.sql import functions as F

from paywatch.plans.monitoring import report_history_load, upsert_delivered_reports
from paywatch.plans.reports import daily_funnel_report, publish_daily_report, run_history_backfill
from paywatch.sources.history import scratch_path
from paywatch.sources.tables import PaymentSources, read_table
from tests.helpers import rows_of


def test_publish_replaces_date_and_exports_json(spark, root):
    src = PaymentSources.from_parquet(spark, f"{root}/sf0.001")
    path = scratch_path(spark, "t_hist")
    text = publish_daily_report(src, "2024-03-14", path)
    publish_daily_report(src, "2024-03-14", path)
    publish_daily_report(src, "2024-03-13", path)
    rows = json.loads(text)
    assert [r["Period"][:2] for r in rows] == ["P4", "P3", "P2", "P1"] and len(rows[0]) == 21
    hist = spark.read.parquet(path)
    assert hist.count() == 8
    got = hist.filter(F.col("report_date") == "2024-03-14").orderBy(F.col("Period").desc()).drop("report_date")
    assert rows_of(got.select(*daily_funnel_report(src, "2024-03-14").columns)) == \
        rows_of(daily_funnel_report(src, "2024-03-14"))


def test_delivered_rows_upsert_latest_wins(spark, root):
    pub = read_table(spark, f"{root}/odd", "published_reports")
    path = scratch_path(spark, "t_delivered")
    first, second = pub.filter(F.hash("loaded_at") % 2 == 0), pub.filter(F.hash("loaded_at") % 2 != 0)
    upsert_delivered_reports(first, path)
    quarantine = upsert_delivered_reports(second, path)
    got = spark.read.parquet(path).select(*report_history_load(pub).columns)
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(report_history_load(pub)), key=repr)
    assert quarantine.count() == second.filter(~F.col("Period").isin(
        "P1. Previous month", "P2. MTD (excl yesterday)", "P3. Last 7d", "P4. Yesterday")).count()


def test_backfill_resumes_without_duplicates(spark, root):
    src = PaymentSources.from_parquet(spark, f"{root}/sf0.001")
    path = scratch_path(spark, "t_backfill")
    days = [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(5)]
    assert run_history_backfill(src, "2024-02-28", "2024-02-29", path) == days[1:3]
    assert run_history_backfill(src, "2024-02-27", "2024-03-02", path) == [days[0], *days[3:]]
    assert run_history_backfill(src, "2024-02-27", "2024-03-02", path) == []
    history = spark.read.parquet(path)
    assert history.count() == 20
    for day in (days[0], days[4]):
        got = history.filter(F.col("report_date") == day).orderBy(F.col("Period").desc())
        want = daily_funnel_report(src, day)
        assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_exported_json_array_reads_back(spark, root):
    from paywatch.sources.history import read_report_json_array
    from paywatch.sources.tables import DAILY_REPORT_SCHEMA

    src = PaymentSources.from_parquet(spark, f"{root}/sf0.001")
    report = daily_funnel_report(src, "2024-03-14")
    path = scratch_path(spark, "t_export") + ".json"
    text = publish_daily_report(src, "2024-03-14", scratch_path(spark, "t_export_hist"))
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    back = read_report_json_array(spark, path, DAILY_REPORT_SCHEMA)
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(report), key=repr)
