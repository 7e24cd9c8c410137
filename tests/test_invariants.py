"""Laws of the reports and checks on their physical plans."""

from pyspark.sql import functions as F

from paywatch.plans.reports import daily_funnel_report, report_backfill, try_deep_dive_report, deep_dive_backfill
from paywatch.sources.tables import PaymentSources
from tests.helpers import rows_of


def _src(spark, root, folder="sf0.01"):
    return PaymentSources.from_parquet(spark, f"{root}/{folder}")


def test_backfill_rows_equal_single_runs(spark, root):
    src = _src(spark, root)
    hist = report_backfill(src, "2024-02-28", "2024-03-02").cache()
    for d in ["2024-02-28", "2024-03-01", "2024-03-02"]:
        one = hist.filter(F.col("report_date") == d).orderBy(F.col("sort_order").desc()).drop(
            "report_date", "sort_order")
        assert rows_of(one) == rows_of(daily_funnel_report(src, d))
    deep = deep_dive_backfill(src, "2024-03-01", "2024-03-01").orderBy(F.col("sort_order").desc()).drop(
        "report_date", "sort_order")
    assert rows_of(deep) == rows_of(try_deep_dive_report(src, "2024-03-01"))


def test_replayed_rows_do_not_change_reports(spark, root):
    src = _src(spark, root, "sf0.001")
    doubled = PaymentSources(src.ledger.unionByName(src.ledger), src.gateway, src.order_sites, src.recurring)
    assert rows_of(daily_funnel_report(doubled, "2024-03-14")) == rows_of(daily_funnel_report(src, "2024-03-14"))
    assert rows_of(try_deep_dive_report(doubled, "2024-03-14")) == rows_of(try_deep_dive_report(src, "2024-03-14"))


def test_partitioning_does_not_change_reports(spark, root):
    src = _src(spark, root, "sf0.001")
    shuffled = PaymentSources(src.ledger.repartition(13), src.gateway.repartition(5), src.order_sites,
                              src.recurring)
    assert rows_of(daily_funnel_report(shuffled, "2024-03-14")) == rows_of(daily_funnel_report(src, "2024-03-14"))


def test_overall_rates_within_bounds(spark, root):
    hist = report_backfill(_src(spark, root), "2024-02-01", "2024-03-31")
    for f in ["TryAuth", "TryShip", "Buy", "Sub"]:
        bad = hist.filter((F.col(f"{f}_Overall") < 0) | (F.col(f"{f}_Overall") > 100)).count()
        assert bad == 0


def test_report_plan_has_no_python_or_cartesian(spark, root):
    plan = daily_funnel_report(_src(spark, root, "sf0.001"), "2024-03-14")._jdf.queryExecution() \
        .executedPlan().toString()
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct"]:
        assert banned not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, root):
    plan = daily_funnel_report(_src(spark, root, "sf0.001"), "2024-03-14")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "LoadedAt" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [In(TransactionType" in plan or "PushedFilters: [IsNotNull" in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_read_the_ledger_once_with_and_once_without_tokens(spark, root):
    from paywatch.plans.diagnostics import attempt_sessions

    assert _plan(attempt_sessions(_src(spark, root, "sf0.001"))).count("FileScan parquet") == 3


def test_outcome_model_scores_features_written_once(spark, root):
    from paywatch.plans.models import order_outcome_model

    plan = _plan(order_outcome_model(_src(spark, root, "sf0.01")))
    assert "FileScan parquet" in plan and "Exchange" not in plan
