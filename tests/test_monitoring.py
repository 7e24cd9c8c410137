"""Report history, deltas and alerts against the DuckDB SQL beside them."""

from paywatch.plans import monitoring as mon
from paywatch.sources.tables import read_table
from tests.helpers import duck, rows_of, rows_of_duck, sql_file


def _published(spark, root):
    return read_table(spark, f"{root}/sf0.01", "published_reports")


def test_history_keeps_latest_standard_rows(spark, root):
    got = sorted(rows_of(mon.report_history_load(_published(spark, root))), key=lambda r: (r[0], r[1]))
    want = sorted(rows_of_duck(duck(f"{root}/sf0.01").sql(sql_file("report_history_load"))), key=lambda r: (r[0], r[1]))
    assert got == want


def test_missing_periods(spark, root):
    got = sorted(rows_of(mon.missing_periods(_published(spark, root))))
    want = sorted(rows_of_duck(duck(f"{root}/sf0.01").sql(sql_file("missing_periods"))))
    assert got == want and len(got) > 0


def test_alert_board_levels_follow_rounded_delta(spark, root):
    board = mon.daily_alert_board(_published(spark, root)).collect()
    assert board
    for r in board:
        d = r["delta_pp"]
        if d is None:
            assert r["level"] is None and r["trend"] is None
            continue
        assert d == round(r["yesterday"] - r["last_7d"], 2)
        assert r["level"] == ("red" if d <= -3 else "yellow" if d <= -1 else "green")
        if r["metric"] == "Overall":
            assert r["trend"] == ("red" if d < -0.5 else "green")
        else:
            assert r["trend"] is None


def test_board_only_complete_dates(spark, root):
    pub = _published(spark, root)
    missing = {r[0] for r in mon.missing_periods(pub).select("report_date").collect()}
    board_dates = {r[0] for r in mon.daily_alert_board(pub).select("report_date").distinct().collect()}
    assert board_dates and not (board_dates & missing)
    quarantine = {r[0] for r in mon.board_quarantine(pub).collect()}
    assert quarantine == missing


def test_restatements_match_sql(spark, root):
    got = sorted(rows_of(mon.report_restatements(_published(spark, root))))
    want = sorted(rows_of_duck(duck(f"{root}/sf0.01").sql(sql_file("report_restatements"))))
    assert got == want
