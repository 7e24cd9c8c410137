"""Readers, JSON exchange and restartable incremental loads."""

import pytest

from paywatch.sources.history import read_report_json, scratch_path, write_report_json
from paywatch.sources.incremental import (
    current_reports, gateway_current_load, ledger_incremental_load, read_gateway_current, read_ledger_target,
)
from paywatch.sources.tables import LEDGER_SCHEMA, conform, read_table
from paywatch.plans.diagnostics import scan_sources, SOURCE_TABLES
from tests.helpers import duck


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_report_json_roundtrip_is_exact(spark, root):
    pub = read_table(spark, f"{root}/odd", "published_reports")
    path = scratch_path(spark, "test_json")
    write_report_json(pub, path)
    back = read_report_json(spark, path)
    assert back.schema == pub.schema
    assert _multiset(back) == _multiset(pub)


def test_missing_required_column_fails(spark, root):
    df = spark.read.parquet(f"{root}/sf0.001/payment_transactions.parquet").drop("EcType")
    with pytest.raises(ValueError):
        conform(df, LEDGER_SCHEMA)


def test_scan_sources_counts(spark, root):
    base = f"{root}/odd"
    got = {(r["table"], r["check"]): r["n"] for r in
           scan_sources({n: read_table(spark, base, n) for n in SOURCE_TABLES}).collect()}
    con = duck(base)
    assert len(got) == 16
    for t in SOURCE_TABLES:
        rows = con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0]
        distinct = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})").fetchall()[0][0]
        assert got[(t, "rows")] == rows
        assert got[(t, "exact_copies")] == rows - distinct


def test_ledger_load_survives_replay(spark, root):
    ledger = read_table(spark, f"{root}/odd", "payment_transactions")
    target, progress = scratch_path(spark, "t_ledger"), scratch_path(spark, "t_progress")
    assert ledger_incremental_load(ledger, target, progress, unit="month", max_batches=2) == 2
    # A stop after the data write but before the progress write replays a
    # batch; simulate it by rewinding progress to the start.
    from paywatch.sources.incremental import write_progress

    write_progress(spark, progress, None)
    ledger_incremental_load(ledger, target, progress, unit="month")
    got = read_ledger_target(spark, target)
    assert got.count() == ledger.select("txn_id").distinct().count()
    assert _multiset(got) == _multiset(ledger.dropDuplicates(["txn_id"]))


def test_gateway_current_matches_batch_rule(spark, root):
    gw = read_table(spark, f"{root}/odd", "gateway_reports")
    target, progress = scratch_path(spark, "t_gw"), scratch_path(spark, "t_gwp")
    gateway_current_load(gw, target, progress, unit="month")
    got = read_gateway_current(spark, target)
    assert _multiset(got) == _multiset(current_reports(gw))
    counts = {r[0]: r[1] for r in gw.groupBy("token").count().collect()}
    assert all(counts[r["token"]] == r["report_count"] for r in got.collect())
