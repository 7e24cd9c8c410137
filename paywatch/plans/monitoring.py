"""Report history: loading delivered rows, reshaping, deltas and alerts.

Delivered report rows (one per run date and period, possibly delivered more
than once) become a clean history keyed by (report_date, Period) where the
latest delivery wins.  From that history the board compares yesterday with
the last seven days per funnel and rate and colours the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.config import (
    DEFAULT_CONFIG, FUNNELS, METRIC_CODES, P1_PREVIOUS_MONTH, P2_MTD, P3_LAST_7D, P4_YESTERDAY, PERIOD_SHORT_NAMES,
    REQUIRED_SHORT_NAMES, STANDARD_PERIODS, FunnelConfig,
)
from paywatch.sources.tables import REPORT_METRIC_COLUMNS, REPORT_SCHEMA

RATE_METRICS = [code for code, _ in METRIC_CODES]


def latest_delivery(reports: DataFrame) -> DataFrame:
    """One row per (report_date, Period): the delivery with the latest
    loaded_at (rows tied on it are copies)."""
    cols = [c for c in reports.columns if c not in ("report_date", "Period")]
    return (reports.groupBy("report_date", "Period")
            .agg(F.max_by(F.struct(*cols), "loaded_at").alias("_r"))
            .select("report_date", "Period", "_r.*"))


def report_history_load(reports: DataFrame) -> DataFrame:
    """Clean history: standard labels only, latest delivery per key."""
    return latest_delivery(reports.filter(F.col("Period").isin(*STANDARD_PERIODS))).select(
        *[f.name for f in REPORT_SCHEMA.fields])


def quarantined_rows(reports: DataFrame) -> DataFrame:
    """Delivered rows whose period label is not one of the four standard ones."""
    return reports.filter(~F.col("Period").isin(*STANDARD_PERIODS) | F.col("Period").isNull())


def short_name(label: Column) -> Column:
    """Board name of a period label; unknown labels pass through unchanged."""
    expr = None
    for k, v in PERIOD_SHORT_NAMES.items():
        expr = (F.when(label == k, F.lit(v)) if expr is None else expr.when(label == k, F.lit(v)))
    return expr.otherwise(label)


def report_metrics_long(reports: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """One row per report date, period, funnel and metric (Total and the
    four rates), any label kept, latest delivery per (date, label)."""
    latest = latest_delivery(reports)
    wide = latest.select("report_date", short_name(F.col("Period")).alias("period_name"), "loaded_at",
                         *[F.col(c).cast("double").alias(c) for c in REPORT_METRIC_COLUMNS])
    long = wide.unpivot(["report_date", "period_name", "loaded_at"], REPORT_METRIC_COLUMNS, "column", "value")
    parts = F.split(F.col("column"), "_")
    out = long.select("report_date", "period_name", parts[0].alias("funnel"), parts[1].alias("metric"),
                      "value", "loaded_at")
    return out if keep_loaded_at else out.drop("loaded_at")


def missing_periods(reports: DataFrame) -> DataFrame:
    """(report_date, period_name) for each required period a run lacks."""
    present = reports.select("report_date", short_name(F.col("Period")).alias("period_name"))
    expected = reports.select("report_date").distinct().select(
        "report_date", F.explode(F.array(*[F.lit(n) for n in REQUIRED_SHORT_NAMES])).alias("period_name"))
    return expected.join(present, ["report_date", "period_name"], "left_anti")


def _yesterday_vs_week(long: DataFrame) -> DataFrame:
    """Yesterday and Last 7d values side by side per date, funnel, metric."""
    rates = long.filter(F.col("metric").isin(*RATE_METRICS)
                        & F.col("period_name").isin("Yesterday", "Last 7d"))

    def pick(name):
        return F.max_by(F.when(F.col("period_name") == name, F.struct("value")),
                        F.when(F.col("period_name") == name, F.col("loaded_at")))["value"]

    return (rates.groupBy("report_date", "funnel", "metric")
            .agg(pick("Yesterday").alias("yesterday"), pick("Last 7d").alias("last_7d"),
                 F.max(F.col("period_name") == "Yesterday").alias("_has_y"),
                 F.max(F.col("period_name") == "Last 7d").alias("_has_w"))
            .filter(F.col("_has_y") & F.col("_has_w")).drop("_has_y", "_has_w"))


def delta_pp() -> Column:
    """Yesterday minus last 7 days, rounded to two decimals first, so the
    inclusive thresholds apply to the shown value."""
    return F.round(F.col("yesterday") - F.col("last_7d"), 2)


def level(delta: Column, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    return (F.when(delta.isNull(), F.lit(None).cast("string"))
            .when(delta <= F.lit(cfg.red_delta), F.lit("red"))
            .when(delta <= F.lit(cfg.yellow_delta), F.lit("yellow"))
            .otherwise(F.lit("green")))


def trend(delta: Column, metric: Column, cfg: FunnelConfig = DEFAULT_CONFIG) -> Column:
    return (F.when(delta.isNull() | (metric != "Overall"), F.lit(None).cast("string"))
            .when(delta < F.lit(cfg.trend_delta), F.lit("red"))
            .otherwise(F.lit("green")))


def rate_deltas(reports: DataFrame) -> DataFrame:
    return _yesterday_vs_week(report_metrics_long(reports, keep_loaded_at=True)).withColumn("delta_pp", delta_pp())


def alert_levels(reports: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    d = rate_deltas(reports)
    return d.select("report_date", "funnel", "metric", "delta_pp",
                    level(F.col("delta_pp"), cfg).alias("level"),
                    trend(F.col("delta_pp"), F.col("metric"), cfg).alias("trend"))


def daily_alert_board(reports: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per complete run date, funnel and rate: yesterday, last_7d, delta_pp,
    level, trend and the funnel's yesterday total."""
    long = report_metrics_long(reports, keep_loaded_at=True)
    complete = (long.filter(F.col("period_name").isin(*REQUIRED_SHORT_NAMES))
                .groupBy("report_date").agg(F.count_distinct("period_name").alias("_n"))
                .filter(F.col("_n") == len(REQUIRED_SHORT_NAMES)).select("report_date"))
    long = long.join(complete, "report_date", "left_semi")
    pairs = _yesterday_vs_week(long).withColumn("delta_pp", delta_pp())
    totals = (long.filter((F.col("metric") == "Total") & (F.col("period_name") == "Yesterday"))
              .groupBy("report_date", "funnel")
              .agg(F.max_by("value", "loaded_at").cast("long").alias("yesterday_total")))
    return pairs.join(totals, ["report_date", "funnel"], "left").select(
        "report_date", "funnel", "metric", "yesterday", "last_7d", "delta_pp",
        level(F.col("delta_pp"), cfg).alias("level"),
        trend(F.col("delta_pp"), F.col("metric"), cfg).alias("trend"), "yesterday_total")


def report_board(history: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The board of computed reports (report_date, Period and the metric
    columns, one row per date and period): per date, funnel and rate the four
    periods side by side, the funnel's yesterday total, and the alert that
    yesterday against the last seven days gives.  NULL rates stay NULL."""
    def cell(name, period):
        return F.max(F.when(F.col("Period") == period, F.col(name)))

    rows = history.groupBy("report_date").agg(F.array(*[
        F.struct(F.lit(f).alias("funnel"), F.lit(m).alias("metric"),
                 cell(f"{f}_{m}", P4_YESTERDAY).alias("yesterday"), cell(f"{f}_{m}", P3_LAST_7D).alias("last_7d"),
                 cell(f"{f}_{m}", P2_MTD).alias("mtd"), cell(f"{f}_{m}", P1_PREVIOUS_MONTH).alias("prev_month"),
                 cell(f"{f}_Total", P4_YESTERDAY).alias("yesterday_total"))
        for f in FUNNELS for m in RATE_METRICS]).alias("_rows"))
    board = rows.select("report_date", F.inline("_rows")).withColumn("delta_pp", delta_pp())
    return board.withColumns({"level": level(F.col("delta_pp"), cfg), "trend": trend(F.col("delta_pp"), F.col("metric"), cfg)})


def alert_episodes(board: DataFrame) -> DataFrame:
    """Drops on the alert board (``daily_alert_board``) joined into episodes:
    per funnel and metric the longest runs of yellow and red dates with no
    green date between them.  Dates without a level neither end an episode
    nor count in it."""
    series = Window.partitionBy("funnel", "metric")
    green = F.col("level") == "green"
    # Alerts between the same two green dates have seen equally many of them.
    marked = board.filter(F.col("level").isNotNull()).withColumns({
        "_greens": F.count(F.when(green, 1)).over(series.orderBy("report_date")),
        "_all_greens": F.count(F.when(green, 1)).over(series)})
    worst = F.min(F.struct("delta_pp", "report_date"))
    return marked.filter(~green).groupBy("funnel", "metric", "_greens", "_all_greens").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("alert_days"), F.count(F.when(F.col("level") == "red", 1)).alias("red_days"),
        worst["delta_pp"].alias("worst_delta_pp"), worst["report_date"].alias("worst_date"),
    ).withColumn("ended", F.col("_greens") < F.col("_all_greens")).drop("_greens", "_all_greens")


def board_quarantine(reports: DataFrame) -> DataFrame:
    """Run dates the board leaves out, with the period names they lack."""
    return (missing_periods(reports).groupBy("report_date")
            .agg(F.array_sort(F.collect_set("period_name")).alias("missing")))


def report_restatements(reports: DataFrame) -> DataFrame:
    """Keys delivered more than once: first and last Overall per funnel."""
    overall = [f"{f}_Overall" for f in FUNNELS]
    keyed = reports.groupBy("report_date", "Period").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(F.struct(*overall), "loaded_at").alias("_first"),
        F.max_by(F.struct(*overall), "loaded_at").alias("_last"),
    ).filter(F.col("deliveries") >= 2)
    stacked = keyed.select(
        "report_date", "Period", "deliveries",
        F.inline(F.array(*[F.struct(F.lit(f).alias("funnel"), F.col("_first")[f"{f}_Overall"].alias("first_overall"),
                                     F.col("_last")[f"{f}_Overall"].alias("last_overall")) for f in FUNNELS])))
    return stacked.select("report_date", "Period", "funnel", "deliveries", "first_overall", "last_overall",
                          F.round(F.col("last_overall") - F.col("first_overall"), 2).alias("change"))


def compare_reports(published: DataFrame, recomputed: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Cells of the 20 metric columns where two report tables disagree: by
    more than ``tolerance`` or NULL on exactly one side."""
    def long(df, name):
        return df.select("report_date", "Period", *[F.col(c).cast("double").alias(c) for c in REPORT_METRIC_COLUMNS]) \
            .unpivot(["report_date", "Period"], REPORT_METRIC_COLUMNS, "column", name)

    j = long(published, "published").join(long(recomputed, "recomputed"), ["report_date", "Period", "column"])
    p, r = F.col("published"), F.col("recomputed")
    differs = (p.isNull() != r.isNull()) | (F.abs(p - r) > F.lit(tolerance))
    return j.filter(differs.eqNullSafe(True))


def upsert_delivered_reports(reports: DataFrame, history_path: str) -> DataFrame:
    """Merge delivered report rows into the clean history at
    ``history_path`` (partitioned by report_date): per (report_date, Period)
    the latest delivery, old or new, wins; dates not delivered now are left
    alone.  Returns the rows quarantined for unknown labels."""
    from paywatch.sources.history import overwrite_partitions, read_if_exists

    spark = reports.sparkSession
    fresh = report_history_load(reports)
    merged = fresh
    existing = read_if_exists(spark, history_path, REPORT_SCHEMA)
    if existing is not None:
        touched = existing.join(fresh.select("report_date").distinct(), "report_date", "left_semi")
        merged = report_history_load(touched.unionByName(fresh))
    overwrite_partitions(merged.checkpoint(eager=True), history_path, "report_date")
    return quarantined_rows(reports)
