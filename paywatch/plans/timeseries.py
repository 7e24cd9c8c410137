"""Daily rate series: anomaly scores, level shifts and a weekly forecast.

Each (funnel, method) series has one point per day, so a series grows with
the length of the history, not with the ledger; windows partitioned by
series and a per-series pandas step (change points) stay small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["funnel", "method"]


def _day_number():
    return F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))


def rate_anomaly_scores(timeline: DataFrame, lookback_days: int = 28, min_points: int = 7,
                        z_threshold: float = -3.0) -> DataFrame:
    """z-score of each day's rate against the previous ``lookback_days`` days
    of the same series (mean and sample standard deviation of non-NULL
    rates); anomaly when z <= ``z_threshold``."""
    pts = timeline.filter(F.col("rate").isNotNull()).withColumn("_d", _day_number())
    w = Window.partitionBy(*SERIES).orderBy("_d").rangeBetween(-lookback_days, -1)
    s = pts.select("day", *SERIES, "rate",
                   F.count("rate").over(w).alias("n_baseline"),
                   F.avg("rate").over(w).alias("baseline_mean"),
                   F.stddev_samp("rate").over(w).alias("baseline_sd"))
    z = F.when((F.col("n_baseline") >= min_points) & (F.col("baseline_sd") != 0),
               (F.col("rate") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return s.withColumn("z", z).withColumn("anomaly", F.coalesce(F.col("z") <= z_threshold, F.lit(False)))


def _sse(prefix, prefix2, a, b):
    n = b - a
    s = prefix[b] - prefix[a]
    return (prefix2[b] - prefix2[a]) - s * s / n


def binary_segmentation(values: np.ndarray, min_segment: int = 7, min_split_len: int = 14,
                        penalty: float = 3.0) -> list[int]:
    """Indices where a new segment starts.  A segment of at least
    ``min_split_len`` points is split where the summed squared deviation of
    the two parts (each at least ``min_segment`` long) is smallest, earliest
    on ties, if that lowers the segment's sum by more than
    ``penalty * ln(len) * var(series)``; both parts are split again."""
    x = np.asarray(values, dtype=float)
    n = len(x)
    if n < min_split_len:
        return []
    s2 = float(np.var(x))
    prefix = np.concatenate([[0.0], np.cumsum(x)])
    prefix2 = np.concatenate([[0.0], np.cumsum(x * x)])
    splits, todo = [], [(0, n)]
    while todo:
        a, b = todo.pop()
        length = b - a
        if length < min_split_len:
            continue
        ts = np.arange(a + min_segment, b - min_segment + 1)
        if len(ts) == 0:
            continue
        costs = np.array([_sse(prefix, prefix2, a, t) + _sse(prefix, prefix2, t, b) for t in ts])
        best = int(np.argmin(costs))
        gain = _sse(prefix, prefix2, a, b) - costs[best]
        if gain > penalty * np.log(length) * s2:
            t = int(ts[best])
            splits.append(t)
            todo.extend([(a, t), (t, b)])
    return sorted(splits)


CHANGEPOINT_SCHEMA = "funnel string, method string, change_day date, mean_before double, mean_after double"


def _series_changepoints(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    x = pdf["rate"].to_numpy(dtype=float)
    days = pdf["day"].tolist()
    cuts = binary_segmentation(x)
    bounds = [0] + cuts + [len(x)]
    rows = []
    for i, t in enumerate(cuts, start=1):
        before = x[bounds[i - 1]:t]
        after = x[t:bounds[i + 1]]
        rows.append((pdf["funnel"].iloc[0], pdf["method"].iloc[0], days[t], float(before.mean()),
                     float(after.mean())))
    return pd.DataFrame(rows, columns=["funnel", "method", "change_day", "mean_before", "mean_after"])


def rate_changepoints(timeline: DataFrame) -> DataFrame:
    """Level shifts of every (funnel, method) series by binary segmentation,
    one series per pandas group."""
    pts = timeline.filter(F.col("rate").isNotNull()).select(*SERIES, "day", "rate")
    return pts.groupBy(*SERIES).applyInPandas(_series_changepoints, CHANGEPOINT_SCHEMA)


def daily_rate_forecast(timeline: DataFrame, horizon_days: int = 7, lookback_days: int = 28) -> DataFrame:
    """Next ``horizon_days`` days of each series: the mean of the last
    ``lookback_days`` days plus that weekday's average deviation from it,
    with an expected range of two standard deviations of the residuals."""
    pts = timeline.filter(F.col("rate").isNotNull())
    last = pts.groupBy(*SERIES).agg(F.max("day").alias("last_day"))
    recent = (pts.join(last, SERIES)
              .filter(F.col("day") > F.date_sub(F.col("last_day"), lookback_days)))
    level = recent.groupBy(*SERIES).agg(F.avg("rate").alias("level"), F.count("rate").alias("n_history"))
    dev = (recent.join(level, SERIES).withColumn("_wd", F.dayofweek("day"))
           .groupBy(*SERIES, "_wd").agg(F.avg(F.col("rate") - F.col("level")).alias("weekday_effect")))
    resid = (recent.join(level, SERIES).withColumn("_wd", F.dayofweek("day")).join(dev, SERIES + ["_wd"])
             .groupBy(*SERIES).agg(F.stddev_samp(F.col("rate") - F.col("level") - F.col("weekday_effect"))
                                   .alias("resid_sd")))
    future = last.select(*SERIES, F.explode(F.sequence(F.date_add("last_day", 1),
                                                       F.date_add("last_day", horizon_days))).alias("day"))
    out = (future.join(level, SERIES).join(resid, SERIES, "left").withColumn("_wd", F.dayofweek("day"))
           .join(dev, SERIES + ["_wd"], "left"))
    # Rates are never negative, but a method's rate may exceed 100.
    forecast = F.greatest(F.col("level") + F.coalesce("weekday_effect", F.lit(0.0)), F.lit(0.0))
    spread = 2 * F.coalesce(F.col("resid_sd"), F.lit(0.0))
    return out.select("day", *SERIES, F.round(forecast, 2).alias("forecast"),
                      F.round(F.greatest(forecast - spread, F.lit(0.0)), 2).alias("lower"),
                      F.round(forecast + spread, 2).alias("upper"), "n_history")
