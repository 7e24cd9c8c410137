"""Restartable incremental loads into Parquet tables.

Both loads consume their source in time-ordered batches, merge each batch
into a target table by key, and record progress (the start of the last
committed batch) in a small progress table.  The next run reads that batch again, since
rows may have reached its hour, day or month after it was read.  A batch is merged by rewriting
only the target partitions it touches; the merged rows are checkpointed to
the shared checkpoint folder first, so the rewrite never reads files it is
replacing.  Re-running a batch after a stop yields the same rows, so a
restart neither loses nor duplicates data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from paywatch.functions.columns import start_of, wall_clock
from paywatch.sources.history import overwrite_partitions, read_if_exists
from paywatch.sources.tables import GATEWAY_SCHEMA, LEDGER_SCHEMA

PROGRESS_SCHEMA = StructType([StructField("committed_until", TimestampNTZType())])


def read_progress(spark: SparkSession, path: str):
    """Start of the last committed batch, or None before the first."""
    progress = read_if_exists(spark, path, PROGRESS_SCHEMA)
    return None if progress is None else progress.agg(F.max("committed_until")).first()[0]


def write_progress(spark: SparkSession, path: str, until) -> None:
    spark.createDataFrame([(until,)], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def batch_bounds(df: DataFrame, ts: str, unit: str, after) -> list:
    """Start of each ``unit`` bucket of ``ts`` holding rows at or after
    ``after``; one value per bucket, so the list is bounded by the time span."""
    rows = df if after is None else df.filter(F.col(ts) >= wall_clock(after))
    buckets = rows.select(start_of(unit, ts).alias("b")).distinct().orderBy("b").collect()
    return [r[0] for r in buckets]


def next_bound(b, unit: str):
    if unit == "hour":
        return b + _dt.timedelta(hours=1)
    if unit == "day":
        return b + _dt.timedelta(days=1)
    if unit == "week":
        return b + _dt.timedelta(days=7)
    if unit == "month":
        return (b.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
    raise ValueError(f"unsupported batch unit {unit}")


LEDGER_TARGET_SCHEMA = StructType(LEDGER_SCHEMA.fields + [StructField("txn_date", DateType())])


def ledger_incremental_load(ledger: DataFrame, target: str, progress: str, unit: str = "hour",
                            max_batches: int | None = None) -> int:
    """Merge ledger rows into ``target`` (one row per txn_id, partitioned by
    transaction date) batch by batch in LoadedAt order.  Returns the number
    of new batches committed in this call."""
    spark = ledger.sparkSession
    done = 0
    after = read_progress(spark, progress)
    for b in batch_bounds(ledger, "LoadedAt", unit, after):
        if max_batches is not None and done >= max_batches:
            break
        batch = (ledger.filter((F.col("LoadedAt") >= wall_clock(b)) & (F.col("LoadedAt") < wall_clock(next_bound(b, unit))))
                 .withColumn("txn_date", F.to_date("TransactionTime")))
        dates = [r[0] for r in batch.select("txn_date").distinct().collect()]
        existing = read_if_exists(spark, target, LEDGER_TARGET_SCHEMA)
        merged = batch
        if existing is not None and dates:
            merged = existing.filter(F.col("txn_date").isin(dates)).unionByName(batch)
        merged = merged.dropDuplicates(["txn_id"]).checkpoint(eager=True)
        overwrite_partitions(merged, target, "txn_date")
        write_progress(spark, progress, b)
        done += b != after  # reading the last batch again is no new one
    return done


def read_ledger_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*[f.name for f in LEDGER_SCHEMA.fields])


def _current_order() -> list:
    return [F.col("CreatedAt").desc(), F.col("Succeeded").asc_nulls_last(), F.col("Message").asc_nulls_last()]


def current_reports(reports: DataFrame) -> DataFrame:
    """One row per token: the latest report (ties: smallest Succeeded, then
    smallest Message, NULLs last) with report_count, the token's number of
    input rows (an input may carry a prior count in ``report_count``)."""
    cols = [f.name for f in GATEWAY_SCHEMA.fields]
    r = reports if "report_count" in reports.columns else reports.withColumn("report_count", F.lit(1).cast("long"))
    w = Window.partitionBy("token")
    ranked = r.withColumn("_rank", F.row_number().over(w.orderBy(*_current_order()))) \
        .withColumn("_count", F.sum("report_count").over(w))
    return ranked.filter(F.col("_rank") == 1).select(*cols, F.col("_count").cast("long").alias("report_count"))


def gateway_current_load(gateway: DataFrame, target: str, progress: str, unit: str = "day",
                         max_batches: int | None = None) -> int:
    """Add gateway reports to the table at ``target``, batch by batch in
    CreatedAt order.  Each batch is its own partition with one row per token,
    so a batch writes only itself, and writing it again replaces it.  Readers
    take the latest row per token (``read_gateway_current``)."""
    spark = gateway.sparkSession
    done = 0
    after = read_progress(spark, progress)
    for b in batch_bounds(gateway, "CreatedAt", unit, after):
        if max_batches is not None and done >= max_batches:
            break
        batch = gateway.filter((F.col("CreatedAt") >= wall_clock(b)) & (F.col("CreatedAt") < wall_clock(next_bound(b, unit))))
        overwrite_partitions(current_reports(batch).withColumn("batch", F.lit(f"{b:%Y-%m-%dT%H}")), target, "batch")
        write_progress(spark, progress, b)
        done += b != after  # reading the last batch again is no new one
    return done


def read_gateway_current(spark: SparkSession, target: str) -> DataFrame:
    """One row per token: its latest report and the number of its reports."""
    return current_reports(spark.read.parquet(target).drop("batch"))
