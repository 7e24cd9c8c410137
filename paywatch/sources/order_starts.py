"""When each order began, kept up to date from new ledger loads.

A daily report leaves out orders that began before its periods.  With this
table it need not read the ledger's history for that.

A load adds rows only for orders that it starts or whose start it moves back,
in a partition of its own.  So the table has about one row per order, nothing
that is written is ever rewritten by a later load, and a load that was cut off
simply runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from paywatch.config import DEFAULT_CONFIG, FunnelConfig
from paywatch.functions.columns import attempt_key, wall_clock
from paywatch.operators.attempts import eligible
from paywatch.sources.history import overwrite_partitions, read_if_exists
from paywatch.sources.incremental import batch_bounds, next_bound, read_progress, write_progress
from paywatch.sources.tables import MONEY

ORDER_STARTS_SCHEMA = StructType([
    StructField("OrderID", LongType()),
    StructField("first_time", TimestampNTZType()),
    StructField("first_auth_time", TimestampNTZType()),
    StructField("first_auth_amount", MONEY),
])
# Besides, the place of the first authorization among the order's attempts, and the load.
_STORED = StructType(ORDER_STARTS_SCHEMA.fields + [StructField("auth_key", DecimalType(38, 0)), StructField("load", StringType())])


def order_starts(ledger: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per order with eligible attempts: the time of the first, and time and
    amount of the first authorization, NULL if there is none."""
    auth = F.when(F.col("TransactionType") == cfg.auth_type, attempt_key())
    return eligible(ledger, "try", cfg).groupBy("OrderID").agg(
        F.min("TransactionTime").alias("first_time"), F.min_by("TransactionTime", auth).alias("first_auth_time"),
        F.min_by("Sum", auth).alias("first_auth_amount"), F.min(auth).alias("auth_key"))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("OrderID").agg(
        F.min("first_time").alias("first_time"), F.min_by("first_auth_time", "auth_key").alias("first_auth_time"),
        F.min_by("first_auth_amount", "auth_key").alias("first_auth_amount"), F.min("auth_key").alias("auth_key"))


def load_order_starts(ledger: DataFrame, target: str, progress: str, unit: str = "day", max_batches: int | None = None,
                      cfg: FunnelConfig = DEFAULT_CONFIG) -> int:
    """Bring the table at ``target`` up to date with the ledger's loads, one
    ``unit`` of LoadedAt after the other.  The last load is read again, as rows
    may have joined it since.  Returns the number of new loads."""
    spark, done = ledger.sparkSession, 0
    after = read_progress(spark, progress)
    for start in batch_bounds(ledger, "LoadedAt", unit, after):
        if max_batches is not None and done >= max_batches:
            break
        end = next_bound(start, unit)
        load = f"{start:%Y-%m-%d %H}"
        new = order_starts(ledger.filter((F.col("LoadedAt") >= wall_clock(start)) & (F.col("LoadedAt") < wall_clock(end))), cfg)
        stored = read_if_exists(spark, target, _STORED)
        if stored is not None:
            known = _merged(stored.filter(F.col("load") < load)).select(
                "OrderID", F.col("first_time").alias("_time"), F.col("auth_key").alias("_key"))
            earlier = F.col("_time").isNull() | (F.col("first_time") < F.col("_time"))
            earlier_auth = F.col("auth_key").isNotNull() & (F.col("_key").isNull() | (F.col("auth_key") < F.col("_key")))
            new = new.join(known, "OrderID", "left").filter(earlier | earlier_auth).drop("_time", "_key")
        overwrite_partitions(new.withColumn("load", F.lit(load)), target, "load")
        write_progress(spark, progress, start)
        done += start != after
    return done


def read_order_starts(spark: SparkSession, target: str) -> DataFrame:
    """The table's state: one row per order."""
    return _merged(spark.read.schema(_STORED).parquet(target)).drop("auth_key")
