"""Session settings the jobs are designed for, and the shared checkpoint
folder for long lineages."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from runtime sizes (a size-checked
# broadcast), coalesces small shuffle partitions and splits skewed join
# partitions; skew splitting is allowed even where it costs one extra
# shuffle, since one busy order can otherwise hold a third of a join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), or
    None when the session names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
