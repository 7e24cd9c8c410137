"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written as Parquet to a new folder below the session's checkpoint folder and read again.

    Lost executors then cost no earlier work, and Spark knows the table's size when it chooses a join.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.getCheckpointDir()
    if shared is None:
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    path = f"{shared}/{name}-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.parquet(path)
