"""A log of delivered report files: when each run sent what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.sources.history import read_if_exists


def array_length(text: str | Column) -> Column:
    """Number of elements of a text that is one complete JSON array, else
    NULL.  `json_array_length` stops at the array's end; what follows it would
    break the list and the object that the text is put into here."""
    t = F.col(text) if isinstance(text, str) else text
    in_list = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"rows":'), t, F.lit("}"))))
    return F.when((in_list == 1) & (in_object == 1), F.json_array_length(t)).cast("long")


def log_entries(runs: DataFrame) -> DataFrame:
    """run_id, report_date, delivered_at, the payload's row_count and the
    SHA-256 checksum of its bytes as stored, one row per run."""
    return runs.select("run_id", "report_date", "delivered_at", array_length("payload").alias("row_count"),
                       F.sha2("payload", 256).alias("checksum"))


def log_publications(runs: DataFrame, path: str) -> DataFrame:
    """Add the runs that the log at ``path`` lacks, and return the log.  Logged
    runs stay as they are, so a repeated or restarted load adds nothing twice."""
    spark = runs.sparkSession
    entries = log_entries(runs.dropDuplicates(["run_id"]))
    log = read_if_exists(spark, path, entries.schema)
    if log is not None:
        entries = entries.join(log.select("run_id"), "run_id", "left_anti")
    entries.write.mode("append").parquet(path)
    return spark.read.schema(entries.schema).parquet(path)
