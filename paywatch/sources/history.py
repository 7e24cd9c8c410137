"""Sinks: report histories, JSON exchange files and upserted tables.

Tables are plain Parquet folders partitioned by a date column.  Writes use
dynamic partition overwrite, so rewriting a date replaces exactly that date's
partition and leaves the others; this makes every write idempotent and lets
an interrupted job simply run again.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paywatch.config import STANDARD_PERIODS
from paywatch.sources.tables import REPORT_SCHEMA

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's shared checkpoint
    folder (``spark.checkpoint.dir``)."""
    from paywatch.session import checkpoint_dir

    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh scratch folder and read
    again: later steps read only the columns they use, and a lost executor
    costs no earlier work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write.  Any
    other failure to read it is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(path))


def write_report_json(reports: DataFrame, path: str) -> None:
    """Report rows as JSON objects keyed by column name, one folder per
    report date.  NULL cells are written as explicit nulls."""
    (reports.repartition("report_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").option("timestampNTZFormat", TS_FORMAT)
     .partitionBy("report_date").json(path))


def read_report_json(spark: SparkSession, path: str, schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """Read report rows written by ``write_report_json`` (or delivered as
    JSON lines) with the declared schema."""
    df = (spark.read.schema(schema).option("timestampNTZFormat", TS_FORMAT)
          .option("mode", "FAILFAST").json(path))
    return df.select(*[f.name for f in schema.fields])


def read_report_json_array(spark: SparkSession, path: str, schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """Read a delivered file holding one JSON array of report rows."""
    return (spark.read.schema(schema).option("multiLine", "true")
            .option("timestampNTZFormat", TS_FORMAT).json(path))


def export_report_rows(report: DataFrame) -> str:
    """The four rows of one daily report as a JSON array of objects keyed by
    column name (the exchange format of the delivery step).  The report is
    four rows, so collecting it is bounded."""
    rows = report.take(len(STANDARD_PERIODS) + 1)
    if len(rows) > len(STANDARD_PERIODS):
        raise ValueError("not one daily report: it has more rows than periods")
    return json.dumps([r.asDict() for r in rows], default=str)


def write_report_history(history: DataFrame, path: str) -> None:
    """Upsert report rows into a history table partitioned by report_date:
    the dates in ``history`` are replaced, all other dates kept."""
    overwrite_partitions(history, path, "report_date")


def finished_dates(spark: SparkSession, path: str) -> set[_dt.date]:
    """Report dates already present in a history table (empty if none)."""
    df = read_if_exists(spark, path)
    if df is None:
        return set()
    return {r[0] for r in df.select("report_date").distinct().collect()}
