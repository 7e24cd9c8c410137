"""Declared schemas of the payment sources and a lazy reader for them.

Every reader selects only declared columns and casts them to the declared
types, so Catalyst prunes the Parquet scan to the columns a query uses and
pushes its filters into the scan.  A missing required column fails the read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

from paywatch.config import FUNNELS, METRIC_CODES

MONEY = DecimalType(18, 2)

LEDGER_SCHEMA = StructType([
    StructField("txn_id", LongType()),
    StructField("OrderID", LongType()),
    StructField("TransactionTime", TimestampNTZType()),
    StructField("TransactionType", IntegerType()),
    StructField("Sum", MONEY),
    StructField("IsSuccessful", BooleanType()),
    StructField("EcType", StringType()),
    StructField("OrchestratorToken", StringType()),
    StructField("LoadedAt", TimestampNTZType()),
])

GATEWAY_SCHEMA = StructType([
    StructField("token", StringType()),
    StructField("Succeeded", StringType()),
    StructField("Message", StringType()),
    StructField("Metadata_sub_transaction_type", StringType()),
    StructField("Metadata_order_type", StringType()),
    StructField("CreatedAt", TimestampNTZType()),
    StructField("Amount", MONEY),
    StructField("GatewayType", StringType()),
    StructField("PaymentMethodType", StringType()),
])

ORDER_SITES_SCHEMA = StructType([
    StructField("ID", LongType()),
    StructField("SitePart", IntegerType()),
    StructField("CreatedAt", TimestampNTZType()),
    StructField("CustomerID", LongType()),
    StructField("CountryCode", StringType()),
])

RECURRING_SCHEMA = StructType([
    StructField("RecurringOrderId", LongType()),
    StructField("SubscriptionId", LongType()),
    StructField("AttemptsAmount", IntegerType()),
    StructField("ScheduledDate", DateType()),
    StructField("Status", StringType()),
])


def _report_fields() -> list[StructField]:
    fields = []
    for funnel in FUNNELS:
        fields.append(StructField(f"{funnel}_Total", LongType()))
        for code, _ in METRIC_CODES:
            fields.append(StructField(f"{funnel}_{code}", DoubleType()))
    return fields


# The daily report's 20 metric columns, in delivery order.
REPORT_METRIC_FIELDS = _report_fields()
REPORT_METRIC_COLUMNS = [f.name for f in REPORT_METRIC_FIELDS]

DAILY_REPORT_SCHEMA = StructType([StructField("Period", StringType())] + REPORT_METRIC_FIELDS)

# A delivered report row: the run's report date, the report row and its
# delivery time.
REPORT_SCHEMA = StructType(
    [StructField("report_date", DateType()), StructField("Period", StringType())]
    + REPORT_METRIC_FIELDS
    + [StructField("loaded_at", TimestampNTZType())]
)

# The file each daily run sent, as text.
REPORT_RUNS_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("report_date", DateType()),
    StructField("delivered_at", TimestampNTZType()),
    StructField("payload", StringType()),
])

TABLE_SCHEMAS = {
    "payment_transactions": LEDGER_SCHEMA,
    "gateway_reports": GATEWAY_SCHEMA,
    "order_sites": ORDER_SITES_SCHEMA,
    "recurring_orders": RECURRING_SCHEMA,
    "published_reports": REPORT_SCHEMA,
    "report_runs": REPORT_RUNS_SCHEMA,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns of ``schema`` cast to their declared types.

    Raises ``ValueError`` naming any declared column the input lacks.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` conformed to its declared schema."""
    return conform(spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet"), TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class PaymentSources:
    """The payment inputs of one data set, as lazy conformed DataFrames.

    Any DataFrame with the declared columns can be passed in, for example a
    catalog table or a filtered view (``as_loaded`` builds one).
    """

    ledger: DataFrame
    gateway: DataFrame
    order_sites: DataFrame
    recurring: DataFrame
    # When each order began, if such a table is kept (sources.order_starts).
    order_starts: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, base: str) -> "PaymentSources":
        return cls(
            ledger=read_table(spark, base, "payment_transactions"),
            gateway=read_table(spark, base, "gateway_reports"),
            order_sites=read_table(spark, base, "order_sites"),
            recurring=read_table(spark, base, "recurring_orders"),
        )

    def as_loaded(self, cutoff) -> "PaymentSources":
        """The sources as they stood at ``cutoff``: ledger rows loaded and
        gateway reports created by then; the order tables whole."""
        ts = F.lit(str(cutoff)).cast("timestamp_ntz")
        return PaymentSources(
            ledger=self.ledger.filter(F.col("LoadedAt") <= ts),
            gateway=self.gateway.filter(F.col("CreatedAt") <= ts),
            order_sites=self.order_sites,
            recurring=self.recurring,
        )
