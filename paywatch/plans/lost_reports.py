"""Payment attempts and gateway reports that lost each other's token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import DEFAULT_CONFIG, GATEWAY, FunnelConfig
from paywatch.functions.columns import micros, provider
from paywatch.operators.attempts import distinct_attempts, eligible
from paywatch.operators.nearest_pairs import nearest_pairs
from paywatch.sources.history import written
from paywatch.sources.tables import PaymentSources

REACH_MINUTES = 10


def recover_lost_reports(src: PaymentSources, reach_minutes: int = REACH_MINUTES, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pair card-gateway attempts that have no report with reported tokens
    that no attempt carries, by equal amount and closest time.  Attempts and
    tokens left over are listed too, each exactly once."""
    token = F.col("OrchestratorToken")
    reported = src.gateway.select(F.col("token").alias("OrchestratorToken")).distinct()
    rows = eligible(src.ledger, "try", cfg).filter(provider() == GATEWAY).select(
        "txn_id", "OrderID", "Sum", micros().alias("at"), "OrchestratorToken")
    # NULL tokens match nothing and need not meet the reports.
    lost = rows.filter(token.isNotNull()).join(reported, "OrchestratorToken", "left_anti").unionByName(rows.filter(token.isNull()))
    attempts = written(distinct_attempts(lost).drop("OrchestratorToken"), "attempts-without-report")
    carried = src.ledger.filter(token.isNotNull()).select(token.alias("token")).distinct()
    reports = written(src.gateway.select("token", "Amount", micros("CreatedAt").alias("at")).distinct()
                      .join(carried, "token", "left_anti"), "reports-without-attempt")
    pairs = nearest_pairs(attempts.select(F.col("txn_id").alias("id"), F.col("Sum").alias("key"), "at"),
                          reports.select(F.col("token").alias("id"), F.col("Amount").alias("key"), "at"), reach_minutes * 60_000_000)
    pairs = pairs.select(F.col("left_id").alias("txn_id"), F.col("right_id").alias("token"), (F.col("gap") / 1e6).alias("gap_seconds"))
    alone = reports.select("token").distinct().join(pairs, "token", "left_anti")
    return attempts.join(pairs, "txn_id", "left").select("txn_id", "OrderID", "token", "gap_seconds").unionByName(
        alone, allowMissingColumns=True)
