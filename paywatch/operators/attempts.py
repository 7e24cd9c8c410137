"""Eligible ledger attempts, reconciled with the gateway's reports.

The gateway join is the one place where ledger rows meet gateway rows.  Rows
without a token can never match, so they bypass the join instead of piling
into the single shuffle partition that NULL keys hash to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from paywatch.config import DEFAULT_CONFIG, FunnelConfig
from paywatch.functions.columns import fraud_flag, payment_method, provider, reconciled_outcome, wall_clock

# Gateway report columns carried onto attempts, under names that cannot
# collide with ledger columns (Spark resolves names case-insensitively).
REPORT_COLUMNS = {
    "Succeeded": ("gw_succeeded", StringType()),
    "Message": ("gw_message", StringType()),
    "Metadata_sub_transaction_type": ("gw_sub_type", StringType()),
    "Metadata_order_type": ("gw_order_type", StringType()),
    "CreatedAt": ("report_created_at", TimestampNTZType()),
    "GatewayType": ("gw_route", StringType()),
}


def eligible(ledger: DataFrame, funnel: str = "try", cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attempts the funnels consider: positive-amount receipts and
    authorizations ('try') or positive-amount receipts ('buy_sub')."""
    if funnel == "try":
        types = [cfg.receipt_type, cfg.auth_type]
    elif funnel == "buy_sub":
        types = [cfg.receipt_type]
    else:
        raise ValueError("funnel must be 'try' or 'buy_sub'")
    return ledger.filter(F.col("TransactionType").isin(types) & (F.col("Sum") > 0))


def attempts_since(ledger: DataFrame, day) -> DataFrame:
    """Attempts from ``day`` on; those without a time are kept."""
    t = F.col("TransactionTime")
    return ledger.filter((t >= wall_clock(day)) | t.isNull())


def distinct_attempts(ledger: DataFrame) -> DataFrame:
    """One row per ledger id: change-data replays repeat whole rows."""
    return ledger.dropDuplicates(["txn_id"])


EMPTY_TOKEN_SALTS = 32


def with_reports(ledger: DataFrame, gateway: DataFrame, columns=tuple(REPORT_COLUMNS),
                 salts: int = EMPTY_TOKEN_SALTS, matched_only: bool = False) -> DataFrame:
    """Left-join every attempt to each gateway report of its token.

    A token reported twice yields two rows; an attempt without a matching
    report keeps NULL report columns.  Matching is exact and case-sensitive.
    NULL tokens skip the join.  The empty token, which many attempts carry,
    is salted: those attempts spread over ``salts`` join keys and any gateway
    rows with an empty token are repeated once per salt, so every match is
    still made exactly once.  With ``matched_only`` attempts without a report
    are left out.
    """
    token = F.col("OrchestratorToken")
    g = gateway.select(
        F.col("token").alias("_report_token"),
        F.explode(F.when(F.col("token") == "", F.sequence(F.lit(0), F.lit(salts - 1)))
                  .otherwise(F.array(F.lit(0)))).alias("_report_salt"),
        *[F.col(c).alias(REPORT_COLUMNS[c][0]) for c in columns])
    keyed = ledger.filter(token.isNotNull()).withColumn(
        "_salt", F.when(token == "", F.pmod(F.xxhash64("txn_id"), F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    joined = keyed.join(
        g, (keyed["OrchestratorToken"] == g["_report_token"]) & (keyed["_salt"] == g["_report_salt"]),
        "inner" if matched_only else "left"
    ).drop("_report_token", "_report_salt", "_salt")
    if matched_only:
        return joined
    bare = ledger.filter(token.isNull()).select(
        "*", *[F.lit(None).cast(REPORT_COLUMNS[c][1]).alias(REPORT_COLUMNS[c][0]) for c in columns])
    return joined.unionByName(bare)


def classify(df: DataFrame) -> DataFrame:
    """Add the reconciled outcome, fraud flag, payment method and provider."""
    return df.withColumns({
        "succeeded": reconciled_outcome(),
        "fraud_flag": fraud_flag(),
        "pmt_method": payment_method(),
        "provider": provider(),
    })


def reconciled_attempts(ledger: DataFrame, gateway: DataFrame, funnel: str | None = None,
                        dedupe: bool = True, columns=tuple(REPORT_COLUMNS),
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger rows (optionally only eligible ones), reconciled and classified."""
    rows = eligible(ledger, funnel, cfg) if funnel else ledger
    if dedupe:
        rows = distinct_attempts(rows)
    return classify(with_reports(rows, gateway, columns))


def attempt_outcomes(ledger: DataFrame, gateway: DataFrame, funnel: str = "try",
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct eligible ledger row with ok_any / fail_any: its
    reconciled outcome is true (false) in some matching report or, without
    a report, in the ledger."""
    r = reconciled_attempts(ledger, gateway, funnel=funnel, cfg=cfg)
    return r.groupBy("txn_id", "OrderID", "TransactionTime", "TransactionType", "Sum", "pmt_method").agg(
        F.max(F.col("succeeded").eqNullSafe(True).cast("int")).alias("ok_any"),
        F.max((F.col("succeeded") == F.lit(False)).cast("int")).alias("fail_any"))
