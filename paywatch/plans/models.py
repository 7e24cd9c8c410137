"""Prediction models trained and scored with Spark ML.

* ``auth_success_model``: probability that a TRY authorization attempt
  succeeds, from its method, amount, retry position, earlier failure and
  time, to decide which retries are worth making.
* ``order_outcome_model``: probability, known at authorization time, that a
  TRY order completes its follow-up capture.

Both use logistic regression over a small fixed feature set; features are
built with DataFrame aggregates and the chunked sequence helpers and written
once, since training reads them several times; the trained model scores the
held-out period on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.config import AUTH_MODIFIED, DEFAULT_CONFIG, FunnelConfig
from paywatch.operators.attempts import eligible, with_reports
from paywatch.operators.sequence import running_before
from paywatch.operators.try_orders import try_order_method_flags, try_stage_rows
from paywatch.functions.columns import payment_method, wall_clock
from paywatch.sources.history import written
from paywatch.sources.tables import PaymentSources

SCORE_FROM = _dt.date(2024, 3, 1)


def _fit_and_score(train: DataFrame, score: DataFrame, categorical: list[str], numeric: list[str],
                   label: str, out: str, key: str) -> DataFrame:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    model = Pipeline(stages=idx + [enc, vec, lr]).fit(train)
    return model.transform(score).select(key, vector_to_array("probability")[1].alias(out))


def first_report_outcome(src: PaymentSources, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct type-7 eligible attempts with the outcome of their earliest
    gateway report (by CreatedAt) if it is a clear True/False, otherwise the
    ledger's; rows with no outcome are dropped."""
    auths = eligible(src.ledger, "try", cfg).filter(F.col("TransactionType") == cfg.auth_type)
    r = with_reports(auths, src.gateway, ("Succeeded", "CreatedAt"))
    first = r.groupBy("txn_id", "OrderID", "TransactionTime", "Sum", "EcType", "IsSuccessful").agg(
        F.min_by("gw_succeeded", F.coalesce(F.col("report_created_at"),
                                            wall_clock("9999-01-01"))).alias("gw"))
    outcome = (F.when(F.col("gw") == "True", F.lit(True)).when(F.col("gw") == "False", F.lit(False))
               .otherwise(F.col("IsSuccessful")))
    return first.withColumn("outcome", outcome).drop("gw", "IsSuccessful")


def auth_success_model(src: PaymentSources, score_from=SCORE_FROM, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = first_report_outcome(src, cfg).withColumn("failed", (F.col("outcome") == F.lit(False)).cast("int"))
    seq = running_before(rows, ["OrderID"], ["TransactionTime", "txn_id"],
                         {"position": ("sum", F.lit(1)), "earlier_failed": ("max", F.col("failed"))},
                         inclusive=False)
    t = F.col("TransactionTime")
    position = F.col("position") + 1
    earlier_failed = F.coalesce("earlier_failed", F.lit(0))
    feats = seq.filter(F.col("outcome").isNotNull()).select(
        "txn_id", payment_method().alias("method"),
        F.log1p(F.col("Sum").cast("double")).alias("log_amount"),
        F.log(position.cast("double")).alias("log_position"),
        earlier_failed.cast("double").alias("earlier_failed"),
        # Retries behave differently after a failure than after a success.
        (F.log(position.cast("double")) * earlier_failed).alias("log_position_after_failure"),
        F.hour(t).cast("string").alias("hour"), F.dayofweek(t).cast("string").alias("weekday"),
        F.col("outcome").cast("double").alias("label"), F.to_date(t).alias("txn_date"))
    feats = written(feats, "attempt-features")
    cut = F.lit(score_from).cast("date")
    return _fit_and_score(feats.filter(F.col("txn_date") < cut), feats.filter(F.col("txn_date") >= cut),
                          ["method", "hour", "weekday"],
                          ["log_amount", "log_position", "earlier_failed", "log_position_after_failure"],
                          "label", "p_success", "txn_id")


def order_outcome_model(src: PaymentSources, score_from=SCORE_FROM, score_until=_dt.date(2024, 3, 15),
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    auths = try_stage_rows(src.ledger, src.gateway, dedupe=False, cfg=cfg).filter(
        F.col("TransactionType") == cfg.auth_type)
    per_order = auths.groupBy("OrderID", "first_date").agg(
        F.min(F.struct("TransactionTime", "txn_id", "pmt_method", "Sum")).alias("_first"),
        F.count_distinct("txn_id").alias("n_auth"),
        F.max((F.col("succeeded") == F.lit(False)).cast("int")).alias("any_failed"),
        F.max((F.col("sub_type_final") == AUTH_MODIFIED).cast("int")).alias("any_modified"))
    labels = (try_order_method_flags(src.ledger, src.gateway, cfg)
              .groupBy("OrderID").agg(F.max("followup_success").cast("double").alias("label")))
    t = F.col("_first.TransactionTime")
    feats = per_order.join(labels, "OrderID").select(
        "OrderID", "first_date", "label", F.col("_first.pmt_method").alias("method"),
        F.coalesce(F.log1p(F.col("_first.Sum").cast("double")), F.lit(0.0)).alias("log_amount"),
        F.log("n_auth").alias("n_auth"),
        F.coalesce("any_failed", F.lit(0)).cast("double").alias("any_failed"),
        F.coalesce("any_modified", F.lit(0)).cast("double").alias("any_modified"),
        F.hour(t).cast("string").alias("hour"), F.dayofweek(t).cast("string").alias("weekday"))
    feats = written(feats, "order-features")
    lo, hi = F.lit(score_from).cast("date"), F.lit(score_until).cast("date")
    return _fit_and_score(feats.filter(F.col("first_date") < lo), feats.filter(F.col("first_date").between(lo, hi)),
                          ["method", "hour", "weekday"], ["log_amount", "n_auth", "any_failed", "any_modified"],
                          "label", "p_followup", "OrderID")
