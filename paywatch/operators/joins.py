"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000
SALTS = 32


def hot_keys(rows: DataFrame, key: str, share: int = HOT_SHARE) -> DataFrame:
    """Keys holding more than 1/``share`` of ``rows``: at most ``share`` of
    them exist, so the result is small enough to broadcast whatever the data
    size."""
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") * F.lit(share) > total).select(key))


def skew_safe_join(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner",
                   salt_col: str = "txn_id", salts: int = SALTS, share: int = HOT_SHARE,
                   counted: DataFrame | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Join many ``rows`` to ``per_key`` (one row per key) on ``key`` and the
    columns ``also``.

    Rows of hot keys (``hot_keys``) spread over ``salts`` join keys by a hash
    of ``salt_col``; the matching ``per_key`` row is repeated once per salt.
    Other keys join with salt 0, so the result equals a plain join.  Hot keys
    are counted on ``counted`` if given: the bare table behind ``rows`` tells
    them without computing ``rows`` once more.
    """
    hot = F.broadcast(hot_keys(rows if counted is None else counted, key, share).withColumn("_hot", F.lit(True)))
    r = rows.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(salt_col), F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    k = per_key.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return r.join(k.drop("_hot"), [key, "_salt", *also], how).drop("_hot", "_salt")
