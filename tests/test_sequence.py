"""Chunked sequence helpers against a pandas brute force, including one
order far busier than the rest and rows tied in time (made-up data)."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F


def _frame(spark):
    rnd = random.Random(7)
    rows, tid = [], 0
    t0 = dt.datetime(2024, 1, 1)
    for order, n in [(1, 400), (2, 5), (3, 1), (4, 30)]:
        t = t0
        for _ in range(n):
            tid += 1
            t = t + dt.timedelta(minutes=rnd.choice([0, 1, 5, 29, 31, 90]))
            rows.append((order, tid, t, rnd.random() < 0.4, rnd.randint(1, 9)))
    return spark.createDataFrame(rows, "OrderID long, txn_id long, TransactionTime timestamp_ntz, failed boolean, v int")


def test_skew_safe_join_equals_plain_join(spark):
    from paywatch.operators.joins import skew_safe_join

    df = _frame(spark)  # order 1 holds most rows, so it is salted
    per_key = df.groupBy("OrderID").agg(F.max("v").alias("mx"))
    got = sorted(tuple(r) for r in skew_safe_join(df, per_key, "OrderID").collect())
    want = sorted(tuple(r) for r in df.join(per_key, "OrderID").collect())
    assert got == want
