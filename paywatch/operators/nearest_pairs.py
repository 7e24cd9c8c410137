"""One-to-one matching of two sets of events that lie closest in time.

Of all pairs within reach the closest is taken first, then the next among
those still free.  That is the same as taking, again and again, every pair in
which each side is the other's closest free partner; many such pairs are found
at once.  A partner is looked for among neighbours in time order, so no step
makes all pairs of a busy moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.sources.history import written


def _closest(points: DataFrame, reach: int) -> DataFrame:
    """For the first left and the first right event of each key and time, the
    closest event of the other side (gap and id), NULL if none is in reach."""
    moments = points.groupBy("key", "at").agg(F.min("left_id").alias("left_id"), F.min("right_id").alias("right_id"))
    # Events meet in stretches as long as the reach; copies show the neighbours across an edge.
    own = F.floor(F.col("at") / reach)
    near = moments.withColumn("_own", own).withColumn("_stretch", F.explode(F.array(own - 1, own, own + 1)))
    stretch = Window.partitionBy("key", "_stretch")

    def neighbours(side: str) -> list[Column]:
        event = F.when(F.col(side).isNotNull(), F.struct("at", F.col(side).alias("id")))
        past = [F.last(event, ignorenulls=True).over(stretch.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
                for order in (F.col("at").asc(), F.col("at").desc())]
        return [event, *past]

    def closest(side: str) -> Column:
        gaps = [F.struct(F.abs(n["at"] - F.col("at")).alias("gap"), n["id"].alias("id")) for n in (F.col(f"_{side}{i}") for i in range(3))]
        return F.array_min(F.filter(F.array(*gaps), lambda x: x["gap"] <= reach))

    seen = near.select("*", *[n.alias(f"_{side}{i}") for side in ("left_id", "right_id") for i, n in enumerate(neighbours(side))])
    return seen.filter(F.col("_stretch") == F.col("_own")).select(
        "left_id", "right_id", closest("right_id").alias("for_left"), closest("left_id").alias("for_right"))


def nearest_pairs(left: DataFrame, right: DataFrame, reach: int) -> DataFrame:
    """Pairs (left_id, right_id, gap) of ``left`` and ``right`` events (id, key,
    at) of equal key whose times, as numbers, are at most ``reach`` apart.  Each
    id is in one pair at most; a right id may have several events and is paired
    by one of them.  Equal gaps go to the smaller left id, then the smaller
    right id.  Events without key or time stay alone."""
    kinds = dict(left.dtypes)["id"], dict(right.dtypes)["id"]
    points = left.select("key", "at", F.col("id").alias("left_id"), F.lit(None).cast(kinds[1]).alias("right_id")).unionByName(
        right.select("key", "at", F.lit(None).cast(kinds[0]).alias("left_id"), F.col("id").alias("right_id")))
    points = points.filter(F.col("key").isNotNull() & F.col("at").isNotNull())
    found = None
    while True:
        points = written(points, "free-events")
        best = written(_closest(points, reach), "closest-events")
        lefts = best.filter("left_id IS NOT NULL AND for_left IS NOT NULL").select("left_id", F.col("for_left.id").alias("right_id"), F.col("for_left.gap").alias("gap"))
        rights = (best.filter("right_id IS NOT NULL AND for_right IS NOT NULL").groupBy("right_id")
                  .agg(F.min(F.struct("for_right.gap", "for_right.id")).alias("_b"))
                  .select("right_id", F.col("_b.id").alias("left_id"), F.col("_b.gap").alias("gap")))
        pairs = written(lefts.join(rights, ["left_id", "right_id", "gap"]), "event-pairs")
        if pairs.isEmpty():
            return pairs if found is None else found
        found = pairs if found is None else found.unionByName(pairs)
        points = points.join(pairs.select("left_id"), "left_id", "left_anti").join(pairs.select("right_id"), "right_id", "left_anti")
