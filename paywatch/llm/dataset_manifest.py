"""A manifest of a data set as a tree of digests, so that any row can be proved to belong to it unchanged.

Rows are the leaves. Within each part of the data (a language, say) every few consecutive nodes are hashed to their
parent until one is left; the parts' nodes then form a tree of their own, whose top stands for the whole data set. Each row
gets the digests beside its path to the top: with them anyone can compute the top again from the row alone.

Siblings are found by lag and lead over fixed distances: on one level they stand one apart, on the next as far as the
first nodes of two neighbouring runs. One sort of a block of rows thus serves many levels. A block's top is one row of the
next round, so no step sees more than a block at once, however large a part is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.llm.written import written

FANOUT = 2
# Levels that one round climbs; a block has FANOUT ** LEVELS rows.
LEVELS = 10


def digest(*values: Column | str) -> Column:
    """SHA-256 in hexadecimal of the values in order: each its length in bytes, a colon and the value, or `-` if NULL."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The top that follows from a leaf and its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digests(path: Column | str) -> Column:
    """The digests of a path in one text, from the leaf upwards."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds each row's place in its tree and the tree's number of rows.

    Rows are sorted by range across the cluster and numbered in each range; the counts of ranges give what comes before.
    """
    ranged = written(rows.repartitionByRange(tree, *order).withColumn("_range", F.spark_partition_id()), "manifest-ranges")
    before = Window.partitionBy(tree).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(tree, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(tree).alias("_tree"), F.col("_range").alias("_part"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(tree)).alias("_rows"))
    within = F.row_number().over(Window.partitionBy(tree, "_range").orderBy(*order))
    placed = ranged.withColumn("_place", within - 1)
    joined = placed.join(ranges, placed[tree].eqNullSafe(ranges["_tree"]) & (placed["_range"] == ranges["_part"]))
    return joined.withColumn("_place", F.col("_place") + F.col("_before")).drop("_tree", "_part", "_range", "_before")


def _climb(rows: DataFrame, tree: str, node: str, most: int, fanout: int, levels: int) -> DataFrame:
    """Adds `path` and `top` to numbered rows; ``most`` is the number of rows of the largest tree."""
    size = fanout ** levels
    rows = rows.withColumns({"_block": F.floor(F.col("_place") / size), "_node": F.col(node)})
    block = Window.partitionBy(tree, "_block").orderBy("_place")
    sides = []
    for level in range(levels):
        # A node stands on the row of its first leaf; the other rows hold NULL.
        apart = fanout ** level
        first, slot = F.col("_place") % apart == 0, F.floor(F.col("_place") / apart) % fanout
        runs = F.col("_rows") > apart
        left = [F.when(slot >= k, F.lag("_node", k * apart).over(block)).otherwise("") for k in range(fanout - 1, 0, -1)]
        right = [F.when(slot + k < fanout, F.coalesce(F.lead("_node", k * apart).over(block), F.lit(""))).otherwise("")
                 for k in range(1, fanout)]
        rows = rows.withColumns({"_left": F.concat(*left), "_right": F.concat(*right)})
        side = f"_side{level}"
        sides.append(side)
        parent = F.when(runs, F.sha2(F.concat("_node", "_right"), 256)).otherwise(F.col("_node"))
        rows = rows.withColumns({side: F.when(first & runs, F.struct(F.col("_left").alias("left"), F.col("_right").alias("right"))),
                                 "_node": F.when(F.col("_place") % (apart * fanout) == 0, parent)})
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What stands beside a node stands beside all leaves below it: the last value seen holds until the next node begins.
    path = F.filter(F.array(*[F.last(side, ignorenulls=True).over(so_far) for side in sides]), lambda beside: beside.isNotNull())
    rows = rows.withColumn("path", path).drop("_left", "_right", *sides)
    if most <= size:
        return rows.withColumn("top", F.first("_node").over(so_far)).drop("_node", "_block", "_place", "_rows")

    rows = written(rows, "manifest-blocks")
    above_tree, above_block = f"_{tree}", f"_{tree}_block"  # each round has names of its own
    tops = rows.filter(F.col("_place") % size == 0).select(
        F.col(tree).alias(above_tree), F.col("_block").alias(above_block), F.col("_block").alias("_place"),
        F.ceil(F.col("_rows") / size).alias("_rows"), "_node")
    above = _climb(tops, above_tree, "_node", -(-most // size), fanout, levels).select(
        above_tree, above_block, F.col("path").alias("_path"), "top")
    joined = rows.join(above, rows[tree].eqNullSafe(above[above_tree]) & (rows["_block"] == above[above_block]))
    return joined.withColumn("path", F.concat("path", "_path")).drop("_node", "_block", "_place", "_rows", above_tree, above_block, "_path")


def add_paths(rows: DataFrame, tree: str, order: list[str], node: str, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Adds to each row its `path` and the `top` of its tree: the rows of equal ``tree`` in ascending ``order``."""
    numbered = _numbered(rows, tree, order)
    most = numbered.agg(F.max("_rows")).first()[0] or 0
    return _climb(numbered, tree, node, most, fanout, levels)


def build_manifest(leaves: DataFrame, part: str = "lang", order: str = "doc_id", fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """The rows of ``leaves`` (``part``, ``order``, `leaf`: the row's digest, and any other columns) with `subroot`, the top of
    the row's part, `root`, the top of the data set, and `path`, the digests to the left and right of the row's way up.

    Parts are ordered by value, NULL first. Repeated rows are leaves of their own; rows of equal ``order`` stand in the order
    of their digests. An empty table gives no rows. Columns named with a leading underscore, `path`, `top`, `subroot` or
    `root` are reserved.
    """
    leaves = written(leaves, "manifest-leaves")  # texts are read and hashed once
    parts = add_paths(leaves, part, [order, "leaf"], "leaf", fanout, levels).withColumnRenamed("top", "subroot")
    parts = written(parts, "manifest-parts")
    tops = parts.groupBy(F.col(part).alias("_value")).agg(F.first("subroot").alias("_subroot")).withColumn("_all", F.lit(0))
    above = add_paths(tops, "_all", ["_value"], "_subroot", fanout, levels).select("_value", F.col("path").alias("_path"), F.col("top").alias("root"))
    return parts.join(above, parts[part].eqNullSafe(above["_value"])).withColumn("path", F.concat("path", "_path")).drop("_value", "_path")
