"""A prefix tree of conversations: which openings they share, and how much text that sharing saves.

Conversations are first told apart by blocks of several turns. Every turn has a digest of all that was said up to it, and
the digest of a block's last turn stands for the whole block. Each distinct block is counted once, however many
conversations hold it. Only where one opening goes on with different blocks are their turns compared one by one, to find
the turn at which they part; elsewhere the turns of a block belong to the same conversations.

What a node sums up over its subtree is a sum over its conversations instead, so no step follows the tree level by
level. A node belongs to its smallest conversation. A conversation then owns the end of its path, and what comes before
that end is text that it shares with a smaller conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.llm.written import written

BLOCK_TURNS = 4
# Conversation ids are joined in ranges of this width before one digest is taken over all of them.
ID_RANGE = 4096

_STEP = "struct<depth:int,node:struct<a:bigint,b:bigint>,parent:struct<a:bigint,b:bigint>,size:bigint,start:bigint>"


def _root() -> F.Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _turn_rows(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, the digest of all turns up to it, and the text length before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.length(text).cast("long").alias("size"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.withColumn("depth", F.row_number().over(in_order))
    # Each place and its words give two numbers; those of an opening combine to its digest.
    digested = placed.withColumns({
        "a": F.bit_xor(F.xxhash64("depth", "said")).over(so_far),
        "b": F.bit_xor(F.xxhash64("said", "depth")).over(so_far),
        "start": F.sum("size").over(so_far) - F.col("size")})
    node = digested.withColumn("node", F.struct("a", "b"))
    return node.withColumn("parent", F.coalesce(F.lag("node").over(in_order), _root())).drop("a", "b", "said", "turn")


def _conversation_blocks(turns: DataFrame, conversations: DataFrame | None, block_turns: int) -> DataFrame:
    """One row for each conversation and block: the block's last node, the node before it, its turns, whether the
    conversation ends there, and the conversation's text length. The root is a block of its own."""
    rows = _turn_rows(turns)
    step = F.struct("depth", "node", "parent", "size", "start")
    blocks = rows.groupBy("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block")).agg(
        F.sort_array(F.collect_list(step)).alias("steps"), F.sum("size").alias("_size"))
    whole = Window.partitionBy("conv_id")
    blocks = blocks.select(
        "conv_id", F.element_at("steps", -1)["node"].alias("node"), F.element_at("steps", 1)["parent"].alias("before"), "steps",
        (F.col("block") == F.max("block").over(whole)).cast("int").alias("ends"), F.sum("_size").over(whole).alias("length"))
    ids = turns.select("conv_id", F.lit(0).alias("ends"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id", F.lit(1).alias("ends")))
    ids = ids.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.min("ends").alias("ends"))
    nothing = F.lit(None).cast("struct<a:bigint,b:bigint>")
    top = F.struct(F.lit(0), _root(), nothing, F.lit(0), F.lit(0)).cast(_STEP)
    roots = ids.select("conv_id", _root().alias("node"), nothing.alias("before"), F.array(top).alias("steps"), "ends",
                       F.lit(0).cast("long").alias("length"))
    return blocks.unionByName(roots)


def _nodes(blocks: DataFrame) -> DataFrame:
    """The tree's nodes, with sums of ``shared`` and ``leaf`` over their conversations."""
    distinct = blocks.groupBy("node").agg(
        F.first("before").alias("before"), F.first("steps").alias("steps"), F.count(F.lit(1)).alias("n"),
        F.sum("ends").alias("ends"), F.min(F.struct("conv_id", "shared")).alias("owner"),
        F.sum("shared").alias("shared"), F.sum("leaf").alias("leaf"))
    # All first blocks follow the root and count as parting without a look at the root, which would be one key of all.
    later = blocks.filter(F.col("before") != _root())
    parting = (later.groupBy("before").agg(F.min("node.a").alias("_least"), F.max("node.a").alias("_most"))
               .filter(F.col("_least") != F.col("_most")).select("before", F.lit(True).alias("_parts")))
    known = distinct.join(parting, "before", "left").withColumn(
        "_parts", F.coalesce("_parts", F.col("before") == _root(), F.lit(False)))
    steps = known.select(F.col("node").alias("_last"), "_parts", "n", F.col("ends").alias("_ends"), "owner", "shared", "leaf",
                         F.inline("steps"))
    steps = steps.withColumn("ends", F.when(F.col("node") == F.col("_last"), F.col("_ends")).otherwise(0)).drop("_last", "_ends")
    apart = steps.filter("_parts").groupBy("node", "parent", "depth", "size", "start").agg(
        F.sum("n").alias("n"), F.sum("ends").alias("ends"), F.min("owner").alias("owner"), F.sum("shared").alias("shared"),
        F.sum("leaf").alias("leaf"))
    return apart.unionByName(steps.filter(~F.col("_parts")).drop("_parts"))


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each node from its id ranges, which come in order; only the open node's state is held."""
    key, state = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
            if key == (a, b):
                state.update(b"," + ids.encode())
                continue
            if key:
                out.append((*key, state.hexdigest()))
            key, state = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=["a", "b", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, state.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ending_digests(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, ascending and joined by commas."""
    part = F.floor(F.col("conv_id") / ID_RANGE)
    ranges = blocks.filter("ends = 1").groupBy("node", part.alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    in_order = ranges.select("node.a", "node.b", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part")
    digests = in_order.select("a", "b", "ids").mapInPandas(_digest_ids, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in order of ``turn``, NULL first; turns of one number in a fixed order of their content. NULL role and text
    are empty, repeated turns stay. Turns without conv_id belong to no conversation and are left out. ``conversations``
    may name conversations (conv_id) that have no turns; they end at the root. Without any conversation there is no row.

    Returns conv_id (smallest conversation with this opening), depth, parent_conv_id, n_convs, n_children, n_leaves
    (openings in the subtree that nothing follows), saved_tokens (characters that storing each opening once saves in the
    subtree) and ends_sha256 (digest of the ids of conversations that end here).
    """
    blocks = written(_conversation_blocks(turns, conversations, block_turns), "conversation-blocks")
    none = F.lit(0).cast("long")
    first_look = _nodes(blocks.withColumns({"shared": none, "leaf": none}))
    owned = first_look.groupBy(F.col("owner.conv_id").alias("conv_id")).agg(
        F.min("start").alias("_shared"), F.max((F.col("ends") == F.col("n")).cast("long")).alias("_leaf"))
    length = blocks.groupBy("conv_id").agg(F.max("length").alias("_length"))
    shares = length.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("_shared", "_length").alias("shared"), F.coalesce("_leaf", none).alias("leaf"))
    nodes = written(_nodes(blocks.join(shares, "conv_id")), "conversation-nodes")

    parents = nodes.select(F.col("node").alias("parent"), F.col("owner.conv_id").alias("parent_conv_id"))
    children = nodes.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    saved = F.col("shared") - F.col("owner.shared") - (F.col("n") - 1) * F.col("start")
    return (nodes.join(parents, "parent", "left").join(children, "node", "left").join(_ending_digests(blocks), "node", "left")
            .select(F.col("owner.conv_id").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id",
                    F.col("n").alias("n_convs"), F.coalesce("n_children", none).alias("n_children"),
                    F.col("leaf").alias("n_leaves"), saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
