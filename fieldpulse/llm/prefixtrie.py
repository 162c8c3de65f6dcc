"""The trie of conversation prefixes, with subtree sums from an Euler tour.

Conversations that begin alike share prefixes; a node stands for one distinct prefix. A tour
around the trie enters each node, visits its subtrees and leaves it again. Its arcs are built
from the nodes' own neighbours only: first child, next sibling, parent. Ranking that list of
arcs from its end sums leaves and savings along it, and what lies between a node's two arcs
is its subtree. No step follows a path or holds a conversation, a family or a subtree in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm.common import written
from fieldpulse.llm.listrank import SHORT, sums_to_end
from fieldpulse.llm.mixing import word_count
from fieldpulse.sources.tables import numbered

# Turns of one conversation, or ids of conversations that end alike, that are put together at once.
BLOCK = 1024
KEY = ["depth", "a", "b"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, a, b, parent_a, parent_b, words, ends) for each turn: the prefix up to it.

    A prefix is known by 128 bits: the exclusive or of a hash of each turn and its depth. Such
    sums can be taken block by block, so a very long conversation is spread over tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        word_count("text").alias("words"),
    )
    placed = numbered(hashed, ["conv", "turn", "a", "b"])
    lengths = placed.groupBy("conv").agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_turns"))
    deep = placed.join(lengths, "conv").withColumn("depth", F.col("position") - F.col("_first") + 1)
    own = deep.select("conv", "depth", "words", "_turns", ((F.col("depth") - 1) / BLOCK).cast("long").alias("_block"),
                      F.xxhash64("depth", "a").alias("own_a"), F.xxhash64("depth", "b").alias("own_b"))
    blocks = own.where(F.col("_turns") > BLOCK).groupBy("conv", "_block").agg(*[F.bit_xor(f"own_{c}").alias(c) for c in "ab"])
    earlier = Window.partitionBy("conv").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv", "_block", *[F.bit_xor(c).over(earlier).alias(f"before_{c}") for c in "ab"])
    within = Window.partitionBy("conv", "_block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = own.withColumns({c: F.bit_xor(f"own_{c}").over(within) for c in "ab"}).join(before, ["conv", "_block"], "left")
    whole = sums.withColumns({c: F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in "ab"})
    return whole.select("conv", *KEY, *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in "ab"], "words",
                        (F.col("depth") == F.col("_turns")).alias("ends"))


def _ending(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node."""
    ids = F.concat_ws(",", F.array_sort(F.collect_list("conv")).cast("array<string>"))
    parts = members.where("ends").groupBy(*KEY, F.expr(f"conv div {BLOCK}").alias("part")).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        row = lambda: pa.RecordBatch.from_pylist([dict(zip(KEY, node, strict=True)) | {"ends_sha256": state.hexdigest()}])
        for batch in batches:
            done = []
            for depth, a, b, ids in zip(*[batch.column(c).to_pylist() for c in [*KEY, "ids"]], strict=True):
                if (depth, a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    done += [row()] if node else []
                    node, state = (depth, a, b), sha256(ids.encode())
            yield from done
        if node:
            yield row()

    ordered = parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
    return ordered.mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> DataFrame:
    """A row for each distinct sequence of first turns in ``turns`` (conv_id, turn, role, text).

    Turns follow each other by number, null first, those with the same number in a fixed order
    of their contents; a null role or text is an empty one. ``conversations`` (conv_id) names
    conversations that may have no turns. Rows without a conv_id belong to none and are left out.
    Without any conversation there is no node; else the root, at depth 0, has all as members.

    A node has ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (of its subtree, itself included), ``saved_words``: how many
    words needn't be read again where each prefix of the subtree is read once, and ``ends_sha256``:
    of the comma-joined ids of the conversations that end there.
    """
    prefixes = written(_prefixes(turns), "prefixes")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    started = prefixes.where("depth = 1").select("conv", F.lit(False).alias("ends"))
    turnless = ids.where("conv_id is not null").distinct().select(F.col("conv_id").alias("conv")).join(started, "conv", "left_anti")
    root = started.union(turnless.withColumn("ends", F.lit(True))).select(
        "conv", *[F.lit(0).cast("long").alias(c) for c in KEY], *[F.lit(None).cast("long").alias(f"parent_{c}") for c in "ab"],
        F.lit(0).cast("long").alias("words"), "ends",
    )
    members = root.unionByName(prefixes)
    nodes = members.groupBy(*KEY).agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("parent_a", "parent_b", "words")],
    )
    # Brothers and sisters get consecutive numbers.
    placed = numbered(nodes, ["depth", "parent_a", "parent_b", "conv_id"], "node")
    families = placed.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    placed = written(placed.join(families.agg(F.min("node").alias("first"), F.max("node").alias("last")), KEY, "left"), "trie-nodes")
    parents = placed.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                            F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("last").alias("youngest"))
    related = written(placed.join(parents, ["depth", "parent_a", "parent_b"], "left"), "trie-families")

    enter = lambda node: F.col(node) * 2
    leave = lambda node: F.col(node) * 2 + 1
    none = F.lit(0).cast("long")
    arcs = F.array(
        F.struct(
            enter("node").alias("item"), F.coalesce(enter("first"), leave("node")).alias("next"),
            F.col("first").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        ),
        F.struct(
            leave("node").alias("item"), F.when(F.col("node") < F.col("youngest"), enter("node") + 2).otherwise(leave("parent")).alias("next"),
            none.alias("leaves"), none.alias("saved"),
        ),
    )
    tour = written(related.select(F.inline(arcs)), "tour")
    inside = lambda c: F.sum(F.when(F.col("item") % 2 == 0, F.col(c)).otherwise(-F.col(c)))
    subtrees = sums_to_end(tour, ["leaves", "saved"], short).groupBy(F.expr("item div 2").alias("node")).agg(
        inside("leaves").alias("n_leaves"), inside("saved").alias("saved_words")
    )
    return related.join(subtrees, "node").join(_ending(members), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce(F.col("last") - F.col("first") + 1, none).alias("n_children"), "n_leaves", "saved_words",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
