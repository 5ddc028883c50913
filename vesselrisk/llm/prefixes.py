"""Prefix trie of conversations: what they share from their first turn on, with totals per subtree.

A node is a distinct sequence of first turns. Its key is the exclusive-or of a 128-bit hash of each turn
with its place, so a parent's key is found from the node's own last turn. The smallest conversation of a
node owns it and, with it, the rest of its own path.

Totals over subtrees are rolled up by bands of a fixed number of depths. Within a band, each
conversation adds the values of the nodes that it owns to their ancestors in the band only. The sums
of whole bands then form a smaller trie of band roots, which is rolled up in the same way, and its totals
enter the band above. Depth d takes log(d) rounds to the base of the band's height, and no node is
copied more often than a band is high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesselrisk.llm.storage import written

BAND = 32
VALUES = ["leaves", "saved"]


@dataclass
class Trie:
    """`nodes`: node, depth, conv_id (the smallest member), parent_conv_id, n_convs, n_children, n_leaves and
    saved_bytes. `ends`: conv_id and the node at which the conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def with_places(rows: DataFrame, group: str, order: list) -> DataFrame:
    """`rows` with their `place` from 1 in their group; the rows of a large group are spread over many tasks."""
    parts = written(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(group, "part").agg(F.count("*").alias("n"))
              .select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (parts.withColumn("place", place).join(starts, [group, "part"])
            .withColumn("place", F.col("start") + F.col("place")).drop("part", "start"))


def _paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Each conversation's nodes from the root at depth 0: conv_id, depth, node, parent and the last turn's bytes."""
    hashes = [F.xxhash64(F.lit(seed), "place", "print").alias(c) for seed, c in enumerate("ab")]
    placed = (with_places(turns, "conv_id", ["turn", "print"])
              .select("conv_id", F.col("place").alias("depth"), F.floor(F.col("place") / BAND).alias("band"), "bytes", *hashes))
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (placed.groupBy("conv_id", "band").agg(*[F.bit_xor(c).alias(c) for c in "ab"])
             .select("conv_id", "band", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"]))
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = {c: F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}0")) for c in "ab"}
    steps = placed.join(bands, ["conv_id", "band"]).select(
        "conv_id", "depth", F.struct(*[keys[c].alias(c) for c in "ab"]).alias("node"),
        F.struct(*[keys[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("parent"), "bytes")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = members.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"),
                                      F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("long").alias("bytes"))
    return steps.union(roots)


def subtree_totals(paths: DataFrame, own: DataFrame, height: int) -> DataFrame:
    """node and the sums of the values in `own` over its subtree, itself included.

    `paths` has conv_id, depth and node; `own` has the values of each node once, under the conv_id and depth
    of the conversation that owns it.
    """
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    band = F.floor(F.col("depth") / height)
    if deepest >= height:
        at_root = paths.where(F.col("depth") % height == 0).withColumn("depth", band)
        sums = own.groupBy("conv_id", band.alias("depth")).agg(*[F.sum(v).alias(v) for v in VALUES])
        roots = (at_root.join(sums, ["conv_id", "depth"]).groupBy("node")
                 .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(v).alias(v) for v in VALUES]))
        roots = written(roots)
        whole = subtree_totals(at_root, roots.drop("node"), height)
        # A finished band root counts in the band above as if its parent, on the owner's path, had its total.
        entering = roots.where("depth > 0").select("node", "conv_id", (F.col("depth") * height - 1).alias("depth")).join(whole, "node")
        own = own.unionByName(entering.drop("node")).groupBy("conv_id", "depth").agg(*[F.sum(v).alias(v) for v in VALUES])
    below = Window.partitionBy("conv_id", "band").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    spread = (paths.withColumn("band", band).join(own.withColumn("band", band), ["conv_id", "band", "depth"], "left")
              .select("node", *[F.sum(v).over(below).alias(v) for v in VALUES]))
    return written(spread.where("leaves is not null").groupBy("node").agg(*[F.sum(v).alias(v) for v in VALUES]))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, *, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations in `turns`, each in ascending order of `turn`, nulls first.

    Null roles and texts count as empty; turns that share a number are ordered by a hash of their content.
    `members` lists conversations in a column of the same name, for those without turns; they end at the
    root. Rows without a conversation are left out. A node's saved_bytes are the UTF-8 bytes of last turns
    in its subtree that need not be stored again because conversations share them.
    """
    own_id = F.col(conversation).alias("conv_id")
    role_text = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    known = turns.where(F.col(conversation).isNotNull()).select(
        own_id, F.col(turn).alias("turn"), F.struct(F.xxhash64(*role_text), F.xxhash64(F.lit(1), *role_text)).alias("print"),
        F.octet_length(role_text[1]).cast("long").alias("bytes"))
    everyone = (turns if members is None else members).where(F.col(conversation).isNotNull()).select(own_id)
    paths = written(_paths(known, everyone if members is None else everyone.union(known.select("conv_id"))))
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
                                      F.first("parent").alias("parent"), F.first("bytes").alias("bytes"))
    nodes = written(nodes)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, "n_children"))
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    totals = subtree_totals(paths.select("conv_id", "depth", "node"), own, BAND)
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(totals, "node").join(above, "parent", "left")
             .select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                     F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes")))
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return Trie(found, ends)
