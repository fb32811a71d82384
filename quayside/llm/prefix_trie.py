"""The trie of conversations that begin alike, with totals over its subtrees.

A node is a sequence of turns that some conversation starts with.  Subtree totals are
rolled up in bands of a fixed height: a node hands its share to its ancestors inside
the band alone, and whole bands count as single nodes of a coarser trie.  Both the rows per
node and the rounds stay small however deep conversations are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import look_up, placed, saved

#: Levels of the trie in a band.
HEIGHT = 8


def visits(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, depth, node, parent, n_bytes``: the nodes each conversation passes.

    A node's name is drawn from the turns up to it: the exclusive or of 128-bit hashes,
    each of a turn and its place, which can be summed up piece by piece.
    """
    text = F.coalesce("text", F.lit(""))
    said = F.coalesce("role", F.lit("")), text
    own = placed(turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63)).alias("turn"),
        *(F.xxhash64(F.lit(seed), *said).alias(f"hash{seed}") for seed in (0, 1)),
        F.octet_length(text).cast("long").alias("n_bytes")), "conv_id", "turn", "hash0", "hash1")
    names = ["name0", "name1"]
    marked = own.select("conv_id", "part", "row", "n_bytes", (F.col("place") + 1).alias("depth"),
                        *(F.xxhash64(F.lit(seed), "place", "hash0", "hash1").alias(names[seed]) for seed in (0, 1)))
    ahead = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy("conv_id", "part").agg(*(F.bit_xor(name).alias(name) for name in names)).select(
        "conv_id", "part", *(F.coalesce(F.bit_xor(name).over(ahead), F.lit(0)).alias(f"carried_{name}") for name in names))
    inside = Window.partitionBy("conv_id", "part").orderBy("row")

    def node(until: Column) -> Column:
        return F.concat_ws("-", *(F.hex(F.col(f"carried_{name}").bitwiseXOR(until(name))) for name in names))

    known = marked.join(carried, ["conv_id", "part"]).select(
        "conv_id", "depth", "n_bytes", node(lambda name: F.bit_xor(name).over(inside)).alias("node"),
        node(lambda name: F.bit_xor(name).over(inside).bitwiseXOR(F.col(name))).alias("before"))
    known = known.select("conv_id", "depth", "node", F.when(F.col("depth") == 1, "").otherwise(F.col("before")).alias("parent"), "n_bytes")
    every = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = every.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("long").alias("n_bytes"))
    return saved(roots.unionByName(known))


def paths(visited: DataFrame, step: int) -> DataFrame:
    """``node, guest, path``: of the nodes at every ``step``-th depth, those from the top of
    the band down to the node.  The top of the next band is also a ``guest`` in this one."""
    band = F.floor(F.col("depth") / (step * HEIGHT))
    top = F.col("depth") % (step * HEIGHT) == 0
    bands = F.when(top & (F.col("depth") > 0), F.array(F.struct(band.alias("band"), F.lit(False).alias("guest")),
                                                       F.struct((band - 1).alias("band"), F.lit(True).alias("guest"))))
    bands = bands.otherwise(F.array(F.struct(band.alias("band"), F.lit(False).alias("guest"))))
    rows = visited.where(F.col("depth") % step == 0).select("conv_id", "depth", "node", F.explode(bands).alias("at")).select("*", "at.*")
    down = Window.partitionBy("conv_id", "band").orderBy("depth")  # at most HEIGHT + 1 rows
    return saved(rows.withColumn("path", F.collect_list("node").over(down)).groupBy("node", "guest").agg(F.first("path").alias("path")))


def subtree_sums(visited: DataFrame, nodes: DataFrame, amounts: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``amounts`` over its subtree, for ``nodes(node, depth, ...)``."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    levels, own = [], nodes.select("node", *amounts)
    sums = [F.sum(name).alias(name) for name in amounts]
    while True:
        step = HEIGHT ** len(levels)
        path = paths(visited, step)
        shares = path.where("not guest").join(own, "node").select("path", *amounts)
        levels.append((path, shares))
        if deepest < step * HEIGHT:
            break
        own = saved(shares.groupBy(F.get("path", F.lit(0)).alias("node")).agg(*sums))
    totals = None
    for path, shares in reversed(levels):
        if totals is not None:  # complete totals of the next band's tops, for all above them in this one
            shares = shares.unionByName(path.where("guest").join(totals, "node").select(
                F.slice("path", F.lit(1), F.size("path") - 1).alias("path"), *amounts))
        totals = saved(shares.select(F.explode("path").alias("node"), *amounts).groupBy("node").agg(*sums))
    return totals


@dataclass(frozen=True)
class Trie:
    """``nodes``: ``node, depth, conv_id, parent, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes``.
    ``ends``: ``node, conv_id`` -- where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns(conv_id, turn, role, text)``.

    Conversations pass the same nodes as long as role and text of their turns are equal.
    Turns are taken by number, null first; turns with one number in an order that depends on
    their contents alone, and repeated rows are turns of their own.  Null roles and texts
    are empty; rows without a conversation id are left out.  ``conversations(conv_id)`` may
    name some without turns, which end at the root.  An empty table has no nodes.

    A node's ``conv_id`` is the smallest of its ``n_convs`` conversations; its subtree
    has ``n_leaves`` childless nodes, and storing each of its nodes once instead of per
    conversation saves ``saved_bytes`` of text.
    """
    visited = visits(turns, conversations)
    nodes = saved(visited.groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("n_bytes").alias("n_bytes")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    amounts = nodes.select("node", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                           ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"))
    totals = subtree_sums(visited, amounts, ["n_leaves", "saved_bytes"])
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = look_up(nodes.where("parent is not null").drop("n_children"), parents.withColumnRenamed("n_children", "siblings"), "parent", "siblings")
    below = below.select("node", "parent_conv_id")
    ends = visited.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id")
    return Trie(nodes.join(below, "node", "left").join(totals, "node").drop("n_bytes"), ends)
