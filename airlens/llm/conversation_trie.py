"""The trie of conversations that begin alike, with totals of every subtree.

A node is named by its depth and the smallest conversation that passes it, so a
node's ancestor at any depth is one look-up by conversation and depth away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlens.llm.tables import written

_NODE = ["conv_id", "depth"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, words`` and two hashes of the conversation's first ``depth`` turns."""
    text = F.coalesce("text", F.lit(""))
    said = lambda lane: F.xxhash64(F.lit(lane), F.coalesce("role", F.lit("")), text)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", said(1).alias("a"), said(2).alias("b"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    chained = lambda lane: F.bit_xor(F.xxhash64("depth", lane)).over(upto).alias(lane)
    return rows.withColumn("depth", F.row_number().over(order)).select("conv_id", "depth", "words", chained("a"), chained("b"))


def _places(prefixes: DataFrame) -> DataFrame:
    """The node of every conversation at each depth (``node``, its smallest conversation), that above it and that at the top.

    ``below`` counts the nodes from there on that the conversation itself names.
    """
    named = prefixes.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"))
    down, up = (Window.partitionBy("conv_id").orderBy(order) for order in (F.col("depth"), F.col("depth").desc()))
    own = F.when(F.col("node") == F.col("conv_id"), 1).otherwise(0)
    return prefixes.join(named, ["depth", "a", "b"]).select(
        "conv_id", "depth", "words", "node", F.lag("node").over(down).alias("parent"), F.first("node").over(down).alias("top"),
        F.sum(own).over(up).alias("below"), F.lead("node").over(down).isNull().alias("last"))


def subtree_totals(nodes: DataFrame, places: DataFrame, values: list[str]) -> DataFrame:
    """``conv_id, depth`` and the sums of ``values`` over the subtree of every node.

    Works by centroid decomposition. ``nodes`` also has ``top`` (the node of its
    tree at depth 1) and ``size`` (the nodes of its subtree). In each round every
    component gives up the node that leaves no part with more than half of it.
    What lies below that centroid is added to all nodes from there to the top of
    the component. So a tree of n nodes takes about log2(n) rounds, however deep
    it is, and no task holds a whole tree.
    """
    part = ["part", "part_depth"]
    sums = [f"sum_{name}" for name in values]
    rest = nodes.select(*_NODE, F.col("top").alias("part"), F.lit(1).alias("part_depth"), "size", *values, *[F.lit(0).cast("long").alias(name) for name in sums])
    steps = places.select(F.col("conv_id").alias("at"), F.col("depth").alias("at_depth"), "node", "parent")
    done = []
    while not rest.isEmpty():
        whole = rest.groupBy(part).agg(F.max("size").alias("whole"))
        centres = rest.join(whole, part).where(F.col("size") * 2 > F.col("whole")).groupBy(part).agg(F.max(F.struct("depth", "conv_id", "size")).alias("centre"))
        # Below the centroid's depth a node asks for its own ancestor there, else for the centroid's at its own depth.
        deeper = F.col("depth") > F.col("centre.depth")
        asked = rest.join(centres, part).withColumns({"at": F.when(deeper, F.col("conv_id")).otherwise(F.col("centre.conv_id")),
                                                      "at_depth": F.when(deeper, F.col("centre.depth") + 1).otherwise(F.col("depth"))})
        split = written(asked.join(steps, ["at", "at_depth"]).select(
            *rest.columns, "centre", "node", (deeper & (F.col("parent") == F.col("centre.conv_id"))).alias("under"),
            (~deeper & (F.col("node") == F.col("conv_id"))).alias("above")))
        chosen = F.col("above") & (F.col("depth") == F.col("centre.depth"))
        totals = split.where(F.col("under") | chosen).groupBy(part).agg(*[F.sum(name).alias(f"new_{name}") for name in values])
        added = [(F.col(total) + F.when(F.col("above"), F.col(f"new_{name}")).otherwise(0)).alias(total) for name, total in zip(values, sums)]
        summed = written(split.join(totals, part).select(
            *_NODE, F.when(F.col("under"), F.col("node")).otherwise(F.col("part")).alias("part"),
            F.when(F.col("under"), F.col("centre.depth") + 1).otherwise(F.col("part_depth")).alias("part_depth"),
            (F.col("size") - F.when(F.col("above"), F.col("centre.size")).otherwise(0)).alias("size"), *values, *added, chosen.alias("chosen")))
        done.append(summed.where("chosen").select(*_NODE, *[F.col(total).alias(name) for name, total in zip(values, sums)]))
        rest = summed.where("NOT chosen").drop("chosen")
    found = done[0] if done else nodes.select(*_NODE, *values)
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _ends(ids: DataFrame, *by: str) -> DataFrame:
    """A digest of the conversations that end at each node, in numerical order."""
    return ids.groupBy(*by).agg(F.sha2(F.array_join(F.array_sort(F.collect_list("conv_id")), ","), 256).alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may list more
    ids (``conv_id``), of conversations without a turn. A node is a sequence of
    first turns that agree in role and text. It has its smallest conversation,
    its depth, its parent's smallest conversation, the number of conversations,
    children and leaves, the words that storing each shared turn of its subtree
    once would save, and a digest of the conversations that end there.

    A null role or text counts as empty, a null turn comes first, and turns with
    equal numbers follow an order that depends on what they say only. Repeated
    rows are turns of their own. Rows without a conversation are ignored; without
    any conversation there is no node. Other columns are ignored.
    """
    places = written(_places(written(_prefixes(turns))))
    found = places.groupBy(F.col("node").alias("conv_id"), "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("parent").alias("parent"), F.min("top").alias("top"), F.sum("below").alias("size"), F.min("words").alias("words"))
    children = found.where("depth > 1").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(found.join(children, _NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}))
    totals = written(subtree_totals(nodes, places, ["n_leaves", "saved_tokens"]))

    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    ids = (ids if conversations is None else ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))).dropna().distinct()
    first = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    trees = totals.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    silent = _ends(ids.join(places.select("conv_id").distinct(), "conv_id", "left_anti"))
    root = first.join(F.broadcast(trees)).join(F.broadcast(silent)).select(
        "conv_id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), "ends_sha256")
    ends = _ends(places.where("last").select(F.col("node"), "depth", "conv_id"), "node", "depth").withColumnRenamed("node", "end").withColumnRenamed("depth", "end_depth")
    below = nodes.select(*_NODE, "parent", "n_convs", "n_children").join(totals, _NODE).join(
        ends, (F.col("conv_id") == F.col("end")) & (F.col("depth") == F.col("end_depth")), "left")
    below = below.join(F.broadcast(first.select(F.col("conv_id").alias("first"))))
    below = below.select("conv_id", "depth", F.coalesce("parent", "first").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    return root.unionByName(below).withColumn("depth", F.col("depth").cast("long"))
