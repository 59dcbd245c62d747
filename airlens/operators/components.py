"""Connected components of links between any number of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.sources.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b`` of one type).

    Components are named by one of their nodes. In each round every node joins
    the neighbour with the least hash, the links are renamed accordingly, and
    those within a merged node vanish. Hashes differ by round, so the number of
    nodes falls by a constant factor whatever the shape of the links, and long
    chains take few rounds. No row ever holds more than one link. Links with a
    null end are ignored; a link from a node to itself makes it a component.
    """
    links = written(links.select("a", "b").dropna().distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component"))
    links, turn = links.where("a <> b"), 0
    while not links.isEmpty():
        turn += 1
        order = lambda name: F.struct(F.xxhash64(F.col(name), F.lit(turn)), F.col(name).alias("node"))
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), order("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), order("a").alias("other")))).alias("end")).select("end.*")
        merged = written(ends.groupBy("node").agg(F.min("other").alias("other"))
                             .select("node", F.least("other", order("node"))["node"].alias("into")))
        links = written(links.join(merged.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
                            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b")
                            .where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        nodes = written(nodes.join(merged.withColumnRenamed("node", "component"), "component", "left")
                            .select("node", F.coalesce("into", "component").alias("component")))
    return nodes
