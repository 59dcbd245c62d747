"""Read sorted rows group by group, and deal the members of linked blocks out to tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], longest: int, kept: int) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches as integers, cut only where the first column changes.

    A group of over ``longest`` rows comes in pieces; each begins with the last
    ``kept`` rows of the one before, so that the next ones can be chained to these.
    """
    held: list[np.ndarray] = []
    for batch in batches:
        new = [column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns]
        columns = [np.concatenate(pair) for pair in zip(held, new)] if held else new
        done = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
        held = [column[done:] for column in columns]
        if done:
            yield [column[:done] for column in columns]
        if len(held[0]) > longest:
            yield held
            held = [column[-kept:] for column in held]
    if held and len(held[0]):
        yield held


def tile_blocks(blocks: DataFrame, capacity: int) -> DataFrame:
    """The tiles in which each member of a block meets all others of similar size: ``name, tile, side``.

    ``blocks`` has ``name, size, component``. A block whose sizes add up to
    ``capacity`` at most is one tile. A larger one is cut by size band, each band
    into parts, and every two parts of the same or of neighbouring bands make a
    tile. So two members whose sizes differ by a quarter of the larger one at
    most share a tile, the first on side 1 and the other on side 2, or both on
    side 3.
    """
    band = F.floor(F.log("size") / math.log(4 / 3)).cast("int")
    blocks = blocks.withColumn("band", band)
    bands = blocks.groupBy("component", "band").agg(F.sum("size").alias("total"))
    whole = bands.groupBy("component").agg(F.sum("total").alias("whole"), F.map_from_entries(F.collect_list(
        F.struct("band", F.ceil(F.col("total") * 2 / capacity).cast("int")))).alias("parts"))
    rows = blocks.join(whole, "component").withColumn("small", F.col("whole") <= capacity)
    parts = lambda at: F.coalesce(F.try_element_at("parts", at), F.lit(0))
    own = F.pmod(F.xxhash64("name"), parts(F.col("band"))).cast("int")
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    tile = lambda b, i, c, j, side: F.struct(b.alias("b"), i.alias("i"), c.alias("c"), j.alias("j"), side.alias("side"))
    b, one, two, both = F.col("band"), F.lit(1), F.lit(2), F.lit(3)
    within = F.transform(upto(parts(b)), lambda j: tile(b, F.least(own, j), b, F.greatest(own, j), F.when(own == j, both).when(own < j, one).otherwise(two)))
    above = F.transform(upto(parts(b + 1)), lambda j: tile(b, own, b + 1, j, one))
    below = F.transform(upto(parts(b - 1)), lambda j: tile(b - 1, j, b, own, two))
    zero = F.lit(0)
    tiles = F.when(F.col("small"), F.array(tile(zero, zero, zero, zero, both))).otherwise(F.concat(within, above, below))
    return rows.select("name", F.explode(tiles).alias("t"), "component").select(
        "name", F.xxhash64("component", "t.b", "t.i", "t.c", "t.j").alias("tile"), F.col("t.side").alias("side"))
