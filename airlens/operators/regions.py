"""The largest bright region of images that are too large for one task.

An image is cut into tiles. Each tile labels its own connected parts; parts that
touch across a tile's border are linked, and a component search over those links
alone puts regions together. What follows needs one row per region, not per pixel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.components import connected_components
from airlens.sources.tables import written

# part: a connected part of a tile, named by its first pixel. border: a pixel beside another tile.
# rim: a bright pixel beside a dark part, or at the image's edge (no other part).
_PIECES = "kind string, raster_id long, row int, col int, part long, bright boolean, size long, other long, at_edge boolean"


def _tile_pieces(label, tile: int):
    def pieces(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        width, height, top, left = int(first["width"]), int(first["height"]), int(first["tile_row"]) * tile, int(first["tile_col"]) * tile
        bright = np.zeros((min(tile, height - top), min(tile, width - left)), dtype=bool)
        known = pdf[pdf["row"].notna()]
        bright[known["row"].to_numpy(int) - top, known["col"].to_numpy(int) - left] = known["value"].to_numpy() == 255
        labels = np.where(bright, label(bright, diagonal=True), label(~bright, diagonal=False) + bright.size)
        _, at, inverse, sizes = np.unique(labels, return_index=True, return_inverse=True, return_counts=True)
        rows, cols = np.divmod(at, bright.shape[1])
        names = (top + rows) * width + left + cols
        part = names[inverse.reshape(bright.shape)]
        y, x = np.indices(bright.shape)
        y, x = y + top, x + left
        at_edge = (y == 0) | (x == 0) | (y == height - 1) | (x == width - 1)
        frame = lambda kind, where, **more: pd.DataFrame({"kind": kind, "row": y[where], "col": x[where], "part": part[where], "bright": bright[where], **more})
        parts = frame("part", (rows, cols), size=sizes, at_edge=np.isin(names, part[at_edge]),
                      other=pd.array(np.where(rows > 0, part[np.maximum(rows - 1, 0), cols], 0), dtype="Int64"))
        parts.loc[rows == 0, "other"] = pd.NA
        beside = ((y == top) & (top > 0)) | ((x == left) & (left > 0)) | ((y == top + tile - 1) & (y < height - 1)) | ((x == left + tile - 1) & (x < width - 1))
        found = [parts, frame("border", beside), frame("rim", bright & at_edge)]
        for down, right in ((0, 1), (1, 0), (0, -1), (-1, 0)):
            moved = np.full_like(part, -1)
            source = part[max(down, 0):part.shape[0] + min(down, 0), max(right, 0):part.shape[1] + min(right, 0)]
            moved[max(-down, 0):part.shape[0] + min(-down, 0), max(-right, 0):part.shape[1] + min(-right, 0)] = source
            dark = np.zeros_like(bright)
            dark[max(-down, 0):part.shape[0] + min(-down, 0), max(-right, 0):part.shape[1] + min(-right, 0)] = ~bright[
                max(down, 0):part.shape[0] + min(down, 0), max(right, 0):part.shape[1] + min(right, 0)]
            found.append(frame("rim", bright & dark, other=moved[bright & dark]))
        out = pd.concat(found, ignore_index=True).assign(raster_id=first["raster_id"])
        return out.reindex(columns=[column.split()[0] for column in _PIECES.split(", ")]).astype({"size": "Int64", "other": "Int64", "at_edge": "boolean"})

    return pieces


def _filled_sizes(regions: DataFrame) -> DataFrame:
    """``region, filled``: pixels of each region and all that it encloses.

    Each round doubles the distance over which sizes have been passed up, so
    deep nesting takes few rounds."""
    tree = written(regions.select("region", F.col("parent").alias("up"), F.col("size").alias("filled")))
    while not tree.where("up IS NOT NULL").isEmpty():
        gained = tree.where("up IS NOT NULL").groupBy(F.col("up").alias("region")).agg(F.sum("filled").alias("gained"))
        further = tree.select(F.col("region").alias("up"), F.col("up").alias("next"))
        tree = written(tree.join(gained, "region", "left").join(further, "up", "left").select(
            "region", F.col("next").alias("up"), (F.col("filled") + F.coalesce("gained", F.lit(0))).alias("filled")))
    return tree.select("region", "filled")


def largest_region_by_tiles(rasters: DataFrame, values: DataFrame, label, tile: int) -> DataFrame:
    """``raster_id, row, col, region_size`` of the outer edge of each raster's largest bright region.

    ``values`` are thresholded pixels; missing ones are dark. ``label`` numbers
    the connected parts of a mask. Bright pixels also connect at corners."""
    sized = rasters.select("raster_id", "width", "height").dropDuplicates(["raster_id"])
    upto = lambda size: F.sequence(F.lit(0), F.floor((F.col(size) - 1) / tile).cast("int"))
    tiles = sized.withColumn("tile_row", F.explode(upto("height"))).withColumn("tile_col", F.explode(upto("width")))
    pixels = values.select("raster_id", "row", "col", "value", F.floor(F.col("row") / tile).cast("int").alias("tile_row"), F.floor(F.col("col") / tile).cast("int").alias("tile_col"))
    pixels = tiles.join(pixels, ["raster_id", "tile_row", "tile_col"], "left").where("row IS NULL OR (row < height AND col < width)")
    found = written(pixels.groupBy("raster_id", "tile_row", "tile_col").applyInPandas(_tile_pieces(label, tile), _PIECES))

    borders = found.where("kind = 'border'").select("raster_id", "row", "col", "part", "bright")
    steps = F.array(*[F.struct(F.lit(down).alias("down"), F.lit(right).alias("right")) for down, right in ((0, 1), (1, 0), (1, 1), (1, -1))])
    ahead = borders.select("*", F.explode(steps).alias("step")).select(
        "raster_id", F.col("row").alias("from_row"), F.col("col").alias("from_col"), F.col("part").alias("from_part"), F.col("bright").alias("from_bright"),
        "step", (F.col("row") + F.col("step.down")).alias("row"), (F.col("col") + F.col("step.right")).alias("col"))
    touching = written(ahead.join(borders, ["raster_id", "row", "col"]))
    straight = F.col("step.down") * F.col("step.right") == 0
    node = lambda part: F.struct("raster_id", F.col(part).alias("part"))
    links = touching.where((F.col("from_bright") == F.col("bright")) & (F.col("bright") | straight))
    joined = connected_components(links.select(node("from_part").alias("a"), node("part").alias("b")))
    region = joined.select(F.col("node.raster_id").alias("raster_id"), F.col("node.part").alias("part"), F.col("component.part").alias("region"))
    regions_of = lambda table, part, name: table.join(region.select("raster_id", F.col("part").alias(part), F.col("region").alias(name)), ["raster_id", part], "left").withColumn(
        name, F.coalesce(name, part))

    over = touching.where("step.down = 1 AND step.right = 0").select("raster_id", "row", "col", F.col("from_part").alias("over"))
    parts = found.where("kind = 'part'").join(over, ["raster_id", "row", "col"], "left").withColumn("over", F.coalesce("other", "over"))
    whole = regions_of(parts, "part", "region").groupBy("raster_id", "region").agg(
        F.sum("size").alias("size"), F.first("bright").alias("bright"), F.max("at_edge").alias("at_edge"), F.min(F.struct("row", "col", "over")).alias("first"))
    # A region lies in the one above its first pixel; dark ones at the image's edge lie in none.
    inside = F.when(F.col("bright") | ~F.col("at_edge"), F.col("first.over"))
    whole = written(regions_of(whole.withColumn("over", inside), "over", "around"))
    sizes = _filled_sizes(whole.select(F.struct("raster_id", "region").alias("region"), "size", F.when(
        F.col("around").isNotNull(), F.struct("raster_id", F.col("around").alias("region"))).alias("parent")))
    ranked = whole.where("bright").join(sizes.select("region.*", "filled"), ["raster_id", "region"])
    largest = ranked.groupBy("raster_id").agg(F.min(F.struct(-F.col("filled"), "first.row", "first.col", "region", "filled")).alias("best")).select(
        "raster_id", "best.region", F.col("best.filled").alias("region_size"))

    across = touching.where(straight & (F.col("from_bright") != F.col("bright")))
    pick = lambda ahead_, behind: F.when(F.col("bright"), F.col(ahead_)).otherwise(F.col(behind))
    rim = found.where("kind = 'rim'").select("raster_id", "row", "col", "part", "other").unionByName(across.select(
        "raster_id", pick("row", "from_row").alias("row"), pick("col", "from_col").alias("col"), pick("part", "from_part").alias("part"), pick("from_part", "part").alias("other")))
    rim = regions_of(regions_of(rim, "part", "region").join(largest, ["raster_id", "region"]), "other", "beside")
    holes = whole.where("NOT bright").join(largest.select("raster_id", F.col("region").alias("around")), ["raster_id", "around"]).select("raster_id", F.col("region").alias("beside"))
    return rim.join(holes, ["raster_id", "beside"], "left_anti").select("raster_id", "row", "col", "region_size").distinct()
