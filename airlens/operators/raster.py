"""Raster operators over pixel tables holding many images at once.

A raster is a header row (size, origin, pixel size) plus one row per pixel.
Per-pixel rules (grey level, transparency, threshold, clipping, sampling)
are column expressions. Connected regions are labelled in ``applyInPandas``;
each group is one image, or one tile of a large image.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.operators.regions import largest_region_by_tiles
from airlens.operators.geometry import BOUNDARY_EDGES_SQL, boundary_edges, every_pair, polygon_hits, polygon_test_sql


def grey(red: Column, green: Column, blue: Column) -> Column:
    """Luma grey level (299 r + 587 g + 114 b + 500) div 1000, integer."""
    return F.floor((red.cast("int") * 299 + green.cast("int") * 587 + blue.cast("int") * 114 + 500) / 1000)\
        .cast("int")


def alpha_mask(pixels: DataFrame) -> DataFrame:
    g = grey(F.col("red"), F.col("green"), F.col("blue"))
    return pixels.select("raster_id", "row", "col", g.alias("grey"),
                                        F.when(g == 255, 0).otherwise(190).alias("alpha"))


def threshold_raster(pixels: DataFrame, level: int = 127) -> DataFrame:
    g = grey(F.col("red"), F.col("green"), F.col("blue"))
    return pixels.select("raster_id", "row", "col",
                                        F.when(g > level, 255).otherwise(0).alias("value"))


def pixel_centres(rasters: DataFrame, pixels: DataFrame) -> DataFrame:
    """Pixels with the map coordinate of their centre (px, py)."""
    head = rasters.select("raster_id", "origin_x", "origin_y", "pixel_width", "pixel_height")
    return pixels.join(head, "raster_id").select(
        "raster_id", "row", "col", "red", "green", "blue",
        (F.col("origin_x") + (F.col("col") + 0.5) * F.col("pixel_width")).alias("px"),
        (F.col("origin_y") + (F.col("row") + 0.5) * F.col("pixel_height")).alias("py"))


def clip_raster(rasters: DataFrame, pixels: DataFrame, boundaries: DataFrame,
                boundary_id: int = 1, band: float = 1000.0) -> DataFrame:
    """Bands unchanged inside the boundary's first polygon (holes excluded),
    all three 255 outside or on an edge. The point test is the banded
    equi-join of ``polygon_hits``."""
    centres = pixel_centres(rasters, pixels)
    edges = boundary_edges(boundaries.where(F.col("boundary_id") == boundary_id))
    first = edges.groupBy().agg(F.min(F.struct("feature_no", "polygon_no")).alias("_f"))
    edges = edges.join(first.select(F.col("_f.feature_no").alias("feature_no"),
                                    F.col("_f.polygon_no").alias("polygon_no")),
                       ["feature_no", "polygon_no"])
    hits = polygon_hits(centres.select("raster_id", "row", "col", "px", "py"), ["raster_id", "row", "col"],
                        edges, band=band).where("inside").select("raster_id", "row", "col",
                                                                 F.lit(True).alias("_in"))
    out = centres.join(hits, ["raster_id", "row", "col"], "left")
    inside = F.coalesce(F.col("_in"), F.lit(False))
    white = F.lit(255).cast("smallint")
    return out.select("raster_id", "row", "col", inside.alias("inside"),
                      *[F.when(inside, F.col(b).cast("smallint")).otherwise(white).alias(b)
                        for b in ("red", "green", "blue")])


def raster_sample(rasters: DataFrame, pixels: DataFrame, points: DataFrame) -> DataFrame:
    """Bands of every raster at every point's map coordinate (x, y): the
    affine transform inverted and floored; null outside the image. The
    result holds one row per (raster, point) by definition."""
    located = points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("station_code", "x", "y")
    pairs = every_pair(located, rasters.select("raster_id", "width", "height", "origin_x", "origin_y", "pixel_width", "pixel_height"))
    col = F.floor((F.col("x") - F.col("origin_x")) / F.col("pixel_width")).cast("int")
    row = F.floor((F.col("y") - F.col("origin_y")) / F.col("pixel_height")).cast("int")
    inside = (col >= 0) & (col < F.col("width")) & (row >= 0) & (row < F.col("height"))
    located = pairs.select("raster_id", F.col("station_code").cast("long").alias("station_code"),
                           F.when(inside, row).alias("row"), F.when(inside, col).alias("col"))
    # Pixels compress so well that their files look small enough to broadcast; a merge join never holds them whole.
    out = located.join(pixels.select("raster_id", "row", "col", "red", "green", "blue").hint("merge"), ["raster_id", "row", "col"], "left")
    return out.select("raster_id", "station_code", "row", "col",
                      *[F.col(b).cast("smallint").alias(b) for b in ("red", "green", "blue")])


# Largest region -------------------------------------------------------------

class _UnionFind:
    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, a: int) -> int:
        p = self.parent
        while p[a] != a:
            p[a] = p[p[a]]
            a = p[a]
        return a

    def union(self, a: int, b: int) -> None:
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _runs(mask: np.ndarray) -> list[tuple[int, int, int]]:
    """(row, first col, last col) of each horizontal run of True."""
    out = []
    for r in range(mask.shape[0]):
        padded = np.concatenate(([False], mask[r], [False]))
        change = np.flatnonzero(padded[1:] != padded[:-1])
        for a, b in zip(change[::2], change[1::2]):
            out.append((r, int(a), int(b) - 1))
    return out


def _label(mask: np.ndarray, diagonal: bool) -> np.ndarray:
    """Component label per pixel (-1 where mask is False); 8-connected when
    ``diagonal`` else 4-connected. Run-length union-find, row by row."""
    runs = _runs(mask)
    uf = _UnionFind(len(runs))
    by_row: dict[int, list[int]] = {}
    for i, (r, _a, _b) in enumerate(runs):
        by_row.setdefault(r, []).append(i)
    slack = 1 if diagonal else 0
    for r, ids in by_row.items():
        above = by_row.get(r - 1, [])
        j = 0
        for i in ids:
            _, a, b = runs[i]
            while j < len(above) and runs[above[j]][2] < a - slack:
                j += 1
            k = j
            while k < len(above) and runs[above[k]][1] <= b + slack:
                uf.union(i, above[k])
                k += 1
    labels = np.full(mask.shape, -1, dtype=np.int64)
    for i, (r, a, b) in enumerate(runs):
        labels[r, a:b + 1] = uf.find(i)
    return labels


def largest_region_edges(width: int, height: int, rows: np.ndarray, cols: np.ndarray,
                         values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Edge pixels (rows, cols) and filled size of the largest 8-connected
    foreground region of one thresholded image.

    Size counts the region's pixels plus everything it encloses (holes and
    whatever lies in them). Holes are 4-connected background components
    that do not touch the border; each component's parent is the component
    just above its top-left pixel, which yields the nesting tree. Ties go to
    the region whose top-most, then left-most pixel comes first.
    """
    fg = np.zeros((height, width), dtype=bool)
    fg[rows, cols] = values == 255
    if not fg.any():
        return np.empty(0, int), np.empty(0, int), 0
    fl = _label(fg, diagonal=True)
    bl = _label(~fg, diagonal=False)
    # One id space: foreground labels as they are, background shifted.
    shift = height * width
    comp = np.where(fg, fl, bl + shift)
    ids, first_flat, counts = np.unique(comp.ravel(), return_index=True, return_counts=True)
    top_r, top_c = np.divmod(first_flat, width)
    border = set(np.unique(np.concatenate([comp[0], comp[-1], comp[:, 0], comp[:, -1]])).tolist())
    index = {int(c): k for k, c in enumerate(ids)}
    parent = np.full(len(ids), -1, dtype=np.int64)
    for k, c in enumerate(ids):
        c = int(c)
        if c >= shift and c in border:
            continue  # the outside
        r = top_r[k]
        if r == 0:
            continue
        parent[k] = index[int(comp[r - 1, top_c[k]])]
    filled = counts.astype(np.int64).copy()
    for k in np.argsort(-top_r, kind="stable"):
        if parent[k] >= 0:
            filled[parent[k]] += filled[k]
    is_fg = ids < shift
    order = sorted((k for k in range(len(ids)) if is_fg[k]),
                   key=lambda k: (-filled[k], top_r[k], top_c[k]))
    win = order[0]
    in_tree = np.zeros(len(ids), dtype=bool)
    in_tree[win] = True
    for k in np.argsort(top_r, kind="stable"):
        if parent[k] >= 0 and in_tree[parent[k]]:
            in_tree[k] = True
    comp_index = np.searchsorted(ids, comp)
    filled_mask = in_tree[comp_index]
    region = comp == ids[win]
    pad = np.pad(filled_mask, 1, constant_values=False)
    outside_n = ~pad[:-2, 1:-1] | ~pad[2:, 1:-1] | ~pad[1:-1, :-2] | ~pad[1:-1, 2:]
    edge = region & outside_n
    er, ec = np.nonzero(edge)
    return er, ec, int(filled[win])


def largest_region(rasters: DataFrame, pixels: DataFrame, level: int = 127, tile: int = 2048) -> DataFrame:
    """Outer edge of the largest bright region of each raster, painted green.

    Images of up to ``tile`` × ``tile`` pixels are solved in one task each,
    larger ones tile by tile, with the same result."""
    values = threshold_raster(pixels, level)
    large = F.col("width").cast("long") * F.col("height") > tile * tile

    def per_raster(pdf: pd.DataFrame) -> pd.DataFrame:
        w, h = int(pdf["width"].iloc[0]), int(pdf["height"].iloc[0])
        keep = (pdf["row"] >= 0) & (pdf["row"] < h) & (pdf["col"] >= 0) & (pdf["col"] < w)
        pdf = pdf[keep]
        er, ec, size = largest_region_edges(w, h, pdf["row"].to_numpy(), pdf["col"].to_numpy(),
                                            pdf["value"].to_numpy())
        return pd.DataFrame({"raster_id": np.full(len(er), pdf["raster_id"].iloc[0] if len(pdf) else 0, dtype=np.int64),
                             "row": er.astype(np.int32), "col": ec.astype(np.int32), "region_size": np.full(len(er), size, dtype=np.int64)})

    small = values.join(rasters.where(~large).select("raster_id", "width", "height"), "raster_id")
    edges = small.groupBy("raster_id").applyInPandas(per_raster, "raster_id long, row int, col int, region_size long")
    if not rasters.where(large).isEmpty():
        edges = edges.unionByName(largest_region_by_tiles(rasters.where(large), values, _label, tile))
    paint = [F.lit(value).cast("smallint").alias(band) for band, value in (("red", 0), ("green", 255), ("blue", 0))]
    return edges.select("raster_id", "row", "col", "region_size", *paint)


# Colour scales ----------------------------------------------------------------

# Fixed colour scale maximum per plotted pollutant (the minimum is 0).
FIXED_MAX = (("MP10", 250.0), ("NO", 1130.0), ("NO2", 1130.0), ("O3", 200.0), ("TEMP", 40.0),
             ("UR", 100.0))

# Colour ramp stops, evenly spaced from the low to the high end.
RAMP = ("#008000", "#FFFF00", "#FFA500", "#FF0000", "#800080")


def fixed_scale(spark) -> DataFrame:
    return spark.createDataFrame([(p, 0.0, v) for p, v in FIXED_MAX],
                                 "pollutant string, vmin double, vmax double")


def ramp_level(value: Column, vmin: Column, vmax: Column) -> Column:
    """floor(256 t) clamped to 0..255 with t the position of value between
    vmin and vmax; a zero range gives 0 and a null value stays null."""
    t = (value - vmin) / (vmax - vmin)
    level = F.floor(F.lit(256.0) * t)
    clamped = F.when(level < 0, 0).when(level > 255, 255).otherwise(level).cast("int")
    return F.when(value.isNull(), F.lit(None).cast("int")).when(vmax == vmin, 0).otherwise(clamped)


def ramp_rgb(level: Column) -> tuple[Column, Column, Column]:
    """Linear interpolation through the ramp stops at level / 255, rounded."""
    stops = [tuple(int(h[i:i + 2], 16) for i in (1, 3, 5)) for h in RAMP]
    seg = len(stops) - 1
    pos = level.cast("double") / 255.0 * seg
    k = F.least(F.floor(pos), F.lit(seg - 1)).cast("int")
    frac = pos - k
    out = []
    for ch in range(3):
        lo = F.element_at(F.array(*[F.lit(s[ch]) for s in stops[:-1]]), k + 1)
        hi = F.element_at(F.array(*[F.lit(s[ch]) for s in stops[1:]]), k + 1)
        out.append(F.when(level.isNotNull(), F.round(lo + (hi - lo) * frac).cast("int")))
    return out[0], out[1], out[2]


def color_ramp(surface: DataFrame, daily: DataFrame, fixed: DataFrame) -> DataFrame:
    """Level and colour of each surface cell on the fixed ('fixa') and the
    daily ('movel') scale. Both scale tables are one row per pollutant or
    per surface and join on their keys."""
    fixa = surface.join(fixed, "pollutant").select("pollutant", "day", "cell_id", "value", "vmin", "vmax",
                                                    F.lit("fixa").alias("scale"))
    movel = surface.join(daily.select("pollutant", "day", "vmin", "vmax"), ["pollutant", "day"])\
        .select("pollutant", "day", "cell_id", "value", "vmin", "vmax", F.lit("movel").alias("scale"))
    both = fixa.unionByName(movel)
    level = ramp_level(F.col("value"), F.col("vmin"), F.col("vmax"))
    leveled = both.select("pollutant", "day", "cell_id", "scale", level.alias("level"))
    r, g, b = ramp_rgb(F.col("level"))
    return leveled.select("pollutant", "day", "cell_id", "scale", "level", r.alias("red"),
                          g.alias("green"), b.alias("blue"))


def color_classes(surface: DataFrame, low: float = 10.0, high: float = 50.0, classes: int = 5) -> DataFrame:
    k = F.lit(1) + F.floor(F.lit(float(classes)) * (F.col("value") - low) / (high - low))
    clamped = F.when(k < 1, 1).when(k > classes, classes).otherwise(k).cast("int")
    return surface.select("pollutant", "day", "cell_id",
                          F.when(F.col("value").isNotNull(), clamped).alias("class"))


# Reference SQL (DuckDB). Copies of a pixel are equal rows, so DISTINCT
# leaves one row per pixel; the clip test is the brute-force polygon test.

_GREY = "CAST((299 * CAST(red AS INTEGER) + 587 * CAST(green AS INTEGER) + 114 * CAST(blue AS INTEGER) + 500) // 1000 AS INTEGER)"

ALPHA_MASK_SQL = f"""
SELECT raster_id, "row", col, {_GREY} AS grey, CASE WHEN {_GREY} = 255 THEN 0 ELSE 190 END AS alpha
FROM (SELECT DISTINCT * FROM raster_pixels)
"""

THRESHOLD_RASTER_SQL = f"""
SELECT raster_id, "row", col, CASE WHEN {_GREY} > 127 THEN 255 ELSE 0 END AS value
FROM (SELECT DISTINCT * FROM raster_pixels)
"""

RASTER_SAMPLE_SQL = """
WITH pairs AS (
  SELECT r.raster_id, s.station_code,
         CAST(floor((s.x - r.origin_x) / r.pixel_width) AS INTEGER) AS c,
         CAST(floor((s.y - r.origin_y) / r.pixel_height) AS INTEGER) AS rr, r.width, r.height
  FROM rasters r, stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
loc AS (SELECT raster_id, station_code,
               CASE WHEN c >= 0 AND c < width AND rr >= 0 AND rr < height THEN rr END AS "row",
               CASE WHEN c >= 0 AND c < width AND rr >= 0 AND rr < height THEN c END AS col FROM pairs)
SELECT loc.raster_id, loc.station_code, loc."row", loc.col, p.red, p.green, p.blue
FROM loc LEFT JOIN (SELECT DISTINCT * FROM raster_pixels) p
  ON p.raster_id = loc.raster_id AND p."row" = loc."row" AND p.col = loc.col
"""

CLIP_RASTER_SQL = f"""
WITH px AS (SELECT DISTINCT p.raster_id, p."row", p.col, p.red, p.green, p.blue,
                   r.origin_x + (p.col + 0.5) * r.pixel_width AS px, r.origin_y + (p."row" + 0.5) * r.pixel_height AS py
            FROM raster_pixels p JOIN rasters r ON r.raster_id = p.raster_id),
e AS (SELECT * FROM ({BOUNDARY_EDGES_SQL}) WHERE boundary_id = 1),
first AS (SELECT feature_no, polygon_no FROM e ORDER BY feature_no, polygon_no LIMIT 1),
hits AS ({polygon_test_sql("SELECT raster_id, \"row\", col, px, py FROM px", 'raster_id, "row", col',
                           "SELECT e.* FROM e JOIN first USING (feature_no, polygon_no)")})
SELECT px.raster_id, px."row", px.col, coalesce(h.inside, false) AS inside,
       CASE WHEN h.inside THEN px.red ELSE 255 END AS red,
       CASE WHEN h.inside THEN px.green ELSE 255 END AS green,
       CASE WHEN h.inside THEN px.blue ELSE 255 END AS blue
FROM px LEFT JOIN hits h ON h.raster_id = px.raster_id AND h."row" = px."row" AND h.col = px.col
"""
