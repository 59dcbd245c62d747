"""Boundaries, grids and point-in-polygon tests without a geometry library.

Polygons come from GeoJSON text and are exploded to vertex and edge rows.
A point-in-polygon test is a banded equi-join: every edge is copied to the
horizontal bands (``band`` metres tall) it spans, every point falls in one
band, and the even-odd crossing count is a grouped sum over the joined
pairs. Only edges sharing a point's band are ever paired with it, so the
work is bounded by points × edges-per-band, never points × all edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GEOJSON_SCHEMA = ("struct<features: array<struct<geometry: "
                   "struct<type: string, coordinates: string>>>>")
_POLYGON = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"

# Guard on how many boundary ids may be listed into one plan.


def boundary_rings(boundaries: DataFrame) -> DataFrame:
    """One row per (boundary_id, feature_no, polygon_no, ring_no) with its
    vertex array ``pts`` (array of [x, y]) in document order.

    Polygon features become one-part multipolygons; ring 0 is the outer ring.
    """
    feats = (boundaries
             .select("boundary_id", F.from_json("geojson", _GEOJSON_SCHEMA).alias("doc"))
             .select("boundary_id", F.posexplode("doc.features").alias("feature_no", "feature")))
    geom = F.col("feature.geometry")
    polys = F.when(geom["type"] == "Polygon",
                   F.array(F.from_json(geom["coordinates"], _POLYGON)))\
        .when(geom["type"] == "MultiPolygon", F.from_json(geom["coordinates"], _MULTI))
    return (feats.select("boundary_id", "feature_no", F.posexplode(polys).alias("polygon_no", "rings"))
            .select("boundary_id", "feature_no", "polygon_no",
                    F.posexplode("rings").alias("ring_no", "pts")))


def boundary_polygons(boundaries: DataFrame) -> DataFrame:
    """One row per vertex, closing vertex kept, numbered from 0."""
    rings = boundary_rings(boundaries)
    return rings.select("boundary_id", "feature_no", "polygon_no", "ring_no",
                        F.posexplode("pts").alias("vertex_no", "p"))\
        .select("boundary_id", "feature_no", "polygon_no", "ring_no", "vertex_no",
                F.col("p")[0].alias("x"), F.col("p")[1].alias("y"))


def layer_bounds(boundaries: DataFrame) -> DataFrame:
    """Bounding box per boundary over all vertices, holes included."""
    rings = boundary_rings(boundaries).select(
        "boundary_id",
        F.array_min(F.transform("pts", lambda p: p[0])).alias("x0"),
        F.array_max(F.transform("pts", lambda p: p[0])).alias("x1"),
        F.array_min(F.transform("pts", lambda p: p[1])).alias("y0"),
        F.array_max(F.transform("pts", lambda p: p[1])).alias("y1"))
    return rings.groupBy("boundary_id").agg(
        F.min("x0").alias("min_x"), F.min("y0").alias("min_y"),
        F.max("x1").alias("max_x"), F.max("y1").alias("max_y"))


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """One row per ring edge (x1, y1) → (x2, y2); open rings are closed."""
    rings = boundary_rings(boundaries)
    closed = F.when(F.col("pts")[0] == F.element_at("pts", -1), F.col("pts"))\
        .otherwise(F.concat("pts", F.array(F.col("pts")[0])))
    edges = rings.select("boundary_id", "feature_no", "polygon_no", "ring_no", closed.alias("pts"))
    edge = F.explode(F.transform(
        F.sequence(F.lit(0), F.size("pts") - 2),
        lambda i: F.struct(F.col("pts")[i][0].alias("x1"), F.col("pts")[i][1].alias("y1"),
                           F.col("pts")[i + 1][0].alias("x2"), F.col("pts")[i + 1][1].alias("y2"))))
    return edges.where(F.size("pts") >= 2)\
        .select("boundary_id", "feature_no", "polygon_no", "ring_no", edge.alias("e"))\
        .select("boundary_id", "feature_no", "polygon_no", "ring_no", "e.*")


def polygon_hits(points: DataFrame, key_cols: list[str], edges: DataFrame,
                 band: float = 1000.0, x: str = "px", y: str = "py") -> DataFrame:
    """Even-odd test of points against the polygons of ``edges``.

    Returns one row per (key, boundary_id, feature_no, polygon_no) whose
    polygon shares a band with the point, with ``inside`` true when the point
    is strictly inside (holes excluded; on an edge or vertex is not inside).
    Polygons sharing no band with a point cannot contain it and give no row.
    """
    banded_edges = edges.select(
        "*", F.explode(F.sequence(F.floor(F.least("y1", "y2") / band).cast("long"),
                                  F.floor(F.greatest("y1", "y2") / band).cast("long"))).alias("_band"))
    pts = points.select(*key_cols, F.col(x).alias("_px"), F.col(y).alias("_py"),
                        F.floor(F.col(y) / band).cast("long").alias("_band"))
    pairs = pts.join(banded_edges, "_band").where(F.greatest("x1", "x2") >= F.col("_px"))
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > py) != (y2 > py)
    crosses = F.when(straddles, px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)).otherwise(False)
    on_edge = (((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) == 0) \
        & px.between(F.least(x1, x2), F.greatest(x1, x2)) \
        & py.between(F.least(y1, y2), F.greatest(y1, y2))
    grouped = pairs.groupBy(*key_cols, "boundary_id", "feature_no", "polygon_no").agg(
        F.sum(crosses.cast("int")).alias("_crossings"), F.max(on_edge).alias("_touch"))
    return grouped.select(*key_cols, "boundary_id", "feature_no", "polygon_no",
                          ((F.col("_crossings") % 2 == 1) & ~F.col("_touch")).alias("inside"))


def bounds_of(boundaries: DataFrame, boundary_id: int) -> tuple[float, float, float, float]:
    """(min_x, min_y, max_x, max_y) of one boundary, fetched as four numbers."""
    row = layer_bounds(boundaries.where(F.col("boundary_id") == boundary_id)).first()
    if row is None:
        raise ValueError(f"boundary {boundary_id} not found")
    return row["min_x"], row["min_y"], row["max_x"], row["max_y"]


def _cells_inside(spark: SparkSession, candidates: DataFrame, key_cols: list[str],
                  boundaries: DataFrame, boundary_id: int, band: float) -> DataFrame:
    edges = boundary_edges(boundaries.where(F.col("boundary_id") == boundary_id))
    hits = polygon_hits(candidates, key_cols, edges, band=band, x="cx", y="cy")
    # A semi join ignores repeated keys, so the inside hits need no distinct.
    kept = hits.where("inside").select(*key_cols)
    return candidates.join(kept, key_cols, "left_semi")


def square_grid(spark: SparkSession, boundaries: DataFrame, boundary_id: int = 1,
                size: float = 1000.0, bounds: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Square cells of ``size`` metres over the boundary's box, kept when the
    centre is inside. cell_id = j × 1,000,000 + i; i runs east, j south.

    Candidate cells come from ``spark.range``, so generation is spread over
    tasks; the count depends on the box and the size, not on any data volume.
    """
    min_x, min_y, max_x, max_y = bounds or bounds_of(boundaries, boundary_id)
    n_i = max(1, math.ceil((max_x - min_x) / size))
    n_j = max(1, math.ceil((max_y - min_y) / size))
    if n_i >= 1_000_000:
        raise ValueError("grid too wide for the cell_id encoding")
    cells = spark.range(n_i * n_j).select(
        (F.col("id") % n_i).cast("int").alias("i"), (F.col("id") / n_i).cast("int").alias("j"))
    cells = cells.select(
        (F.col("j").cast("long") * 1_000_000 + F.col("i")).alias("cell_id"), "i", "j",
        (F.lit(min_x) + F.lit(size) * (F.col("i") + 0.5)).alias("cx"),
        (F.lit(max_y) - F.lit(size) * (F.col("j") + 0.5)).alias("cy"))
    return _cells_inside(spark, cells, ["cell_id"], boundaries, boundary_id, band=size)


def hex_grid(spark: SparkSession, boundaries: DataFrame, boundary_id: int = 1,
             side: float = 600.0) -> DataFrame:
    """Pointy-top hexagons in axial (q, r) coordinates over the boundary's box,
    kept when the centre is inside; six corners at 30° + 60°k."""
    min_x, min_y, max_x, max_y = bounds_of(boundaries, boundary_id)
    width = side * math.sqrt(3.0)
    n_r = math.floor((max_y - min_y) / (1.5 * side)) + 1
    # For row r, centres run from q = ceil(-r/2) to floor(W/width - r/2).
    q_lo = math.ceil(-(n_r - 1) / 2) - 1
    q_hi = math.floor((max_x - min_x) / width) + 1
    n_q = q_hi - q_lo + 1
    cand = spark.range(n_q * n_r).select(
        (F.col("id") % n_q + q_lo).cast("int").alias("q"), (F.col("id") / n_q).cast("int").alias("r"))
    cand = cand.select("q", "r",
                       (F.lit(min_x) + F.lit(width) * (F.col("q") + F.col("r") / 2.0)).alias("cx"),
                       (F.lit(max_y) - F.lit(1.5 * side) * F.col("r")).alias("cy"))
    cand = cand.where(F.col("cx").between(min_x, max_x) & F.col("cy").between(min_y, max_y))
    kept = _cells_inside(spark, cand, ["q", "r"], boundaries, boundary_id, band=side)
    corners = F.array(*[
        F.struct((F.col("cx") + side * math.cos(math.radians(30 + 60 * k))).alias("x"),
                 (F.col("cy") + side * math.sin(math.radians(30 + 60 * k))).alias("y"))
        for k in range(6)])
    return kept.select("q", "r", "cx", "cy", corners.alias("vertices"))


def hex_cell_id(q: Column, r: Column) -> Column:
    """One number for a hexagon, as square cells have."""
    return r.cast("long") * 1_000_000 + q + 500_000


def with_hex_ids(hexes: DataFrame) -> DataFrame:
    """Hexagons as cells of a surface: ``cell_id, cx, cy``."""
    return hexes.select(hex_cell_id(F.col("q"), F.col("r")).alias("cell_id"), "cx", "cy")


def hex_cell_of(points: DataFrame, hexes: DataFrame, bounds: tuple[float, float, float, float], side: float = 600.0,
                x: str = "x", y: str = "y") -> DataFrame:
    """Add ``q``, ``r`` and ``matched``: the hexagon of ``hex_grid`` that strictly holds the point, else nulls and false.

    The point's fractional axial coordinates are rounded to the nearest centre,
    so no polygon is tested, however many hexagons there are."""
    min_x, _, _, max_y = bounds
    down, across = (F.lit(max_y) - F.col(y)) / side, (F.col(x) - min_x) / side
    placed = points.withColumns({"_fr": down * 2 / 3, "_fq": across / math.sqrt(3.0) - down / 3})
    placed = placed.withColumns({"_q": F.round("_fq"), "_r": F.round("_fr"), "_s": F.round(-F.col("_fq") - F.col("_fr"))})
    off_q, off_r, off_s = F.abs(F.col("_q") - F.col("_fq")), F.abs(F.col("_r") - F.col("_fr")), F.abs(F.col("_s") + F.col("_fq") + F.col("_fr"))
    # The three rounded coordinates must add up to 0: the one that moved most follows from the others.
    q = F.when((off_q > off_r) & (off_q > off_s), -F.col("_r") - F.col("_s")).otherwise(F.col("_q"))
    r = F.when((off_r >= off_q) & (off_r > off_s), -F.col("_q") - F.col("_s")).otherwise(F.col("_r"))
    placed = placed.select(*points.columns, q.cast("int").alias("_q"), r.cast("int").alias("_r"))
    dx = F.col(x) - (F.lit(min_x) + F.lit(side * math.sqrt(3.0)) * (F.col("_q") + F.col("_r") / 2.0))
    dy = F.col(y) - (F.lit(max_y) - F.lit(1.5 * side) * F.col("_r"))
    half = side * math.sqrt(3.0) / 2 - 1e-6  # rounding may move an edge by less than a micrometre
    slant = lambda sign: F.abs(dx / 2 + sign * dy * (math.sqrt(3.0) / 2)) < half
    strictly = (F.abs(dx) < half) & slant(1) & slant(-1)
    # The grid's size is fixed by its box and side, so it is broadcast.
    kept = hexes.select(F.col("q").alias("_q"), F.col("r").alias("_r"), F.lit(True).alias("_hit"))
    out = placed.withColumn("_inside", F.coalesce(strictly, F.lit(False))).join(F.broadcast(kept), ["_q", "_r"], "left")
    matched = F.col("_inside") & F.coalesce("_hit", F.lit(False))
    return out.select(*points.columns, F.when(matched, F.col("_q")).alias("q"), F.when(matched, F.col("_r")).alias("r"), matched.alias("matched"))


def polygon_centroid(vertices: Column) -> tuple[Column, Column, Column]:
    """(centroid_x, centroid_y, area) of a simple polygon by the shoelace
    formula, computed relative to the first vertex to keep precision."""
    x0, y0 = vertices[0]["x"], vertices[0]["y"]
    n = F.size(vertices)

    def term(i):
        a = vertices[i]
        b = vertices[(i + 1) % n]
        ax, ay = a["x"] - x0, a["y"] - y0
        bx, by = b["x"] - x0, b["y"] - y0
        cross = ax * by - bx * ay
        return F.struct(cross.alias("c"), ((ax + bx) * cross).alias("sx"),
                        ((ay + by) * cross).alias("sy"))

    acc = F.aggregate(
        F.transform(F.sequence(F.lit(0), n - 1), term),
        F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy")),
        lambda s, t: F.struct((s["c"] + t["c"]).alias("c"), (s["sx"] + t["sx"]).alias("sx"),
                              (s["sy"] + t["sy"]).alias("sy")))
    area2 = acc["c"]
    return (x0 + acc["sx"] / (3 * area2), y0 + acc["sy"] / (3 * area2), F.abs(area2) / 2)


def cell_centroids(hexes: DataFrame) -> DataFrame:
    cx, cy, area = polygon_centroid(F.col("vertices"))
    return hexes.select("q", "r", cx.alias("centroid_x"), cy.alias("centroid_y"), area.alias("area"))


def grid_cell_of(points: DataFrame, grid: DataFrame, bounds: tuple[float, float, float, float],
                 size: float = 1000.0, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``cell_id`` and ``matched``: the square cell whose square strictly
    holds the point, else null and false. Arithmetic look-up plus an
    equi-join on cell_id to the kept cells — no polygon test per point."""
    min_x, _, _, max_y = bounds
    i = F.floor((F.col(x) - min_x) / size)
    j = F.floor((F.lit(max_y) - F.col(y)) / size)
    cand = points.withColumn("_i", i).withColumn("_j", j)
    cx = F.lit(min_x) + F.lit(size) * (F.col("_i") + 0.5)
    cy = F.lit(max_y) - F.lit(size) * (F.col("_j") + 0.5)
    strictly = (F.abs(F.col(x) - cx) < size / 2) & (F.abs(F.col(y) - cy) < size / 2) \
        & (F.col("_i") >= 0) & (F.col("_j") >= 0)
    cand = cand.withColumn("_cand", F.when(strictly, F.col("_j") * 1_000_000 + F.col("_i")))
    # The grid's size is fixed by its box and cell size, so it is broadcast.
    kept = grid.select(F.col("cell_id").alias("_cand"), F.lit(True).alias("_hit"))
    out = cand.join(F.broadcast(kept), "_cand", "left")
    return out.select(*points.columns,
                      F.when(F.col("_hit"), F.col("_cand")).cast("long").alias("cell_id"),
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))


def every_pair(rows: DataFrame, others: DataFrame, parts: int = 64) -> DataFrame:
    """Each of ``rows`` beside each of ``others``, for results that are defined
    as one row per pair. ``rows`` are dealt to parts by a hash and the usually
    fewer ``others`` are copied to every part, so an equi-join pairs them
    wherever the parts lie and neither table has to fit anywhere whole."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    copied = others.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copied, "_part").drop("_part")


def point_in_boundary(spark: SparkSession, locations: DataFrame, boundaries: DataFrame,
                      band: float = 1000.0) -> DataFrame:
    """Per located point and boundary: inside, and the first containing
    polygon (document order) or null."""
    pts = locations.where(F.col("x").isNotNull() & F.col("y").isNotNull())\
        .select("location_id", F.col("x").alias("px"), F.col("y").alias("py"))
    hits = polygon_hits(pts, ["location_id"], boundary_edges(boundaries), band=band)
    first = hits.where("inside").groupBy("location_id", "boundary_id").agg(
        F.min(F.struct("feature_no", "polygon_no")).alias("_first"))
    every = every_pair(pts.select("location_id"), boundaries.select("boundary_id").distinct())
    out = every.join(first, ["location_id", "boundary_id"], "left")
    return out.select("location_id", "boundary_id", F.col("_first").isNotNull().alias("inside"),
                      F.col("_first.polygon_no").alias("polygon_no"))


# Reference SQL (DuckDB). Brute force: every point is tested against every
# edge, which states the result without the banded join.

BOUNDARY_POLYGONS_SQL = """
WITH feats AS (
  SELECT boundary_id, geojson,
         unnest(generate_series(0, CAST(json_array_length(geojson, '$.features') AS BIGINT) - 1)) AS feature_no
  FROM boundaries),
geoms AS (
  SELECT boundary_id, feature_no,
    CASE WHEN json_extract_string(geojson, '$.features[' || feature_no || '].geometry.type') = 'Polygon'
         THEN [CAST(json_extract(geojson, '$.features[' || feature_no || '].geometry.coordinates') AS DOUBLE[][][])]
         ELSE CAST(json_extract(geojson, '$.features[' || feature_no || '].geometry.coordinates') AS DOUBLE[][][][])
    END AS polys
  FROM feats),
p AS (SELECT boundary_id, feature_no, unnest(polys) AS rings,
             unnest(generate_series(0, CAST(len(polys) AS BIGINT) - 1)) AS polygon_no FROM geoms),
r AS (SELECT boundary_id, feature_no, polygon_no, unnest(rings) AS pts,
             unnest(generate_series(0, CAST(len(rings) AS BIGINT) - 1)) AS ring_no FROM p),
v AS (SELECT boundary_id, feature_no, polygon_no, ring_no, unnest(pts) AS pt,
             unnest(generate_series(0, CAST(len(pts) AS BIGINT) - 1)) AS vertex_no FROM r)
SELECT boundary_id, CAST(feature_no AS INTEGER) AS feature_no, CAST(polygon_no AS INTEGER) AS polygon_no,
       CAST(ring_no AS INTEGER) AS ring_no, CAST(vertex_no AS INTEGER) AS vertex_no, pt[1] AS x, pt[2] AS y
FROM v
"""

LAYER_BOUNDS_SQL = f"""
SELECT boundary_id, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM ({BOUNDARY_POLYGONS_SQL}) GROUP BY boundary_id
"""

BOUNDARY_EDGES_SQL = f"""
WITH v AS ({BOUNDARY_POLYGONS_SQL})
SELECT a.boundary_id, a.feature_no, a.polygon_no, a.ring_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM v a JOIN v b ON a.boundary_id = b.boundary_id AND a.feature_no = b.feature_no
 AND a.polygon_no = b.polygon_no AND a.ring_no = b.ring_no AND b.vertex_no = a.vertex_no + 1
"""


def polygon_test_sql(points_sql: str, key: str, edges_sql: str = BOUNDARY_EDGES_SQL) -> str:
    """Brute-force even-odd test: (key, boundary_id, feature_no, polygon_no, inside)."""
    return f"""
SELECT {key}, boundary_id, feature_no, polygon_no,
       (sum(CASE WHEN (y1 > py) <> (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                 THEN 1 ELSE 0 END) % 2 = 1)
       AND NOT bool_or(((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) = 0
                       AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                       AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS inside
FROM ({points_sql}) pts, ({edges_sql}) e
GROUP BY {key}, boundary_id, feature_no, polygon_no
"""


SQUARE_GRID_SQL = f"""
WITH b AS (SELECT * FROM ({LAYER_BOUNDS_SQL}) WHERE boundary_id = 1),
c AS (SELECT i, j, min_x + 1000.0 * (i + 0.5) AS cx, max_y - 1000.0 * (j + 0.5) AS cy
      FROM b, range(0, CAST(ceil((max_x - min_x) / 1000.0) AS BIGINT)) ti(i),
              range(0, CAST(ceil((max_y - min_y) / 1000.0) AS BIGINT)) tj(j)),
pts AS (SELECT j * 1000000 + i AS cell_id, cx AS px, cy AS py FROM c),
hits AS ({polygon_test_sql('SELECT * FROM pts', 'cell_id',
                           'SELECT * FROM (' + BOUNDARY_EDGES_SQL + ') WHERE boundary_id = 1')})
SELECT c.j * 1000000 + c.i AS cell_id, CAST(c.i AS INTEGER) AS i, CAST(c.j AS INTEGER) AS j, c.cx, c.cy
FROM c WHERE c.j * 1000000 + c.i IN (SELECT cell_id FROM hits WHERE inside)
"""

LOCATION_GRID_CELL_SQL = f"""
WITH b AS (SELECT * FROM ({LAYER_BOUNDS_SQL}) WHERE boundary_id = 1),
g AS ({SQUARE_GRID_SQL})
SELECT l.location_id, g.cell_id, g.cell_id IS NOT NULL AS matched
FROM visit_locations l
LEFT JOIN g ON abs(l.x - g.cx) < 500.0 AND abs(l.y - g.cy) < 500.0
WHERE l.x IS NOT NULL AND l.y IS NOT NULL
"""

POINT_IN_BOUNDARY_SQL = f"""
WITH pts AS (SELECT location_id, x AS px, y AS py FROM visit_locations WHERE x IS NOT NULL AND y IS NOT NULL),
hits AS ({polygon_test_sql('SELECT * FROM pts', 'location_id')}),
first AS (SELECT location_id, boundary_id, min([feature_no, polygon_no]) AS fp
          FROM hits WHERE inside GROUP BY ALL)
SELECT p.location_id, b.boundary_id, f.fp IS NOT NULL AS inside, CAST(f.fp[2] AS INTEGER) AS polygon_no
FROM pts p CROSS JOIN (SELECT DISTINCT boundary_id FROM boundaries) b
LEFT JOIN first f ON f.location_id = p.location_id AND f.boundary_id = b.boundary_id
"""
