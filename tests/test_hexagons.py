"""Hexagonal surfaces and the exposures read from them, against a polygon test and plain sums."""

import math

from airlens.operators import geometry as geo
from airlens.plans import study
from airlens.sources.tables import read_table


def _inside(corners, x, y):
    """Strictly inside a counter-clockwise convex polygon."""
    return all((b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0]) > 1e-6 for a, b in zip(corners, corners[1:] + corners[:1]))


def test_hexagon_of_points_equals_a_polygon_test(spark, small):
    boundaries = read_table(spark, small, "boundaries")
    hexes = geo.hex_grid(spark, boundaries, 1, 5000.0).collect()
    bounds = geo.bounds_of(boundaries, 1)
    points = [(i, bounds[0] + (i * 7919 % 1000) / 1000 * (bounds[2] - bounds[0]), bounds[1] + (i * 104729 % 997) / 997 * (bounds[3] - bounds[1])) for i in range(400)]
    points += [(1000 + i, h.vertices[i % 6].x, h.vertices[i % 6].y) for i, h in enumerate(hexes[:6])] + [(2000, None, 1.0), (2001, 1.0, None), (2002, 0.0, 0.0)]
    points += [(3000 + i, h.cx, h.cy) for i, h in enumerate(hexes)]
    table = spark.createDataFrame(points, "location_id long, x double, y double")
    found = {row.location_id: (row.q, row.r, row.matched) for row in geo.hex_cell_of(table, spark.createDataFrame(hexes), bounds, 5000.0).collect()}
    for i, x, y in points:
        holding = [] if x is None or y is None else [(h.q, h.r) for h in hexes if _inside([(v.x, v.y) for v in h.vertices], x, y)]
        assert found[i] == (*(holding[0] if holding else (None, None)), bool(holding))


def test_exposure_is_the_surface_at_the_hexagon(spark, small):
    rows = study.hex_visit_exposure(spark, small).collect()
    assert len(rows) == study.exposure_candidates(spark, small).count() and any(row.matched for row in rows)
    samples = {}
    for s in study._samples(spark, small).collect():
        samples.setdefault((s.pollutant, s.day), []).append((s.x, s.y, s.z))
    centres = {(h.q, h.r): (h.cx, h.cy) for h in study.hex_grid(spark, small).select("q", "r", "cx", "cy").collect()}
    for row in rows:
        if not row.matched:
            assert (row.q, row.r, row.value) == (None, None, 0.0)
            continue
        cx, cy = centres[row.q, row.r]
        weights = [(1 / math.hypot(x - cx, y - cy) ** 3, z) for x, y, z in samples[row.pollutant, row.visit_day]]
        assert math.isclose(row.value, sum(w * z for w, z in weights) / sum(w for w, _ in weights), rel_tol=1e-9)


def test_character_references_without_a_character_stay(spark):
    from airlens.functions.html import unescape
    texts = spark.createDataFrame([("a &#9999999; b &#xD800; &#233; &#x110000; &#0; &#99999999999999999999999; &eacute;",)], "t string")
    assert texts.select(unescape(texts.t)).first()[0] == "a &#9999999; b &#xD800; é &#x110000; &#0; &#99999999999999999999999; é"
