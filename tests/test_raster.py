"""Raster operators checked by brute force on small made-up images."""

from collections import deque

import numpy as np
import pytest

from airlens.operators import raster as rs


def _brute_largest(img):
    """Flood-fill version: 8-connected bright regions; size counts pixels
    not reachable from outside the image without crossing the region."""
    h, w = img.shape
    fg = img == 255
    seen = np.zeros_like(fg)
    regions = []
    for r in range(h):
        for c in range(w):
            if fg[r, c] and not seen[r, c]:
                comp, q = [], deque([(r, c)])
                seen[r, c] = True
                while q:
                    a, b = q.popleft()
                    comp.append((a, b))
                    for da in (-1, 0, 1):
                        for db in (-1, 0, 1):
                            y, x = a + da, b + db
                            if 0 <= y < h and 0 <= x < w and fg[y, x] and not seen[y, x]:
                                seen[y, x] = True
                                q.append((y, x))
                regions.append(comp)
    best = None
    for comp in regions:
        member = np.zeros_like(fg)
        for a, b in comp:
            member[a, b] = True
        # outside: 4-connected flood from a padded border avoiding the region
        pad = np.pad(member, 1)
        out = np.zeros_like(pad)
        q = deque([(0, 0)])
        out[0, 0] = True
        while q:
            a, b = q.popleft()
            for y, x in ((a + 1, b), (a - 1, b), (a, b + 1), (a, b - 1)):
                if 0 <= y < h + 2 and 0 <= x < w + 2 and not out[y, x] and not pad[y, x]:
                    out[y, x] = True
                    q.append((y, x))
        filled = ~out[1:-1, 1:-1]
        size = int(filled.sum())
        top = min(comp)
        key = (-size, top)
        if best is None or key < best[0]:
            best = (key, comp, filled)
    _, comp, filled = best
    pad = np.pad(filled, 1)
    edges = {(a, b) for a, b in comp
             if not (pad[a, b + 1] and pad[a + 2, b + 1] and pad[a + 1, b] and pad[a + 1, b + 2])}
    return edges, -best[0][0]


@pytest.mark.parametrize("seed", range(6))
def test_largest_region_matches_flood_fill(seed):
    rng = np.random.default_rng(seed)
    img = np.where(rng.random((12, 15)) < 0.55, 255, 0)
    if seed == 0:
        img = np.zeros((9, 9), int)
        img[1:8, 1] = img[1:8, 7] = img[1, 1:8] = img[7, 1:8] = 255  # ring
        img[4, 4] = 255  # island inside the ring's hole
    rows, cols = np.nonzero(np.ones_like(img, dtype=bool))
    er, ec, size = rs.largest_region_edges(img.shape[1], img.shape[0], rows, cols, img[rows, cols])
    want_edges, want_size = _brute_largest(img)
    assert size == want_size
    assert set(zip(er.tolist(), ec.tolist())) == want_edges


def test_grey_alpha_threshold(spark):
    rows = [(1, 0, 0, 255, 255, 255), (1, 0, 1, 0, 128, 0), (1, 0, 2, 127, 127, 127),
            (1, 0, 3, 128, 128, 128), (1, 0, 3, 128, 128, 128)]
    df = spark.createDataFrame(rows, "raster_id long, row int, col int, red short, green short, blue short")
    alpha = {r["col"]: (r["grey"], r["alpha"]) for r in rs.alpha_mask(df).collect()}
    assert alpha[0] == (255, 0) and alpha[1] == (75, 190)
    thr = {r["col"]: r["value"] for r in rs.threshold_raster(df).collect()}
    assert thr == {0: 255, 1: 0, 2: 0, 3: 255}


def test_ramp_levels_and_classes(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0.0,), (125.0,), (250.0,), (300.0,), (None,)], "v double")
    lv = [r[0] for r in df.select(rs.ramp_level(F.col("v"), F.lit(0.0), F.lit(250.0))).collect()]
    assert lv == [0, 128, 255, 255, None]
    zero = df.select(rs.ramp_level(F.col("v"), F.lit(5.0), F.lit(5.0))).collect()
    assert [r[0] for r in zero] == [0, 0, 0, 0, None]
    r, g, b = rs.ramp_rgb(F.lit(0))
    assert df.limit(1).select(r, g, b).first() == (0, 128, 0)
    r, g, b = rs.ramp_rgb(F.lit(255))
    assert df.limit(1).select(r, g, b).first() == (128, 0, 128)
    surf = spark.createDataFrame([("MP10", None, 1, 5.0), ("MP10", None, 2, 30.0), ("MP10", None, 3, 99.0),
                                  ("MP10", None, 4, None)], "pollutant string, day date, cell_id long, value double")
    got = {r["cell_id"]: r["class"] for r in rs.color_classes(surf).collect()}
    assert got == {1: 1, 2: 3, 3: 5, 4: None}


def test_large_images_in_tiles_equal_flood_fill(spark):
    rng = np.random.default_rng(4)
    ring = np.zeros((23, 30), dtype=int)
    ring[3:20, 4:27] = 255
    ring[6:17, 7:24] = 0  # a hole across several tiles
    ring[9:13, 10:20] = 255  # an island in it
    ring[10:12, 12:15] = 0
    images = [ring, np.where(rng.random((25, 31)) < 0.45, 255, 0), np.where(rng.random((40, 17)) < 0.6, 255, 0), np.full((20, 20), 255),
              np.eye(24, dtype=int) * 255, np.zeros((19, 19), dtype=int), np.kron(rng.random((6, 6)) < 0.6, np.ones((4, 4))).astype(int) * 255]
    rasters = spark.createDataFrame([(k, img.shape[1], img.shape[0]) for k, img in enumerate(images)], "raster_id long, width int, height int")
    # Dark pixels are left out of every second image: missing ones count as dark.
    pixels = spark.createDataFrame([(k, r, c, *[int(v)] * 3) for k, img in enumerate(images) for (r, c), v in np.ndenumerate(img) if v or k % 2],
                                   "raster_id long, row int, col int, red int, green int, blue int")
    found = {}
    for row in rs.largest_region(rasters, pixels, tile=8).collect():
        found.setdefault(row.raster_id, []).append((row.row, row.col, row.region_size))
    for k, img in enumerate(images):
        edges, size = _brute_largest(img) if img.any() else (set(), 0)
        assert sorted(found.get(k, [])) == sorted((r, c, size) for r, c in edges), k
