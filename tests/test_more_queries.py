"""Brute-force and law checks for queries without reference SQL."""

import json
import math
import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airlens.operators import raster as rs
from airlens.plans import feeds, maps, study
from airlens.sources.tables import read_table


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _rings(folder, boundary_id=1):
    doc = json.loads(next(r for r in _table(folder, "boundaries") if r["boundary_id"] == boundary_id)["geojson"])
    polys = []
    for f in doc["features"]:
        g = f["geometry"]
        polys += [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
    return polys


def _inside(polys, x, y):
    for rings in polys:
        crossings, touch = 0, False
        for ring in rings:
            pts = ring if ring[0] == ring[-1] else ring + [ring[0]]
            for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
                if (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0 and min(x1, x2) <= x <= max(x1, x2) \
                        and min(y1, y2) <= y <= max(y1, y2):
                    touch = True
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
        if crossings % 2 == 1 and not touch:
            return True
    return False


def test_hex_grid_and_centroids(spark, small):
    polys = _rings(small)
    xs = [p[0] for rings in polys for ring in rings for p in ring]
    ys = [p[1] for rings in polys for ring in rings for p in ring]
    min_x, max_x, min_y, max_y = min(xs), max(xs), min(ys), max(ys)
    s = 600.0
    want = set()
    for r in range(0, int((max_y - min_y) / (1.5 * s)) + 2):
        for q in range(-r, int((max_x - min_x) / (s * math.sqrt(3))) + 2):
            cx = min_x + s * math.sqrt(3) * (q + r / 2)
            cy = max_y - 1.5 * s * r
            if min_x <= cx <= max_x and min_y <= cy <= max_y and _inside(polys, cx, cy):
                want.add((q, r))
    rows = study.hex_grid(spark, small).collect()
    assert {(r["q"], r["r"]) for r in rows} == want
    for r in rows[:20]:
        for k, v in enumerate(r["vertices"]):
            a = math.radians(30 + 60 * k)
            assert abs(v["x"] - (r["cx"] + s * math.cos(a))) < 1e-6 and abs(v["y"] - (r["cy"] + s * math.sin(a))) < 1e-6
    for c in study.cell_centroids(spark, small).collect()[:50]:
        hexes = {(r["q"], r["r"]): r for r in rows}
        h = hexes[(c["q"], c["r"])]
        assert abs(c["centroid_x"] - h["cx"]) < 1e-6 and abs(c["centroid_y"] - h["cy"]) < 1e-6
        assert abs(c["area"] - 1.5 * math.sqrt(3) * s * s) < 1e-6


def _samples(spark, small):
    out = defaultdict(list)
    for r in study.station_daily_mean(spark, small).where("mean is not null").collect():
        out[(r["pollutant"], r["day"])].append((r["station_code"], r["x"], r["y"], r["mean"]))
    return out


def _idw(samples, px, py, power=3.0):
    near = [(x, y, z) for _c, x, y, z in samples if x == px and y == py]
    if near:
        return sum(z for _x, _y, z in near) / len(near)
    w = [((x - px) ** 2 + (y - py) ** 2) ** (-power / 2) for _c, x, y, _z in samples]
    return sum(wi * s[3] for wi, s in zip(w, samples)) / sum(w) if w else None


def test_idw_nearest_k_brute_force(spark, small):
    samples = _samples(spark, small)
    grid = {r["cell_id"]: (r["cx"], r["cy"]) for r in study.square_grid(spark, small).collect()}
    got = study.idw_nearest_k(spark, small).collect()
    for r in got[:3000]:
        cx, cy = grid[r["cell_id"]]
        s = samples[(r["pollutant"], r["day"])]
        near = sorted(s, key=lambda t: ((t[1] - cx) ** 2 + (t[2] - cy) ** 2, t[0]))[:4]
        assert abs(r["value"] - _idw(near, cx, cy)) < 1e-9


def test_cross_validation_and_metrics(spark, small):
    samples = _samples(spark, small)
    cv = {(r["pollutant"], r["day"], r["station_code"]): r for r in study.idw_cross_validation(spark, small).collect()}
    for key, s in samples.items():
        for code, x, y, z in s:
            others = [t for t in s if t[0] != code]
            r = cv[(key[0], key[1], code)]
            want = _idw(others, x, y) if others else None
            assert (r["predicted"] is None) == (want is None)
            if want is not None:
                assert abs(r["predicted"] - want) < 1e-9 and abs(r["residual"] - (z - want)) < 1e-9
    metrics = {(r["pollutant"], r["day"]): r for r in study.idw_fit_metrics(spark, small).collect()}
    groups = defaultdict(list)
    for (p, d, _c), r in cv.items():
        if r["residual"] is not None:
            groups[(p, d)].append((r["observed"], r["residual"]))
    for key, vals in groups.items():
        m = metrics[key]
        obs = np.array([v[0] for v in vals])
        res = np.array([v[1] for v in vals])
        assert m["n"] == len(vals) and abs(m["rmse"] - math.sqrt((res ** 2).mean())) < 1e-9
        if len(vals) >= 2 and obs.var(ddof=1) != 0:
            assert abs(m["explained"] - (1 - res.var(ddof=1) / obs.var(ddof=1))) < 1e-9
        else:
            assert m["explained"] is None


def test_semivariogram_brute_force(spark, small):
    samples = _samples(spark, small)
    want = defaultdict(list)
    for key, s in samples.items():
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                d = math.hypot(a[1] - b[1], a[2] - b[2])
                if d > 0:
                    want[(key[0], key[1], math.ceil(d / 5000.0))].append((a[3] - b[3]) ** 2)
    got = {(r["pollutant"], r["day"], r["bin"]): r for r in study.semivariogram(spark, small).collect()}
    assert set(got) == set(want)
    for k, sq in want.items():
        assert got[k]["n_pairs"] == len(sq) and abs(got[k]["gamma"] - sum(sq) / len(sq) / 2) < 1e-9


def test_page_coverage_status(spark, small):
    rows = feeds.page_coverage_status(spark, small).collect()
    stations = {r["station_code"] for r in _table(small, "stations")}
    assert {(r["station_code"], r["parameter_code"]) for r in rows} == \
        {(s, c) for s in stations for c in (12, 17, 15, 63, 25, 28)}
    outcome = {r["page_id"]: r["status"] for r in feeds.page_outcome(spark, small).collect()}
    latest = {}
    for p in _table(small, "portal_pages"):
        key = (p["station_code"], p["parameter_code"])
        if key not in latest or (p["landed_at"], p["page_id"]) > latest[key][:2]:
            latest[key] = (p["landed_at"], p["page_id"], outcome[p["page_id"]])
    for r in rows:
        want = latest.get((r["station_code"], r["parameter_code"]), (None, None, None))[2]
        assert r["status"] == want and r["pending"] == (want != "FINALIZADO")


def test_combined_readings_keeps_everything(spark, small):
    combined = feeds.combined_readings(spark, small)
    counts = {r["source"]: r["count"] for r in combined.groupBy("source").count().collect()}
    assert counts["stored"] == read_table(spark, small, "readings").count()
    assert counts.get("page", 0) == feeds.portal_page_ingest(spark, small).count()
    assert counts.get("temperature", 0) == feeds.temperature_file_ingest(spark, small).count()


def test_pseudonyms_and_staging_rules(spark, data_root):
    folder = os.path.join(data_root, "odd")
    a = {r["visit_id"]: r["patient_name"] for r in study.visit_pseudonyms(spark, folder).collect()}
    visits = read_table(spark, folder, "visits")
    b = {r["visit_id"]: r["patient_name"] for r in
         study.vs.visit_pseudonyms(visits.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b and all(a.values())
    rows = study.visit_staging_load(spark, folder).collect()
    for r in rows:
        assert r["visit_day"] is not None
        assert r["visit_code"] is None or r["visit_code"].isdigit()
        for c in ("address", "district", "sex"):
            assert r[c] is None or (r[c] != "None" and all(ch.isascii() and (ch.isalnum() or ch == " ") for ch in r[c]))


def test_color_ramp_levels(spark, small):
    surface = {(r["pollutant"], r["day"], r["cell_id"]): r["value"] for r in study.idw_surface(spark, small).collect()}
    scale = {(r["pollutant"], r["day"]): (r["vmin"], r["vmax"]) for r in study.daily_scale(spark, small).collect()}
    fixed = dict(rs.FIXED_MAX)
    for r in maps.color_ramp(spark, small).collect()[:20000]:
        v = surface[(r["pollutant"], r["day"], r["cell_id"])]
        lo, hi = (0.0, fixed[r["pollutant"]]) if r["scale"] == "fixa" else scale[(r["pollutant"], r["day"])]
        level = 0 if hi == lo else min(255, max(0, math.floor(256 * (v - lo) / (hi - lo))))
        assert r["level"] == level
        assert all(0 <= r[c] <= 255 for c in ("red", "green", "blue"))


def test_geocoded_points_take_latest_answer(spark, data_root):
    folder = os.path.join(data_root, "odd")
    results = {r["response_id"]: r for r in study.geocode_results(spark, folder).collect()}
    latest = {}
    for r in _table(folder, "geocoder_responses"):
        if results[r["response_id"]]["found"]:
            key = (r["requested_at"], r["response_id"])
            if r["visit_id"] not in latest or key > latest[r["visit_id"]]:
                latest[r["visit_id"]] = key
    got = {r["visit_id"]: r["response_id"] for r in study.geocoded_points(spark, folder).collect()}
    assert got == {v: k[1] for v, k in latest.items()}


def test_rasterize_small_raster(spark, small):
    grid = {r["cell_id"]: (r["cx"], r["cy"]) for r in study.square_grid(spark, small).collect()}
    min_x, min_y, max_x, max_y = study._grid(spark, small)[1]
    w, h = 40, 30
    got = {(r["pollutant"], r["day"], r["row"], r["col"]): r["value"]
           for r in maps.rasterize_surface(spark, small, width=w, height=h).collect()}
    surface = defaultdict(dict)
    for r in study.idw_surface(spark, small).collect():
        surface[r["cell_id"]][(r["pollutant"], r["day"])] = r["value"]
    want = {}
    for row in range(h):
        for col in range(w):
            x = min_x + (col + 0.5) * (max_x - min_x) / w
            y = max_y - (row + 0.5) * (max_y - min_y) / h
            for cid, (cx, cy) in grid.items():
                if abs(x - cx) < 500 and abs(y - cy) < 500:
                    for (p, d), v in surface[cid].items():
                        want[(p, d, row, col)] = v
    assert got.keys() == want.keys()


def test_map_images_are_pngs(spark, small):
    rows = maps.map_image_render(spark, small).limit(4).collect()
    for r in rows:
        png = bytes(r["png"])
        assert png[:8] == b"\x89PNG\r\n\x1a\n"
        w, h = struct.unpack(">II", png[16:24])
        assert (w, h) == (r["width"], r["height"])
        idat = png[33 + 8:]
        length = struct.unpack(">I", png[33:37])[0]
        raw = zlib.decompress(png[41:41 + length])
        pixels = np.frombuffer(raw, dtype=np.uint8).reshape(h, 1 + 4 * w)[:, 1:].reshape(h, w, 4)
        assert int((pixels[:, :, 3] == 190).sum()) == r["n_cells"] * 16
