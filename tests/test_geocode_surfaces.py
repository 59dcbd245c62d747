"""Geocoder answers, kriging and splines checked against plain Python."""

import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from airlens.functions.geo import project_utm_point
from airlens.operators import interpolation as ip
from airlens.plans import study


def _first(body, provider):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    try:
        if provider == "free_search":
            r = doc[0]
            return r.get("lat"), r.get("lon"), r.get("place_rank")
        r = doc["results"][0]
        g = r["geometry"]
        if provider == "maps_api":
            return g["location"].get("lat"), g["location"].get("lng"), g.get("location_type", r.get("location_type"))
        return g.get("lat"), g.get("lng"), r.get("confidence")
    except (KeyError, IndexError, TypeError, AttributeError):
        return None


def _num(v):
    try:
        return float(str(v).strip())
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_geocode_results_match_json_module(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    got = {r["response_id"]: r for r in study.geocode_results(spark, folder).collect()}
    for row in pq.read_table(os.path.join(folder, "geocoder_responses.parquet")).to_pylist():
        first = _first(row["body"], row["provider"])
        lat, lon = (_num(first[0]), _num(first[1])) if first else (None, None)
        g = got[row["response_id"]]
        found = lat is not None and lon is not None
        assert g["found"] == found, row["body"]
        if found:
            assert math.isclose(g["lat"], lat) and math.isclose(g["lon"], lon)
            q = first[2]
            assert g["quality"] == (None if q is None else str(q))


def test_project_utm_example_and_columns(spark, data_root):
    x, y = project_utm_point(-23.6889637, -46.6041867)
    assert abs(x - 336477.1835) < 1e-3 and abs(y - 7379334.4081) < 1e-3
    rows = study.project_utm(spark, os.path.join(data_root, "sf0.01")).collect()
    stations = {r["station_code"]: r for r in
                pq.read_table(os.path.join(data_root, "sf0.01", "stations.parquet")).to_pylist()}
    for r in rows:
        px, py = project_utm_point(stations[r["station_code"]]["latitude"], stations[r["station_code"]]["longitude"])
        assert abs(px - r["x"]) < 1e-3 and abs(py - r["y"]) < 1e-3


# The nine-point sample of the kriging example, on a unit grid.
NINE = [(0, 0, 10), (1, 0, 12), (2, 0, 8), (0, 1, 15), (1, 1, 18), (2, 1, 14), (0, 2, 5), (1, 2, 9), (2, 2, 6)]


def _primal_kriging(pts, p, sill, rng, nugget):
    xy = np.array([q[:2] for q in pts], float)
    z = np.array([q[2] for q in pts], float)
    n = len(z)
    gam = lambda h: np.where(h == 0, 0.0, nugget + (sill - nugget) * (1.5 * np.minimum(h / rng, 1) - 0.5 * np.minimum(h / rng, 1) ** 3))
    a = np.ones((n + 1, n + 1))
    a[:n, :n] = gam(np.hypot(*(xy[:, None, :] - xy[None, :, :]).transpose(2, 0, 1)))
    a[n, n] = 0
    b = np.append(gam(np.hypot(*(xy - np.array(p)).T)), 1.0)
    lam = np.linalg.solve(a, b)[:n]
    return float(lam @ z), lam


def test_kriging_dual_form_matches_primal_weights(spark):
    samples = spark.createDataFrame([("P", None, float(x), float(y), float(z)) for x, y, z in NINE],
                                    "pollutant string, day date, x double, y double, z double")
    grid = spark.createDataFrame([(k, 0.1 * k, 0.07 * k) for k in range(25)], "cell_id long, cx double, cy double")
    coeffs = ip.kriging_coefficients(samples, sill=20.0, rng=1.5, nugget=0.0)
    got = {r["cell_id"]: r["value"] for r in ip.kriging_surface(coeffs, grid, n_tiles=4).collect()}
    for k in range(25):
        want, lam = _primal_kriging(NINE, (0.1 * k, 0.07 * k), 20.0, 1.5, 0.0)
        assert abs(lam.sum() - 1) < 1e-9
        assert abs(got[k] - want) < 1e-6


def test_spline_reproduces_samples_without_smoothing(spark):
    samples = spark.createDataFrame([("P", None, 1000.0 * x, 1000.0 * y, float(z)) for x, y, z in NINE],
                                    "pollutant string, day date, x double, y double, z double")
    grid = spark.createDataFrame([(k, 1000.0 * x, 1000.0 * y) for k, (x, y, _z) in enumerate(NINE)],
                                 "cell_id long, cx double, cy double")
    coeffs = ip.spline_coefficients(samples, lambdas=(0.0,))
    got = {r["cell_id"]: r["value"] for r in ip.spline_surface(coeffs, grid, n_tiles=2).collect()}
    for k, (_x, _y, z) in enumerate(NINE):
        assert abs(got[k] - z) < 1e-6
    chosen = ip.spline_coefficients(samples).first()["fit_param"]
    assert chosen > 0
