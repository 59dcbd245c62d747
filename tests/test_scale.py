"""Work that must stay spread, and tables that must not meet whole, as the data grows."""

import datetime

import numpy as np
import pandas as pd

from airlens.operators import exposure as ex
from airlens.operators import interpolation as ip
from airlens.operators import products as pr
from airlens.operators import raster as rs
from airlens.operators import risk

DAY = datetime.date(2022, 5, 1)
GRID = "cell_id long, i int, j int, cx double, cy double"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _samples(spark, days=12):
    places = [(0.0, 0.0), (3.0, 0.0), (0.0, 4.0), (5.0, 5.0), (9.0, 2.0)]
    return spark.createDataFrame([("O3", DAY + datetime.timedelta(d), x, y, 1.0 + d + i) for d in range(days) for i, (x, y) in enumerate(places)],
                                 "pollutant string, day date, x double, y double, z double")


def test_pixels_are_not_broadcast(spark):
    rasters = spark.createDataFrame([(1, 2, 2, 0.0, 2.0, 1.0, -1.0)], "raster_id long, width int, height int, origin_x double, origin_y double, pixel_width double, pixel_height double")
    pixels = spark.createDataFrame([(1, 0, 1, 7, 8, 9)], "raster_id long, row int, col int, red int, green int, blue int")
    out = rs.raster_sample(rasters, pixels, spark.createDataFrame([(5, 1.5, 1.5), (6, 9.0, 9.0)], "station_code long, x double, y double"))
    assert "LeftOuter" in _plan(out) and "BroadcastHashJoin [raster_id" not in _plan(out)
    assert sorted(map(tuple, out.collect())) == [(1, 5, 0, 1, 7, 8, 9), (1, 6, None, None, None, None, None)]


def test_samples_are_not_copied_per_cell(spark):
    grid = spark.createDataFrame([(1, 0, 0, 3.0, 0.0), (2, 1, 0, 1.0, 1.0)], GRID)
    samples = _samples(spark, 2)
    targets = samples.select("pollutant", "day").distinct().crossJoin(grid.select("cell_id", "cx", "cy"))
    for found in (ip.idw_surface(samples, grid), ip.idw_at(targets, samples)):
        assert "sum(" not in _plan(found)
        values = {(r["day"], r["cell_id"]): r["value"] for r in found.collect()}
        assert len(values) == 4 and values[DAY, 1] == 2.0
        known = [r for r in samples.collect() if r["day"] == DAY]
        weights = [((r["x"] - 1) ** 2 + (r["y"] - 1) ** 2) ** -1.5 for r in known]
        assert abs(values[DAY, 2] - sum(w * r["z"] for w, r in zip(weights, known)) / sum(weights)) < 1e-12


def test_surfaces_are_fitted_in_many_tasks(spark):
    assert ip.spline_coefficients(_samples(spark)).rdd.getNumPartitions() > 1


def test_images_compute_their_surface_once(spark):
    grid = spark.createDataFrame([(1, 0, 0, 3.0, 0.0), (2, 1, 0, 1.0, 1.0)], GRID)
    surface = spark.createDataFrame([("O3", DAY, 1, 20.0), ("O3", DAY, 2, 90.0)], "pollutant string, day date, cell_id long, value double")
    daily = spark.createDataFrame([("O3", DAY, 10.0, 100.0)], "pollutant string, day date, vmin double, vmax double")
    images = pr.map_images(surface, grid, daily, pr.fixed_scale(spark))
    assert "Union" not in _plan(images)
    assert sorted((r["file_name"], r["n_cells"]) for r in images.collect()) == [
        ("png_fixa/O3_20220501_0_200_fixa.png", 2), ("png_movel/O3_20220501_10_100_movel.png", 2)]


def test_moments_of_many_months_at_once():
    values = [[1.0, 2.0, 4.0], [700.0, 900.0]]
    found = risk._moments(pd.Series(values), pd.Series([0.5, 2.0]))
    weights = np.exp(0.5 * np.array(values[0]))
    mean = np.average(values[0], weights=weights)
    assert np.allclose(found["mean"], [mean, 900.0])
    assert np.allclose(found["variance"], [np.average((np.array(values[0]) - mean) ** 2, weights=weights), 0.0])


def test_locations_meet_their_week_as_single_rows(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(ex, "cut_lineage", lambda rows: kept.append(rows.count()) or rows)
    grid = spark.createDataFrame([(0, 0, 0, 5.0, 15.0), (1, 1, 0, 15.0, 15.0)], GRID)
    trusted = spark.createDataFrame([(1, 7, 4.0, 14.0), (2, 7, 6.0, 16.0), (3, 8, 99.0, 99.0), (4, 8, None, None), (5, 9, 4.0, 14.0)],
                                    "location_id long, visit_id long, x double, y double")
    last = DAY + datetime.timedelta(3)
    dated = spark.createDataFrame([(7, last), (8, last)], "visit_id long, visit_day date")
    found = ex.lookback_exposure(trusted, dated, _samples(spark), grid, (0.0, 0.0, 20.0, 20.0), 10.0).collect()
    assert kept == [4]
    assert sorted((r["location_id"], r["offset"], r["day"]) for r in found) == [
        (at, back, last - datetime.timedelta(back)) for at in (1, 2, 3, 4) for back in range(4)]
    assert all((r["matched"], r["value"] > 0) == (r["location_id"] < 3,) * 2 for r in found)
