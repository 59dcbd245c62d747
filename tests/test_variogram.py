"""Fitted variograms: known parameters are found again, and kriging honours its samples."""

import datetime

import numpy as np
import pytest

from airlens.operators import variogram as vg
from airlens.plans import jobs, study


@pytest.mark.parametrize("model", vg.MODELS)
@pytest.mark.parametrize("nugget, part, range_m", [(0.0, 9.0, 30_000.0), (4.0, 2.5, 12_345.0), (3.0, 0.0, 1_000.0)])
def test_parameters_of_a_known_variogram_are_found(model, nugget, part, range_m):
    h = (np.arange(1, 21) - 0.5) * 5000.0
    n = np.arange(20, 0, -1.0)
    gamma = nugget + part * vg.rise(model, h / range_m)
    found = vg.fit_model(model, h, gamma, n)
    assert found[3] <= 1e-6 * (1 + n @ gamma ** 2)
    assert found[1] == pytest.approx(nugget + part, rel=1e-2)
    if part:
        assert found[2] == pytest.approx(range_m, rel=1e-2) and found[0] == pytest.approx(nugget, abs=0.05)


def test_no_random_parameters_fit_better():
    rng = np.random.default_rng(2)
    for _ in range(20):
        k = rng.integers(1, 15)
        h, n, gamma = (rng.choice(30, k, replace=False) + 0.5) * 5000.0, rng.integers(1, 50, k) * 1.0, rng.random(k) * 20
        for model in vg.MODELS:
            found = vg.fit_model(model, h, gamma, n)
            for _ in range(300):
                a, nugget, part = np.exp(rng.uniform(*np.log(vg.RANGE_M))), rng.random() * 20, rng.random() * 20
                assert found[3] <= n @ (gamma - nugget - part * vg.rise(model, h / a)) ** 2 * 1.01 + 1e-6 * (1 + n @ gamma ** 2)


def test_kriging_meets_its_samples_and_flat_fields_stay_flat(spark):
    day = datetime.date(2022, 1, 1)
    points = [(0.0, 0.0, 3.0), (9000.0, 1000.0, 8.0), (4000.0, 7000.0, 5.0)]
    samples = spark.createDataFrame([(p, day, x, y, z if p != "NO" else 2.0) for p in ("MP10", "O3", "NO") for x, y, z in points],
                                    "pollutant string, day date, x double, y double, z double")
    fits = spark.createDataFrame([("MP10", day, "gaussian", 1, 0.5, 9.0, 8000.0, 0.0, True), ("O3", day, "spherical", 1, 0.0, 4.0, 9000.0, 0.0, True),
                                  ("NO", day, "exponential", 1, 0.0, 0.0, 1000.0, 0.0, True), ("O3", day, "gaussian", 1, 9.0, 9.0, 8000.0, 1.0, False)], vg._FIT)
    grid = spark.createDataFrame([(i, x, y) for i, (x, y, _) in enumerate(points)], "cell_id long, cx double, cy double")
    for row in vg.fitted_kriging(samples, fits, grid, 2).collect():
        assert row.value == pytest.approx(2.0 if row.pollutant == "NO" else points[row.cell_id][2])


def test_every_map_has_one_best_model_and_a_surface(spark, small, scratch):
    fits = jobs.build_kriged_surfaces(spark, small, scratch)
    maps = study.semivariogram(spark, small).select("pollutant", "day").distinct().count()
    assert fits.count() == 3 * maps and fits.where("chosen").count() == maps
    assert jobs.store.read_latest(spark, f"{scratch}/kriged_surface", ["pollutant", "day"]).select("pollutant", "day").distinct().count() == maps
    hexes = jobs.build_hex_surfaces(spark, small, scratch)
    assert hexes.where("value IS NULL").count() == 0 and hexes.select("pollutant", "day").distinct().count() >= maps
