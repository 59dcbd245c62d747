"""Properties: interpolated values stay within their samples, every date
has one season, and the banded point-in-polygon join equals brute force."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlens.functions.dates import season_flags
from airlens.operators import geometry as geo
from airlens.plans import study


def test_idw_within_sample_range(spark, small):
    means = study.station_daily_mean(spark, small).where("mean is not null")
    span = means.groupBy("pollutant", "day").agg(F.min("mean").alias("lo"), F.max("mean").alias("hi"))
    out = study.idw_surface(spark, small).join(span, ["pollutant", "day"])
    assert out.where((F.col("value") < F.col("lo") - 1e-9) | (F.col("value") > F.col("hi") + 1e-9)).count() == 0


def test_every_date_has_one_season(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    flags = season_flags(F.col("d"))
    total = sum(flags.values(), F.lit(0))
    assert df.where(total != 1).count() == 0


def _brute_inside(rings_list, x, y):
    for rings in rings_list:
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


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), band=st.sampled_from([250.0, 1000.0, 7000.0]))
def test_banded_polygon_test_equals_brute_force(spark, data_root, seed, band):
    import random
    folder = os.path.join(data_root, "sf0.001")
    rows = pq.read_table(os.path.join(folder, "boundaries.parquet")).to_pylist()
    rng = random.Random(seed)
    per_boundary = {}
    for r in rows:
        polys = []
        for f in json.loads(r["geojson"])["features"]:
            g = f["geometry"]
            polys += [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        per_boundary[r["boundary_id"]] = polys
    xs = [p[0] for ps in per_boundary.values() for rings in ps for ring in rings for p in ring]
    ys = [p[1] for ps in per_boundary.values() for rings in ps for ring in rings for p in ring]
    vertices = [p for ps in per_boundary.values() for rings in ps for ring in rings for p in ring]
    pts = [(k, rng.uniform(min(xs), max(xs)), rng.uniform(min(ys), max(ys))) for k in range(150)]
    pts += [(1000 + k, float(v[0]), float(v[1])) for k, v in enumerate(rng.sample(vertices, 10))]
    df = spark.createDataFrame(pts, "pid long, px double, py double")
    edges = geo.boundary_edges(spark.read.parquet(os.path.join(folder, "boundaries.parquet")))
    hits = geo.polygon_hits(df, ["pid"], edges, band=band)
    got = {(r["pid"], r["boundary_id"]) for r in hits.where("inside").select("pid", "boundary_id").distinct().collect()}
    want = {(pid, b) for pid, x, y in pts for b, polys in per_boundary.items() if _brute_inside(polys, x, y)}
    assert got == want
