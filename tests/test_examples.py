"""Small invented tables with the rows that each job should give for them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlens.functions import html
from airlens.operators import exposure as ex
from airlens.operators import geometry as geo
from airlens.operators import interpolation as ip
from airlens.operators import models as md
from airlens.operators import products as pr
from airlens.operators import readings as rd
from airlens.operators import visits as vs
from airlens.plans import feeds, jobs, maps, study
from airlens.sources import store


def test_latest_hourly_readings(spark):
    at = lambda day, hour=0: dt.datetime(2022, 1, day, hour)
    rows = [(1, at(1), "01:00", 5, "NO2 (x)", 7, at(2)), (2, at(1), "01:00", 5, "NO2", 7, at(3)), (3, at(1), "02:00", 5, "NO2", 1, at(2)),
            (4, at(1), "02:00", 5, "NO2 (y)", None, at(2)), (5, at(1), "02:00", 5, "no2", None, at(2)), (6, at(2), "02:00", 5, " NO2", None, at(2)),
            (7, at(2), "02:00", 5, "NO2", None, at(1))]
    table = spark.createDataFrame(rows, "reading_id long, reading_date timestamp, hour string, station_code long, parameter_name string, hourly_mean int, loaded_at timestamp")
    got = {r["reading_id"]: (r["pollutant"], r["hourly_mean"], r["n_loads"], r["changed"]) for r in rd.latest_hourly_readings(table).collect()}
    assert got == {2: ("NO2", 7, 2, False), 4: ("NO2", None, 2, True), 5: ("no2", None, 1, False), 6: ("NO2", None, 2, False)}


def test_work_still_to_do(spark):
    candidates = spark.createDataFrame([(1, "NO"), (1, "O3"), (2, "NO")], "location_id long, pollutant string")
    stored = spark.createDataFrame([(1, "NO"), (1, "NO"), (2, "no"), (9, "NO")], "location_id long, pollutant string")
    assert sorted(map(tuple, ex.missing_exposures(candidates, stored).collect())) == [(1, "O3"), (2, "NO")]
    visits = spark.createDataFrame([(1, "5/3/2022"), (2, "5/3/2022"), (3, "x")], "visit_id long, visit_date string")
    expanded = spark.createDataFrame([(1,), (1,), (8,)], "visit_id long")
    assert [r["visit_id"] for r in vs.unexpanded_visits(visits, expanded).collect()] == [2]
    months = spark.createDataFrame([(i, f"1/{m}/2022") for i, m in enumerate([12, 3, 11, 3, 1])], "visit_id long, visit_date string")
    assert [tuple(r) for r in vs.staged_months(months).collect()] == [(202201, 1), (202203, 2), (202211, 1), (202212, 1)]
    keys = spark.createDataFrame([("a.png", "k"), ("b.png", "l")], "file_name string, publish_key string")
    assert [r["publish_key"] for r in pr.unpublished_maps(keys, keys.limit(1)).collect()] == ["l"]


def test_outstanding_maps(spark):
    day = lambda d: dt.date(2022, 1, d)
    rows = [("stored", 1, day(1), "A", "NO (x)", 4), ("page", 1, day(1), " a", "NO (x)", 7), ("page", 2, day(1), "a", "NO (x)", None), ("page", 3, day(2), "á", "NO (x)", 3),
            ("stored", 2, day(3), "A", "NO (x)", 1), ("page", 4, day(4), "B", "NO (x)", 1), ("temperature", 5, day(5), "A", "TEMP(y)", 9), ("page", 6, None, "A", "NO (x)", 1),
            ("page", 7, day(6), "A", "CO (x)", 1), ("stored", 3, day(2), "A", "NO (x)", None)]
    combined = spark.createDataFrame(rows, "source string, source_id long, day date, station_name string, parameter_name string, hourly_mean int")
    stations = spark.createDataFrame([(1, "A", 0.0, 0.0), (2, "B", None, None)], "station_code long, station_name string, x double, y double")
    assert sorted(map(tuple, rd.outstanding_maps(combined, stations).collect())) == [
        (day(1), "NO", 1, True, 1, 6.0, 6.0), (day(2), "NO", 1, False, 1, 3.0, 3.0), (day(5), "TEMP", 1, False, 1, 9.0, 9.0)]


def test_refresh_takes_each_feed_once(spark, small, scratch):
    first = jobs.refresh_maps(spark, small, scratch).count()
    assert first == maps.feed_map_refresh(spark, small).count() > 0
    built = store.read_latest(spark, f"{scratch}/catalogue", ["pollutant"])
    assert built.count() == first and built.where("status <> 'finalizado'").isEmpty()
    assert jobs.refresh_maps(spark, small, scratch).count() == 0


def test_exposure_refresh_agrees_with_stored_exposures(spark, small):
    changed = {(r["location_id"], r["pollutant"]): r for r in study.exposure_refresh(spark, small).collect()}
    stored = {(r["location_id"], r["pollutant"]): r for r in study.visit_exposure(spark, small).collect()}
    assert changed
    for key, row in changed.items():
        assert (row["old_value"] is None) == (key not in stored)
        if key in stored:
            assert row["old_value"] == pytest.approx(stored[key]["value"]) and row["matched"] == stored[key]["matched"]
        assert row["matched"] or row["new_value"] == 0


def test_lag_contrast(spark):
    lookback = spark.createDataFrame([(1, "NO", 0, 4.0, True), (2, "NO", 0, 6.0, True), (3, "NO", 0, 9.0, True), (1, "NO", 1, 5.0, True), (1, "O3", 1, 0.0, False)],
                                     "location_id long, pollutant string, offset int, value double, matched boolean")
    locations = spark.createDataFrame([(1, 10), (2, 10), (3, 30)], "location_id long, visit_id long")
    labels = spark.createDataFrame([(10, 1), (30, 0)], "visit_id long, admitted int")
    assert sorted(map(tuple, ex.lag_exposure_contrast(lookback, locations, labels).collect())) == [("NO", 0, 2, 5.0, 1, 9.0), ("NO", 1, 1, 5.0, 0, None)]


def test_kriging_does_not_depend_on_the_size_of_the_sill(spark):
    day = dt.date(2022, 1, 1)
    samples = spark.createDataFrame([("NO", day, 0.0, 0.0, 1.0), ("NO", day, 9000.0, 0.0, 5.0), ("NO", day, 0.0, 7000.0, 2.0)], "pollutant string, day date, x double, y double, z double")
    grid = spark.createDataFrame([(1, 4000.0, 3000.0), (2, 0.0, 0.0)], "cell_id long, cx double, cy double")
    surface = lambda sill: [r["value"] for r in ip.kriging_surface(ip.kriging_coefficients(samples, sill), grid, 0.0).orderBy("cell_id").collect()]
    assert surface(1.0) == pytest.approx(surface(1e6)) and surface(1.0)[1] == pytest.approx(1.0)


def test_bayes_without_training_rows_scores_nothing(spark):
    rows = spark.createDataFrame([], ", ".join([f"{f} double" for f in md.FEATURES] + [f"{md.LABEL} int"]))
    assert md.naive_bayes_scores(rows, md.fit_naive_bayes(rows)).columns[-2:] == ["prediction", "p_admit"]


def test_entities_of_any_name_are_decoded(spark):
    texts = {"C&oacute;digo Esta&ccedil;&atilde;o": "Código Estação", "a&nbsp;b": "a b", "&amp;lt; &#233; &nosuch;": "&lt; é &nosuch;", "x & y": "x & y"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", html.unescape(F.col("t")).alias("u")).collect()
    assert {r["t"]: r["u"] for r in rows} == texts


def test_every_pair(spark):
    pairs = geo.every_pair(spark.range(5), spark.range(3).withColumnRenamed("id", "other"), parts=2)
    assert sorted(map(tuple, pairs.collect())) == [(i, j) for i in range(5) for j in range(3)]


def test_days_do_not_depend_on_the_session_time_zone(spark, small):
    def days():
        return (feeds.combined_readings(spark, small).groupBy("day").count().orderBy("day").collect(),
                maps.map_calendar(spark, small).agg(F.min("day"), F.max("day")).collect())
    expected = days()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert days() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_contrast_uses_the_counts_that_lookback_rows_hold(spark):
    rows = spark.createDataFrame([("NO", 0, 4.0, True, 2, 0), ("NO", 0, 7.0, True, 1, 1), ("NO", 0, 9.0, False, 1, 1)],
                                 "pollutant string, offset int, value double, matched boolean, admitted_visits long, other_visits long")
    assert list(map(tuple, ex.lag_exposure_contrast(rows).collect())) == [("NO", 0, 3, 5.0, 1, 7.0)]
