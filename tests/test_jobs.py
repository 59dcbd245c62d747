"""Writing jobs: repeated runs change nothing and results match the queries."""

import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from airlens.plans import feeds, jobs, maps, study
from airlens.sources import named_files, store
from airlens.sources.tables import read_table


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted(map(tuple, df.collect()), key=str)


def test_visit_staging_and_promotion_repeat(spark, small, scratch):
    visits = read_table(spark, small, "visits")
    first = jobs.load_visit_staging(spark, visits, scratch).first()
    again = jobs.load_visit_staging(spark, visits, scratch).first()
    assert first["rows_read"] == first["rows_loaded"] + first["rows_rejected"]
    assert first["rows_new"] == first["rows_loaded"] and again["rows_new"] == 0 and again["rejects_new"] == 0
    staged = spark.read.parquet(f"{scratch}/visit_staging")
    assert staged.count() == first["rows_loaded"]
    rejects = spark.read.parquet(f"{scratch}/visit_rejects")
    assert rejects.where(F.col("reason").isNull()).count() == 0

    staging, table = f"{scratch}/staging", f"{scratch}/visit_table"
    jobs.stage_export(spark, visits, staging)
    promoted = jobs.promote_months(spark, staging, table)
    want = study.visit_month_promotion(spark, small)
    assert _rows(promoted) == _rows(want, promoted.columns)
    # A second run (as after a stop between the two writes) adds nothing.
    jobs.promote_months(spark, staging, table)
    assert spark.read.parquet(table).count() == want.count()
    remainder = store.read_latest(spark, staging, [])
    assert remainder.count() == visits.count() - want.count()


def test_lookback_and_exposure_append_once(spark, small, scratch):
    visits = read_table(spark, small, "visits")
    jobs.expand_lookback(spark, visits, f"{scratch}/lookback")
    assert jobs.expand_lookback(spark, visits, f"{scratch}/lookback").count() == 0
    assert _rows(spark.read.parquet(f"{scratch}/lookback"), ["visit_id", "offset", "day"]) == \
        _rows(study.visit_lookback_days(spark, small), ["visit_id", "offset", "day"])

    out = f"{scratch}/exposure"
    jobs.store_visit_exposure(spark, small, out)
    assert jobs.store_visit_exposure(spark, small, out).count() == 0
    stored = spark.read.parquet(out)
    want = study.visit_exposure(spark, small)
    assert _rows(stored, want.columns) == _rows(want)


def test_late_readings_replace_stored_exposures(spark, small, scratch):
    out = f"{scratch}/exposure"
    before = study.visit_exposure(spark, small)
    before.write.parquet(out)
    # Every temperature export gets an invented late reading for a day that already has exposures.
    day = before.where("matched AND pollutant = 'TEMP'").agg(F.min("visit_day")).first()[0]
    late = f"{scratch}/late"
    os.makedirs(late)
    for name in os.listdir(small):
        if name != "temperature_exports.parquet":
            os.symlink(os.path.join(small, name), os.path.join(late, name))
    read_table(spark, small, "temperature_exports").withColumn("content", F.concat(F.rtrim("content"), F.lit(f"\n{day:%d/%m/%Y};05:00;99\n")))\
        .write.parquet(f"{late}/temperature_exports.parquet")
    pairs = lambda df, value="value": {(r["location_id"], r["pollutant"]): r[value] for r in df.collect()}
    old, new = pairs(before), pairs(study.exposure_refresh(spark, late), "new_value")
    assert any(key in old and old[key] != pytest.approx(value) for key, value in new.items()) and new.keys() - old.keys()
    for _ in range(2):
        jobs.refresh_exposures(spark, late, out)
        stored = jobs.stored_exposures(spark, out)
        assert stored.count() == len(old | new) and pairs(stored) == pytest.approx(old | new)
    assert jobs.store_visit_exposure(spark, small, out).count() == 0


def test_surface_build_catalogue_and_keys(spark, small, scratch):
    out = f"{scratch}/maps"
    catalogue = jobs.build_surfaces(spark, small, out)
    want = maps.daily_surface_build(spark, small)
    cols = ["day", "pollutant", "status", "n_cells", "vmin", "vmax"]
    assert _rows(catalogue, cols) == _rows(want, cols)
    # Rebuilding a touched key changes nothing for the others.
    one = want.where("status = 'finalizado'").select("pollutant", "day").limit(1)
    again = jobs.build_surfaces(spark, small, out, touched=one)
    assert _rows(again, cols) == _rows(want, cols)
    keys = jobs.publish_keys(spark, small, f"{out}/catalogue")
    after = store.read_latest(spark, f"{out}/catalogue", ["pollutant"])
    assert after.count() == want.count()
    fixa = {(r["day"], r["pollutant"]): r["publish_key"] for r in keys.where("scale = 'fixa'").collect()}
    for r in after.collect():
        assert r["fixa_key"] == fixa[(r["day"], r["pollutant"])]


def _files(out):
    return {os.path.relpath(os.path.join(folder, name), out) for folder, _, names in os.walk(out) for name in names if not name.endswith(".crc")}


def test_exports_write_files_at_their_paths(spark, small, scratch):
    summary = jobs.export_geojson(spark, small, f"{scratch}/maps").collect()
    assert _files(f"{scratch}/maps") == {r["path"] for r in summary}
    for r in summary[:5]:
        doc = json.loads(open(f"{scratch}/maps/{r['path']}").read())
        ids = [feat["properties"]["cell_id"] for feat in doc["features"]]
        assert len(ids) == r["n_features"] and ids == sorted(ids)
    rows = jobs.export_daily_samples(spark, small, f"{scratch}/samples").collect()
    assert _files(f"{scratch}/samples") == {r["path"] for r in rows}
    path = rows[0]["path"]
    with open(f"{scratch}/samples/{path}", newline="") as file:
        written = list(csv.DictReader(file))
    assert sorted((int(r["station_code"]), r["station_name"]) for r in written) == sorted((r["station_code"], r["station_name"]) for r in rows if r["path"] == path)


def test_map_files_exist_and_a_repeated_run_leaves_the_same(spark, small, scratch):
    out = f"{scratch}/maps"
    files = jobs.export_map_files(spark, small, out, f"{scratch}/catalogue").collect()
    assert _files(out) == {r["path"] for r in files} and len(files) == 4 * len({(r["day"], r["pollutant"]) for r in files})
    for r in files:
        content = open(f"{out}/{r['path']}", "rb").read()
        if r["kind"] == "geojson":
            assert len(json.loads(content)["features"]) == r["records"]
        elif r["kind"] == "amostra":
            assert content.count(b"\n") == r["records"] + 1
        else:
            assert content.startswith(b"\x89PNG") and r["records"] is None
    catalogue = jobs.store.read_latest(spark, f"{scratch}/catalogue", ["pollutant"]).collect()
    assert {r["png_movel_file"] for r in catalogue} == {r["path"] for r in files if r["kind"] == "movel"}
    jobs.export_map_files(spark, small, out)
    assert _files(out) == {r["path"] for r in files}


def test_a_lost_attempt_leaves_no_file(scratch):
    writer = named_files._Writer(scratch)
    writer.write(iter([{"path": "a/one.txt", "content": b"half"}]))
    message = writer.write(iter([{"path": "a/one.txt", "content": b"whole "}, {"path": "a/one.txt", "content": b"file"}, {"path": "two", "content": b""}]))
    writer.commit([message, None])
    assert _files(scratch) == {"a/one.txt", "two"} and open(f"{scratch}/a/one.txt").read() == "whole file"
    assert sorted(os.listdir(scratch)) == ["a", "two"]


def test_naive_bayes_export(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    acc = jobs.export_naive_bayes(spark, folder, f"{scratch}/nb").first()
    assert 0.0 <= acc["accuracy"] <= 1.0 and acc["n"] > 0
    lines = [l for f in glob.glob(f"{scratch}/nb/*.csv") for l in open(f)]
    assert len(lines) == acc["n"] and all(len(l.rstrip("\n").split("|")) == 12 for l in lines)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_visit_exposure_skips_partly_stored_pairs(spark, data_root, sub):
    from airlens.operators import exposure as ex

    small = os.path.join(data_root, sub)
    full = study.visit_exposure(spark, small)
    pollutants = sorted(r[0] for r in full.select("pollutant").distinct().collect())
    assert pollutants
    # One pollutant's pairs count as already stored; the rest are to do.
    stored = full.where(F.col("pollutant") == pollutants[0]).select("location_id", "pollutant")
    grid, bounds = study._grid(spark, small)
    rest = ex.visit_exposure(study._candidates(spark, small), study._samples(spark, small), grid, bounds,
                             study.GRID_SIZE, stored=stored)
    assert rest.where(F.col("pollutant") == pollutants[0]).count() == 0
    # Sums of doubles may differ in the last digits, as their order isn't fixed.
    values = lambda df: {(r["location_id"], r["pollutant"], r["visit_day"], r["matched"]): r["value"] for r in df.collect()}
    assert values(rest) == pytest.approx(values(full.where(F.col("pollutant") != pollutants[0])), rel=1e-12)


def test_a_newer_page_replaces_the_rows_of_the_older_one(spark, small, scratch):
    folder, out = f"{scratch}/tables", f"{scratch}/maps"
    os.makedirs(folder)
    for name in os.listdir(small):
        if name != "portal_pages.parquet":
            os.symlink(os.path.join(small, name), os.path.join(folder, name))
    pages = read_table(spark, small, "portal_pages")
    readings = feeds.portal_page_ingest(spark, small).where("hourly_mean IS NOT NULL")
    chosen = readings.groupBy("page_id").count().orderBy(F.desc("count"), "page_id").first()["page_id"]
    # The newer page is invented: the same file without any data row, then both in one folder.
    newer = pages.where(F.col("page_id") == chosen).withColumn("page_id", F.lit(10 ** 9).cast("long"))\
        .withColumn("landed_at", F.expr("landed_at + INTERVAL 900 DAYS")).withColumn("html", F.lit("<table></table>"))
    pages.write.parquet(f"{folder}/portal_pages.parquet")
    assert jobs.refresh_maps(spark, folder, out).count() > 0
    newer.write.mode("append").parquet(f"{folder}/portal_pages.parquet")
    spark.catalog.refreshByPath(folder)
    changed = jobs.refresh_maps(spark, folder, out)
    assert changed.where("new_rows = 0").count() == changed.count() > 0
    assert jobs.refresh_maps(spark, folder, out).isEmpty()
    columns = ["source", "source_id", "row_no", "hourly_mean"]
    assert _rows(jobs.current_readings(spark, folder, out), columns) == _rows(feeds.combined_readings(spark, folder), columns)
    # Building everything anew agrees with what the refreshes have left.
    columns = ["day", "pollutant", "status", "vmin", "vmax"]
    before = set(_rows(store.read_latest(spark, f"{out}/catalogue", ["pollutant"]), columns))
    assert before <= set(_rows(jobs.build_surfaces(spark, folder, out), columns))


def test_new_exposures_count_the_readings_taken_in(spark, small, scratch):
    jobs.refresh_maps(spark, small, f"{scratch}/maps")
    pairs = lambda rows, value: {(r["location_id"], r["pollutant"]): r[value] for r in rows.collect()}
    stored = pairs(jobs.store_visit_exposure(spark, small, f"{scratch}/exposure", maps=f"{scratch}/maps"), "value")
    changed = pairs(study.exposure_refresh(spark, small), "new_value")
    assert changed and {key: stored[key] for key in changed} == pytest.approx(changed)
