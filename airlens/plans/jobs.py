"""Jobs that write: loads, upserts, appends and exports over stores the
caller names by path.

Every job can be repeated after a stop: appends skip keys already stored,
upserts write a new version of the partitions they touch
(``airlens.sources.store``), and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airlens.functions.dates import day_first_date, year_month
from airlens.functions.text import null_tokens
from airlens.operators import census as cs
from airlens.operators import exposure as ex
from airlens.operators import interpolation as ip
from airlens.operators import models as md
from airlens.operators import portal as pt
from airlens.operators import products as pr
from airlens.operators import readings as rd
from airlens.operators import visits as vs
from airlens.plans import feeds, study
from airlens.session import cut_lineage, shared_folder
from airlens.sources import store
from airlens.sources.named_files import write_named_files
from airlens.sources.tables import read_table


# Visits -------------------------------------------------------------------------

def load_visit_staging(spark: SparkSession, visits: DataFrame, out: str) -> DataFrame:
    """Append typed staging rows and rejected rows (with their reason) that
    are not stored yet; returns rows read, loaded and rejected.

    The export is read once. Its rows are counted on their way to an
    intermediate table, in the tasks that write it, so a lost executor's
    rows don't count twice."""
    dated = F.col("visit_date").isNotNull() & day_first_date(F.col("visit_date")).isNotNull()
    taken = Observation("visits taken in")
    visits = cut_lineage(visits.observe(taken, F.count(F.lit(1)).alias("rows_read"), F.count_if(dated).alias("rows_loaded"),
                                        F.count_if(~dated).alias("rows_rejected")), required=True)
    good, rejects = vs.staging_clean(visits)
    loaded = store.append_new(spark, good, f"{out}/visit_staging", ["visit_id"])
    rejected = store.append_new(spark, rejects, f"{out}/visit_rejects", ["visit_id"])
    counts = {**taken.get, "rows_new": loaded.count(), "rejects_new": rejected.count()}
    return spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()])


def stage_export(spark: SparkSession, visits: DataFrame, staging: str) -> int:
    """Land an export as the staging table's next version."""
    return store.write_version(spark, visits, staging, [])


def promote_months(spark: SparkSession, staging: str, visit_table: str) -> DataFrame:
    """Move dated staging rows to the visit table under the new visit code,
    partitioned by month, then write the staging remainder (undated rows)
    as its next version. Either step can be repeated after a stop: the
    append skips new_ids already present, and the remainder is the same."""
    current = store.read_latest(spark, staging, [])
    if current is None:
        return spark.createDataFrame([], "new_id long, visit_id long, year_month int, visit_day date")
    day = day_first_date(F.col("visit_date"))
    dated = current.where(day.isNotNull())
    moved = dated.select(F.expr("visit_id * 314 div 100").cast("long").alias("new_id"), "*",
                         year_month(day).alias("year_month"), day.alias("visit_day"))
    promoted = store.append_new(spark, moved, visit_table, ["new_id"], ["year_month"])
    store.write_version(spark, current.where(day.isNull()), staging, [])
    return promoted.select("new_id", "visit_id", "year_month", "visit_day")


def expand_lookback(spark: SparkSession, visits: DataFrame, out: str, days: int = 7) -> DataFrame:
    """Append look-back days for visits not yet expanded."""
    stored = store.read_or_none(spark, out)
    rows = vs.lookback_days(visits, stored, days)
    return store.append_new(spark, rows, out, ["visit_id", "offset"])


# Exposure ----------------------------------------------------------------------

def stored_exposures(spark: SparkSession, out: str) -> DataFrame | None:
    """Current content of an exposure store; plain Parquet files in ``out`` count until there is a version."""
    latest = store.read_latest(spark, out, ["pollutant"])
    return store.read_unversioned(spark, out) if latest is None else latest


def _put_exposures(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Replace or add exposures by (location_id, pollutant) and return them.
    The first version takes over the rows of plain files."""
    key = ["location_id", "pollutant"]
    rows = cut_lineage(rows, required=True)
    if not rows.isEmpty():
        plain = stored_exposures(spark, out) if store.read_latest(spark, out, ["pollutant"]) is None else None
        whole = rows if plain is None else rows.unionByName(plain.join(rows.select(*key), key, "left_anti"))
        store.replace_by_key(spark, whole, out, ["pollutant"], key)
    return rows


def store_visit_exposure(spark: SparkSession, folder: str, out: str, maps: str | None = None) -> DataFrame:
    """Add same-day exposures for (location, pollutant) pairs not yet
    stored; pairs already stored are skipped before any interpolation.
    ``maps`` is the output folder of ``refresh_maps``, whose readings then count too."""
    grid, bounds = study._grid(spark, folder)
    samples = study._samples(spark, folder) if maps is None else cut_lineage(ip.idw_samples(
        rd.combined_station_means(current_readings(spark, folder, maps), read_table(spark, folder, "stations"))))
    rows = ex.visit_exposure(study._candidates(spark, folder, samples), samples, grid, bounds,
                             study.GRID_SIZE, stored=stored_exposures(spark, out))
    return _put_exposures(spark, rows, out)


def refresh_exposures(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Replace or add the stored exposures of all maps that the landed feeds
    change, and return them. Run it before the feeds are loaded into the
    readings; it can be repeated, also after a stop."""
    changes = study.exposure_refresh(spark, folder)
    return _put_exposures(spark, changes.select("location_id", "pollutant", "visit_day", F.col("new_value").alias("value"), "matched"), out)


# Census ---------------------------------------------------------------------------

def upsert_tracts(spark: SparkSession, census_files: DataFrame, out: str) -> DataFrame:
    """Column upsert of the basic tract table by cd_setor: the last good
    line wins (an incoming null overwrites), created_at survives, updated_at
    is set. Rejected lines are appended with their reason."""
    typed, rejects = cs.tract_rows(census_files)
    latest = cs.latest_by_key(typed, "cd_setor", ["file_name", "line_no"]).drop("file_name", "line_no")
    path = f"{out}/tracts"
    stored = store.read_latest(spark, path, ["uf"])
    incoming = latest.select("*", F.substring("cd_setor", 1, 2).alias("uf"), F.current_timestamp().alias("updated_at"))
    if stored is not None:
        created = stored.select("cd_setor", F.col("created_at").alias("_created"))
        incoming = incoming.join(created, "cd_setor", "left").select(
            "*", F.coalesce("_created", "updated_at").alias("created_at")).drop("_created")
    else:
        incoming = incoming.withColumn("created_at", F.col("updated_at"))
    store.replace_by_key(spark, incoming, path, ["uf"], ["cd_setor"])
    store.append_new(spark, rejects.withColumn("rejected_at", F.current_timestamp()), f"{out}/tract_rejects",
                     ["file_name", "line_no"])
    return store.read_latest(spark, path, ["uf"])


def upsert_documents(spark: SparkSession, census_files: DataFrame, dictionary: DataFrame, out: str) -> DataFrame:
    """Replace whole census documents by (dataset, _id) and return the fields of
    all that are stored. ``{out}/collections`` has one row per document, one
    collection per dataset (a partition)."""
    docs = cs.as_documents(cs.latest_documents(census_files, dictionary))
    store.replace_by_key(spark, docs, f"{out}/collections", ["dataset"], ["dataset", "_id"])
    return cs.document_fields(store.read_latest(spark, f"{out}/collections", ["dataset"]))


def upsert_known_children(spark: SparkSession, census_files: DataFrame, tracts: DataFrame,
                          out: str) -> DataFrame:
    """Upsert child rows of known tracts by (dataset, cd_setor), variables
    as clean text in a map; returns the per-file load counts."""
    counts, kept = cs.child_known_tracts(census_files, tracts, reuse=True)
    values = F.map_from_arrays(F.col("header"), F.transform(
        "header", lambda _h, i: null_tokens(F.get(F.col("fields"), i))))
    rows = cs.latest_by_key(kept.select("dataset", "cd_setor", "file_name", "line_no",
                                        F.concat_ws("|", "dataset", "cd_setor").alias("_k"),
                                        values.alias("values")), "_k", ["file_name", "line_no"])
    store.replace_by_key(spark, rows.drop("_k", "file_name", "line_no"), f"{out}/children", ["dataset"],
                         ["dataset", "cd_setor"])
    return counts


# Maps -------------------------------------------------------------------------------

def _pages_that_count(pages: DataFrame) -> DataFrame:
    """Ids of the latest page of each file name, as ``source_id`` of reading rows."""
    return pt.latest_pages(pages).select(F.lit("page").alias("source"), F.col("page_id").alias("source_id"))


def current_readings(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The stored readings and those that ``refresh_maps`` has taken in below
    ``out``, in the columns of ``combined_readings``. Of pages that share a
    file name only the latest counts."""
    stored = feeds.combined_readings(spark, folder).where("source = 'stored'")
    taken, pages = (store.read_or_none(spark, f"{out}/{name}") for name in ("readings", "pages"))
    if taken is None:
        return stored
    if pages is not None:
        replaced = pages.select(F.lit("page").alias("source"), F.col("page_id").alias("source_id"))\
            .join(_pages_that_count(pages), ["source", "source_id"], "left_anti")
        taken = taken.join(replaced, ["source", "source_id"], "left_anti")
    return stored.unionByName(taken)


def build_surfaces(spark: SparkSession, folder: str, out: str, touched: DataFrame | None = None) -> DataFrame:
    """Build daily surfaces from ``current_readings`` and record them in the catalogue.

    ``touched`` limits the work to (pollutant, day) keys (for instance
    ``products.touched_keys`` of readings loaded since the last run); by
    default every key of the calendar is built, and every map that rows taken
    in by ``refresh_maps`` have opened outside it. Surfaces and samples get a
    new version of exactly the touched partitions; catalogue rows are
    replaced by key."""
    means = cut_lineage(rd.combined_station_means(current_readings(spark, folder, out), read_table(spark, folder, "stations")))
    opened = means.where(F.col("pollutant").isin(*rd.PLOTTED_POLLUTANTS)).select("day", "pollutant")
    calendar = pr.map_calendar(read_table(spark, folder, "readings")).unionByName(opened).distinct()
    if touched is not None:
        calendar = calendar.join(touched, ["pollutant", "day"], "left_semi")
        means = means.join(touched, ["pollutant", "day"], "left_semi")
    grid, _ = study._grid(spark, folder)
    surface = ip.idw_surface(ip.idw_samples(means), grid)
    daily = rd.daily_scale(means)
    status = pr.catalogue_rows(pr.surface_status(calendar, grid.count(), daily))
    plotted = surface.join(calendar, ["pollutant", "day"], "left_semi")
    store.replace_partitions(spark, plotted, f"{out}/surface", ["pollutant", "day"])
    store.replace_partitions(spark, pr.daily_sample_rows(means.join(calendar, ["pollutant", "day"], "left_semi")),
                             f"{out}/samples", ["pollutant", "day"])
    store.replace_by_key(spark, status, f"{out}/catalogue", ["pollutant"], ["pollutant", "day"])
    return store.read_latest(spark, f"{out}/catalogue", ["pollutant"])


def build_hex_surfaces(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the hexagonal surface of every map to ``{out}/hex_surface`` and return it."""
    store.replace_partitions(spark, study.hex_surface(spark, folder), f"{out}/hex_surface", ["pollutant", "day"])
    return store.read_latest(spark, f"{out}/hex_surface", ["pollutant", "day"])


def build_kriged_surfaces(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Fit variogram models to every map, krige it with the best one, and
    write both to ``{out}/variograms`` and ``{out}/kriged_surface``; returns the fits."""
    fits = cut_lineage(study.fitted_kriging_maps(spark, folder), required=True)
    store.replace_partitions(spark, study.fitted_kriging_surface(spark, folder, fits), f"{out}/kriged_surface", ["pollutant", "day"])
    store.replace_partitions(spark, fits, f"{out}/variograms", ["pollutant"])
    return fits


def refresh_maps(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Take in the landed pages and temperature exports that weren't yet, and
    rebuild only the maps they open or change; returns those maps.

    The new rows are appended to ``{out}/readings`` and the pages to
    ``{out}/pages`` last, so a run that stops earlier is repeated whole, and a
    second run over the same feeds finds nothing to do. When a newer page of a
    file name lands, the rows of the older one stop counting and their maps are
    rebuilt. A map that loses its last value is marked as failed in the
    catalogue; its old surface stays in the store."""
    shared_folder(spark)
    key = ["source", "source_id", "row_no"]
    landed = read_table(spark, folder, "portal_pages").select("page_id", "file_name", "landed_at")
    known, taken = (store.read_or_none(spark, f"{out}/{name}") for name in ("pages", "readings"))
    combined = feeds.combined_readings(spark, folder)
    if taken is not None:
        known = landed.limit(0) if known is None else known
        page = ["source", "source_id"]
        now, before = _pages_that_count(known.unionByName(landed).distinct()), _pages_that_count(known)
        fresh = combined.join(taken.select(*key), key, "left_anti")
        is_page = F.col("source") == "page"
        counts = lambda rows: rows.where(~is_page).unionByName(rows.where(is_page).join(now, page, "left_semi"))
        withdrawn = taken.join(before.join(now, page, "left_anti"), page, "left_semi")
        combined = counts(fresh).unionByName(counts(taken).withColumn("source", F.lit("stored")))\
            .unionByName(withdrawn.withColumn("source", F.lit("withdrawn")))
    combined = cut_lineage(combined, required=True)
    stations = read_table(spark, folder, "stations")
    outstanding = cut_lineage(rd.outstanding_maps(combined, stations))
    means = cut_lineage(rd.combined_station_means(combined.where("source <> 'withdrawn'"), stations).join(outstanding.select("day", "pollutant"), ["day", "pollutant"], "left_semi"))
    grid, _ = study._grid(spark, folder)
    surface = ip.idw_surface(ip.idw_samples(means), grid)
    status = pr.catalogue_rows(pr.surface_status(outstanding.select("day", "pollutant"), grid.count(), rd.daily_scale(means)))
    if not outstanding.isEmpty():
        store.replace_partitions(spark, surface, f"{out}/surface", ["pollutant", "day"])
        store.replace_partitions(spark, pr.daily_sample_rows(means), f"{out}/samples", ["pollutant", "day"])
        store.replace_by_key(spark, status, f"{out}/catalogue", ["pollutant"], ["pollutant", "day"])
    store.append_new(spark, combined.where("source NOT IN ('stored', 'withdrawn')"), f"{out}/readings", key)
    store.append_new(spark, landed, f"{out}/pages", ["page_id"])
    return outstanding


def publish_keys(spark: SparkSession, folder: str, catalogue_path: str) -> DataFrame:
    """Record each map image's short published key on its catalogue row;
    rows missing from the catalogue are never inserted."""
    keys = study_keys(spark, folder)
    wide = keys.groupBy("day", "pollutant").agg(
        F.max(F.when(F.col("scale") == "fixa", F.col("publish_key"))).alias("fixa_key"),
        F.max(F.when(F.col("scale") == "movel", F.col("publish_key"))).alias("movel_key"))
    catalogue = store.read_latest(spark, catalogue_path, ["pollutant"])
    if catalogue is None:
        return keys.limit(0)
    matched = wide.join(catalogue.select("pollutant", "day"), ["pollutant", "day"], "left_semi")
    updated = catalogue.join(matched, ["pollutant", "day"], "inner").select(
        *[c for c in catalogue.columns if c not in ("fixa_key", "movel_key")],
        "fixa_key", "movel_key")
    base = catalogue if "fixa_key" in catalogue.columns else catalogue.select(
        "*", F.lit(None).cast("string").alias("fixa_key"), F.lit(None).cast("string").alias("movel_key"))
    store.replace_by_key(spark, updated.select(*base.columns), catalogue_path, ["pollutant"], ["pollutant", "day"])
    return keys


def study_keys(spark: SparkSession, folder: str) -> DataFrame:
    from airlens.plans import maps
    return maps.map_publish_keys(spark, folder)


def export_geojson(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write one GeoJSON file per daily surface below ``out``; returns their paths."""
    grid, _ = study._grid(spark, folder)
    surface = study.idw_surface(spark, folder)
    write_named_files(pr.geojson_pieces(pr.geojson_lines(surface, grid, study.GRID_SIZE)), out)
    return pr.geojson_summary(study.daily_scale(spark, folder), grid.count())


def export_daily_samples(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write one headed CSV file of station means per pollutant and day below ``out``; returns its rows with their path."""
    rows = pr.daily_sample_rows(study.station_daily_mean(spark, folder))
    write_named_files(pr.daily_sample_pieces(rows), out)
    return rows


def export_map_files(spark: SparkSession, folder: str, out: str, catalogue: str | None = None) -> DataFrame:
    """Write the sample, the surface and both images of every finished map
    below ``out`` and return the files. With ``catalogue`` their names and the
    map's status are recorded there. Repeating the job leaves the same files."""
    from airlens.plans import maps
    plotted = F.col("pollutant").isin(*study.rd.PLOTTED_POLLUTANTS)
    grid, _ = study._grid(spark, folder)
    means = cut_lineage(study.station_daily_mean(spark, folder).where(plotted))
    surface = cut_lineage(study.ip.idw_surface(study.ip.idw_samples(means), grid))
    daily = study.rd.daily_scale(means)
    images = cut_lineage(pr.map_images(surface, grid, daily, pr.fixed_scale(spark), maps.PIXELS_PER_CELL))
    samples = pr.daily_sample_rows(means)
    write_named_files(pr.daily_sample_pieces(samples.join(surface.select("pollutant", "day").distinct(), ["pollutant", "day"], "left_semi")), out)
    write_named_files(pr.geojson_pieces(pr.geojson_lines(surface, grid, study.GRID_SIZE)), out)
    write_named_files(images.select(F.col("file_name").alias("path"), F.lit(0).alias("part"), F.col("png").alias("content")), out)
    if catalogue is not None:
        status = pr.surface_status(surface.select("day", "pollutant").distinct(), grid.count(), daily)
        store.replace_by_key(spark, pr.catalogue_rows(status), catalogue, ["pollutant"], ["pollutant", "day"])
    return pr.map_files(surface, samples, images)


# Models -------------------------------------------------------------------------------

def export_naive_bayes(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append features, label and prediction of the scored rows to a
    pipe-separated export and return the accuracy."""
    from airlens.plans import models
    scored = models.scored_naive_bayes(spark, folder)
    md.write_predictions(scored, out)
    return md.accuracy(scored)


def export_neural(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the test rows with their prediction beside them (pipe-separated,
    nulls as 'None') and return the held-out mean squared error."""
    from airlens.plans import models
    test = models.admission_neural_regressor(spark, folder)
    (test.select("location_id", "admitted", "prediction").write.mode("append")
     .option("sep", "|").option("nullValue", "None").csv(out))
    return test.agg(F.count(F.lit(1)).alias("n"), F.first("test_mse").alias("test_mse"))
