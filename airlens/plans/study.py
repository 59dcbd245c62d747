"""Jobs over the study's tables: each takes (spark, folder) and returns the
result DataFrame of one question. ``folder`` holds one Parquet file per
table (``{folder}/{table}.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.geo import with_utm
from airlens.operators import exposure as ex
from airlens.operators import geometry as geo
from airlens.operators import interpolation as ip
from airlens.operators import readings as rd
from airlens.operators import risk
from airlens.operators import variogram as vg
from airlens.operators import visits as vs
from airlens.session import cut_lineage
from airlens.sources.tables import read_table

GRID_BOUNDARY = 1
GRID_SIZE = 1000.0
HEX_SIDE = 600.0


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Readings -------------------------------------------------------------------

def pollutant_code(spark, folder):
    return rd.pollutant_codes(_t(spark, folder, "readings"))


def readings_with_station(spark, folder):
    return rd.readings_with_station(_t(spark, folder, "readings"), _t(spark, folder, "stations"))


def readings_left_station(spark, folder):
    return rd.readings_left_station(_t(spark, folder, "readings"), _t(spark, folder, "stations"))


def station_daily_mean(spark, folder):
    return rd.station_daily_mean(_t(spark, folder, "readings"), _t(spark, folder, "stations"))


def station_daily_mean_exact(spark, folder):
    return rd.station_daily_mean_exact(_t(spark, folder, "readings"), _t(spark, folder, "stations"))


def network_daily_mean(spark, folder):
    return rd.network_daily_mean(_t(spark, folder, "readings"))


def daily_scale(spark, folder):
    return rd.daily_scale(station_daily_mean(spark, folder))


def station_reading_count(spark, folder):
    return rd.station_reading_count(_t(spark, folder, "readings"))


def project_utm(spark, folder):
    stations = _t(spark, folder, "stations").select("station_code", "latitude", "longitude")\
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return with_utm(stations, "latitude", "longitude").select("station_code", "x", "y")


def latest_hourly_readings(spark, folder):
    """The latest load of every hourly reading, and whether loads differ."""
    return rd.latest_hourly_readings(_t(spark, folder, "readings"))


def reading_gaps(spark, folder):
    """Stretches of missing hours, so that their pages can be fetched again."""
    return rd.reading_gaps(_t(spark, folder, "readings"))


def map_refresh_history(spark, folder):
    """Maps that each day of loading rebuilt, and how far their scale moved."""
    return rd.map_refresh_history(_t(spark, folder, "readings"), _t(spark, folder, "stations"))


# Geometry -------------------------------------------------------------------

def boundary_polygons(spark, folder):
    return geo.boundary_polygons(_t(spark, folder, "boundaries"))


def layer_bounds(spark, folder):
    return geo.layer_bounds(_t(spark, folder, "boundaries"))


def square_grid(spark, folder, boundary_id: int = GRID_BOUNDARY, size: float = GRID_SIZE):
    if (boundary_id, size) == (GRID_BOUNDARY, GRID_SIZE):
        return _grid(spark, folder)[0]
    return geo.square_grid(spark, _t(spark, folder, "boundaries"), boundary_id, size)


def hex_grid(spark, folder, boundary_id: int = GRID_BOUNDARY, side: float = HEX_SIDE):
    return geo.hex_grid(spark, _t(spark, folder, "boundaries"), boundary_id, side)


def cell_centroids(spark, folder):
    return geo.cell_centroids(hex_grid(spark, folder))


# The study grid is a small derived dimension (its cell count is fixed by the
# boundary's box and the cell size) used by most jobs of a session, so it is
# built once per (application, folder) and kept in executor memory.
_GRIDS: dict = {}


def _grid(spark, folder):
    key = (spark.sparkContext.applicationId, folder, GRID_BOUNDARY, GRID_SIZE)
    if key not in _GRIDS:
        boundaries = _t(spark, folder, "boundaries")
        bounds = geo.bounds_of(boundaries, GRID_BOUNDARY)
        grid = geo.square_grid(spark, boundaries, GRID_BOUNDARY, GRID_SIZE, bounds=bounds).cache()
        _GRIDS[key] = (grid, bounds)
    return _GRIDS[key]


def location_grid_cell(spark, folder):
    grid, bounds = _grid(spark, folder)
    pts = _t(spark, folder, "visit_locations").select("location_id", "x", "y")\
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return geo.grid_cell_of(pts, grid, bounds, GRID_SIZE).select("location_id", "cell_id", "matched")


def point_in_boundary(spark, folder):
    return geo.point_in_boundary(spark, _t(spark, folder, "visit_locations"),
                                 _t(spark, folder, "boundaries"))


# Surfaces -------------------------------------------------------------------

def _surfaces(spark, folder):
    return ip.surface_samples(station_daily_mean(spark, folder))


def _samples(spark, folder):
    return ip.idw_samples(station_daily_mean(spark, folder))


def idw_surface(spark, folder, power: float = 3.0):
    grid, _ = _grid(spark, folder)
    return ip.idw_surface(_samples(spark, folder), grid, power)


def idw_nearest_k(spark, folder, k: int = 4):
    grid, _ = _grid(spark, folder)
    return ip.idw_nearest_k(_surfaces(spark, folder), grid, k)


def idw_cross_validation(spark, folder):
    return ip.idw_cross_validation(_surfaces(spark, folder))


def idw_fit_metrics(spark, folder):
    return ip.idw_fit_metrics(idw_cross_validation(spark, folder))


def semivariogram(spark, folder, lag: float = 5000.0, azimuth=None, tolerance: float = 22.5):
    return ip.semivariogram(_surfaces(spark, folder), lag, azimuth, tolerance)


# Exposure -------------------------------------------------------------------

def trusted_locations(spark, folder):
    return ex.trusted_locations(_t(spark, folder, "visit_locations"))


def _candidates(spark, folder, samples=None):
    samples = _samples(spark, folder) if samples is None else samples
    return ex.exposure_candidates(trusted_locations(spark, folder), _t(spark, folder, "visits"), ex.surface_keys(samples))


def exposure_candidates(spark, folder):
    return _candidates(spark, folder).select("location_id", "visit_id", "visit_day", "pollutant", "x", "y")


def visit_exposure(spark, folder):
    grid, bounds = _grid(spark, folder)
    samples = cut_lineage(_samples(spark, folder))
    return ex.visit_exposure(_candidates(spark, folder, samples), samples, grid, bounds, GRID_SIZE)


def hex_surface(spark, folder, side: float = HEX_SIDE):
    """The daily surfaces on the hexagonal grid."""
    return ip.idw_surface(_samples(spark, folder), geo.with_hex_ids(hex_grid(spark, folder, side=side)))


def hex_visit_exposure(spark, folder, side: float = HEX_SIDE):
    """Same-day exposure of each visit location, read from hexagonal maps."""
    samples = cut_lineage(_samples(spark, folder))
    _, bounds = _grid(spark, folder)
    hexes = cut_lineage(hex_grid(spark, folder, side=side))
    return ex.hex_visit_exposure(_candidates(spark, folder, samples), samples, hexes, bounds, side)


def missing_exposures(spark, folder):
    """Exposure candidates that no earlier run has stored."""
    return ex.missing_exposures(exposure_candidates(spark, folder), _t(spark, folder, "stored_exposures"))\
        .select("location_id", "visit_id", "visit_day", "pollutant", "x", "y")


def lag_exposure_contrast(spark, folder):
    """Pollution in the week before the visit, of admitted and of other patients."""
    counts = ex.admission_counts(_t(spark, folder, "visit_locations"), severity_labels(spark, folder))
    return ex.lag_exposure_contrast(lookback_exposure(spark, folder, counts))


def visit_risk_case_crossover(spark, folder):
    """How much each pollutant raises the odds of a visit, against the other days of its month."""
    grid, _ = _grid(spark, folder)
    cells = location_grid_cell(spark, folder).where("matched").join(grid.select("cell_id", "cx", "cy"), "cell_id")
    places = trusted_locations(spark, folder).join(cells, "location_id").join(vs.dated_visits(_t(spark, folder, "visits")), "visit_id")
    return risk.case_crossover(risk.month_exposures(places, cut_lineage(_samples(spark, folder))))


def oldest_exposure_candidates(spark, folder, n: int = 100_000):
    return ex.oldest_candidates(_candidates(spark, folder), n)


def lookback_exposure(spark, folder, counts=None):
    """Exposure in the week before each visit; ``counts`` adds its columns to the rows of each location."""
    grid, bounds = _grid(spark, folder)
    dated = vs.dated_visits(_t(spark, folder, "visits"))
    trusted = trusted_locations(spark, folder)
    trusted, keep = (trusted, ()) if counts is None else (trusted.join(counts, "location_id"), ex.ADMISSION_COUNTS)
    return ex.lookback_exposure(trusted, dated, cut_lineage(_samples(spark, folder)), grid, bounds, GRID_SIZE, keep=keep)


def exposure_refresh(spark, folder):
    """Old and new exposure at every visit location whose map the landed feeds change."""
    from airlens.plans import feeds
    stations = _t(spark, folder, "stations")
    combined = cut_lineage(feeds.combined_readings(spark, folder))
    samples = lambda rows: cut_lineage(ip.idw_samples(rd.combined_station_means(rows, stations)))
    located = trusted_locations(spark, folder).join(vs.dated_visits(_t(spark, folder, "visits")), "visit_id")
    grid, bounds = _grid(spark, folder)
    return ex.exposure_changes(located, rd.outstanding_maps(combined, stations), samples(combined.where("source = 'stored'")),
                               samples(combined), grid, bounds, GRID_SIZE)


def exposure_wide(spark, folder):
    return ex.exposure_wide(visit_exposure(spark, folder))


def admission_training_table(spark, folder):
    return ex.admission_training_table(exposure_wide(spark, folder), _t(spark, folder, "visit_locations"),
                                       _t(spark, folder, "visits"))


# Visits ---------------------------------------------------------------------

def visit_date_parse(spark, folder):
    return vs.visit_date_parse(_t(spark, folder, "visits"))


def severity_labels(spark, folder):
    return vs.severity_labels(_t(spark, folder, "visits"))


def season_flags(spark, folder):
    return vs.visit_season_flags(_t(spark, folder, "visits"))


def staged_months(spark, folder):
    return vs.staged_months(_t(spark, folder, "visits"))


def diagnosis_daily_series(spark, folder):
    return vs.diagnosis_daily_series(_t(spark, folder, "visits"))


def diagnosis_forecast(spark, folder):
    """The next 30 days of visits and admissions for every diagnosis."""
    return vs.diagnosis_forecast(cut_lineage(diagnosis_daily_series(spark, folder)))


def visit_lookback_days(spark, folder):
    return vs.lookback_days(_t(spark, folder, "visits"))


def unexpanded_visits(spark, folder):
    """Dated visits without stored look-back rows."""
    return vs.unexpanded_visits(_t(spark, folder, "visits"), _t(spark, folder, "stored_lookback_days"))


def visit_pseudonyms(spark, folder):
    return vs.visit_pseudonyms(_t(spark, folder, "visits"))


def visit_staging_load(spark, folder):
    good, _rejects = vs.staging_clean(_t(spark, folder, "visits"))
    return good


# Geocoding ------------------------------------------------------------------

def geocode_results(spark, folder):
    from airlens.operators.geocode import geocode_results as results
    return results(_t(spark, folder, "geocoder_responses"))


def geocoded_points(spark, folder):
    from airlens.operators.geocode import geocoded_points as points
    return points(_t(spark, folder, "geocoder_responses"))


# Fitted surfaces --------------------------------------------------------------

def kriging_surface(spark, folder, sill=None, range_m: float = 20_000.0, nugget: float = 0.0):
    grid, _ = _grid(spark, folder)
    samples = ip.coincident_means(station_daily_mean(spark, folder))
    coeffs = ip.kriging_coefficients(samples, sill, range_m, nugget)
    return ip.kriging_surface(coeffs, grid, nugget)


def fitted_kriging_maps(spark, folder, lag: float = 5000.0):
    """Three variogram models fitted to every daily map, the best one marked."""
    return vg.fit_variograms(semivariogram(spark, folder, lag), lag)


def fitted_kriging_surface(spark, folder, fits=None):
    """Kriging surface of every daily map with its best variogram model."""
    fits = cut_lineage(fitted_kriging_maps(spark, folder)) if fits is None else fits
    return vg.fitted_kriging(ip.coincident_means(station_daily_mean(spark, folder)), fits, _grid(spark, folder)[0])


def spline_surface(spark, folder):
    grid, _ = _grid(spark, folder)
    samples = ip.coincident_means(station_daily_mean(spark, folder))
    return ip.spline_surface(ip.spline_coefficients(samples), grid)


def visit_month_promotion(spark, folder):
    return vs.promotion_rows(_t(spark, folder, "visits"))
