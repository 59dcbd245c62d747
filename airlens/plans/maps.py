"""Raster and map jobs: pixel rules, regions, colour scales, rasterised
surfaces and exports. Each takes (spark, folder) and returns one result.
"""

from __future__ import annotations

from uuid import uuid4

from airlens.operators import raster as rs
from airlens.plans import study
from airlens.session import cut_lineage, shared_folder
from airlens.sources.tables import read_table


PIXELS_PER_CELL = 4


def _pixels(spark, folder):
    return read_table(spark, folder, "raster_pixels")


def _rasters(spark, folder):
    return read_table(spark, folder, "rasters")


def raster_sample(spark, folder):
    return rs.raster_sample(_rasters(spark, folder), _pixels(spark, folder),
                            read_table(spark, folder, "stations"))


def alpha_mask(spark, folder):
    return rs.alpha_mask(_pixels(spark, folder))


def threshold_raster(spark, folder):
    return rs.threshold_raster(_pixels(spark, folder))


def clip_raster(spark, folder, boundary_id: int = 1):
    return rs.clip_raster(_rasters(spark, folder), _pixels(spark, folder),
                          read_table(spark, folder, "boundaries"), boundary_id)


def largest_region(spark, folder):
    return rs.largest_region(_rasters(spark, folder), _pixels(spark, folder))


def color_ramp(spark, folder):
    return rs.color_ramp(study.idw_surface(spark, folder), study.daily_scale(spark, folder),
                         rs.fixed_scale(spark))


def color_classes(spark, folder, low: float = 10.0, high: float = 50.0, classes: int = 5):
    return rs.color_classes(study.idw_surface(spark, folder), low, high, classes)


# Map products ---------------------------------------------------------------

def _calendar(spark, folder):
    from airlens.operators import products as pr
    return pr.map_calendar(read_table(spark, folder, "readings"))


def rasterize_surface(spark, folder, width: int = 1000, height: int = 1000):
    from airlens.operators import products as pr
    grid, bounds = study._grid(spark, folder)
    pixels = pr.pixel_cells(spark, grid, bounds, width, height, study.GRID_SIZE)
    return pr.rasterize(study.idw_surface(spark, folder), pixels)


def map_image_render(spark, folder, pixels_per_cell: int = PIXELS_PER_CELL):
    from airlens.operators import products as pr
    grid, _ = study._grid(spark, folder)
    means = study.station_daily_mean(spark, folder)
    plotted = cut_lineage(means.where(means.pollutant.isin(*study.rd.PLOTTED_POLLUTANTS)))
    surface = study.ip.idw_surface(study.ip.idw_samples(plotted), grid)
    return pr.map_images(surface, grid, study.rd.daily_scale(plotted), pr.fixed_scale(spark),
                         pixels_per_cell)


def surface_geojson_export(spark, folder):
    from airlens.operators import products as pr
    return pr.geojson_summary(study.daily_scale(spark, folder), study.square_grid(spark, folder).count())


def daily_sample_export(spark, folder):
    from airlens.operators import products as pr
    return pr.daily_sample_rows(study.station_daily_mean(spark, folder))


def map_file_export(spark, folder, out: str | None = None):
    """The files of every finished map, written below ``out``: by default a new folder among the session's shared ones."""
    from airlens.plans import jobs
    return jobs.export_map_files(spark, folder, out or f"{shared_folder(spark)}/maps-{uuid4()}")


def map_publish_keys(spark, folder):
    from airlens.operators import products as pr
    return pr.map_publish_keys(_calendar(spark, folder), study.daily_scale(spark, folder),
                               pr.fixed_scale(spark))


def unpublished_maps(spark, folder):
    """Image files of finished maps that have no published key yet, with the key to use."""
    from airlens.operators import products as pr
    days = study.daily_scale(spark, folder).select("pollutant", "day")
    return pr.unpublished_maps(map_publish_keys(spark, folder).join(days, ["pollutant", "day"], "left_semi"))


def feed_map_refresh(spark, folder):
    """Daily maps that the landed pages and temperature exports open or change."""
    from airlens.plans import feeds
    return study.rd.outstanding_maps(feeds.combined_readings(spark, folder), read_table(spark, folder, "stations"))


def daily_surface_build(spark, folder):
    from airlens.operators import products as pr
    return pr.surface_status(_calendar(spark, folder), study.square_grid(spark, folder).count(),
                             study.daily_scale(spark, folder))


def map_calendar(spark, folder):
    from airlens.operators import products as pr
    return pr.map_catalogue_plan(_calendar(spark, folder), pr.fixed_scale(spark))
