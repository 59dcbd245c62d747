"""Map products: the calendar of maps, surface builds and their catalogue,
daily sample and GeoJSON exports, rasterised surfaces, PNG images and the
short keys under which images are published.

Surfaces are written as partitioned Parquet, samples, GeoJSON texts and images
as files at the names that the catalogue records. Re-builds overwrite only
the (pollutant, day) partitions they touch (dynamic partition overwrite),
and a table that is read and rewritten in one job is first cut from its
lineage with ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlens.functions.dates import utc_date, yyyymmdd
from airlens.operators.geometry import grid_cell_of
from airlens.operators.interpolation import spread
from airlens.operators.raster import FIXED_MAX, ramp_level, ramp_rgb
from airlens.operators.readings import PLOTTED_POLLUTANTS

PENDING = "gerar_csv"
FINISHED = "finalizado"
FAILED = "erro"
SCALES = ("fixa", "movel")


# Calendar and file names ----------------------------------------------------------

def map_calendar(readings: DataFrame, pollutants=PLOTTED_POLLUTANTS, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Every plotted pollutant × every day of an inclusive range. Without an
    explicit range it spans the first to the last day of the stored
    readings; the range comes from one aggregate row, exploded in place."""
    if start is not None and end is not None:
        span = readings.sparkSession.range(1).select(F.to_date(F.lit(start)).alias("d0"),
                                                     F.to_date(F.lit(end)).alias("d1"))
    else:
        span = readings.agg(F.min(utc_date(F.col("reading_date"))).alias("d0"),
                            F.max(utc_date(F.col("reading_date"))).alias("d1"))
    days = span.where(F.col("d0").isNotNull()).select(F.explode(F.sequence("d0", "d1")).alias("day"))
    return days.select("day", F.explode(F.array(*[F.lit(p) for p in pollutants])).alias("pollutant"))


def map_catalogue_plan(calendar: DataFrame, fixed: DataFrame) -> DataFrame:
    """Calendar rows with the fixed colour scale and the first status of a
    map, 'gerar_csv' (its daily sample is still to be written)."""
    return calendar.join(fixed, "pollutant").select("day", "pollutant", "vmin", "vmax",
                                                    F.lit(PENDING).alias("status"))


def sample_file(pollutant, day):
    return F.format_string("csv/AMOSTRA_%s_%s.csv", pollutant, yyyymmdd(day))


def geojson_file(pollutant, day):
    return F.format_string("geojson/%s_%s.geojson", pollutant, yyyymmdd(day))


def image_file(pollutant, day, vmin, vmax, scale):
    return F.format_string("png_%s/%s_%s_%s_%s_%s.png", scale, pollutant, yyyymmdd(day),
                           vmin.cast("long").cast("string"), vmax.cast("long").cast("string"), scale)


def publish_key(file_name):
    """Folder, the first two '_' parts of the file name and the extension:
    'png_fixa/MP10_20220101_0_250_fixa.png' gives 'png_fixa/MP10_20220101.png'."""
    folder = F.regexp_extract(file_name, r"^(.*/)?[^/]*$", 1)
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    ext = F.regexp_extract(base, r"(\.[^.]*)$", 1)
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    first_two = F.concat_ws("_", F.slice(F.split(stem, "_"), 1, 2))
    return F.concat(folder, first_two, ext)


def fixed_scale(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(p, 0.0, v) for p, v in FIXED_MAX],
                                 "pollutant string, vmin double, vmax double")


def map_publish_keys(calendar: DataFrame, daily: DataFrame, fixed: DataFrame) -> DataFrame:
    """Image names and publish keys per (day, pollutant, scale); days without
    samples have no 'movel' row."""
    fixa = calendar.join(fixed, "pollutant").select("day", "pollutant", F.lit("fixa").alias("scale"),
                                                    "vmin", "vmax")
    movel = calendar.join(daily.select("pollutant", "day", "vmin", "vmax"), ["pollutant", "day"])\
        .select("day", "pollutant", F.lit("movel").alias("scale"), "vmin", "vmax")
    both = fixa.unionByName(movel)
    name = image_file(F.col("pollutant"), F.col("day"), F.col("vmin"), F.col("vmax"), F.col("scale"))
    return both.select("day", "pollutant", "scale", name.alias("file_name"),
                       publish_key(name).alias("publish_key"))


def unpublished_maps(keys: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """Image files, as ``map_publish_keys`` names them, without a published
    key. ``published`` holds the file names published so far."""
    return keys if published is None else keys.join(published.select("file_name").distinct(), "file_name", "left_anti").select(keys.columns)


# Surface builds and the catalogue -------------------------------------------------

def surface_status(calendar: DataFrame, n_cells: int, daily: DataFrame) -> DataFrame:
    """Catalogue rows: 'finalizado' with cell count and daily scale where the
    day has samples, else 'erro' with no cells. A surface with any sample
    covers all ``n_cells`` cells of the grid."""
    joined = calendar.join(daily.select("pollutant", "day", "vmin", "vmax"), ["pollutant", "day"], "left")
    ok = F.col("vmin").isNotNull()
    return joined.select("day", "pollutant",
                         F.when(ok, F.lit(FINISHED)).otherwise(F.lit(FAILED)).alias("status"),
                         F.when(ok, F.lit(n_cells)).otherwise(F.lit(0)).cast("long")
                         .alias("n_cells"),
                         F.when(ok, F.col("vmin")).alias("vmin"), F.when(ok, F.col("vmax")).alias("vmax"))


def catalogue_rows(status: DataFrame) -> DataFrame:
    """Status rows with the file names of each map's artefacts."""
    fixa_max = F.element_at(F.map_from_arrays(F.array(*[F.lit(p) for p, _ in FIXED_MAX]),
                                              F.array(*[F.lit(v) for _, v in FIXED_MAX])), F.col("pollutant"))
    done = F.col("status") == FINISHED
    return status.select(
        "*", F.when(done, sample_file(F.col("pollutant"), F.col("day"))).alias("csv_file"),
        F.when(done, geojson_file(F.col("pollutant"), F.col("day"))).alias("geojson_file"),
        F.when(done, image_file(F.col("pollutant"), F.col("day"), F.lit(0.0), fixa_max, F.lit("fixa")))
        .alias("png_fixa_file"),
        F.when(done, image_file(F.col("pollutant"), F.col("day"), F.col("vmin"), F.col("vmax"), F.lit("movel")))
        .alias("png_movel_file"),
        F.current_timestamp().alias("updated_at"))


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def write_surfaces(surface: DataFrame, samples: DataFrame, catalogue: DataFrame, store: str) -> None:
    """Write the touched surfaces, their daily samples and catalogue rows.

    Only the (pollutant, day) partitions present in the inputs are replaced,
    so a rebuild of late readings leaves every other map as it was. Each
    write is idempotent: repeating it after a failure gives the same files.
    """
    _overwrite_partitions(surface.repartition("pollutant", "day"), f"{store}/surface", ["pollutant", "day"])
    _overwrite_partitions(samples.repartition("pollutant", "day"), f"{store}/samples", ["pollutant", "day"])
    _overwrite_partitions(catalogue.repartition("pollutant", "day"), f"{store}/catalogue", ["pollutant", "day"])


def touched_keys(readings: DataFrame, since) -> DataFrame:
    """(pollutant, day) keys with readings loaded after ``since``; late rows
    make their day outstanding again."""
    from airlens.functions.text import pollutant_code
    fresh = readings.where(F.col("loaded_at") > F.lit(since).cast("timestamp"))
    return fresh.select(pollutant_code(F.col("parameter_name")).alias("pollutant"),
                        utc_date(F.col("reading_date")).alias("day")).distinct()


# Exports ----------------------------------------------------------------------

def daily_sample_rows(daily_means: DataFrame) -> DataFrame:
    return daily_means.select(sample_file(F.col("pollutant"), F.col("day")).alias("path"), "station_code",
                              "station_name", "pollutant", "day", "mean", "x", "y")


def daily_sample_pieces(rows: DataFrame) -> DataFrame:
    """Pieces of one headed CSV file per (pollutant, day), stations in order of their code."""
    columns = ["station_code", "station_name", "pollutant", "day", "mean", "x", "y"]
    lines = rows.select("path", F.col("station_code").cast("long").alias("part"), F.to_csv(F.struct(*columns)).alias("line"))
    heads = rows.select("path").distinct().select("path", F.lit(None).cast("long").alias("part"), F.lit(",".join(columns)).alias("line"))
    return heads.unionByName(lines).select("path", F.struct(F.col("part").isNotNull(), "part").alias("part"), F.concat("line", F.lit("\n")).cast("binary").alias("content"))


def _feature(size: float):
    h = size / 2.0
    ring = F.format_string("[[%s,%s],[%s,%s],[%s,%s],[%s,%s],[%s,%s]]",
                           F.col("cx") - h, F.col("cy") - h, F.col("cx") + h, F.col("cy") - h,
                           F.col("cx") + h, F.col("cy") + h, F.col("cx") - h, F.col("cy") + h,
                           F.col("cx") - h, F.col("cy") - h)
    props = F.to_json(F.struct("cell_id", "value"))
    return F.concat(F.lit('{"type":"Feature","geometry":{"type":"Polygon","coordinates":['), ring,
                    F.lit(']},"properties":'), props, F.lit("}"))


def geojson_lines(surface: DataFrame, grid: DataFrame, size: float = 1000.0) -> DataFrame:
    """GeoJSON text lines per surface, one feature per cell in cell_id order;
    the first line opens the FeatureCollection and the last closes it, so
    concatenating a surface's lines gives one valid document."""
    cells = surface.join(grid.select("cell_id", "cx", "cy"), "cell_id")
    w = Window.partitionBy("pollutant", "day").orderBy("cell_id")
    numbered = cells.select("pollutant", "day", "cell_id", _feature(size).alias("f"),
                            F.row_number().over(w).alias("_k"),
                            F.count(F.lit(1)).over(Window.partitionBy("pollutant", "day")).alias("_n"))
    line = F.concat(F.when(F.col("_k") == 1, F.lit('{"type":"FeatureCollection","features":[\n'))
                    .otherwise(F.lit(",")), F.col("f"),
                    F.when(F.col("_k") == F.col("_n"), F.lit("\n]}")).otherwise(F.lit("")))
    return numbered.select("pollutant", "day", "cell_id", line.alias("value"))


def geojson_pieces(lines: DataFrame) -> DataFrame:
    """Pieces of one GeoJSON file per surface."""
    return lines.select(geojson_file(F.col("pollutant"), F.col("day")).alias("path"), F.col("cell_id").alias("part"),
                        F.concat("value", F.lit("\n")).cast("binary").alias("content"))


def geojson_summary(daily: DataFrame, n_cells: int) -> DataFrame:
    """File and feature count of each surface; every cell of the grid is a feature."""
    return daily.select("pollutant", "day", geojson_file(F.col("pollutant"), F.col("day")).alias("path"),
                        F.lit(n_cells).cast("long").alias("n_features")).where(F.lit(n_cells) > 0)


def map_files(surface: DataFrame, samples: DataFrame, images: DataFrame) -> DataFrame:
    """The four files of each map, with the number of samples and of surface cells.

    ``samples`` are ``daily_sample_rows``; ``images`` has file_name and scale."""
    kept = surface.select("pollutant", "day").distinct()
    row = lambda table, kind, path: table.select("day", "pollutant", kind.alias("kind"), path.alias("path"), "records")
    counted = lambda table: table.groupBy("pollutant", "day").agg(F.count(F.lit(1)).alias("records"))
    return (row(counted(samples).join(kept, ["pollutant", "day"], "left_semi"), F.lit("amostra"), sample_file(F.col("pollutant"), F.col("day")))
            .unionByName(row(counted(surface), F.lit("geojson"), geojson_file(F.col("pollutant"), F.col("day"))))
            .unionByName(row(images.withColumn("records", F.lit(None).cast("long")), F.col("scale"), F.col("file_name"))))


# Rasters and images -------------------------------------------------------------

def pixel_cells(spark: SparkSession, grid: DataFrame, bounds, width: int = 1000, height: int = 1000,
                size: float = 1000.0) -> DataFrame:
    """Grid cell holding each pixel centre of a width × height raster over
    the bounds (origin top left); pixels outside every cell are dropped."""
    min_x, min_y, max_x, max_y = bounds
    pw, ph = (max_x - min_x) / width, (max_y - min_y) / height
    px = spark.range(width * height).select(
        (F.col("id") / width).cast("int").alias("row"), (F.col("id") % width).cast("int").alias("col"))
    px = px.select("row", "col", (F.lit(min_x) + (F.col("col") + 0.5) * pw).alias("x"),
                   (F.lit(max_y) - (F.col("row") + 0.5) * ph).alias("y"))
    celled = grid_cell_of(px, grid, bounds, size)
    return celled.where("matched").select("row", "col", "cell_id")


def rasterize(surface: DataFrame, pixels: DataFrame) -> DataFrame:
    """Surface values on pixels: an equi-join on cell_id. Every cell holds
    about the same number of pixels, so the join has no hot key."""
    return pixels.join(surface, "cell_id").where(F.col("value").isNotNull())\
        .select("pollutant", "day", "row", "col", "value")


def _png(rgba: np.ndarray) -> bytes:
    """Encode an RGBA image as PNG with the standard library's zlib."""
    h, w, _ = rgba.shape
    raw = b"".join(b"\x00" + rgba[r].tobytes() for r in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    head = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(raw, 6)) + chunk(b"IEND", b"")


def map_images(surface: DataFrame, grid: DataFrame, daily: DataFrame, fixed: DataFrame,
               pixels_per_cell: int = 4) -> DataFrame:
    """Two transparent PNG images per surface, fixed and daily colour scale.

    Each grid cell is painted as a block of pixels; cells without a value
    stay transparent and coloured pixels carry alpha 190. One group is one
    image, bounded by the grid's extent, not by the data volume.
    """
    # Each cell meets both scales in one row, so the surface is computed once.
    scale = lambda name: F.struct(F.lit(name).alias("scale"), "vmin", "vmax").alias(name)
    scaled = surface.join(fixed.select("pollutant", scale("fixa")), "pollutant", "left")\
        .join(daily.select("pollutant", "day", scale("movel")), ["pollutant", "day"], "left")
    both = scaled.select("pollutant", "day", "cell_id", "value", F.explode(F.array_compact(F.array("fixa", "movel"))).alias("_s"))\
        .select("pollutant", "day", "cell_id", "value", "_s.*").join(grid.select("cell_id", "i", "j"), "cell_id")
    levels = both.select("pollutant", "day", "scale", "vmin", "vmax", "i", "j", ramp_level(F.col("value"), F.col("vmin"), F.col("vmax")).alias("level"))
    palette = np.array(grid.sparkSession.range(256).orderBy("id").select(*ramp_rgb(F.col("id"))).collect(), dtype=np.uint8)
    extent = grid.agg(F.max("i").alias("ni"), F.max("j").alias("nj")).first()
    ni, nj = int(extent["ni"]) + 1, int(extent["nj"]) + 1
    k = pixels_per_cell

    def render(pdf: pd.DataFrame) -> pd.DataFrame:
        cellsimg = np.zeros((nj, ni, 4), dtype=np.uint8)
        ok = pdf["level"].notna()
        sub = pdf[ok]
        jj, ii = sub["j"].to_numpy(dtype=np.int64), sub["i"].to_numpy(dtype=np.int64)
        cellsimg[jj, ii, :3] = palette[sub["level"].to_numpy(dtype=np.int64)]
        cellsimg[jj, ii, 3] = 190
        img = np.repeat(np.repeat(cellsimg, k, axis=0), k, axis=1)
        first = pdf.iloc[0]
        name = "png_%s/%s_%s_%d_%d_%s.png" % (first["scale"], first["pollutant"],
                                             pd.Timestamp(first["day"]).strftime("%Y%m%d"),
                                             int(first["vmin"]), int(first["vmax"]), first["scale"])
        return pd.DataFrame({"pollutant": [first["pollutant"]], "day": [first["day"]],
                             "scale": [first["scale"]], "file_name": [name], "width": [ni * k],
                             "height": [nj * k], "n_cells": [int(ok.sum())], "png": [_png(img)]})

    schema = ("pollutant string, day date, scale string, file_name string, width int, height int, "
              "n_cells long, png binary")
    return spread(levels, "pollutant", "day", "scale").groupBy("pollutant", "day", "scale").applyInPandas(render, schema)


# Reference SQL (DuckDB) of the calendar-based products.

_YMD = "strftime({0}, '%Y%m%d')"
_CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS day, p.pollutant
FROM (SELECT min(CAST(reading_date AS DATE)) AS d0, max(CAST(reading_date AS DATE)) AS d1 FROM readings) b,
     range(b.d0, b.d1 + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d),
     (VALUES ('MP10'), ('NO'), ('NO2'), ('O3'), ('TEMP'), ('UR')) p(pollutant)
"""
_FIXED_SQL = "(VALUES " + ", ".join(f"('{p}', 0.0, {v})" for p, v in FIXED_MAX) + ") f(pollutant, vmin, vmax)"


def _products_sql():
    from airlens.operators.interpolation import IDW_SURFACE_SQL
    from airlens.operators.readings import DAILY_SCALE_SQL, STATION_DAILY_MEAN_SQL
    sample = f"""
SELECT 'csv/AMOSTRA_' || pollutant || '_' || {_YMD.format('day')} || '.csv' AS path, station_code, station_name,
       pollutant, day, mean, x, y
FROM ({STATION_DAILY_MEAN_SQL})
"""
    keys = f"""
WITH c AS ({_CALENDAR_SQL}),
b AS (SELECT c.day, c.pollutant, 'fixa' AS scale, f.vmin, f.vmax FROM c JOIN {_FIXED_SQL} ON f.pollutant = c.pollutant
      UNION ALL
      SELECT c.day, c.pollutant, 'movel', d.vmin, d.vmax FROM c JOIN ({DAILY_SCALE_SQL}) d
        ON d.pollutant = c.pollutant AND d.day = c.day),
n AS (SELECT *, 'png_' || scale || '/' || pollutant || '_' || {_YMD.format('day')} || '_'
                || CAST(CAST(trunc(vmin) AS BIGINT) AS VARCHAR) || '_' || CAST(CAST(trunc(vmax) AS BIGINT) AS VARCHAR)
                || '_' || scale || '.png' AS file_name FROM b)
SELECT day, pollutant, scale, file_name,
       'png_' || scale || '/' || pollutant || '_' || {_YMD.format('day')} || '.png' AS publish_key
FROM n
"""
    build = f"""
WITH c AS ({_CALENDAR_SQL}),
n AS (SELECT pollutant, day, count(*) AS n_cells FROM ({IDW_SURFACE_SQL}) GROUP BY ALL),
d AS ({DAILY_SCALE_SQL})
SELECT c.day, c.pollutant, CASE WHEN d.vmin IS NOT NULL THEN '{FINISHED}' ELSE '{FAILED}' END AS status,
       CASE WHEN d.vmin IS NOT NULL THEN coalesce(n.n_cells, 0) ELSE 0 END AS n_cells, d.vmin, d.vmax
FROM c LEFT JOIN n ON n.pollutant = c.pollutant AND n.day = c.day
LEFT JOIN d ON d.pollutant = c.pollutant AND d.day = c.day
"""
    classes = f"""
SELECT pollutant, day, cell_id,
       CASE WHEN value IS NULL THEN NULL
            ELSE CAST(least(greatest(1 + floor(5 * (value - 10.0) / 40.0), 1), 5) AS INTEGER) END AS class
FROM ({IDW_SURFACE_SQL})
"""
    calendar = f"""
SELECT c.day, c.pollutant, f.vmin, f.vmax, '{PENDING}' AS status
FROM ({_CALENDAR_SQL}) c JOIN {_FIXED_SQL} ON f.pollutant = c.pollutant
"""
    return sample, keys, build, classes, calendar


(DAILY_SAMPLE_EXPORT_SQL, MAP_PUBLISH_KEYS_SQL, DAILY_SURFACE_BUILD_SQL, COLOR_CLASSES_SQL,
 MAP_CALENDAR_SQL) = _products_sql()
