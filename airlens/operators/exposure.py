"""Exposure: the surface value at each trusted visit location on its day.

Plan shape: locations → (shuffle on visit_id) visits; → equi-join on
(pollutant, day) to the per-surface sample arrays, which are tiny and are
broadcast by adaptive execution from their measured size; the value is then
folded per row. Only the (cell, day) pairs that visits touch are ever
interpolated, never whole surfaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlens.functions.dates import day_first_date, season_flags
from airlens.functions.text import fold_key
from airlens.operators.geometry import grid_cell_of, hex_cell_id, hex_cell_of, with_hex_ids
from airlens.operators.interpolation import idw_at
from airlens.operators.readings import PLOTTED_POLLUTANTS
from airlens.operators.geometry import LOCATION_GRID_CELL_SQL
from airlens.operators.interpolation import IDW_SURFACE_SQL
from airlens.operators.readings import STATION_DAILY_MEAN_SQL
from airlens.operators.visits import DAY_SQL, LOOKBACK_DAYS_SQL, dated_visits, each_lookback_day, severity_columns
from airlens.session import cut_lineage

TRUSTED_COUNTRY = "BRAZIL"
TRUSTED_COUNTIES = ("São Paulo", "Região Metropolitana de São Paulo")


def trusted_locations(locations: DataFrame, min_accuracy: int = 8) -> DataFrame:
    """Locations with accuracy ≥ 8 in Brazil and in São Paulo or its
    metropolitan region, comparing text without case or accents."""
    counties = [c.lower() for c in TRUSTED_COUNTIES]
    folded_counties = F.array(*[fold_key(F.lit(c)) for c in counties])
    cond = (F.col("accuracy") >= min_accuracy) \
        & (fold_key(F.col("country")) == fold_key(F.lit(TRUSTED_COUNTRY))) \
        & F.array_contains(folded_counties, fold_key(F.col("county")))
    return locations.where(F.coalesce(cond, F.lit(False)))\
        .select("location_id", "visit_id", "x", "y", "accuracy")


def surface_keys(samples: DataFrame, pollutants=PLOTTED_POLLUTANTS) -> DataFrame:
    """(pollutant, day) of every surface that exists: at least one sample."""
    return samples.where(F.col("pollutant").isin(*pollutants)).select("pollutant", "day").distinct()


def exposure_candidates(trusted: DataFrame, visits: DataFrame, keys: DataFrame) -> DataFrame:
    """Trusted locations of dated visits paired with every existing surface
    of the visit day. The surface keys are a few rows per day, so adaptive
    execution broadcasts them from their measured size."""
    located = trusted.join(dated_visits(visits), "visit_id")
    # At most one row per plotted pollutant and day of the data span: a
    # bounded table, broadcast so the hot days of the visits never shuffle.
    return located.join(F.broadcast(keys.select("pollutant", F.col("day").alias("visit_day"))), "visit_day")


def values_at_locations(rows: DataFrame, day_col: str, samples: DataFrame, grid: DataFrame, bounds,
                        size: float, power: float) -> DataFrame:
    """Add ``value`` and ``matched`` to rows holding x, y, pollutant and a
    day: the surface value of the cell around the point, 0 and false
    outside every cell or where the cell has no value.

    The cell of each point is found arithmetically; the surface is then
    interpolated only at the distinct (pollutant, day, cell) targets the rows
    need, and joined back on that key. Both uses of the rows read them from
    one intermediate table.
    """
    return values_in_cells(cut_lineage(grid_cell_of(rows, grid, bounds, size)), day_col, samples, grid.select("cell_id", "cx", "cy"), power)


def values_in_cells(celled: DataFrame, day_col: str, samples: DataFrame, centres: DataFrame, power: float = 3.0) -> DataFrame:
    """``values_at_locations`` for rows that have their ``cell_id`` and ``matched`` already, on any grid."""
    targets = celled.where("matched").select("pollutant", F.col(day_col).alias("day"), "cell_id").distinct()\
        .join(centres, "cell_id")
    values = idw_at(targets, samples, power).select(
        "pollutant", F.col("day").alias(day_col), "cell_id", F.col("value").alias("_value"))
    joined = celled.join(values, ["pollutant", day_col, "cell_id"], "left")
    return joined.select(*[c for c in celled.columns if c != "matched"],
                         F.coalesce(F.col("_value"), F.lit(0.0)).alias("value"),
                         F.col("_value").isNotNull().alias("matched"))


def missing_exposures(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose (location_id, pollutant) isn't stored, whatever its stored day and value."""
    return candidates.join(stored.select("location_id", "pollutant").distinct(), ["location_id", "pollutant"], "left_anti")


def visit_exposure(candidates: DataFrame, samples: DataFrame, grid: DataFrame, bounds, size: float = 1000.0,
                   power: float = 3.0, stored: DataFrame | None = None) -> DataFrame:
    """Same-day value per (location, pollutant); 0 and matched false outside
    the grid. Pairs already in ``stored`` are skipped before any work."""
    todo = candidates if stored is None else missing_exposures(candidates, stored)
    valued = values_at_locations(todo, "visit_day", samples, grid, bounds, size, power)
    return valued.select("location_id", "pollutant", "visit_day", "value", "matched")


def hex_visit_exposure(candidates: DataFrame, samples: DataFrame, hexes: DataFrame, bounds, side: float = 600.0, power: float = 3.0) -> DataFrame:
    """Same-day value of the hexagon around each location; nulls, 0 and false where no hexagon strictly holds it."""
    placed = hex_cell_of(candidates.select("location_id", "pollutant", "visit_day", "x", "y"), hexes, bounds, side)
    celled = cut_lineage(placed.withColumn("cell_id", hex_cell_id(F.col("q"), F.col("r"))))
    valued = values_in_cells(celled, "visit_day", samples, with_hex_ids(hexes), power)
    return valued.select("location_id", "pollutant", "visit_day", "q", "r", "value", "matched")


def exposure_changes(located: DataFrame, maps: DataFrame, old_samples: DataFrame, new_samples: DataFrame, grid: DataFrame,
                     bounds, size: float = 1000.0, power: float = 3.0) -> DataFrame:
    """Old and new value at each location whose map of the visit day changed.

    ``located`` has location_id, x, y and visit_day; ``maps`` the changed
    (day, pollutant) with ``had_surface``. The old value is null where the map
    had no surface; both are 0 outside the grid."""
    rows = located.select("location_id", "x", "y", "visit_day").join(
        maps.select(F.col("day").alias("visit_day"), "pollutant", "had_surface"), "visit_day")
    new = values_at_locations(rows, "visit_day", new_samples, grid, bounds, size, power)\
        .select(*rows.columns, F.col("value").alias("new_value"), F.col("matched").alias("in_cell"))
    both = values_at_locations(new, "visit_day", old_samples, grid, bounds, size, power)
    return both.select("location_id", "pollutant", "visit_day", F.when(F.col("had_surface"), F.col("value")).alias("old_value"),
                       "new_value", F.col("in_cell").alias("matched"))


def oldest_candidates(candidates: DataFrame, n: int = 100_000) -> DataFrame:
    """The first n candidates by (visit_day, visit_id, pollutant, location_id),
    ranked from 1. Counts per day tell the last day that can hold any of
    them, so what meets in one task is n rows and the rest of that day."""
    days = candidates.groupBy("visit_day").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("visit_day")) - F.col("_n")
    candidates = candidates.join(days.select("visit_day", before.alias("_before")).where(F.col("_before") < n), "visit_day", "left_semi")
    top = candidates.select("location_id", "visit_id", "visit_day", "pollutant")\
        .orderBy("visit_day", "visit_id", "pollutant", "location_id").limit(n)
    order = Window.orderBy("visit_day", "visit_id", "pollutant", "location_id")
    return top.select(F.row_number().over(order).alias("rank"),
                      "location_id", "visit_id", "visit_day", "pollutant")


def lookback_exposure(trusted: DataFrame, dated: DataFrame, samples: DataFrame, grid: DataFrame,
                      bounds, size: float = 1000.0, power: float = 3.0,
                      pollutants=PLOTTED_POLLUTANTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Value at each trusted location on each look-back day with a surface.

    ``dated`` has the visit_id and visit_day of every visit. Locations in one
    cell with one visit day share their look-back values, so these are gathered
    once per cell and visit day, and a location stays one row until it has met
    them. ``keep`` names further columns of ``trusted`` to return."""
    keys = F.broadcast(surface_keys(samples, pollutants))
    located = cut_lineage(grid_cell_of(trusted, grid, bounds, size).join(dated, "visit_id").select("location_id", "cell_id", "visit_day", *keep))
    # Locations outside every cell have a null cell_id.
    days = each_lookback_day(located.select("cell_id", "visit_day").distinct())
    wanted = days.select("cell_id", "day").distinct().join(keys, "day")
    values = idw_at(wanted.join(grid.select("cell_id", "cx", "cy"), "cell_id"), samples, power)
    surfaces = wanted.join(values, ["pollutant", "day", "cell_id"], "left").groupBy("cell_id", "day").agg(F.collect_list(F.struct(
        "pollutant", F.coalesce("value", F.lit(0.0)).alias("value"), F.col("value").isNotNull().alias("matched"))).alias("_surfaces"))
    weeks = _join_in_cell(days, surfaces, "day").groupBy("cell_id", "visit_day").agg(F.collect_list(F.struct("offset", "day", "_surfaces")).alias("_week"))
    return _join_in_cell(located, weeks, "visit_day").select("location_id", *keep, F.inline("_week"))\
        .select("location_id", "offset", "day", *keep, F.inline("_surfaces"))\
        .select("location_id", "pollutant", "offset", "day", "value", "matched", *keep)


def _join_in_cell(rows: DataFrame, others: DataFrame, day: str) -> DataFrame:
    """Inner join on the cell and ``day``; a null cell is a cell like any other."""
    others = others.withColumnsRenamed({"cell_id": "_cell", day: "_day"})
    return rows.join(others, F.col("cell_id").eqNullSafe(F.col("_cell")) & (F.col(day) == F.col("_day"))).drop("_cell", "_day")


ADMISSION_COUNTS = ("admitted_visits", "other_visits")


def admission_counts(locations: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of admitted and of other visits of each location."""
    admitted = F.col("admitted") == 1
    return locations.select("location_id", "visit_id").join(labels.select("visit_id", "admitted"), "visit_id").groupBy("location_id").agg(
        F.count_if(admitted).alias(ADMISSION_COUNTS[0]), F.count_if(~admitted).alias(ADMISSION_COUNTS[1]))


def lag_exposure_contrast(lookback: DataFrame, locations: DataFrame | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Number and mean of matched look-back values per pollutant and offset,
    for admitted and for other visits. A mean over no rows is null.

    Without ``locations`` and ``labels`` the look-back rows hold their
    ``admission_counts`` already, which spares joining them."""
    rows = lookback.where("matched")
    if locations is not None:
        rows = rows.join(admission_counts(locations, labels), "location_id")
    mean = lambda n: F.sum(F.col("value") * F.col(n)) / F.nullif(F.sum(n), F.lit(0))
    admitted, other = ADMISSION_COUNTS
    return rows.groupBy("pollutant", "offset").agg(F.sum(admitted).alias("n_admitted"), mean(admitted).alias("mean_admitted"),
                                                   F.sum(other).alias("n_other"), mean(other).alias("mean_other"))


def exposure_wide(exposures: DataFrame, pollutants=PLOTTED_POLLUTANTS) -> DataFrame:
    """One row per location holding exactly one exposure of each pollutant.

    A single grouped aggregate with conditional columns replaces a six-way
    self join.
    """
    aggs = []
    for p in pollutants:
        aggs.append(F.count_if(F.col("pollutant") == p).alias(f"_n_{p}"))
        aggs.append(F.max(F.when(F.col("pollutant") == p, F.col("value"))).alias(p))
    aggs.append(F.max(F.when(F.col("pollutant") == pollutants[0], F.col("visit_day"))).alias("exposure_day"))
    wide = exposures.groupBy("location_id").agg(*aggs)
    complete = F.lit(True)
    for p in pollutants:
        complete = complete & (F.col(f"_n_{p}") == 1)
    return wide.where(complete).select("location_id", "exposure_day", *pollutants)


def admission_training_table(wide: DataFrame, locations: DataFrame, visits: DataFrame,
                             pollutants=PLOTTED_POLLUTANTS) -> DataFrame:
    """Exposures with the visit's labels: admission, severity and seasons."""
    loc = locations.select("location_id", "visit_id")
    vis = visits.select("visit_id", "diagnosis_text", "diagnosis_code", "bed", "visit_date",
                        "discharge_date")
    joined = wide.join(loc, "location_id").join(vis, "visit_id")
    visit_day = day_first_date(F.col("visit_date"))
    admitted, severity, diag = severity_columns(F.col("bed"), F.col("diagnosis_code"))
    flags = season_flags(visit_day)
    return joined.select(
        "location_id", *pollutants, "diagnosis_text", "exposure_day", visit_day.alias("visit_day"),
        "bed", day_first_date(F.col("discharge_date")).alias("discharge_day"),
        admitted.alias("admitted"), severity.alias("severity"), diag.alias("diagnosis_severity"),
        *[c.alias(n) for n, c in flags.items()])


# Reference SQL (DuckDB).

TRUSTED_LOCATIONS_SQL = """
SELECT location_id, visit_id, x, y, accuracy FROM visit_locations
WHERE accuracy >= 8 AND lower(strip_accents(trim(country))) = 'brazil'
  AND lower(strip_accents(trim(county))) IN ('sao paulo', 'regiao metropolitana de sao paulo')
"""


def exposure_candidates_sql(daily_mean_sql: str, day_sql: str) -> str:
    return f"""
WITH t AS ({TRUSTED_LOCATIONS_SQL}),
v AS (SELECT visit_id, {day_sql.format('visit_date')} AS visit_day FROM visits),
s AS (SELECT DISTINCT pollutant, day FROM ({daily_mean_sql})
      WHERE mean IS NOT NULL AND pollutant IN ('MP10', 'NO', 'NO2', 'O3', 'TEMP', 'UR'))
SELECT t.location_id, t.visit_id, v.visit_day, s.pollutant, t.x, t.y
FROM t JOIN v ON t.visit_id = v.visit_id JOIN s ON s.day = v.visit_day
"""


def visit_exposure_sql(candidates_sql: str, cell_sql: str, surface_sql: str) -> str:
    return f"""
WITH c AS ({candidates_sql}), lc AS ({cell_sql}), srf AS ({surface_sql})
SELECT c.location_id, c.pollutant, c.visit_day, coalesce(srf.value, 0.0) AS value,
       srf.value IS NOT NULL AS matched
FROM c LEFT JOIN lc ON lc.location_id = c.location_id
LEFT JOIN srf ON srf.pollutant = c.pollutant AND srf.day = c.visit_day AND srf.cell_id = lc.cell_id
"""


def exposure_wide_sql(exposure_sql: str) -> str:
    cols = ", ".join(f"max(value) FILTER (WHERE pollutant = '{p}') AS {p}" for p in PLOTTED_POLLUTANTS)
    having = " AND ".join(f"count(*) FILTER (WHERE pollutant = '{p}') = 1" for p in PLOTTED_POLLUTANTS)
    return f"""
SELECT location_id, max(visit_day) FILTER (WHERE pollutant = 'MP10') AS exposure_day, {cols}
FROM ({exposure_sql}) GROUP BY location_id HAVING {having}
"""


EXPOSURE_CANDIDATES_SQL = exposure_candidates_sql(STATION_DAILY_MEAN_SQL, DAY_SQL)
VISIT_EXPOSURE_SQL = visit_exposure_sql(EXPOSURE_CANDIDATES_SQL, LOCATION_GRID_CELL_SQL, IDW_SURFACE_SQL)
EXPOSURE_WIDE_SQL = exposure_wide_sql(VISIT_EXPOSURE_SQL)

OLDEST_EXPOSURE_CANDIDATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY visit_day, visit_id, pollutant, location_id) AS INTEGER) AS rank,
       location_id, visit_id, visit_day, pollutant
FROM ({EXPOSURE_CANDIDATES_SQL}) QUALIFY rank <= 100000
"""

LOOKBACK_EXPOSURE_SQL = f"""
WITH t AS ({TRUSTED_LOCATIONS_SQL}), lb AS ({LOOKBACK_DAYS_SQL}),
s AS (SELECT DISTINCT pollutant, day FROM ({STATION_DAILY_MEAN_SQL})
      WHERE mean IS NOT NULL AND pollutant IN ('MP10', 'NO', 'NO2', 'O3', 'TEMP', 'UR')),
lc AS ({LOCATION_GRID_CELL_SQL}), srf AS ({IDW_SURFACE_SQL})
SELECT t.location_id, s.pollutant, CAST(lb."offset" AS INTEGER) AS "offset", lb.day,
       coalesce(srf.value, 0.0) AS value, srf.value IS NOT NULL AS matched
FROM t JOIN lb ON lb.visit_id = t.visit_id JOIN s ON s.day = lb.day
LEFT JOIN lc ON lc.location_id = t.location_id
LEFT JOIN srf ON srf.pollutant = s.pollutant AND srf.day = lb.day AND srf.cell_id = lc.cell_id
"""

_SEVERITY = "CASE WHEN v.bed IS NULL THEN 'LEVE' WHEN upper(v.bed) LIKE '%UTI%' THEN 'GRAVE' ELSE 'MODERADO' END"
_MD = "(month({0}) * 100 + day({0}))"

ADMISSION_TRAINING_TABLE_SQL = f"""
WITH w AS ({EXPOSURE_WIDE_SQL}),
j AS (SELECT w.*, v.diagnosis_text, v.diagnosis_code, v.bed,
             {DAY_SQL.format('v.visit_date')} AS visit_day, {DAY_SQL.format('v.discharge_date')} AS discharge_day
      FROM w JOIN visit_locations l ON l.location_id = w.location_id JOIN visits v ON v.visit_id = l.visit_id)
SELECT location_id, MP10, "NO", NO2, O3, TEMP, UR, diagnosis_text, exposure_day, visit_day, bed, discharge_day,
       CASE WHEN bed IS NULL THEN 0 ELSE 1 END AS admitted,
       {_SEVERITY.replace('v.', '')} AS severity,
       diagnosis_code || '_' || {_SEVERITY.replace('v.', '')} AS diagnosis_severity,
       CASE WHEN {_MD.format('visit_day')} BETWEEN 320 AND 620 THEN 1 ELSE 0 END AS autumn,
       CASE WHEN {_MD.format('visit_day')} BETWEEN 621 AND 922 THEN 1 ELSE 0 END AS winter,
       CASE WHEN {_MD.format('visit_day')} BETWEEN 923 AND 1220 THEN 1 ELSE 0 END AS spring,
       CASE WHEN {_MD.format('visit_day')} >= 1221 OR {_MD.format('visit_day')} <= 319 THEN 1 ELSE 0 END AS summer
FROM j
"""

_FEATURES = ("MP10", "NO", "NO2", "O3", "TEMP", "UR", "autumn", "winter", "spring", "summer")

STANDARDIZE_FEATURES_SQL = f"""
WITH t AS ({ADMISSION_TRAINING_TABLE_SQL}),
st AS (SELECT {", ".join(f'avg("{f}") AS m_{f}, stddev_pop("{f}") AS s_{f}' for f in _FEATURES)}
       FROM t WHERE visit_day BETWEEN DATE '2022-01-01' AND DATE '2022-10-30')
SELECT location_id, {", ".join(f'("{f}" - m_{f}) / CASE WHEN s_{f} IS NULL OR s_{f} = 0 THEN 1 ELSE s_{f} END AS "{f}"' for f in _FEATURES)}
FROM t, st
"""
