"""Spatial interpolation of station daily means.

Each (pollutant, day) surface has one sample per station, so its samples are
gathered into small arrays (bounded by the size of the station network, not
by the number of readings). The weight of a station at a cell is the same on
all days, so the surfaces of a month are matrix products of its samples and
one table of weights. Whole surfaces meet the grid through an equi-join on a
grid tile number, which spreads the surface × cell output over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.operators.geometry import SQUARE_GRID_SQL
from airlens.operators.readings import STATION_DAILY_MEAN_SQL

SAMPLE_FIELDS = ("station_code", "x", "y", "z")


def surface_samples(daily_means: DataFrame) -> DataFrame:
    """One row per (pollutant, day) with at least one non-null mean, holding
    the array ``samples`` of struct(station_code, x, y, z)."""
    rows = daily_means.where(F.col("mean").isNotNull())
    return rows.groupBy("pollutant", "day").agg(
        F.collect_list(F.struct("station_code", "x", "y", F.col("mean").alias("z"))).alias("samples"))


def idw_value(samples: Column, px: Column, py: Column, power: float = 3.0,
              exclude_code: Column | None = None) -> Column:
    """Inverse-distance weighted value at (px, py): Σ z/dᵖ ÷ Σ 1/dᵖ.

    When the point coincides with one or more samples, their mean is the
    value. ``exclude_code`` leaves one station out (cross-validation).
    Null when no sample is left.
    """
    if exclude_code is not None:
        samples = F.filter(samples, lambda s: s["station_code"] != exclude_code)
    zero = F.lit(0.0)
    init = F.struct(zero.alias("w"), zero.alias("wz"), F.lit(0).alias("n0"), zero.alias("z0"))

    def step(acc, s):
        d2 = (s["x"] - px) * (s["x"] - px) + (s["y"] - py) * (s["y"] - py)
        w = F.when(d2 > 0, F.pow(d2, -power / 2.0)).otherwise(0.0)
        return F.struct((acc["w"] + w).alias("w"), (acc["wz"] + w * s["z"]).alias("wz"),
                        (acc["n0"] + F.when(d2 == 0, 1).otherwise(0)).alias("n0"),
                        (acc["z0"] + F.when(d2 == 0, s["z"]).otherwise(0.0)).alias("z0"))

    def finish(acc):
        return F.when(acc["n0"] > 0, acc["z0"] / acc["n0"])\
            .when(acc["w"] > 0, acc["wz"] / acc["w"])

    return F.aggregate(samples, init, step, finish)


def nearest(samples: Column, px: Column, py: Column, k: int) -> Column:
    """The k samples nearest to (px, py); distance ties go to the smaller
    station_code."""
    keyed = F.transform(samples, lambda s: F.struct(
        ((s["x"] - px) * (s["x"] - px) + (s["y"] - py) * (s["y"] - py)).alias("d2"),
        s["station_code"].alias("station_code"), s["x"].alias("x"), s["y"].alias("y"),
        s["z"].alias("z")))
    return F.slice(F.array_sort(keyed), 1, k)


def surface_cells(surfaces: DataFrame, grid: DataFrame, n_tiles: int) -> DataFrame:
    """Every (surface row, cell) pair, produced by an equi-join on a tile
    number.

    Each surface row is copied once per tile and the copies are spread over
    an explicit number of partitions (explicit counts are not coalesced by
    adaptive execution), so the work runs in many tasks even though the
    surface table itself is tiny. The grid is broadcast: its size is fixed by
    the boundary's box and the cell size, not by the data.
    """
    spark = surfaces.sparkSession
    tasks = max(n_tiles, spark.sparkContext.defaultParallelism * 2)
    tiled = grid.select("cell_id", "cx", "cy",
                        F.pmod(F.xxhash64("cell_id"), F.lit(n_tiles)).cast("int").alias("_tile"))
    spread = surfaces.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("_tile"))
    spread = spread.repartition(tasks, "_tile", "pollutant", "day")
    return spread.join(F.broadcast(tiled), "_tile")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` for work that is long for few bytes: an explicit
    number of partitions is not coalesced by adaptive execution."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism * 4, *keys)


def idw_samples(daily_means: DataFrame) -> DataFrame:
    """Sample rows of every surface: (pollutant, day, station_code, x, y, z)
    for station means that are not null."""
    return daily_means.where(F.col("mean").isNotNull()).select(
        "pollutant", "day", "station_code", "x", "y", F.col("mean").alias("z"))


def grid_tiles(surfaces: DataFrame, grid: DataFrame, n_tiles: int) -> DataFrame:
    """Every row of ``surfaces`` beside every tile of the grid, whose cells are
    the arrays ``cell_id``, ``cx`` and ``cy``. The rows are spread as in
    ``surface_cells``, but copied per tile, not per cell."""
    tiles = grid.groupBy(F.pmod(F.xxhash64("cell_id"), F.lit(n_tiles)).cast("int").alias("_tile"))\
        .agg(F.collect_list(F.struct("cell_id", "cx", "cy")).alias("_c"))\
        .select("_tile", F.col("_c.cell_id").alias("cell_id"), F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))
    copies = surfaces.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("_tile"))
    return spread(copies).join(F.broadcast(tiles), "_tile").drop("_tile")


def _by_cell(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per cell from rows holding the arrays ``cell_id`` and ``value``."""
    return rows.select("pollutant", "day", *columns, F.explode(F.arrays_zip("cell_id", "value")).alias("_v"))\
        .select("pollutant", "day", "_v.cell_id", "_v.value", *columns)


def _idw_matrix(day: np.ndarray, x: np.ndarray, y: np.ndarray, z: np.ndarray, cx: np.ndarray, cy: np.ndarray,
                power: float, block: int = 2_000_000) -> np.ndarray:
    """Inverse-distance values, days × points, from samples whose ``day`` is a
    number from 0. Where a point sits on stations, the mean of their samples."""
    places, place = np.unique(x + 1j * y, return_inverse=True)
    n, total = np.zeros((2, day.max() + 1, len(places)))
    np.add.at(n, (day, place), 1.0)
    np.add.at(total, (day, place), z)
    out = np.empty((len(n), len(cx)))
    step = max(1, block // len(places))
    for at in range(0, len(cx), step):
        part = slice(at, at + step)
        d2 = (places.real[:, None] - cx[part]) ** 2 + (places.imag[:, None] - cy[part]) ** 2
        here = d2 == 0
        weight = np.where(here, 0.0, np.where(here, 1.0, d2) ** (-power / 2.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            out[:, part] = (total @ weight) / (n @ weight)
            if here.any():
                n0 = n @ here
                out[:, part] = np.where(n0 > 0, (total @ here) / n0, out[:, part])
    return out


def idw_surface(samples: DataFrame, grid: DataFrame, power: float = 3.0,
                n_tiles: int = 8) -> DataFrame:
    """Inverse-distance value of every surface at every grid cell centre.

    The samples of a pollutant and month meet each tile of the grid in one
    row, which gives the values of all its days there. Days without samples
    give no rows."""
    months = samples.groupBy("pollutant", F.trunc("day", "month").alias("_month")).agg(
        F.collect_list(F.struct("day", "x", "y", "z")).alias("s"))
    tiles = grid_tiles(months.select("pollutant", "s.day", "s.x", "s.y", "s.z"), grid, n_tiles)

    def values(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                day, days = pd.factorize(np.asarray(row.day, dtype=object), use_na_sentinel=False)
                found = _idw_matrix(day, row.x, row.y, row.z, row.cx, row.cy, power)
                yield pd.DataFrame({"pollutant": row.pollutant, "day": days, "cell_id": [row.cell_id] * len(days), "value": list(found)})

    return _by_cell(tiles.mapInPandas(values, "pollutant string, day date, cell_id array<long>, value array<double>"))


def idw_at(targets: DataFrame, samples: DataFrame, power: float = 3.0) -> DataFrame:
    """Inverse-distance value at given targets (pollutant, day, cell_id, cx,
    cy), one row per target whose surface has samples.

    Targets and samples meet by pollutant and month: at most the grid's cells
    on 31 days, and the station network's means of those days."""
    by_month = lambda rows, *columns: rows.where("day IS NOT NULL").select(F.col("pollutant").alias("pollutant"), F.trunc("day", "month").alias("_month"), F.unix_date("day").alias("day"), *columns)
    grouped = lambda rows: spread(rows, "pollutant", "_month").groupBy("pollutant", "_month")

    def values(wanted: pa.Table, known: pa.Table) -> pa.Table:
        column = lambda table, name: table[name].to_numpy()
        days, day = np.unique(column(known, "day"), return_inverse=True)
        at = np.searchsorted(days, column(wanted, "day"))
        has = days[np.minimum(at, len(days) - 1)] == column(wanted, "day") if len(days) else np.zeros(len(at), dtype=bool)
        cells, first, cell = np.unique(column(wanted, "cell_id")[has], return_index=True, return_inverse=True)
        if not len(cells):
            return pa.table({"pollutant": pa.array([], pa.string()), "day": pa.array([], pa.int32()), "cell_id": pa.array([], pa.int64()), "value": pa.array([], pa.float64())})
        found = _idw_matrix(day, *(column(known, name) for name in ("x", "y", "z")), *(column(wanted, name)[has][first] for name in ("cx", "cy")), power)
        at, cell = np.divmod(np.unique(at[has] * len(cells) + cell), len(cells))
        return pa.table({"pollutant": pa.repeat(wanted["pollutant"][0], len(at)), "day": days[at], "cell_id": cells[cell], "value": found[at, cell]})

    found = grouped(by_month(targets, "cell_id", "cx", "cy")).cogroup(grouped(by_month(samples, "x", "y", "z")))\
        .applyInArrow(values, "pollutant string, day int, cell_id long, value double")
    return found.select("pollutant", F.date_from_unix_date("day").alias("day"), "cell_id", "value")


def idw_nearest_k(surfaces: DataFrame, grid: DataFrame, k: int = 4, power: float = 3.0,
                  n_tiles: int = 64) -> DataFrame:
    """As ``idw_surface`` over only the k samples nearest to each centre."""
    cells = surface_cells(surfaces, grid, n_tiles)
    near = nearest(F.col("samples"), F.col("cx"), F.col("cy"), k)
    return cells.select("pollutant", "day", "cell_id",
                        idw_value(near, F.col("cx"), F.col("cy"), power).alias("value"))


def idw_cross_validation(surfaces: DataFrame, power: float = 3.0) -> DataFrame:
    """Leave-one-out prediction at each station from the other samples."""
    per_station = surfaces.select("pollutant", "day", "samples", F.explode("samples").alias("s"))
    predicted = idw_value(F.col("samples"), F.col("s.x"), F.col("s.y"), power,
                          exclude_code=F.col("s.station_code"))
    out = per_station.select("pollutant", "day", F.col("s.station_code").alias("station_code"),
                             F.col("s.z").alias("observed"), predicted.alias("predicted"))
    return out.withColumn("residual", F.col("observed") - F.col("predicted"))


def idw_fit_metrics(cv: DataFrame) -> DataFrame:
    """RMSE and 1 − var(residual)/var(observed) per surface (sample variances)."""
    rows = cv.where(F.col("residual").isNotNull())
    agg = rows.groupBy("pollutant", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        F.var_samp("residual").alias("_vr"), F.var_samp("observed").alias("_vo"))
    explained = F.when((F.col("n") >= 2) & (F.col("_vo") != 0), 1 - F.col("_vr") / F.col("_vo"))
    return agg.select("pollutant", "day", "n", "rmse", explained.alias("explained"))


def semivariogram(surfaces: DataFrame, lag: float = 5000.0, azimuth: float | None = None,
                  tolerance: float = 22.5) -> DataFrame:
    """Half the mean squared difference of sample pairs per distance bin.

    Each sample folds its partners with a larger station code into one
    (bin → count, sum of squares) entry per bin, so a surface emits at most
    samples × bins rows rather than one row per pair.
    """
    per = surfaces.select("pollutant", "day", "samples", F.explode("samples").alias("a"))

    def pair(b):
        dx, dy = b["x"] - F.col("a.x"), b["y"] - F.col("a.y")
        d = F.sqrt(dx * dx + dy * dy)
        deg = F.degrees(F.atan2(dx, dy))
        folded = F.when(deg < 0, deg + 180.0).when(deg >= 180.0, deg - 180.0).otherwise(deg)
        return F.struct(F.ceil(d / lag).cast("int").alias("bin"), d.alias("d"),
                        folded.alias("dir"),
                        ((b["z"] - F.col("a.z")) * (b["z"] - F.col("a.z"))).alias("sq"))

    partners = F.transform(F.filter("samples", lambda b: b["station_code"] > F.col("a.station_code")), pair)
    def keep(p):
        if azimuth is None:
            return p["d"] > 0
        diff = F.abs(p["dir"] - F.lit(azimuth % 180.0))
        return (p["d"] > 0) & (F.least(diff, 180.0 - diff) <= tolerance)
    pairs = per.select("pollutant", "day", F.filter(partners, keep).alias("p"))
    bins = pairs.select("pollutant", "day", "p", F.explode(F.array_distinct(
        F.transform("p", lambda q: q["bin"]))).alias("bin"))
    sums = bins.select("pollutant", "day", "bin", F.aggregate(
        F.filter("p", lambda q: q["bin"] == F.col("bin")),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("s")),
        lambda acc, q: F.struct((acc["n"] + 1).alias("n"), (acc["s"] + q["sq"]).alias("s"))).alias("t"))
    out = sums.groupBy("pollutant", "day", "bin").agg(
        F.sum("t.n").alias("n_pairs"), F.sum("t.s").alias("_s"))
    return out.select("pollutant", "day", "bin", "n_pairs",
                      (F.col("_s") / F.col("n_pairs") / 2).alias("gamma"))


# Reference SQL (DuckDB), built on the station daily mean and grid SQL: every
# station sample is paired with every cell (brute force), which states the
# result without the tiled join.

def idw_surface_sql(daily_mean_sql: str, grid_sql: str, power: float = 3.0) -> str:
    return f"""
WITH s AS (SELECT pollutant, day, x, y, mean AS z FROM ({daily_mean_sql}) WHERE mean IS NOT NULL),
g AS ({grid_sql}),
d AS (SELECT s.pollutant, s.day, g.cell_id, s.z, (s.x - g.cx) * (s.x - g.cx) + (s.y - g.cy) * (s.y - g.cy) AS d2
      FROM s CROSS JOIN g)
SELECT pollutant, day, cell_id,
       CASE WHEN count(*) FILTER (WHERE d2 = 0) > 0 THEN avg(z) FILTER (WHERE d2 = 0)
            ELSE sum(z * pow(d2, -{power / 2.0})) / sum(pow(d2, -{power / 2.0})) END AS value
FROM d GROUP BY ALL
"""


IDW_SURFACE_SQL = idw_surface_sql(STATION_DAILY_MEAN_SQL, SQUARE_GRID_SQL)


# Fitted surfaces: ordinary kriging and thin-plate splines ---------------------------
#
# Each surface has one sample per station, so its linear system is small
# (stations + 3 unknowns at most). It is solved once per surface inside
# ``applyInPandas`` (one group = one surface's samples), returning the
# coefficients of a kernel expansion. Grid values are then summed from those
# coefficients with the same tiles of the grid as the inverse-distance surface.

COEFF_SCHEMA = ("pollutant string, day date, terms array<struct<x:double,y:double,c:double>>, "
                "a0 double, ax double, ay double, sill double, fit_param double")


def coincident_means(daily_means: DataFrame) -> DataFrame:
    """One sample per (pollutant, day, x, y): coincident stations averaged."""
    rows = daily_means.where(F.col("mean").isNotNull())
    return rows.groupBy("pollutant", "day", "x", "y").agg(F.avg("mean").alias("z"))


def spherical(h: np.ndarray, nugget: float, sill: float, rng: float) -> np.ndarray:
    """Spherical variogram: 0 at h = 0, nugget + (sill − nugget)(1.5 h/a −
    0.5 (h/a)³) below the range a, sill beyond."""
    r = np.minimum(h / rng, 1.0)
    return np.where(h == 0, 0.0, nugget + (sill - nugget) * (1.5 * r - 0.5 * r ** 3))


def kernel_surface(surfaces: DataFrame, grid: DataFrame, n_tiles: int, kernel, trend=lambda row, cx, cy: row.a0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Σ cᵢ k(|p − xᵢ|) + trend at every grid cell centre p, for surfaces with the
    arrays x, y and c. ``kernel(row, distances)`` and ``trend(row, cx, cy)`` get
    the surface's row; ``keep`` names columns to return."""
    def values(frames):
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                total = np.zeros(len(row.cx))
                step = max(1, 2_000_000 // len(row.cx))
                for at in range(0, len(row.x), step):
                    part = slice(at, at + step)
                    total += row.c[part] @ kernel(row, np.hypot(row.x[part, None] - row.cx, row.y[part, None] - row.cy))
                found.append(total + trend(row, row.cx, row.cy))
            yield frame[["pollutant", "day", "cell_id", *keep]].assign(value=found)

    tiles = grid_tiles(surfaces, grid, n_tiles)
    kept = "".join(f", {name} {dict(tiles.dtypes)[name]}" for name in keep)
    return _by_cell(tiles.mapInPandas(values, f"pollutant string, day date, cell_id array<long>{kept}, value array<double>"), *keep)


def _term_arrays(coeffs: DataFrame) -> DataFrame:
    return coeffs.select("*", "terms.x", "terms.y", "terms.c").drop("terms")


def kriging_coefficients(samples: DataFrame, sill: float | None = None, rng: float = 20_000.0,
                         nugget: float = 0.0) -> DataFrame:
    """Dual ordinary-kriging coefficients per surface: value(p) =
    Σ cᵢ γ(|p − xᵢ|) + a0, from [Γ 1; 1ᵀ 0][c; a0] = [z; 0]. Without a
    ``sill`` each surface uses its samples' variance (1 when that is 0).
    Groups with fewer than 2 samples or a singular system give no row."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        if n < 2:
            return pd.DataFrame(columns=["pollutant", "day", "terms", "a0", "ax", "ay", "sill", "fit_param"])
        x, y, z = (pdf[c].to_numpy(dtype=float) for c in ("x", "y", "z"))
        s = sill if sill is not None else float(np.var(z, ddof=1))
        if not s > 0:
            s = 1.0
        d = np.hypot(x[:, None] - x[None, :], y[:, None] - y[None, :])
        a = np.ones((n + 1, n + 1))
        # In units of the sill, so that its size doesn't decide what counts as singular.
        a[:n, :n] = spherical(d, nugget, s, rng) / s
        a[n, n] = 0.0
        rhs = np.concatenate([z, [0.0]])
        if np.linalg.matrix_rank(a) <= n:
            return pd.DataFrame(columns=["pollutant", "day", "terms", "a0", "ax", "ay", "sill", "fit_param"])
        sol = np.linalg.solve(a, rhs)
        terms = [{"x": float(xi), "y": float(yi), "c": float(ci)} for xi, yi, ci in zip(x, y, sol[:n] / s)]
        return pd.DataFrame({"pollutant": [pdf["pollutant"].iloc[0]], "day": [pdf["day"].iloc[0]],
                             "terms": [terms], "a0": [float(sol[n])], "ax": [0.0], "ay": [0.0],
                             "sill": [s], "fit_param": [rng]})

    return spread(samples, "pollutant", "day").groupBy("pollutant", "day").applyInPandas(solve, COEFF_SCHEMA)


def _tps_kernel(r):
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(r > 0, r * r * np.log(r), 0.0)


def spline_coefficients(samples: DataFrame, scale: float = 1000.0,
                        lambdas=tuple(10.0 ** k for k in range(-8, 5))) -> DataFrame:
    """Thin-plate spline per surface, value(p) = Σ cᵢ φ(|p − xᵢ|) + a0 +
    ax·x + ay·y with φ(r) = r² log r (coordinates in units of ``scale``).
    The smoothing λ minimises generalised cross-validation,
    GCV(λ) = n‖(I − A)z‖² / tr(I − A)², over the ``lambdas`` grid. Needs
    three samples not on one line; other groups give no row."""
    empty = ["pollutant", "day", "terms", "a0", "ax", "ay", "sill", "fit_param"]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        if n < 3:
            return pd.DataFrame(columns=empty)
        x, y = pdf["x"].to_numpy(float) / scale, pdf["y"].to_numpy(float) / scale
        z = pdf["z"].to_numpy(float)
        t = np.column_stack([np.ones(n), x, y])
        if np.linalg.matrix_rank(t) < 3:
            return pd.DataFrame(columns=empty)
        k = _tps_kernel(np.hypot(x[:, None] - x[None, :], y[:, None] - y[None, :]))
        best = None
        for lam in lambdas:
            a = np.zeros((n + 3, n + 3))
            a[:n, :n] = k + n * lam * np.eye(n)
            a[:n, n:] = t
            a[n:, :n] = t.T
            try:
                inv = np.linalg.inv(a)
            except np.linalg.LinAlgError:
                continue
            # Hat matrix: fitted = [K T] · inv[:, :n] · z
            hat = np.hstack([k, t]) @ inv[:, :n]
            resid = z - hat @ z
            denom = (n - np.trace(hat)) ** 2
            # An interpolating fit (λ = 0) leaves GCV undefined; it is kept
            # only when no smoothing value gives a finite score.
            gcv = n * float(resid @ resid) / denom if denom > 1e-12 else float("inf")
            if best is None or gcv < best[0]:
                sol = inv @ np.concatenate([z, np.zeros(3)])
                best = (gcv, lam, sol)
        if best is None:
            return pd.DataFrame(columns=empty)
        _, lam, sol = best
        terms = [{"x": float(xi), "y": float(yi), "c": float(ci)} for xi, yi, ci in zip(x, y, sol[:n])]
        return pd.DataFrame({"pollutant": [pdf["pollutant"].iloc[0]], "day": [pdf["day"].iloc[0]],
                             "terms": [terms], "a0": [float(sol[n])], "ax": [float(sol[n + 1])],
                             "ay": [float(sol[n + 2])], "sill": [0.0], "fit_param": [lam]})

    return spread(samples, "pollutant", "day").groupBy("pollutant", "day").applyInPandas(solve, COEFF_SCHEMA)


def kriging_surface(coeffs: DataFrame, grid: DataFrame, nugget: float = 0.0, n_tiles: int = 8) -> DataFrame:
    return kernel_surface(_term_arrays(coeffs), grid, n_tiles, lambda row, h: spherical(h, nugget, row.sill, row.fit_param))


def spline_surface(coeffs: DataFrame, grid: DataFrame, scale: float = 1000.0, n_tiles: int = 8) -> DataFrame:
    # The coefficients' coordinates are in units of ``scale``.
    scaled = grid.select("cell_id", (F.col("cx") / scale).alias("cx"), (F.col("cy") / scale).alias("cy"))
    plane = lambda row, cx, cy: row.a0 + row.ax * cx + row.ay * cy
    return kernel_surface(_term_arrays(coeffs), scaled, n_tiles, lambda row, h: _tps_kernel(h), plane, keep=("fit_param",))\
        .withColumnRenamed("fit_param", "smoothing")
