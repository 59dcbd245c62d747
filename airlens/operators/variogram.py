"""Variogram models fitted to every daily surface, and kriging with the best one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.interpolation import kernel_surface

# Share of the sill reached at a distance of u ranges; ties between models go to the first.
MODELS = ("spherical", "exponential", "gaussian")
RANGE_M = (1_000.0, 200_000.0)
_FIT = "pollutant string, day date, model string, n_bins long, nugget double, sill double, range_m double, misfit double, chosen boolean"


def rise(model: str, u: np.ndarray) -> np.ndarray:
    if model == "spherical":
        u = np.minimum(u, 1.0)
        return 1.5 * u - 0.5 * u ** 3
    return 1 - np.exp(-u) if model == "exponential" else 1 - np.exp(-u * u)


def _best_parts(f: np.ndarray, gamma: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nugget, partial sill and misfit of least weighted squares for each row of ``f``, neither below 0."""
    w, wf, wff = n.sum(), f @ n, (f * f) @ n
    wg, wfg = gamma @ n, f @ (gamma * n)
    with np.errstate(divide="ignore", invalid="ignore"):
        c = np.where(w * wff - wf ** 2 > 1e-12 * w * wff, (w * wfg - wf * wg) / (w * wff - wf ** 2), 0.0)
        both = (np.maximum((wg - c * wf) / w, 0), np.maximum(c, 0))
        choices = [both, (np.zeros_like(wf), np.where(wff > 0, np.maximum(wfg / wff, 0), 0)), (np.full_like(wf, wg / w), np.zeros_like(wf))]
    misfits = np.array([((gamma - nugget[:, None] - part[:, None] * f) ** 2) @ n for nugget, part in choices])
    best, rows = misfits.argmin(axis=0), np.arange(len(f))
    nuggets, parts = (np.array([choice[k] for choice in choices])[best, rows] for k in (0, 1))
    return nuggets, parts, misfits[best, rows]


def fit_model(model: str, h: np.ndarray, gamma: np.ndarray, n: np.ndarray) -> tuple[float, float, float, float]:
    """``nugget, sill, range_m, misfit`` of least weighted squares.

    For a given range the other two follow in closed form. The range is searched
    on a logarithmic grid, which is then refined around its best points.
    """
    ranges = np.geomspace(*RANGE_M, 400)
    for _ in range(4):
        nugget, part, misfit = _best_parts(rise(model, h[None, :] / ranges[:, None]), gamma, n)
        best = int(misfit.argmin())
        found = float(nugget[best]), float(nugget[best] + part[best]), float(ranges[best]), float(misfit[best])
        near = np.argsort(misfit, kind="stable")[:6]
        ranges = np.unique(np.concatenate([np.linspace(ranges[max(i - 1, 0)], ranges[min(i + 1, len(ranges) - 1)], 41) for i in near]))
    return found


def fit_variograms(bins: DataFrame, lag: float) -> DataFrame:
    """The three models for each (pollutant, day) of a semivariogram, and which one fits best.

    A bin stands for the distance of its middle and weighs as many times as it
    has pairs. Surfaces without bins give no rows.
    """
    surfaces = bins.groupBy("pollutant", "day").agg(F.array_sort(F.collect_list(F.struct("bin", "n_pairs", "gamma"))).alias("bins")).select(
        "pollutant", "day", "bins.bin", "bins.n_pairs", "bins.gamma")

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for pollutant, day, at, n, gamma in frame.itertuples(index=False):
                h, n, gamma = (np.asarray(at) - 0.5) * lag, np.asarray(n, dtype=float), np.asarray(gamma, dtype=float)
                fits = [fit_model(model, h, gamma, n) for model in MODELS]
                best = min(range(len(MODELS)), key=lambda k: fits[k][3])
                rows += [(pollutant, day, model, len(h), *fits[k], k == best) for k, model in enumerate(MODELS)]
            yield pd.DataFrame(rows, columns=["pollutant", "day", "model", "n_bins", "nugget", "sill", "range_m", "misfit", "chosen"])

    return surfaces.mapInPandas(fit, _FIT)


def fitted_kriging(samples: DataFrame, fits: DataFrame, grid: DataFrame, n_tiles: int = 8) -> DataFrame:
    """Ordinary kriging of every surface at the grid's centres with its chosen model.

    Each surface's system has one unknown per station and one more. Where it has
    no unique solution, as for a field without any variation, the smallest one
    is taken, which gives the mean.
    """
    models = fits.where("chosen").select("pollutant", "day", "model", "nugget", F.greatest(F.col("sill") - F.col("nugget"), F.lit(0.0)).alias("part"), "range_m")
    stations = samples.groupBy("pollutant", "day").agg(F.array_sort(F.collect_list(F.struct("x", "y", "z"))).alias("s")).join(models, ["pollutant", "day"])

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            weights, means = [], []
            for row in frame.itertuples(index=False):
                x, y, z = (np.asarray(v, dtype=float) for v in (row.x, row.y, row.z))
                h = np.hypot(x[:, None] - x, y[:, None] - y)
                scale = row.nugget + row.part or 1.0
                system = np.ones((len(x) + 1, len(x) + 1))
                system[:-1, :-1] = np.where(h > 0, row.nugget + row.part * rise(row.model, h / row.range_m), 0.0) / scale
                system[-1, -1] = 0.0
                found = np.linalg.lstsq(system, np.r_[z, 0.0], rcond=1e-12)[0]
                weights.append(found[:-1] / scale)
                means.append(found[-1])
            yield frame.assign(c=weights, a0=means)

    solved = stations.select("pollutant", "day", "model", "nugget", "part", "range_m", "s.x", "s.y", "s.z").mapInPandas(
        solve, "pollutant string, day date, model string, nugget double, part double, range_m double, x array<double>, y array<double>, z array<double>, c array<double>, a0 double")
    gamma = lambda row, h: np.where(h > 0, row.nugget + row.part * rise(row.model, h / row.range_m), 0.0)
    return kernel_surface(solved.drop("z"), grid, n_tiles, gamma)
