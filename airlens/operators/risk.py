"""How pollution moves the odds of a hospital visit: a time-stratified case-crossover study.

Every visit day is compared with the other days of its month at the same
place, so weekday-free traits of people and places cancel out. The odds come
from a conditional logistic model with one coefficient for each pollutant.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.interpolation import idw_at
from airlens.operators.readings import PLOTTED_POLLUTANTS
from airlens.session import cut_lineage


def month_exposures(places: DataFrame, samples: DataFrame, pollutants=PLOTTED_POLLUTANTS) -> DataFrame:
    """Values of each pollutant on all days of the months with a visit, per place.

    ``places`` has cell_id, cx, cy and visit_day, one row per visit. Returns
    pollutant, cell_id, month, ``days`` (day and value, 31 at most) and
    ``cases`` (visit day and its number of visits)."""
    visits = places.groupBy("cell_id", "cx", "cy", "visit_day").agg(F.count("*").alias("n"))\
        .groupBy("cell_id", "cx", "cy", F.trunc("visit_day", "month").alias("month"))\
        .agg(F.collect_list(F.struct("visit_day", "n")).alias("cases"))
    days = visits.select("cell_id", "cx", "cy", F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
    targets = days.select("*", F.explode(F.array(*map(F.lit, pollutants))).alias("pollutant"))
    values = idw_at(targets, samples).groupBy("pollutant", "cell_id", F.trunc("day", "month").alias("month"))\
        .agg(F.sort_array(F.collect_list(F.struct("day", "value"))).alias("days"))
    return values.join(visits.select("cell_id", "month", "cases"), ["cell_id", "month"])


def _moments(values: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Weighted mean and variance of each array, its values weighted by e^(b·value)."""
    sizes = values.map(len).to_numpy()
    starts = np.cumsum(sizes) - sizes
    x, b = np.concatenate(values.to_list()), np.repeat(b.to_numpy(), sizes)
    each = lambda of, items: np.repeat(of.reduceat(items, starts), sizes)
    weight = np.exp(b * x - each(np.maximum, b * x))
    weight /= each(np.add, weight)
    mean = each(np.add, weight * x)
    return pd.DataFrame({"mean": mean[starts], "variance": np.add.reduceat(weight * (x - mean) ** 2, starts)})


def case_crossover(exposures: DataFrame, step: float = 10.0, tolerance: float = 1e-10, max_steps: int = 200) -> DataFrame:
    """Odds ratio of a visit for ``step`` units more of each pollutant, with its standard error.

    ``exposures`` comes from ``month_exposures``. A visit counts if its day and
    another one of the month have a value. Both figures are null if the
    likelihood has no single finite maximum. Spark sums the slope and the
    curvature of the likelihood over all months and places; the driver sees two
    numbers for each pollutant and step. Where Newton's step leaves the range
    known to hold the maximum, that range is halved instead."""
    cases = exposures.where(F.size("days") > 1).select("pollutant", F.transform("days", lambda d: d["value"]).alias("values"), "days", F.explode("cases").alias("case"))
    place = F.array_position(F.transform("days", lambda d: d["day"]), F.col("case.visit_day"))
    cases = cases.select("pollutant", "values", F.col("case.n").alias("n"), F.get("values", (place - 1).cast("int")).alias("x")).where("x IS NOT NULL")
    sets = cut_lineage(cases.groupBy("pollutant", "values").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("x")).alias("total"),
                       F.sum(F.col("n") * (F.array_max("values") - F.col("x"))).alias("below"), F.sum(F.col("n") * (F.col("x") - F.array_min("values"))).alias("above")))
    summary = sets.groupBy("pollutant").agg(F.sum("n").alias("n"), F.sum("below").alias("below"), F.sum("above").alias("above")).collect()
    # Current coefficient of each pollutant and the range that holds the best one.
    open_ = {row["pollutant"]: (0.0, -math.inf, math.inf) for row in summary if row["below"] > 0 and row["above"] > 0}
    fitted = {}
    moments = F.pandas_udf(_moments, "mean double, variance double")
    for _ in range(max_steps):
        if not open_:
            break
        b = F.element_at(F.create_map(*[F.lit(part) for name, (at, _, _) in open_.items() for part in (name, at)]), F.col("pollutant"))
        parts = sets.where(F.col("pollutant").isin(*open_)).withColumn("b", b).select("pollutant", "n", "total", moments("values", "b").alias("m"))
        for row in parts.groupBy("pollutant").agg(F.sum(F.col("total") - F.col("n") * F.col("m.mean")).alias("slope"),
                                                  F.sum(F.col("n") * F.col("m.variance")).alias("information")).collect():
            name, slope, information = row
            at, low, high = open_[name]
            low, high = (at, high) if slope > 0 else (low, at)
            new = at + slope / information if information > 0 else math.nan
            if abs(new - at) <= tolerance:
                fitted[name] = (math.exp(step * at), step / math.sqrt(information))
                del open_[name]
                continue
            if not low < new < high:
                new = (low + high) / 2 if math.isfinite(low + high) else at + math.copysign(max(1.0, abs(at)), slope)
            open_[name] = (new, low, high)
    return exposures.sparkSession.createDataFrame([(row["pollutant"], row["n"], *fitted.get(row["pollutant"], (None, None))) for row in summary],
                                                  "pollutant string, n_sets bigint, odds_ratio double, std_error double")
