"""Forecasts and visit risks against plain versions."""

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from airlens.operators import risk
from airlens.operators import visits as vs
from airlens.plans import study


def _exposures(spark, sets):
    """Made-up exposures: (pollutant, values of the month's first days, {day: visits})."""
    day = lambda i: dt.date(2022, 1, 1 + i)
    rows = [(p, i, [(day(d), float(x)) for d, x in enumerate(values) if x is not None], [(day(d), n) for d, n in cases.items()])
            for i, (p, values, cases) in enumerate(sets)]
    return spark.createDataFrame(rows, "pollutant string, cell_id long, days array<struct<day:date,value:double>>, cases array<struct<visit_day:date,n:long>>")


def test_case_crossover(spark):
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(300):
        x = rng.normal(50, 20, 20)
        odds = np.exp(0.03 * x)
        sets.append(("NO", x, {int(rng.choice(20, p=odds / odds.sum())): int(rng.integers(1, 4))}))
    best, b = None, 0.0
    for _ in range(50):
        slope = information = 0.0
        for _, x, cases in sets:
            w = np.exp(b * (x - x.max()))
            mean = (w * x).sum() / w.sum()
            for day, n in cases.items():
                slope, information = slope + n * (x[day] - mean), information + n * (w * (x - mean) ** 2).sum() / w.sum()
        b += slope / information
    plain = [("O3", [1, 1, 1], {0: 2}), ("UR", [1, 2, 3], {2: 5}), ("MP10", [4, None, None], {0: 1}), ("TEMP", [1, 2, None], {0: 1, 2: 1}), ("TEMP", [1, 2], {1: 1})]
    found = {r["pollutant"]: tuple(r)[1:] for r in risk.case_crossover(_exposures(spark, sets + plain)).collect()}
    assert found["NO"] == pytest.approx((sum(n for _, _, c in sets for n in c.values()), math.exp(10 * b), 10 / math.sqrt(information)), rel=1e-6)
    # All days alike, or every visit on the worst day: no single best value. A set of one day doesn't count.
    assert found["O3"] == (2, None, None) and found["UR"] == (5, None, None) and "MP10" not in found
    assert found["TEMP"] == pytest.approx((2, 1.0, 10 / math.sqrt(0.5)))
    moved = [(p, [None if v is None else v + 1000 for v in x], c) for p, x, c in sets]
    again = risk.case_crossover(_exposures(spark, moved)).first()
    assert tuple(again)[1:] == pytest.approx(found["NO"], rel=1e-6)


def test_sets_are_visits_with_another_mapped_day_in_their_month(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    month = lambda day: (day.year, day.month)
    exposed = study.visit_exposure(spark, folder).where("matched").select("pollutant", "visit_day").collect()
    mapped = Counter((p, month(day)) for p, day in {(r["pollutant"], r["visit_day"]) for r in study.daily_scale(spark, folder)
                                                    .select("pollutant", F.col("day").alias("visit_day")).collect()})
    expected = Counter(p for p, day in exposed if mapped[p, month(day)] > 1)
    assert {r["pollutant"]: r["n_sets"] for r in study.visit_risk_case_crossover(spark, folder).collect()} == expected


def test_forecast(spark, data_root):
    series = study.diagnosis_daily_series(spark, os.path.join(data_root, "sf0.01"))
    found = vs.diagnosis_forecast(series).toPandas()
    daily = series.toPandas()
    last = daily["day"].max() - dt.timedelta(days=1)
    assert set(found["day"]) == {last + dt.timedelta(days=k) for k in range(1, 31)}
    assert len(found) == daily["diagnosis"].nunique() * 60 and (found["forecast"] >= 0).all()
    errors = found.drop_duplicates(["diagnosis", "kind"])
    assert errors["holdout_mae"].mean() <= 1.02 * errors["baseline_mae"].mean() + 0.1
    total = {day: n for day, n in zip(*[daily[daily["diagnosis"] == "TODOS"][c] for c in ("day", "visits")])}
    count = lambda ago: total.get(last - dt.timedelta(days=ago), 0)
    mean = sum(map(count, range(30, 120))) / 90
    row = errors[(errors["diagnosis"] == "TODOS") & (errors["kind"] == "ATENDIMENTO")].iloc[0]
    assert row["baseline_mae"] == pytest.approx(sum(abs(count(ago) - mean) for ago in range(30)) / 30)
    assert vs.diagnosis_forecast(series.limit(0)).isEmpty()
