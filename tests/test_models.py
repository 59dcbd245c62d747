"""Admission models checked against NumPy versions and their laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.operators import models as md
from airlens.plans import models as jobs
from airlens.plans import study


@pytest.fixture(scope="module")
def table(spark, data_root):
    return study.admission_training_table(spark, os.path.join(data_root, "sf0.01")).toPandas()


def _window(pdf, lo, hi):
    d = pdf["visit_day"].astype("datetime64[ns]")
    return pdf[(d >= np.datetime64(lo)) & (d <= np.datetime64(hi))]


def test_naive_bayes_matches_numpy(spark, data_root, table):
    feats = list(md.FEATURES)
    train = _window(table, *md.TRAIN_WINDOW)
    score = _window(table, *md.SCORE_WINDOW)
    x = train[feats].to_numpy(float)
    y = train["admitted"].to_numpy(int)
    eps = 1e-9 * x.var(axis=0).max()
    jll = []
    for c in (0, 1):
        xc = x[y == c]
        mean, var = xc.mean(axis=0), xc.var(axis=0) + eps
        xs = score[feats].to_numpy(float)
        jll.append(math.log(len(xc) / len(x)) - 0.5 * np.log(2 * np.pi * var).sum()
                   - ((xs - mean) ** 2 / (2 * var)).sum(axis=1))
    jll = np.array(jll)
    want_pred = (jll[1] > jll[0]).astype(int)
    want_p = np.exp(jll[1] - np.logaddexp(jll[0], jll[1]))
    got = jobs.admission_naive_bayes(spark, os.path.join(data_root, "sf0.01")).toPandas()
    got = got.set_index("location_id").loc[score["location_id"]]
    assert (got["prediction"].to_numpy() == want_pred).all()
    assert np.allclose(got["p_admit"].to_numpy(), want_p, atol=1e-9)


def test_standardize_uses_training_window(spark, data_root, table):
    feats = list(md.FEATURES)
    train = _window(table, *md.TRAIN_WINDOW)
    mean, dev = train[feats].mean().to_numpy(), train[feats].std(ddof=0).to_numpy()
    dev[dev == 0] = 1.0
    got = jobs.standardize_features(spark, os.path.join(data_root, "sf0.01")).toPandas().set_index("location_id")
    want = (table.set_index("location_id")[feats] - mean) / dev
    assert np.allclose(got.loc[want.index, feats].to_numpy(float), want.to_numpy(float))


def test_random_split_laws(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "location_id")
    a = md.random_split(rows, 42).toPandas().set_index("location_id")["split"]
    b = md.random_split(rows.repartition(7).orderBy(F.rand(3)), 42).toPandas().set_index("location_id")["split"]
    assert (a.sort_index() == b.sort_index()).all()
    share = (a == "test").mean()
    assert abs(share - 0.2) <= 0.01
    c = md.random_split(rows, 7).toPandas().set_index("location_id")["split"]
    assert (a.sort_index() != c.sort_index()).any()


def test_neural_regressor_laws(spark, data_root, table):
    folder = os.path.join(data_root, "sf0.01")
    first = jobs.admission_neural_regressor(spark, folder).toPandas().sort_values("location_id")
    assert np.isfinite(first["prediction"]).all()
    split = md.random_split(spark.createDataFrame(table[["location_id"]]), 42).toPandas()
    train_ids = set(split[split["split"] == "train"]["location_id"])
    mean = table[table["location_id"].isin(train_ids)]["admitted"].mean()
    baseline = ((first["admitted"] - mean) ** 2).mean()
    assert first["test_mse"].iloc[0] <= 1.02 * baseline
    again = jobs.admission_neural_regressor(spark, folder).toPandas().sort_values("location_id")
    assert np.allclose(first["prediction"].to_numpy(), again["prediction"].to_numpy())


def test_network_learns_alike_however_rows_are_partitioned(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 2))
    rows = [(i, float(a), float(b), float(abs(a) + b)) for i, (a, b) in enumerate(x)]
    table = spark.createDataFrame(rows, "location_id long, a double, b double, y double")
    fit = lambda df, **more: md.fit_neural_regressor(df, ("a", "b"), "y", hidden=8, epochs=8, lr=0.02, **more)
    y = np.array([r[3] for r in rows])
    for limit in (10_000, 250):  # one part, then four whose weights are averaged
        weights = fit(table.repartition(3), rows_per_part=limit)
        assert np.allclose(weights, fit(table.repartition(7).orderBy(F.rand(5)), rows_per_part=limit))
        assert ((md.network_output(weights, x) - y) ** 2).mean() < 0.1 * y.var()
    assert len(fit(table.limit(0))) == 8 * 4 + 1


def test_gradient_equals_small_differences():
    rng = np.random.default_rng(2)
    x, y, w = rng.normal(size=(40, 3)), rng.normal(size=40), rng.normal(size=5 * 5 + 1)
    loss = lambda w: ((md.network_output(w, x) - y) ** 2).mean()
    steps = np.eye(len(w)) * 1e-6
    assert np.allclose(md.loss_gradient(w, x, y), [(loss(w + s) - loss(w - s)) / 2e-6 for s in steps], atol=1e-5)
