"""Admission models over the training table: feature scaling, a repeatable
split, Gaussian naive Bayes and a small neural network.

Model fitting is a set of grouped aggregates (sums, means and variances per
class or feature) computed by Spark; only the handful of resulting numbers
(a model's weights) reach the driver, and scoring is a column expression or
an Arrow-batched pandas function with the weights as constants.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.operators.readings import PLOTTED_POLLUTANTS
from airlens.session import cut_lineage

FEATURES = (*PLOTTED_POLLUTANTS, "autumn", "winter", "spring", "summer")
LABEL = "admitted"

# Training and scoring windows of the admission study, inclusive.
TRAIN_WINDOW = ("2022-01-01", "2022-10-30")
SCORE_WINDOW = ("2022-12-01", "2022-12-31")


def in_window(day: Column, window: tuple[str, str]) -> Column:
    return day.between(F.to_date(F.lit(window[0])), F.to_date(F.lit(window[1])))


# Scaling and splitting ------------------------------------------------------------

def scaling_stats(train: DataFrame, features=FEATURES) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per feature; a zero or missing
    deviation scales by 1."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    out = {}
    for f in features:
        mean, dev = row[f"m_{f}"], row[f"s_{f}"]
        out[f] = (0.0 if mean is None else float(mean), 1.0 if not dev else float(dev))
    return out


def standardize(rows: DataFrame, stats: dict[str, tuple[float, float]], key: str = "location_id") -> DataFrame:
    return rows.select(key, *[((F.col(f).cast("double") - mean) / dev).alias(f)
                              for f, (mean, dev) in stats.items()])


def random_split(rows: DataFrame, seed: int = 42, test_share: float = 0.2,
                 key: str = "location_id") -> DataFrame:
    """'test' or 'train' from a seeded hash of the key alone: the same seed
    and key always give the same split, whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000))
    return rows.select(key, F.when(bucket < int(test_share * 10_000), F.lit("test"))
                       .otherwise(F.lit("train")).alias("split"))


# Gaussian naive Bayes ---------------------------------------------------------------

def fit_naive_bayes(train: DataFrame, features=FEATURES, label: str = LABEL,
                    var_smoothing: float = 1e-9) -> dict:
    """Unsmoothed class priors; per class and feature the mean and the
    population variance plus var_smoothing × the largest feature variance
    of the whole training set."""
    x = [F.col(f).cast("double") for f in features]
    per_class = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{f}") for c, f in zip(x, features)],
        *[F.var_pop(c).alias(f"v_{f}") for c, f in zip(x, features)],
        *[F.count(c).alias(f"k_{f}") for c, f in zip(x, features)]).collect()
    total = sum(r["n"] for r in per_class)
    # Whole-set variance from the class statistics (law of total variance,
    # over each feature's non-null values), so one pass serves both.
    overall = []
    for f in features:
        parts = [r for r in per_class if r[f"k_{f}"]]
        k = sum(r[f"k_{f}"] for r in parts)
        if not k:
            overall.append(0.0)
            continue
        mean = sum(r[f"k_{f}"] * r[f"m_{f}"] for r in parts) / k
        overall.append(sum(r[f"k_{f}"] * ((r[f"v_{f}"] or 0.0) + (r[f"m_{f}"] - mean) ** 2)
                           for r in parts) / k)
    eps = var_smoothing * max(overall)
    model = {"classes": [], "eps": eps}
    for r in sorted(per_class, key=lambda r: r[label]):
        model["classes"].append({
            "label": int(r[label]), "log_prior": math.log(r["n"] / total),
            "mean": [float(r[f"m_{f}"] or 0.0) for f in features],
            "var": [float(r[f"v_{f}"] or 0.0) + eps for f in features]})
    return model


def naive_bayes_scores(rows: DataFrame, model: dict, features=FEATURES) -> DataFrame:
    """Joint log-likelihood per class as columns, then the prediction (ties
    to the lower label) and the posterior probability of admission."""
    jll = {}
    for cls in model["classes"]:
        terms = [F.lit(cls["log_prior"])]
        for f, mean, var in zip(features, cls["mean"], cls["var"]):
            d = F.col(f).cast("double") - mean
            terms.append(F.lit(-0.5 * math.log(2 * math.pi * var)) - d * d / (2 * var))
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        jll[cls["label"]] = total
    labels = sorted(jll)
    if not labels:  # nothing to learn from, so nothing can be scored
        return rows.select("*", F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("p_admit")).where(F.lit(False))
    scored = rows.select("*", *[jll[c].alias(f"_j{c}") for c in labels])
    best = F.greatest(*[F.col(f"_j{c}") for c in labels]) if len(labels) > 1 else F.col(f"_j{labels[0]}")
    log_norm = best + F.log(sum((F.exp(F.col(f"_j{c}") - best) for c in labels), F.lit(0.0)))
    prediction = None
    for c in labels:
        hit = F.col(f"_j{c}") == best
        prediction = F.when(hit, F.lit(c)) if prediction is None else prediction.when(hit, F.lit(c))
    p_admit = F.exp(F.col("_j1") - log_norm) if 1 in labels else F.lit(0.0)
    return scored.select(*rows.columns, prediction.cast("int").alias("prediction"), p_admit.alias("p_admit"))


def accuracy(scored: DataFrame, label: str = LABEL) -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"))


def write_predictions(scored: DataFrame, path: str, features=FEATURES, label: str = LABEL) -> None:
    """Append features, label and prediction to a pipe-separated export;
    nulls are written as 'None'."""
    (scored.select(*features, label, "prediction").write.mode("append")
     .option("sep", "|").option("nullValue", "None").option("header", False).csv(path))


# Neural network ---------------------------------------------------------------------

ADAM_DECAY = (0.9, 0.999)
ADAM_EPSILON = 1e-7


def _layers(weights: np.ndarray, n_in: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hidden weights and biases, output weights and bias, as views of one flat array."""
    hidden = (len(weights) - 1) // (n_in + 2)
    cuts = np.cumsum([n_in * hidden, hidden, hidden])
    first, first_bias, last, last_bias = np.split(weights, cuts)
    return first.reshape(n_in, hidden), first_bias, last, last_bias


def _first_weights(n_in: int, hidden: int, seed: int, bias: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    first, last = math.sqrt(6.0 / (n_in + hidden)), math.sqrt(6.0 / (hidden + 1))
    return np.concatenate([rng.uniform(-first, first, n_in * hidden), np.zeros(hidden),
                           rng.uniform(-last, last, hidden), [bias]])


def network_output(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    first, first_bias, last, last_bias = _layers(weights, x.shape[1])
    return np.maximum(x @ first + first_bias, 0.0) @ last + last_bias


def loss_gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean squared error over these rows."""
    first, first_bias, last, last_bias = _layers(weights, x.shape[1])
    active = np.maximum(x @ first + first_bias, 0.0)
    error = 2.0 * (active @ last + last_bias - y) / len(y)
    back = np.outer(error, last) * (active > 0)
    return np.concatenate([(x.T @ back).ravel(), back.sum(axis=0), active.T @ error, [error.sum()]])


def _minibatches(frames: Iterator[pd.DataFrame], size: int) -> Iterator[np.ndarray]:
    """Rows sorted by their first column, up to ``size`` at a time and never of two values of it."""
    rest = None
    for frame in frames:
        rows = frame.to_numpy(dtype=np.float64)
        if rest is not None:
            rows = np.concatenate([rest, rows])
        *ended, rows = np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1)
        full = len(rows) // size * size
        for part in [*ended, rows[:full]]:
            yield from (part[i:i + size] for i in range(0, len(part), size))
        rest = rows[full:]
    if rest is not None and len(rest):
        yield rest


def fit_neural_regressor(train: DataFrame, features=FEATURES, label: str = LABEL, hidden: int = 20,
                         epochs: int = 50, batch: int = 32, lr: float = 1e-3, seed: int = 42,
                         rows_per_part: int = 100_000, key: str = "location_id") -> np.ndarray:
    """Weights of a network with one hidden layer, trained by Adam on squared error.

    Up to about ``rows_per_part`` rows this is plain mini-batch training. More
    rows are dealt into parts by a hash of ``key``. In each epoch every part
    goes on from the same weights, and Spark averages what the parts have
    learned by their number of rows. A task reads its rows as a sorted stream
    and holds one Arrow batch of them. The result depends on the rows and the
    parameters, not on how Spark has partitioned them. Without rows the
    weights stay as they were drawn.
    """
    n_rows, mean = train.agg(F.count(F.lit(1)), F.avg(F.col(label).cast("double"))).first()
    weights = _first_weights(len(features), hidden, seed, float(mean or 0.0))
    if not n_rows:
        return weights
    parts = math.ceil(n_rows / rows_per_part)
    rows = train.select(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(parts)).alias("part"), F.col(key).alias("key"),
                        *[F.col(c).cast("double").alias(c) for c in (*features, label)])
    rows = cut_lineage(rows.repartition(parts, "part"))
    # What an epoch hands on: the weights, both running means of Adam and its number of steps.
    state = np.concatenate([weights, np.zeros(2 * len(weights) + 1)])
    for epoch in range(epochs):
        def learn(frames: Iterator[pd.DataFrame], start=state) -> Iterator[pd.DataFrame]:
            part, n = None, 0
            for block in _minibatches(frames, batch):
                if block[0, 0] != part:
                    if n:
                        yield pd.DataFrame({"n": [n], "state": [np.concatenate([w, m, v, [steps]])]})
                    part, n = block[0, 0], 0
                    w, m, v = np.split(start[:-1], 3)
                    steps = start[-1]
                gradient = loss_gradient(w, block[:, 1:-1], block[:, -1])
                n, steps = n + len(block), steps + 1
                m = ADAM_DECAY[0] * m + (1 - ADAM_DECAY[0]) * gradient
                v = ADAM_DECAY[1] * v + (1 - ADAM_DECAY[1]) * gradient ** 2
                w = w - lr * m / (1 - ADAM_DECAY[0] ** steps) / (np.sqrt(v / (1 - ADAM_DECAY[1] ** steps)) + ADAM_EPSILON)
            if n:
                yield pd.DataFrame({"n": [n], "state": [np.concatenate([w, m, v, [steps]])]})

        shuffled = rows.sortWithinPartitions("part", F.xxhash64(F.lit(seed + epoch), "key"), "key").drop("key")
        learned = shuffled.mapInPandas(learn, "n long, state array<double>")
        averages = learned.select("n", F.posexplode("state").alias("place", "value"))\
            .groupBy("place").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("value"))
        state = np.array([value for _, value in sorted(averages.collect())])
    return state[:len(weights)]


def neural_predictions(rows: DataFrame, weights: np.ndarray, features=FEATURES) -> DataFrame:
    """Prediction per row from fixed weights, in Arrow batches."""
    @F.pandas_udf("double")
    def predict(*cols: pd.Series) -> pd.Series:
        return pd.Series(network_output(weights, np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])))

    return rows.select("*", predict(*[F.col(f).cast("double") for f in features]).alias("prediction"))
