"""Admission model jobs over the exposure training table.

The training table is the end of a long plan (readings → surfaces →
exposures → labels) and every model job uses it more than once, so it is
checkpointed once into the session's checkpoint folder: later actions read
the written rows instead of recomputing the plan, and a lost executor does
not force the whole lineage to be replayed.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from airlens.session import cut_lineage

from airlens.operators import models as md
from airlens.plans import study


def _table(spark, folder):
    return cut_lineage(study.admission_training_table(spark, folder))


def standardize_features(spark, folder):
    table = _table(spark, folder)
    stats = md.scaling_stats(table.where(md.in_window(F.col("visit_day"), md.TRAIN_WINDOW)))
    return md.standardize(table, stats)


def random_split(spark, folder, seed: int = 42):
    return md.random_split(study.admission_training_table(spark, folder), seed)


def scored_naive_bayes(spark, folder):
    """Scored rows of the December window with all training-table columns."""
    table = _table(spark, folder)
    train = table.where(md.in_window(F.col("visit_day"), md.TRAIN_WINDOW))
    score = table.where(md.in_window(F.col("visit_day"), md.SCORE_WINDOW))
    return md.naive_bayes_scores(score, md.fit_naive_bayes(train))


def admission_naive_bayes(spark, folder):
    return scored_naive_bayes(spark, folder).select("location_id", "admitted", "prediction", "p_admit")


def admission_neural_regressor(spark, folder, seed: int = 42):
    """Held-out predictions of the network and their squared error."""
    table = _table(spark, folder)
    split = md.random_split(table, seed)
    rows = table.join(split, "location_id")
    stats = md.scaling_stats(rows.where(F.col("split") == "train"))
    scaled = md.standardize(rows, stats).join(rows.select("location_id", "admitted", "split"), "location_id")
    scaled = cut_lineage(scaled)
    weights = md.fit_neural_regressor(scaled.where(F.col("split") == "train"), seed=seed)
    test = md.neural_predictions(scaled.where(F.col("split") == "test"), weights)
    mse = test.agg(F.avg((F.col("prediction") - F.col("admitted")) ** 2)).first()[0]
    return test.select("location_id", "admitted", "prediction", F.lit(mse).alias("test_mse"))
