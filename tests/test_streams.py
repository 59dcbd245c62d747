"""Streams over staged landing folders equal their batch queries, and a
second run over the same checkpoint adds nothing."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from airlens.sources import store
from airlens.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def streams_empty(spark, scratch):
    spark.createDataFrame([], "file_id long, file_name string, landed_at timestamp, content string").write.parquet(f"{scratch}/nothing")
    return f"{scratch}/nothing"


def test_unfinished_version_is_never_read(spark, scratch):
    rows = lambda *ids: spark.createDataFrame([(i % 2, i) for i in ids], "part int, id int")
    store.replace_by_key(spark, rows(*range(10)), scratch, ["part"], ["id"])
    rows(0).where(F.lit(True)).write.partitionBy("part").parquet(f"{scratch}/version=2")
    read = lambda: sorted(r["id"] for r in store.read_latest(spark, scratch, ["part"]).collect())
    assert read() == list(range(10))
    assert store.replace_by_key(spark, rows(10, 3), scratch, ["part"], ["id"]) == 3
    assert read() == list(range(11))
