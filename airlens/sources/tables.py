"""Read Parquet tables by name from a folder, and write intermediate ones."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airlens.session import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``{folder}/{name}.parquet``.

    Selections and filters applied afterwards are pushed into the scan by
    Catalyst, so callers only pay for the columns they use.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(table: DataFrame) -> DataFrame:
    """The table, written to the shared checkpoint folder and read again.

    Unlike a checkpoint this also forgets what the planner has derived about
    the rows, which grows with every join of a loop.
    """
    path = f"{shared_folder(table.sparkSession)}/table-{uuid4()}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
