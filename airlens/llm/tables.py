"""Intermediate tables that cut a job's lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.sources.tables import written

__all__ = ["broadcast_if_small", "written"]

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(table: DataFrame, most: int | None = None) -> DataFrame:
    """The table, to be broadcast if it has few enough rows and bytes; larger ones are joined by a shuffle."""
    most = BROADCAST_ROWS if most is None else most
    size = table.limit(most + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.length(F.to_json(F.struct("*")))).alias("bytes")).first()
    return F.broadcast(table) if size["rows"] <= most and (size["bytes"] or 0) <= BROADCAST_BYTES else table
