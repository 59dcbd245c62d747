"""Key checks across the study's tables, gathered into one report.

Each check is an anti join or a grouped count; the report is their union,
one row per (check, table_name, key_value) with the number of affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphans(child: DataFrame, parent: DataFrame, key: str, table_name: str) -> DataFrame:
    """Child rows whose ``key`` is absent from the parent, counted per key.

    The child keys are counted first (partial aggregation leaves one row per
    key and task), so a hot or null key crosses the network as one row per
    task, not as all of its rows. A null key has no parent either and is
    reported with a null key_value."""
    counted = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = counted.join(parent.select(key).distinct(), key, "left_anti")
    return missing.select(F.lit("orphan").alias("check"), F.lit(table_name).alias("table_name"),
                          F.col(key).cast("string").alias("key_value"), "n")


def key_violation_report(visits: DataFrame, locations: DataFrame, responses: DataFrame,
                         readings: DataFrame, stations: DataFrame, census_issues: DataFrame) -> DataFrame:
    parts = [
        orphans(locations, visits, "visit_id", "visit_locations"),
        orphans(responses, visits, "visit_id", "geocoder_responses"),
        orphans(readings, stations, "station_code", "readings"),
        census_issues.select("check", "table_name", "key_value", "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
