"""Stored geocoder answers turned into points.

Each provider answers in its own JSON shape; the first result of each
answer is read with ``from_json`` against that provider's schema, so a
malformed or cut-off body simply yields nulls rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.geo import with_utm

# Provider names and the JSON shape of their answers (numbers read as text,
# then parsed, since some providers send them quoted).
FREE_SEARCH = "free_search"
MAPS_API = "maps_api"
GEO_CAGE = "geo_cage"

_FREE_SCHEMA = "array<struct<lat:string,lon:string,place_rank:string>>"
_MAPS_SCHEMA = ("struct<results:array<struct<geometry:struct<location:struct<lat:string,lng:string>,"
                "location_type:string>,location_type:string>>>")
_CAGE_SCHEMA = "struct<results:array<struct<geometry:struct<lat:string,lng:string>,confidence:string>>>"


def _number(text):
    return F.trim(text).try_cast("double")


def geocode_results(responses: DataFrame) -> DataFrame:
    """lat, lon and quality from the first result of each answer; found is
    true when both coordinates parse."""
    body, provider = F.col("body"), F.col("provider")
    free = F.get(F.from_json(body, _FREE_SCHEMA), 0)
    maps = F.get(F.from_json(body, _MAPS_SCHEMA)["results"], 0)
    cage = F.get(F.from_json(body, _CAGE_SCHEMA)["results"], 0)
    lat = (F.when(provider == FREE_SEARCH, _number(free["lat"]))
           .when(provider == MAPS_API, _number(maps["geometry"]["location"]["lat"]))
           .when(provider == GEO_CAGE, _number(cage["geometry"]["lat"])))
    lon = (F.when(provider == FREE_SEARCH, _number(free["lon"]))
           .when(provider == MAPS_API, _number(maps["geometry"]["location"]["lng"]))
           .when(provider == GEO_CAGE, _number(cage["geometry"]["lng"])))
    quality = (F.when(provider == FREE_SEARCH, free["place_rank"])
               .when(provider == MAPS_API, F.coalesce(maps["geometry"]["location_type"], maps["location_type"]))
               .when(provider == GEO_CAGE, cage["confidence"]))
    parsed = responses.select("response_id", "visit_id", "provider", lat.alias("_lat"), lon.alias("_lon"),
                              quality.alias("_q"))
    found = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    return parsed.select("response_id", "visit_id", "provider",
                         F.when(found, F.col("_lat")).alias("lat"), F.when(found, F.col("_lon")).alias("lon"),
                         F.when(found, F.col("_q")).alias("quality"), found.alias("found"))


def geocoded_points(responses: DataFrame) -> DataFrame:
    """Per visit the latest found answer (requested_at, then response_id),
    projected to planar UTM metres. The latest answer is a grouped
    ``max_by``, so a visit with many answers costs one partial row per task."""
    results = geocode_results(responses).where("found").join(
        responses.select("response_id", "requested_at"), "response_id")
    latest = results.groupBy("visit_id").agg(
        F.max_by(F.struct("response_id", "provider", "lat", "lon"),
                 F.struct("requested_at", "response_id")).alias("_r"))
    flat = latest.select("visit_id", "_r.response_id", "_r.provider", "_r.lat", "_r.lon")
    return with_utm(flat, "lat", "lon").select("visit_id", "response_id", "provider", "x", "y")


# Reference SQL (DuckDB): the first result read with JSON paths; bodies that
# are not valid JSON give nothing.

_NUM = "TRY_CAST(trim(json_extract_string(body, '{0}')) AS DOUBLE)"
_LAT = (f"CASE provider WHEN '{FREE_SEARCH}' THEN {_NUM.format('$[0].lat')} "
        f"WHEN '{MAPS_API}' THEN {_NUM.format('$.results[0].geometry.location.lat')} "
        f"WHEN '{GEO_CAGE}' THEN {_NUM.format('$.results[0].geometry.lat')} END")
_LON = (f"CASE provider WHEN '{FREE_SEARCH}' THEN {_NUM.format('$[0].lon')} "
        f"WHEN '{MAPS_API}' THEN {_NUM.format('$.results[0].geometry.location.lng')} "
        f"WHEN '{GEO_CAGE}' THEN {_NUM.format('$.results[0].geometry.lng')} END")
_QUALITY = (f"CASE provider WHEN '{FREE_SEARCH}' THEN json_extract_string(body, '$[0].place_rank') "
            f"WHEN '{MAPS_API}' THEN coalesce(json_extract_string(body, '$.results[0].geometry.location_type'), "
            f"json_extract_string(body, '$.results[0].location_type')) "
            f"WHEN '{GEO_CAGE}' THEN json_extract_string(body, '$.results[0].confidence') END")

GEOCODE_RESULTS_SQL = f"""
WITH p AS (SELECT response_id, visit_id, provider,
                  CASE WHEN json_valid(body) THEN {_LAT} END AS lat,
                  CASE WHEN json_valid(body) THEN {_LON} END AS lon,
                  CASE WHEN json_valid(body) THEN {_QUALITY} END AS q
           FROM geocoder_responses)
SELECT response_id, visit_id, provider,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END AS lat,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END AS lon,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN q END AS quality,
       lat IS NOT NULL AND lon IS NOT NULL AS found
FROM p
"""
