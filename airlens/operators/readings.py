"""Readings: station look-ups, daily means and daily scales.

Station matching is by name, ignoring case, accents and padding. The folded
name is materialised as a column so the match is an equi-join: adaptive
execution broadcasts the station side when its measured size is small and
falls back to a shuffle join (with skew splitting) when the network grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.dates import utc_date
from airlens.functions.text import fold_key, pollutant_code, strip_ws

# Pollutants drawn as maps, in the order used by wide tables.
PLOTTED_POLLUTANTS = ("MP10", "NO", "NO2", "O3", "TEMP", "UR")


def pollutant_codes(readings: DataFrame) -> DataFrame:
    """Short code of each distinct parameter label."""
    labels = readings.select("parameter_name").distinct()
    return labels.select("parameter_name", pollutant_code(F.col("parameter_name")).alias("code"))


def _station_keys(stations: DataFrame) -> DataFrame:
    return stations.select(
        fold_key(F.col("station_name")).alias("_name_key"),
        F.col("station_code").alias("_station_code"),
        F.col("station_name").alias("_station_name"),
        F.col("x").alias("_x"), F.col("y").alias("_y"))


def _join_stations(readings: DataFrame, stations: DataFrame, how: str) -> DataFrame:
    keyed = readings.withColumn("_name_key", fold_key(F.col("station_name")))
    return keyed.join(_station_keys(stations), "_name_key", how)


def readings_with_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join on the folded station name; unknown names drop out."""
    joined = _join_stations(readings.select("reading_id", "station_name"), stations, "inner")
    return joined.select("reading_id", F.col("_station_code").alias("station_code"),
                         F.col("_station_name").alias("station_name"),
                         F.col("_x").alias("x"), F.col("_y").alias("y"))


def readings_left_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join on the folded name; unknown stations keep their own name."""
    joined = _join_stations(readings.select("reading_id", "station_name"), stations, "left")
    return joined.select("reading_id", F.col("_station_code").alias("station_code"),
                         F.coalesce("_station_name", "station_name").alias("station_name"),
                         F.col("_x").alias("x"), F.col("_y").alias("y"))


def _reading_facts(readings: DataFrame) -> DataFrame:
    """Pollutant code and UTC day of each reading; empty codes dropped."""
    return (readings
            .select("station_name", "hourly_mean",
                    pollutant_code(F.col("parameter_name")).alias("pollutant"),
                    utc_date(F.col("reading_date")).alias("day"))
            .where(F.col("pollutant") != ""))


def station_daily_mean(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean of hourly values per station, pollutant and day, rounded half away
    from zero, for stations with coordinates. Repeated loads count again;
    a group of only nulls gives a null mean.

    The aggregate runs partially before the shuffle, so only one partial row
    per (task, station, pollutant, day) crosses the network.
    """
    return _station_means(_reading_facts(readings), stations)


def _station_means(facts: DataFrame, stations: DataFrame) -> DataFrame:
    located = stations.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    joined = _join_stations(facts, located, "inner")
    return (joined
            .groupBy(F.col("_station_code").alias("station_code"),
                     F.col("_station_name").alias("station_name"),
                     "pollutant", "day", F.col("_x").alias("x"), F.col("_y").alias("y"))
            .agg(F.round(F.avg("hourly_mean"), 0).alias("mean"))
            .select("station_code", "station_name", "pollutant", "day", "x", "y", "mean"))


def combined_station_means(combined: DataFrame, stations: DataFrame) -> DataFrame:
    """``station_daily_mean`` over rows of ``combined_readings``, which carry their day."""
    facts = combined.select("station_name", "hourly_mean", pollutant_code(F.col("parameter_name")).alias("pollutant"), "day")
    return _station_means(facts.where((F.col("pollutant") != "") & F.col("day").isNotNull()), stations)


def outstanding_maps(combined: DataFrame, stations: DataFrame, pollutants=PLOTTED_POLLUTANTS) -> DataFrame:
    """Daily maps that new rows open or change, with their scale after the load.

    ``combined`` has rows of ``combined_readings``; those from another source
    than 'stored' are new, but for 'withdrawn' ones, which no longer count. A
    map is outstanding if a new row with a value enters one of its station
    means or a withdrawn one leaves them. It has no scale if none is left."""
    located = stations.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    valued = combined.where(F.col("hourly_mean").isNotNull() & F.col("day").isNotNull()).select(
        fold_key(F.col("station_name")).alias("_name_key"), pollutant_code(F.col("parameter_name")).alias("pollutant"), "day",
        (~F.col("source").isin("stored", "withdrawn")).alias("_new"), (F.col("source") == "withdrawn").alias("_withdrawn"))
    entering = valued.where(F.col("pollutant").isin(*pollutants)).join(_station_keys(located).select("_name_key").distinct(), "_name_key", "left_semi")
    maps = entering.groupBy("day", "pollutant").agg(F.count_if("_new").alias("new_rows"), F.bool_or(~F.col("_new")).alias("had_surface"),
                                                    F.bool_or("_withdrawn").alias("_withdrawn"))
    scale = daily_scale(combined_station_means(combined.where("source <> 'withdrawn'"), stations))
    return maps.where("new_rows > 0 OR _withdrawn").join(scale, ["day", "pollutant"], "left")\
        .select("day", "pollutant", "new_rows", "had_surface", F.coalesce("n_stations", F.lit(0)).alias("n_stations"), "vmin", "vmax")


def _mean_or_null(value: str):
    """Mean that is null as soon as any value of the group is null."""
    return F.when(F.count_if(F.col(value).isNull()) > 0, F.lit(None).cast("double"))\
        .otherwise(F.avg(value))


def station_daily_mean_exact(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Unrounded mean per station name, coordinates, pollutant and day after a
    left join; unmatched readings keep their own name and null coordinates."""
    joined = _join_stations(_reading_facts(readings), stations, "left")
    return (joined
            .groupBy(F.coalesce("_station_name", "station_name").alias("station_name"),
                     F.col("_x").alias("x"), F.col("_y").alias("y"), "pollutant", "day")
            .agg(_mean_or_null("hourly_mean").alias("mean")))


def latest_hourly_readings(readings: DataFrame) -> DataFrame:
    """One row per station, pollutant, day and hour: its latest load, the
    number of loads, and whether any two of them differ in value. The
    pollutant is the parameter name before its first '('."""
    loads = readings.select("station_code", strip_ws(F.substring_index("parameter_name", "(", 1)).alias("pollutant"),
                            utc_date(F.col("reading_date")).alias("day"), "hour", "reading_id", "loaded_at", "hourly_mean")
    latest = F.max_by(F.struct("reading_id", F.col("hourly_mean").cast("int").alias("hourly_mean")), F.struct("loaded_at", "reading_id"))
    mixed = (F.min("hourly_mean") < F.max("hourly_mean")) | F.count("hourly_mean").between(F.lit(1), F.count("*") - 1)
    return loads.groupBy("station_code", "pollutant", "day", "hour").agg(
        latest.alias("latest"), F.count("*").alias("n_loads"), F.coalesce(mixed, F.lit(False)).alias("changed"))\
        .select("station_code", "pollutant", "day", "hour", "latest.reading_id", "latest.hourly_mean", "n_loads", "changed")


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Longest stretches of missing hours between the first and the last hour
    with a value, per station and pollutant. An hour is named by the time at
    its end, so '24:00' is the next midnight; other hour texts don't count."""
    hour = F.when(F.col("hour").rlike(r"^(0[1-9]|1[0-9]|2[0-4]):00\z"), F.substring("hour", 1, 2).cast("long"))
    present = readings.where("hourly_mean IS NOT NULL").select(
        "station_code", pollutant_code(F.col("parameter_name")).alias("pollutant"),
        (F.unix_date(utc_date(F.col("reading_date"))) * 24 + hour).alias("at"))
    present = present.where((F.col("pollutant") != "") & F.col("at").isNotNull()).distinct()
    before = F.lag("at").over(Window.partitionBy("station_code", "pollutant").orderBy("at"))
    time = lambda hours: F.timestamp_seconds(hours * 3600)
    return present.withColumn("before", before).where("at - before > 1").select(
        "station_code", "pollutant", time(F.col("before") + 1).alias("first_missing"), time(F.col("at") - 1).alias("last_missing"),
        (F.col("at") - F.col("before") - 1).alias("n_hours"))


def map_refresh_history(readings: DataFrame, stations: DataFrame, pollutants=PLOTTED_POLLUTANTS) -> DataFrame:
    """Maps that each day of loading rebuilt, with their scale before and after.

    A run loads the readings of one ``loaded_at`` date. Sums of a station run
    on from one of its loads to the next, and each state is valid for all runs
    of the map until the station's next load, so no run adds up older rows again."""
    station = ["pollutant", "day", "_station_code", "_station_name", "_x", "_y"]
    loads = readings.where("hourly_mean IS NOT NULL").select(
        "station_name", "hourly_mean", pollutant_code(F.col("parameter_name")).alias("pollutant"),
        utc_date(F.col("reading_date")).alias("day"), utc_date(F.col("loaded_at")).alias("run_day"))
    located = stations.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    loads = _join_stations(loads.where(F.col("pollutant").isin(*pollutants)), located, "inner")\
        .groupBy(*station, "run_day").agg(F.sum("hourly_mean").alias("total"), F.count("*").alias("n"))
    by_run = Window.partitionBy(*station).orderBy("run_day")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, 0)
    states = loads.select("pollutant", "day", "run_day", F.round(F.sum("total").over(so_far) / F.sum("n").over(so_far), 0).alias("mean"),
                          F.lead("run_day").over(by_run).alias("until"))
    runs = loads.groupBy("pollutant", "day").agg(F.collect_set("run_day").alias("runs"))
    valid = F.filter("runs", lambda run: (run >= F.col("run_day")) & (F.col("until").isNull() | (run < F.col("until"))))
    versions = states.join(runs, ["pollutant", "day"]).select("pollutant", "day", "mean", F.explode(valid).alias("run_day"))\
        .groupBy("run_day", "day", "pollutant").agg(F.min("mean").alias("vmin"), F.max("mean").alias("vmax"))
    earlier = Window.partitionBy("pollutant", "day").orderBy("run_day")
    return versions.select("run_day", "day", "pollutant", F.lag("run_day").over(earlier).alias("previous_run_day"),
                           F.lag("vmin").over(earlier).alias("old_vmin"), F.lag("vmax").over(earlier).alias("old_vmax"), "vmin", "vmax")\
        .select("*", (F.col("vmin") - F.col("old_vmin")).alias("vmin_shift"), (F.col("vmax") - F.col("old_vmax")).alias("vmax_shift"))


def network_daily_mean(readings: DataFrame) -> DataFrame:
    """Mean of every hourly row per stored parameter label and day."""
    return (readings
            .select("parameter_name", "hourly_mean", utc_date(F.col("reading_date")).alias("day"))
            .groupBy("parameter_name", "day")
            .agg(_mean_or_null("hourly_mean").alias("mean"), F.count(F.lit(1)).alias("n_rows")))


def daily_scale(daily_means: DataFrame) -> DataFrame:
    """Smallest and largest station mean per pollutant and day."""
    return (daily_means.where(F.col("mean").isNotNull())
            .groupBy("pollutant", "day")
            .agg(F.min("mean").alias("vmin"), F.max("mean").alias("vmax"),
                 F.count(F.lit(1)).alias("n_stations")))


def station_reading_count(readings: DataFrame) -> DataFrame:
    """Stored rows per station name exactly as sent."""
    return readings.groupBy("station_name").agg(F.count(F.lit(1)).alias("n_readings"))


# Reference SQL (DuckDB) stating what the operators above return, over views
# named after the tables.

FOLD = "lower(strip_accents(trim({0})))"
CODE = ("regexp_replace(CASE WHEN strpos({0}, '(') > 0 THEN substr({0}, 1, strpos({0}, '(') - 1) "
        "ELSE '' END, '^\\s+|\\s+$', '', 'g')")
UTC_DAY = "CAST(timezone('UTC', {0}) AS DATE)"

POLLUTANT_CODES_SQL = f"""
SELECT parameter_name, {CODE.format('parameter_name')} AS code
FROM (SELECT DISTINCT parameter_name FROM readings)
"""

READINGS_WITH_STATION_SQL = f"""
SELECT r.reading_id, s.station_code, s.station_name, s.x, s.y
FROM readings r JOIN stations s ON {FOLD.format('r.station_name')} = {FOLD.format('s.station_name')}
"""

READINGS_LEFT_STATION_SQL = f"""
SELECT r.reading_id, s.station_code, coalesce(s.station_name, r.station_name) AS station_name, s.x, s.y
FROM readings r LEFT JOIN stations s ON {FOLD.format('r.station_name')} = {FOLD.format('s.station_name')}
"""

STATION_DAILY_MEAN_SQL = f"""
SELECT s.station_code, s.station_name, {CODE.format('r.parameter_name')} AS pollutant,
       {UTC_DAY.format('r.reading_date')} AS day, s.x, s.y,
       round(avg(r.hourly_mean)) AS mean
FROM readings r JOIN stations s ON {FOLD.format('r.station_name')} = {FOLD.format('s.station_name')}
WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND {CODE.format('r.parameter_name')} <> ''
GROUP BY ALL
"""

STATION_DAILY_MEAN_EXACT_SQL = f"""
SELECT coalesce(s.station_name, r.station_name) AS station_name, s.x, s.y,
       {CODE.format('r.parameter_name')} AS pollutant, {UTC_DAY.format('r.reading_date')} AS day,
       CASE WHEN count(*) FILTER (WHERE r.hourly_mean IS NULL) > 0 THEN NULL
            ELSE avg(r.hourly_mean) END AS mean
FROM readings r LEFT JOIN stations s ON {FOLD.format('r.station_name')} = {FOLD.format('s.station_name')}
WHERE {CODE.format('r.parameter_name')} <> ''
GROUP BY ALL
"""

NETWORK_DAILY_MEAN_SQL = f"""
SELECT parameter_name, {UTC_DAY.format('reading_date')} AS day,
       CASE WHEN count(*) FILTER (WHERE hourly_mean IS NULL) > 0 THEN NULL
            ELSE avg(hourly_mean) END AS mean,
       count(*) AS n_rows
FROM readings GROUP BY ALL
"""

DAILY_SCALE_SQL = f"""
SELECT pollutant, day, min(mean) AS vmin, max(mean) AS vmax, count(*) AS n_stations
FROM ({STATION_DAILY_MEAN_SQL}) WHERE mean IS NOT NULL GROUP BY ALL
"""

STATION_READING_COUNT_SQL = """
SELECT station_name, count(*) AS n_readings FROM readings GROUP BY ALL
"""

READING_GAPS_SQL = f"""
WITH present AS (
  SELECT DISTINCT station_code, {CODE.format('parameter_name')} AS pollutant,
         {UTC_DAY.format('reading_date')} + CAST(left(hour, 2) AS INT) * INTERVAL 1 HOUR AS present_at
  FROM readings WHERE hourly_mean IS NOT NULL AND regexp_full_match(hour, '(0[1-9]|1[0-9]|2[0-4]):00')),
steps AS (SELECT *, lead(present_at) OVER (PARTITION BY station_code, pollutant ORDER BY present_at) AS later
          FROM present WHERE pollutant <> '' AND present_at IS NOT NULL)
SELECT station_code, pollutant, present_at + INTERVAL 1 HOUR AS first_missing, later - INTERVAL 1 HOUR AS last_missing,
       date_diff('hour', present_at, later) - 1 AS n_hours
FROM steps WHERE later > present_at + INTERVAL 1 HOUR
"""

MAP_REFRESH_HISTORY_SQL = f"""
WITH entering AS (
  SELECT {UTC_DAY.format('r.loaded_at')} AS run_day, {UTC_DAY.format('r.reading_date')} AS day,
         {CODE.format('r.parameter_name')} AS pollutant, s.station_code, r.hourly_mean
  FROM readings r JOIN stations s ON {FOLD.format('r.station_name')} = {FOLD.format('s.station_name')}
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND r.hourly_mean IS NOT NULL),
runs AS (SELECT DISTINCT run_day, day, pollutant FROM entering WHERE pollutant IN {PLOTTED_POLLUTANTS}),
means AS (SELECT runs.run_day, day, pollutant, station_code, round(avg(hourly_mean)) AS mean
          FROM runs JOIN entering e USING (day, pollutant) WHERE e.run_day <= runs.run_day GROUP BY ALL),
versions AS (SELECT run_day, day, pollutant, min(mean) AS vmin, max(mean) AS vmax FROM means GROUP BY ALL),
steps AS (SELECT *, lag(run_day) OVER w AS previous_run_day, lag(vmin) OVER w AS old_vmin, lag(vmax) OVER w AS old_vmax
          FROM versions WINDOW w AS (PARTITION BY day, pollutant ORDER BY run_day))
SELECT run_day, day, pollutant, previous_run_day, old_vmin, old_vmax, vmin, vmax,
       vmin - old_vmin AS vmin_shift, vmax - old_vmax AS vmax_shift
FROM steps
"""
