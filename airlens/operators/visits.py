"""Hospital visits: date parsing, labels, seasons, look-back days, series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.dates import day_first_date, season_flags, year_month
from airlens.functions.text import keep_ascii_words, keep_digits, none_to_null, strip_ws

# Invented given names and family names for repeatable pseudonyms.
GIVEN_NAMES = ("Alana", "Bento", "Cora", "Davi", "Elisa", "Fabio", "Gaia", "Heitor",
               "Iara", "Joel", "Kiara", "Lauro", "Mirela", "Nilo", "Odete", "Paulo",
               "Quela", "Rui", "Selma", "Tito", "Ursula", "Vitor", "Wanda", "Yuri")
FAMILY_NAMES = ("Abreu", "Barros", "Caldas", "Dantas", "Esteves", "Frota", "Gusmao",
                "Holanda", "Itapema", "Junqueira", "Lacerda", "Macedo", "Nogueira",
                "Orsini", "Pacheco", "Queiroz", "Rezende", "Siqueira", "Tavares", "Valadares")


def diagnosis_forecast(series: DataFrame, horizon: int = 30, level_days: int = 90, prior: int = 100) -> DataFrame:
    """Expected visits and admissions of the coming days, per diagnosis.

    ``series`` comes from ``diagnosis_daily_series``. Its latest day may be
    incomplete and is left out. A forecast is the mean of the last
    ``level_days`` days times the share of its weekday, which the year's visits
    of all diagnoses tell; ``prior`` more visits on every weekday keep this
    share near 1 where there are few. ``holdout_mae`` is the error of the same
    method over the last ``horizon`` days, ``baseline_mae`` that of the plain mean."""
    latest = series.agg(F.max("day")).first()[0]
    last = F.date_sub(F.lit(latest).cast("date"), 1)
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(name).alias("n")) for kind, name in FORECAST_KINDS])
    counts = series.select("diagnosis", F.date_diff(last, F.col("day")).alias("ago"), F.weekday("day").alias("weekday"), F.inline(kinds))
    summed = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    within = lambda start, days: F.col("ago").between(start, start + days - 1)

    def weekday_shares(start: int) -> Column:
        year = within(start, 364)
        return F.array(*[(summed(year & (F.col("weekday") == d)) + prior) / (summed(year) / 7 + prior) for d in range(7)])

    shares = counts.where("diagnosis = 'TODOS'").groupBy("kind").agg(weekday_shares(0).alias("shares"), weekday_shares(horizon).alias("held_shares"))
    levels = counts.groupBy("diagnosis", "kind").agg(
        (summed(within(0, level_days)) / level_days).alias("level"), (summed(within(horizon, level_days)) / level_days).alias("held_level"),
        F.array(*[summed(F.col("ago") == ago) for ago in range(horizon)]).alias("held"))

    def error(forecast) -> Column:
        misses = F.transform("held", lambda n, ago: F.abs(n - forecast(F.date_sub(last, ago))))
        return F.aggregate(misses, F.lit(0.0), lambda a, x: a + x) / horizon

    days = levels.join(shares, "kind").select(
        "diagnosis", "kind", "level", "shares", error(lambda day: F.col("held_level") * F.get("held_shares", F.weekday(day))).alias("holdout_mae"),
        error(lambda day: F.col("held_level")).alias("baseline_mae"), F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day"))
    return days.select("diagnosis", "kind", "day", (F.col("level") * F.get("shares", F.weekday("day"))).alias("forecast"), "holdout_mae", "baseline_mae")


def visit_date_parse(visits: DataFrame) -> DataFrame:
    """Parsed day per visit, with ``ok`` telling whether it parsed."""
    day = day_first_date(F.col("visit_date"))
    return visits.select("visit_id", day.alias("day")).withColumn("ok", F.col("day").isNotNull())


# Kinds of a forecast series and the daily count each one continues.
FORECAST_KINDS = (("ATENDIMENTO", "visits"), ("INTERNACAO", "admissions"))


def dated_visits(visits: DataFrame) -> DataFrame:
    """visit_id and visit_day for visits whose date parses."""
    return visits.select("visit_id", day_first_date(F.col("visit_date")).alias("visit_day"))\
        .where(F.col("visit_day").isNotNull())


def severity_columns(bed, diagnosis_code):
    """admitted, severity and diagnosis_severity from the bed text."""
    admitted = bed.isNotNull().cast("int")
    severity = F.when(bed.isNull(), F.lit("LEVE"))\
        .when(F.upper(bed).contains("UTI"), F.lit("GRAVE")).otherwise(F.lit("MODERADO"))
    return admitted, severity, F.concat(diagnosis_code, F.lit("_"), severity)


def severity_labels(visits: DataFrame) -> DataFrame:
    admitted, severity, diag = severity_columns(F.col("bed"), F.col("diagnosis_code"))
    return visits.select("visit_id", admitted.alias("admitted"), severity.alias("severity"),
                         diag.alias("diagnosis_severity"))


def visit_season_flags(visits: DataFrame) -> DataFrame:
    dated = dated_visits(visits)
    flags = season_flags(F.col("visit_day"))
    return dated.select("visit_id", *[c.alias(n) for n, c in flags.items()])


def staged_months(visits: DataFrame) -> DataFrame:
    dated = dated_visits(visits)
    return dated.groupBy(year_month(F.col("visit_day")).alias("year_month"))\
        .agg(F.count(F.lit(1)).alias("n_visits")).orderBy("year_month")


def diagnosis_daily_series(visits: DataFrame) -> DataFrame:
    """Visits and admissions per day and diagnosis, plus the 'TODOS' total.

    One rollup aggregate computes both levels in a single pass.
    """
    rows = visits.select(
        day_first_date(F.col("visit_date")).alias("day"),
        F.upper(F.replace(strip_ws(F.col("diagnosis_code")), F.lit("."), F.lit(""))).alias("diag"),
        F.col("bed").isNotNull().alias("admit")).where(F.col("day").isNotNull())
    out = rows.rollup("day", "diag").agg(F.count(F.lit(1)).alias("visits"),
                                        F.count_if("admit").alias("admissions"),
                                        F.grouping("day").alias("_gd"), F.grouping("diag").alias("_gx"))
    return out.where(F.col("_gd") == 0).select(
        "day", F.when(F.col("_gx") == 1, F.lit("TODOS")).otherwise(F.col("diag")).alias("diagnosis"),
        "visits", "admissions")


def unexpanded_visits(visits: DataFrame, expanded: DataFrame) -> DataFrame:
    """Dated visits without any stored look-back row."""
    return dated_visits(visits).join(expanded.select("visit_id").distinct(), "visit_id", "left_anti")\
        .select("visit_id", "visit_day")


def lookback_days(visits: DataFrame, expanded: DataFrame | None = None, days: int = 7) -> DataFrame:
    """``days`` rows per dated visit (offset 0 is the visit day), skipping
    visits already present in ``expanded``."""
    dated = dated_visits(visits) if expanded is None else unexpanded_visits(visits, expanded)
    return each_lookback_day(dated, days).select("visit_id", "offset", "day")


def each_lookback_day(dated: DataFrame, days: int = 7) -> DataFrame:
    """``days`` rows per row of ``dated``: ``offset`` days before its ``visit_day``, that ``day``."""
    return dated.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))\
        .withColumn("day", F.date_sub("visit_day", F.col("offset")))


def pseudonym(visit_id, salt: str = "airlens"):
    """Repeatable invented name chosen by a salted hash of the visit id."""
    h = F.xxhash64(F.lit(salt), visit_id)
    given = F.element_at(F.array(*[F.lit(n) for n in GIVEN_NAMES]),
                         (F.pmod(h, F.lit(len(GIVEN_NAMES))) + 1).cast("int"))
    family = F.element_at(F.array(*[F.lit(n) for n in FAMILY_NAMES]),
                          (F.pmod(F.shiftright(h, 20), F.lit(len(FAMILY_NAMES))) + 1).cast("int"))
    return F.concat_ws(" ", given, family)


def visit_pseudonyms(visits: DataFrame, salt: str = "airlens") -> DataFrame:
    return visits.select("visit_id", pseudonym(F.col("visit_id"), salt).alias("patient_name"))


def staging_clean(visits: DataFrame, salt: str = "airlens") -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of the staged export. Rows whose visit date is
    null, empty or unparsable are rejected with a reason."""
    day = day_first_date(F.col("visit_date"))
    typed = visits.select(
        "visit_id",
        none_to_null(keep_digits(F.col("visit_code"))).alias("visit_code"),
        pseudonym(F.col("visit_id"), salt).alias("patient_name"),
        day.alias("visit_day"), "bed",
        day_first_date(F.col("discharge_date")).alias("discharge_day"),
        "diagnosis_code", "admitted",
        day_first_date(F.col("birth_date")).alias("birth_day"),
        none_to_null(keep_ascii_words(none_to_null(F.col("sex")))).alias("sex"),
        none_to_null(keep_ascii_words(none_to_null(F.col("address")))).alias("address"),
        none_to_null(keep_ascii_words(none_to_null(F.col("district")))).alias("district"))
    good = typed.where(F.col("visit_day").isNotNull())
    reason = F.when(F.col("visit_date").isNull(), F.lit("visit_date is null"))\
        .when(strip_ws(F.col("visit_date")) == "", F.lit("visit_date is empty"))\
        .otherwise(F.lit("visit_date is not a day/month/year date"))
    rejects = visits.where(day.isNull()).select("*", reason.alias("reason"))
    return good, rejects


def promotion_rows(visits: DataFrame) -> DataFrame:
    """Dated staged rows re-keyed: new_id = floor(visit_id × 3.14), exact."""
    dated = dated_visits(visits)
    return dated.select(F.expr("visit_id * 314 div 100").cast("long").alias("new_id"), "visit_id",
                        year_month(F.col("visit_day")).alias("year_month"), "visit_day")


_DAY = ("CASE WHEN regexp_matches(regexp_extract({0}, '^\\s*(\\S+)', 1), '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') "
        "THEN try_strptime(regexp_extract({0}, '^\\s*(\\S+)', 1), '%d/%m/%Y')::DATE END")
DAY_SQL = _DAY

VISIT_DATE_PARSE_SQL = f"""
SELECT visit_id, {_DAY.format('visit_date')} AS day, {_DAY.format('visit_date')} IS NOT NULL AS ok
FROM visits
"""

SEVERITY_LABELS_SQL = """
SELECT visit_id, CASE WHEN bed IS NULL THEN 0 ELSE 1 END AS admitted,
       CASE WHEN bed IS NULL THEN 'LEVE' WHEN upper(bed) LIKE '%UTI%' THEN 'GRAVE' ELSE 'MODERADO' END AS severity,
       diagnosis_code || '_' || CASE WHEN bed IS NULL THEN 'LEVE' WHEN upper(bed) LIKE '%UTI%' THEN 'GRAVE'
                                     ELSE 'MODERADO' END AS diagnosis_severity
FROM visits
"""

SEASON_FLAGS_SQL = f"""
SELECT visit_id,
  CASE WHEN md BETWEEN 320 AND 620 THEN 1 ELSE 0 END AS autumn,
  CASE WHEN md BETWEEN 621 AND 922 THEN 1 ELSE 0 END AS winter,
  CASE WHEN md BETWEEN 923 AND 1220 THEN 1 ELSE 0 END AS spring,
  CASE WHEN md >= 1221 OR md <= 319 THEN 1 ELSE 0 END AS summer
FROM (SELECT visit_id, month(d) * 100 + day(d) AS md
      FROM (SELECT visit_id, {_DAY.format('visit_date')} AS d FROM visits) WHERE d IS NOT NULL)
"""

STAGED_MONTHS_SQL = f"""
SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month, count(*) AS n_visits
FROM (SELECT {_DAY.format('visit_date')} AS d FROM visits) WHERE d IS NOT NULL GROUP BY ALL
"""

DIAGNOSIS_DAILY_SERIES_SQL = f"""
WITH r AS (SELECT {_DAY.format('visit_date')} AS day,
                  upper(replace(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g'), '.', '')) AS diag,
                  bed IS NOT NULL AS admit FROM visits)
SELECT day, diag AS diagnosis, count(*) AS visits, count(*) FILTER (WHERE admit) AS admissions
FROM r WHERE day IS NOT NULL GROUP BY day, diag
UNION ALL
SELECT day, 'TODOS', count(*), count(*) FILTER (WHERE admit) FROM r WHERE day IS NOT NULL GROUP BY day
"""

LOOKBACK_DAYS_SQL = f"""
SELECT visit_id, o AS "offset", CAST(d - o * INTERVAL 1 DAY AS DATE) AS day
FROM (SELECT visit_id, {_DAY.format('visit_date')} AS d FROM visits), range(0, 7) t(o)
WHERE d IS NOT NULL
"""

VISIT_MONTH_PROMOTION_SQL = f"""
SELECT visit_id * 314 // 100 AS new_id, visit_id, CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month,
       d AS visit_day
FROM (SELECT visit_id, {_DAY.format('visit_date')} AS d FROM visits) WHERE d IS NOT NULL
"""
