"""Landed portal pages and temperature exports turned into reading rows.

Pages: each page is judged (updating, no records, no table, good); good
pages give their second table's rows, keyed by header label. Temperature
exports: a preamble names the station; dated hourly rows follow. Both are
row-wise expressions over one landed document per row, so the work spreads
over as many tasks as there are documents; the only shuffles are the
"latest page per file name" aggregate and the final unions' writers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions import html as H
from airlens.functions.dates import day_first_date, utc_date
from airlens.functions.numbers import leading_int
from airlens.functions.text import strip_ws

# Portal messages, as the portal writes them, and the outcome they give.
UPDATING_TEXT = "Atualizando base de dados! Por favor, tente novamente em 5 minutos"
NO_RECORDS_TEXT = "Nenhum Registro Encontrado para o Filtro de Pesquisa"
DONE_STATUS = "FINALIZADO"

# Header label of the data table → reading column.
PAGE_COLUMNS = (
    ("Data", "day"), ("Hora", "hour"), ("Código Estação", "station_code"),
    ("Nome Estação", "station_name"), ("Nome Parâmetro", "parameter_name"),
    ("Unidade de Medida", "unit"), ("Média Horária", "hourly_mean"), ("Válido", "valid"),
)

# Constants of temperature readings in the reading schema.
TEMPERATURE_PARAMETER = "TEMP(Temperatura do Ar)"
TEMPERATURE_UNIT = "C"
TEMPERATURE_VALID = "sim"
UNUSED = "-"
STATION_NAME_LABELS = ("Nome da estação", "Nome da estao")

# Plotted parameters and their portal codes, for the coverage plan.
PARAMETER_CODES = (("MP10", 12), ("NO", 17), ("NO2", 15), ("O3", 63), ("TEMP", 25), ("UR", 28))


# Pages ----------------------------------------------------------------------

def _outcome():
    """Outcome of a page from its html; tests in order, case-sensitive."""
    html = F.col("html")
    return (F.when(html.contains(UPDATING_TEXT), F.lit("updating"))
               .when(html.contains(NO_RECORDS_TEXT), F.lit("no_records"))
               .when(H.table_count(html) < 2, F.lit("no_table"))
               .otherwise(F.lit("good")))


def page_judgement() -> tuple[Column, Column]:
    """Outcome of a page from its ``html``, and the status that the ledger keeps."""
    outcome = _outcome()
    message = (F.when(outcome == "updating", F.lit(UPDATING_TEXT))
               .when(outcome == "no_records", F.lit(NO_RECORDS_TEXT))
               .otherwise(F.lit("no table")))
    status = F.when(outcome == "good", F.lit(DONE_STATUS))\
        .otherwise(F.substring(F.concat(F.lit("error: "), message), 1, 50))
    return outcome, status


def page_outcome(pages: DataFrame) -> DataFrame:
    """outcome and ledger status of each page."""
    outcome, status = page_judgement()
    return pages.select("page_id", "file_name", outcome.alias("outcome"), status.alias("status"))


def _data_rows(pages: DataFrame) -> DataFrame:
    """(page_id, header, row_no, cells) for the data rows of each page's
    second table: row 1 of the table is a title, row 2 the header."""
    table = F.get(H.tables(F.col("html")), 1)
    with_rows = pages.where(H.table_count(F.col("html")) >= 2).select(
        "page_id", H.rows(table).alias("_rows"))
    header = F.transform(H.cells(F.get(F.col("_rows"), 1)), lambda c: H.cell_text(c, drop_breaks=False))
    body = F.slice(F.col("_rows"), 3, F.greatest(F.size("_rows") - 2, F.lit(0)))
    return with_rows.select("page_id", header.alias("header"),
                            F.posexplode(body).alias("_pos", "_row")).select(
        "page_id", "header", (F.col("_pos") + 1).alias("row_no"),
        F.transform(H.cells(F.col("_row")), lambda c: H.cell_text(c)).alias("cells"))


def page_table_extract(pages: DataFrame) -> DataFrame:
    """One row per data cell: page_id, row_no, col_no, header, value."""
    rows = _data_rows(pages)
    return rows.select("page_id", "row_no", "header", F.posexplode("cells").alias("_c", "value"))\
        .select("page_id", "row_no", (F.col("_c") + 1).alias("col_no"),
                F.get(F.col("header"), F.col("_c")).alias("header"), "value")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Of pages sharing a file name, the latest by (landed_at, page_id)."""
    latest = pages.groupBy("file_name").agg(F.max(F.struct("landed_at", "page_id")).alias("_l"))\
        .select(F.col("_l.page_id").alias("page_id"))
    return pages.join(latest, "page_id", "left_semi")


def page_readings(pages: DataFrame) -> DataFrame:
    """Reading rows of the good, latest pages: page_id, row_no, day, hour,
    station_code, station_name, parameter_name, unit, hourly_mean, valid."""
    return page_rows(latest_pages(pages).where(_outcome() == "good"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Reading rows of the given pages' data tables, columns found by label."""
    rows = _data_rows(pages)

    def field(label):
        pos = F.array_position(F.col("header"), F.lit(label))
        return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))

    picked = {name: field(label) for label, name in PAGE_COLUMNS}
    return rows.select(
        "page_id", "row_no", day_first_date(picked["day"]).alias("day"),
        picked["hour"].alias("hour"), picked["station_code"].alias("station_code"),
        picked["station_name"].alias("station_name"), picked["parameter_name"].alias("parameter_name"),
        picked["unit"].alias("unit"), leading_int(picked["hourly_mean"]).alias("hourly_mean"),
        picked["valid"].alias("valid"))


def coverage_plan(stations: DataFrame, start: str = "2022-01-01", end: str = "2023-01-01",
                  network: str = "A", data_type: str = "P") -> DataFrame:
    """Every station × plotted parameter for the period, without duplicates.
    The six parameters are a literal array exploded per station, not a join."""
    params = F.array(*[F.lit(code) for _n, code in PARAMETER_CODES])
    plan = stations.select("station_code", F.explode(params).alias("parameter_code")).distinct()
    return plan.select("station_code", "parameter_code", F.to_date(F.lit(start)).alias("start_date"),
                       F.to_date(F.lit(end)).alias("end_date"), F.lit(network).alias("network"),
                       F.lit(data_type).alias("data_type"))


def page_coverage_status(stations: DataFrame, pages: DataFrame) -> DataFrame:
    """Plan rows with the status of their latest landed page and a pending flag."""
    judged = page_outcome(pages).select("page_id", "status")
    latest = pages.join(judged, "page_id").groupBy("station_code", "parameter_code").agg(
        F.max_by("status", F.struct("landed_at", "page_id")).alias("status"))
    plan = coverage_plan(stations)
    out = plan.join(latest, ["station_code", "parameter_code"], "left")
    pending = F.col("status").isNull() | (F.col("status") != DONE_STATUS)
    return out.select("station_code", "parameter_code", "start_date", "end_date", "network",
                      "data_type", "status", pending.alias("pending"))


def page_fetch_list(stations: DataFrame, pages: DataFrame) -> DataFrame:
    """Plan rows still to be fetched, with the file name to save the page under."""
    pending = page_coverage_status(stations, pages).where("pending")
    day = lambda name: F.date_format(name, "ddMMyyyy")
    name = F.concat(F.concat_ws("_", day("start_date"), day("end_date"), F.col("station_code").cast("string"),
                                F.col("parameter_code").cast("string")), F.lit(".html"))
    return pending.select("station_code", "parameter_code", "start_date", "end_date", "network", "data_type", name.alias("file_name"))


# Temperature exports ---------------------------------------------------------

def temperature_rows(exports: DataFrame) -> DataFrame:
    """Parsed rows of the '.csv' exports: file_id, line_no, station_code,
    station_name, day, hour, value. Lines from 9 on with at least three ';'
    fields and a non-empty value give a row."""
    lines = exports.where(F.col("file_name").endswith(".csv")).select(
        "file_id", F.split(F.col("content"), r"\r?\n").alias("_lines"))
    line4, line5 = F.get(F.col("_lines"), 3), F.get(F.col("_lines"), 4)
    code = F.replace(strip_ws(F.get(F.split(line4, ";"), 1)), F.lit(","), F.lit(""))
    has_label = None
    for label in STATION_NAME_LABELS:
        has_label = line5.contains(label) if has_label is None else has_label | line5.contains(label)
    name = F.when(has_label, strip_ws(F.get(F.split(line5, ";"), 1)))
    body = lines.select("file_id", code.alias("station_code"), name.alias("station_name"),
                        F.posexplode("_lines").alias("_i", "_line")).where(F.col("_i") >= 8)
    parts = F.split(strip_ws(F.col("_line")), ";")
    value_text = strip_ws(F.substring_index(strip_ws(F.get(parts, 2)), ",", 1))
    rows = body.select("file_id", (F.col("_i") + 1).alias("line_no"), "station_code", "station_name",
                       parts.alias("_p"), value_text.alias("_v"))
    rows = rows.where((F.size("_p") >= 3) & (F.col("_v") != ""))
    return rows.select("file_id", "line_no", "station_code", "station_name",
                       day_first_date(strip_ws(F.get(F.col("_p"), 0))).alias("day"),
                       strip_ws(F.get(F.col("_p"), 1)).alias("hour"),
                       leading_int(F.col("_v")).alias("value"))


def temperature_readings(exports: DataFrame) -> DataFrame:
    """Temperature rows widened to the reading schema. A file with any row
    whose day does not parse is not loaded at all (it stays for a later
    run), so a file is loaded whole or not at all."""
    rows = temperature_rows(exports)
    failed = rows.where(F.col("day").isNull()).select("file_id").distinct()
    good = rows.join(failed, "file_id", "left_anti")
    return good.select(
        "file_id", "line_no", "day", "hour", "station_code", "station_name",
        F.lit(TEMPERATURE_PARAMETER).alias("parameter_name"), F.lit(TEMPERATURE_UNIT).alias("unit"),
        F.col("value").alias("hourly_mean"), F.lit(TEMPERATURE_VALID).alias("valid"),
        F.lit(UNUSED).alias("moving_mean"))


def combined_readings(stored: DataFrame, page_rows: DataFrame, temperature: DataFrame) -> DataFrame:
    """Stored readings, page rows and temperature rows in one table; nothing
    is de-duplicated."""
    cols = ["source", "source_id", "row_no", "day", "hour", "station_code", "station_name",
            "parameter_name", "hourly_mean"]
    a = stored.select(F.lit("stored").alias("source"), F.col("reading_id").alias("source_id"),
                      F.lit(0).alias("row_no"), utc_date(F.col("reading_date")).alias("day"), "hour",
                      F.col("station_code").cast("string").alias("station_code"), "station_name",
                      "parameter_name", F.col("hourly_mean").cast("int").alias("hourly_mean"))
    b = page_rows.select(F.lit("page").alias("source"), F.col("page_id").alias("source_id"), "row_no",
                         *cols[3:])
    c = temperature.select(F.lit("temperature").alias("source"), F.col("file_id").alias("source_id"),
                           F.col("line_no").alias("row_no"), *cols[3:])
    return a.select(*cols).unionByName(b.select(*cols)).unionByName(c.select(*cols))


# Reference SQL (DuckDB) of the page outcome.

PAGE_OUTCOME_SQL = f"""
SELECT page_id, file_name, outcome,
       CASE WHEN outcome = 'good' THEN '{DONE_STATUS}'
            ELSE substr('error: ' || CASE outcome WHEN 'updating' THEN '{UPDATING_TEXT}'
                                                 WHEN 'no_records' THEN '{NO_RECORDS_TEXT}'
                                                 ELSE 'no table' END, 1, 50) END AS status
FROM (SELECT page_id, file_name,
             CASE WHEN contains(html, '{UPDATING_TEXT}') THEN 'updating'
                  WHEN contains(html, '{NO_RECORDS_TEXT}') THEN 'no_records'
                  WHEN len(regexp_extract_all(html, '(?i)<table\\b')) < 2 THEN 'no_table'
                  ELSE 'good' END AS outcome
      FROM portal_pages)
"""
