"""Readers for the text exports the study receives: portal reading
exports, the hospital's visit export and boundary GeoJSON files.

Each reader is a single ``spark.read`` over a folder of files, so files are
split and read in parallel; the mapping to the study's column names is one
``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.dates import day_first_date
from airlens.functions.delimited import split_fields
from airlens.functions.numbers import leading_int
from airlens.functions.text import strip_ws

# Column labels of the portal's reading export, as the portal writes them
# (several end in a space), and the reading column each one feeds.
READING_EXPORT_COLUMNS = (
    ("Tipo de Rede ", "network_type"), ("Tipo de Monitoramento ", "monitoring_type"), ("Tipo ", "kind"),
    ("Data", "reading_date"), ("Hora", "hour"), ("Código Estação ", "station_code"),
    ("Nome Estação ", "station_name"), ("Nome Parâmetro ", "parameter_name"),
    ("Unidade de Medida ", "unit"), ("Média Horária ", "hourly_mean"), ("Média Móvel ", "moving_mean"),
    ("Válido", "valid"), ("Dt. Amostragem", "sampled_at"), ("Dt. Instalação", "installed_at"),
    ("Dt. Retirada ", "removed_at"), ("Concentração", "concentration"), ("Taxa", "rate"),
)

# Column labels of the hospital's visit export, in file order, and the
# visit column each one feeds.
VISIT_EXPORT_COLUMNS = (
    ("CD_ATENDIMENTO", "visit_code"), ("DT_ATENDIMENTO", "visit_date"), ("TP_ATENDIMENTO", "visit_type"),
    ("DS_ORI_ATE", "origin"), ("DS_LEITO", "bed"), ("DT_PREVISTA_ALTA", "expected_discharge"),
    ("DT_ALTA", "discharge_date"), ("CD_SGRU_CID", "diagnosis_group"), ("CD_CID", "diagnosis_code"),
    ("DS_CID", "diagnosis_text"), ("SN_INTERNADO", "admitted"), ("DS_ENDERECO", "address"),
    ("NR_ENDERECO", "address_number"), ("NM_BAIRRO", "district"), ("NR_CEP", "postal_code"),
    ("DT_NASC", "birth_date"), ("IDADE", "age"), ("TP_SEXO", "sex"),
)


def read_reading_export(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV reading exports mapped to the reading schema. Labels are
    matched after trimming, so a lost trailing space does not matter. The
    day is read day-first; the hourly mean keeps the text before a decimal
    comma ('21,7' gives 21) and other text gives null."""
    raw = spark.read.option("header", True).csv(path)
    by_label = {c.strip(): c for c in raw.columns}
    missing = [label for label, _ in READING_EXPORT_COLUMNS if label.strip() not in by_label]
    if missing:
        raise ValueError(f"reading export lacks columns: {missing}")

    def col(label):
        return F.col(f"`{by_label[label.strip()]}`")

    out = []
    for label, name in READING_EXPORT_COLUMNS:
        c = col(label)
        if name == "reading_date":
            c = day_first_date(c)
        elif name == "hourly_mean":
            c = leading_int(c)
        elif name == "station_code":
            c = strip_ws(c).try_cast("bigint")
        out.append(c.alias(name))
    return raw.select(*out, F.col("_metadata.file_path").alias("source_file"))


def parse_reading_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows, rejects, failures) of landed reading exports, one file per row.

    The header's trimmed labels name the columns in any order; others are
    ignored. ``rejects`` has the data rows without a valid day, ``failures``
    the files that lack a label, with the labels. Empty and missing cells are
    null; the hourly mean keeps the text before a decimal comma."""
    lines = exports.select("file_id", F.filter(F.split("content", r"\r?\n"), lambda line: strip_ws(line) != "").alias("lines"))
    comma = F.lit(",")
    files = lines.select("file_id", F.transform(split_fields(F.coalesce(F.get("lines", 0), F.lit("")), comma), strip_ws).alias("header"),
                         F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))).alias("lines"))
    labels = F.array(*[F.lit(label.strip()) for label, _ in READING_EXPORT_COLUMNS])
    files = files.withColumn("missing", F.array_except(labels, F.col("header")))
    failures = files.where(F.size("missing") > 0).select("file_id", "missing")
    cells = files.where(F.size("missing") == 0).select("file_id", "header", F.posexplode("lines").alias("at", "line"))\
        .select("file_id", (F.col("at") + 1).alias("row_no"), "header", split_fields(F.col("line"), comma).alias("fields"))

    def cell(label: str):
        text = F.get(F.col("fields"), (F.array_position(F.col("header"), F.lit(label.strip())) - 1).cast("int"))
        return F.when(strip_ws(text) != "", text)

    named = {"day" if name == "reading_date" else name: cell(label) for label, name in READING_EXPORT_COLUMNS}
    rows = cells.select("file_id", "row_no", "fields", *[value.alias(name) for name, value in named.items()])
    typed = rows.withColumns({"day": day_first_date(F.col("day")), "hourly_mean": leading_int(F.col("hourly_mean"))})
    return (typed.where("day IS NOT NULL").select("file_id", "row_no", *named),
            typed.where("day IS NULL").select("file_id", "row_no", "fields"), failures)


def read_visit_export(spark: SparkSession, path: str) -> DataFrame:
    """Latin-1, ';'-separated visit exports whose header labels name the
    columns, in any order. Short lines are padded with nulls; lines with text
    beyond the header's columns are skipped. Quoted text may hold separators, doubled
    quotes and line breaks, so a file is read by one task, as a stream. Empty
    text and the text 'None' are null. ``visit_id`` is a hash of the file and
    the line's fields, so it repeats from run to run. All files of ``path``
    have the same column order; a missing label fails the read."""
    names = [name for _, name in VISIT_EXPORT_COLUMNS]
    reader = spark.read.option("header", True).option("sep", ";").option("encoding", "ISO-8859-1")\
        .option("multiLine", True).option("escape", '"')
    labels = [label.strip() for label in reader.csv(path).columns]
    missing = [label for label, _ in VISIT_EXPORT_COLUMNS if label not in labels]
    if missing:
        raise ValueError(f"visit export lacks columns: {missing}")
    places = [f"c{i}" for i in range(len(labels))]
    beyond = [f"beyond{i}" for i in range(len(labels))]
    raw = reader.option("mode", "PERMISSIVE").schema(", ".join(f"{c} string" for c in [*places, *beyond])).csv(path)
    kept = raw.where(F.coalesce(*beyond).isNull()).select(
        *[F.col(places[labels.index(label)]).alias(name) for label, name in VISIT_EXPORT_COLUMNS], "_metadata")
    visit_id = F.xxhash64(F.col("_metadata.file_path"), *[F.coalesce(F.col(n), F.lit("\u0000")) for n in names])
    return kept.select(visit_id.alias("visit_id"), *[F.when(~F.col(n).isin("", "None"), F.col(n)).alias(n) for n in names])


def read_boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON files as boundary rows (boundary_id, name, geojson): one row
    per file, its id a hash of its path, its name the file name."""
    files = spark.read.option("wholetext", True).text(path)
    return files.select(F.xxhash64(F.col("_metadata.file_path")).alias("boundary_id"),
                        F.col("_metadata.file_name").alias("name"), F.col("value").alias("geojson"))
