"""Page and temperature feeds checked against plain-Python parsing."""

import os
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from airlens.plans import feeds


class _Tables(HTMLParser):
    """Collects tables → rows → cell texts with the standard parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self._row, self._cell = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self._row = []
            self.tables[-1].append(self._row)
        elif tag in ("td", "th") and self._row is not None:
            self._cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None:
            self._row.append("".join(self._cell))
            self._cell = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def _parser_cells(folder):
    out = {}
    for page in pq.read_table(os.path.join(folder, "portal_pages.parquet")).to_pylist():
        p = _Tables()
        p.feed(page["html"])
        if len(p.tables) < 2:
            continue
        rows = p.tables[1]
        header = [h.strip() for h in rows[1]] if len(rows) > 1 else []
        for r, row in enumerate(rows[2:], start=1):
            for c, cell in enumerate(row, start=1):
                text = re.sub(r"[\r\n\t]", "", cell).strip()
                out[(page["page_id"], r, c)] = (header[c - 1] if c <= len(header) else None, text or None)
    return out


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_table_extract_matches_html_parser(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    got = {(r["page_id"], r["row_no"], r["col_no"]): (r["header"], r["value"])
           for r in feeds.page_table_extract(spark, folder).collect()}
    assert got == _parser_cells(folder)


def test_page_outcome_examples(spark):
    from airlens.operators.portal import page_outcome
    rows = [(1, "a.html", "<table></table><div>Atualizando base de dados! Por favor, tente novamente em 5 minutos</div>"),
            (2, "b.html", "<table></table><table></table>Nenhum Registro Encontrado para o Filtro de Pesquisa"),
            (3, "c.html", "<table></table>"),
            (4, "d.html", "<TABLE></TABLE><table></table>")]
    df = spark.createDataFrame(rows, "page_id long, file_name string, html string")
    got = {r["page_id"]: (r["outcome"], r["status"]) for r in page_outcome(df).collect()}
    assert got[1] == ("updating", "error: Atualizando base de dados! Por favor, tente "[:50])
    assert got[2][0] == "no_records" and len(got[2][1]) == 50
    assert got[3] == ("no_table", "error: no table")
    assert got[4] == ("good", "FINALIZADO")


def test_page_ingest_keeps_latest_page_and_positions(spark):
    from airlens.operators.portal import page_readings
    head = ("<tr><td>t</td></tr><tr><th>Data</th><th>Hora </th><th>Código Estação </th><th>Nome Estação </th>"
            "<th>Nome Parâmetro </th><th>Unidade de Medida </th><th>Média Horária </th><th>Válido</th></tr>")
    body = "<tr><td>5/3/2022</td><td>01:00</td><td>7</td><td>Sé\n\t</td><td>O3 (x)</td><td></td><td>21,7</td><td>Sim</td></tr>"
    html = "<table></table><table>" + head + body + "</table>"
    rows = [(1, "f.html", "2022-01-01 00:00:00", html), (2, "f.html", "2022-01-02 00:00:00", html)]
    df = spark.createDataFrame(rows, "page_id long, file_name string, landed_at string, html string")\
        .selectExpr("page_id", "file_name", "cast(landed_at as timestamp) landed_at", "html")
    got = page_readings(df).collect()
    assert len(got) == 1 and got[0]["page_id"] == 2
    r = got[0]
    assert (r["station_name"], r["unit"], r["hourly_mean"], str(r["day"])) == ("Sé", None, 21, "2022-03-05")


def test_entities_are_decoded(spark):
    from pyspark.sql import functions as F
    from airlens.functions.html import cell_text
    df = spark.createDataFrame([("A&amp;B &#233;&#xE9; &lt;x&gt; <b>t</b>",)], "c string")
    assert df.select(cell_text(F.col("c"))).first()[0] == "A&B éé <x> t"


def _python_temperature(folder):
    out = {}
    for f in pq.read_table(os.path.join(folder, "temperature_exports.parquet")).to_pylist():
        if not f["file_name"].endswith(".csv"):
            continue
        lines = re.split(r"\r?\n", f["content"])
        code = lines[3].split(";")[1].strip().replace(",", "") if len(lines) > 3 and ";" in lines[3] else None
        name = None
        if len(lines) > 4 and ("Nome da estação" in lines[4] or "Nome da estao" in lines[4]):
            parts = lines[4].split(";")
            name = parts[1].strip() if len(parts) > 1 else None
        for i in range(8, len(lines)):
            parts = lines[i].strip().split(";")
            if len(parts) < 3:
                continue
            value = parts[2].strip().split(",")[0].strip()
            if value == "":
                continue
            number = int(value) if re.fullmatch(r"[+-]?\d+", value) else None
            out[(f["file_id"], i + 1)] = (code, name, parts[1].strip(), number)
    return out


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_temperature_parse_matches_python(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    got = {(r["file_id"], r["line_no"]): (r["station_code"], r["station_name"], r["hour"], r["value"])
           for r in feeds.temperature_file_parse(spark, folder).collect()}
    assert got == _python_temperature(folder)


def test_temperature_ingest_drops_files_with_bad_dates(spark, data_root):
    folder = os.path.join(data_root, "odd")
    parsed = feeds.temperature_file_parse(spark, folder)
    loaded = feeds.temperature_file_ingest(spark, folder)
    bad = {r["file_id"] for r in parsed.where("day is null").collect()}
    got = {r["file_id"] for r in loaded.collect()}
    assert not (bad & got)
    assert loaded.count() == parsed.where(~parsed.file_id.isin(list(bad) or [-1])).count()
