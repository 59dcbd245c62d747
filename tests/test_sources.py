"""Export readers and the census projection, by round trips over files
written from the tables."""

import os
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from airlens.operators import geometry as geo
from airlens.sources import exports
from airlens.sources.tables import read_table
from airlens.sources.workbooks import read_workbooks


def test_reading_export_round_trip(spark, small, scratch):
    readings = read_table(spark, small, "readings")
    labels = dict((name, label) for label, name in exports.READING_EXPORT_COLUMNS)
    text = readings.select(*[
        (F.date_format("reading_date", "dd/MM/yyyy") if name == "reading_date" else
         F.col(name).cast("string")).alias(labels[name]) for _, name in exports.READING_EXPORT_COLUMNS])
    text.write.option("header", True).option("ignoreLeadingWhiteSpace", False)\
        .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/export")
    back = exports.read_reading_export(spark, f"{scratch}/export")
    want = readings.select(F.to_date("reading_date").alias("reading_date"), "hour", "station_code",
                           "station_name", "parameter_name", "hourly_mean")
    got = back.select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_reading_export_comma_decimals(spark, scratch):
    # Made-up two-line export with a comma decimal and a text value.
    head = ",".join(f'"{label}"' for label, _ in exports.READING_EXPORT_COLUMNS)
    row1 = ",".join(['A', 'B', 'C', '05/03/2022', '01:00', '7', 'Sé', 'O3 (x)', 'ug', '"21,7"'] + ["-"] * 7)
    row2 = ",".join(['A', 'B', 'C', '5/3/2022', '02:00', '7', 'Sé', 'O3 (x)', 'ug', 'n/a'] + ["-"] * 7)
    os.makedirs(f"{scratch}/x")
    with open(f"{scratch}/x/e.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([head, row1, row2]) + "\n")
    rows = exports.read_reading_export(spark, f"{scratch}/x").orderBy("hour").collect()
    assert [r["hourly_mean"] for r in rows] == [21, None]
    assert str(rows[1]["reading_date"]) == "2022-03-05"


def test_visit_export_skips_long_lines_and_pads_short_ones(spark, scratch):
    # Made-up visit export lines: one full, one short, one over-long.
    head = ";".join(label for label, _ in exports.VISIT_EXPORT_COLUMNS)
    full = ";".join(["12.3-4", "05/03/2022 10:00"] + ["x"] * 16)
    short = ";".join(["99", "06/03/2022"])
    long = ";".join(["77", "07/03/2022"] + ["y"] * 17)
    os.makedirs(f"{scratch}/v")
    with open(f"{scratch}/v/v.csv", "w", encoding="iso-8859-1") as fh:
        fh.write("\n".join([head, full, short, long]) + "\n")
    rows = {r["visit_code"]: r for r in exports.read_visit_export(spark, f"{scratch}/v").collect()}
    assert set(rows) == {"12.3-4", "99"}
    assert rows["99"]["sex"] is None and rows["12.3-4"]["sex"] == "x"
    again = {r["visit_code"]: r["visit_id"] for r in exports.read_visit_export(spark, f"{scratch}/v").collect()}
    assert again == {k: r["visit_id"] for k, r in rows.items()}


def test_boundary_files_round_trip(spark, small, scratch):
    rows = pq.read_table(os.path.join(small, "boundaries.parquet")).to_pylist()
    os.makedirs(f"{scratch}/b")
    for r in rows:
        with open(f"{scratch}/b/{r['boundary_id']}.geojson", "w") as fh:
            fh.write(r["geojson"])
    files = exports.read_boundary_files(spark, f"{scratch}/b")
    got = geo.layer_bounds(files).join(files.select("boundary_id", "name"), "boundary_id")
    want = {str(r["boundary_id"]) + ".geojson": r for r in geo.layer_bounds(read_table(spark, small, "boundaries")).collect()}
    for r in got.collect():
        w = want[r["name"]]
        assert (r["min_x"], r["min_y"], r["max_x"], r["max_y"]) == (w["min_x"], w["min_y"], w["max_x"], w["max_y"])


def test_visit_export_finds_columns_by_label(spark, scratch):
    # Made-up visit export whose columns stand in reverse order.
    labels = [label for label, _ in exports.VISIT_EXPORT_COLUMNS][::-1]
    os.makedirs(f"{scratch}/r")
    with open(f"{scratch}/r/v.csv", "w", encoding="iso-8859-1") as fh:
        fh.write(";".join(labels) + "\n" + ";".join(f"of {label}" for label in labels) + "\n")
    row = exports.read_visit_export(spark, f"{scratch}/r").first()
    assert all(row[name] == f"of {label}" for label, name in exports.VISIT_EXPORT_COLUMNS)


def test_reading_exports_by_label(spark):
    labels = [label for label, _ in exports.READING_EXPORT_COLUMNS]
    line = lambda day, mean: ",".join({"Data": day, "Média Horária ": mean, "Nome Estação ": '"Vale, ""A"""', "Taxa": ""}.get(x, "-") for x in labels)
    text = "\n".join([",".join(labels), line("5/3/2022", '"21,7"'), line("31/02/2022", "3"), "", line("06/03/2022", "s/d"), ""])
    table = spark.createDataFrame([(1, text), (2, text.replace("Taxa", "Tax")), (3, "")], "file_id long, content string")
    rows, rejects, failures = exports.parse_reading_exports(table)
    got = [(r["row_no"], str(r["day"]), r["hourly_mean"], r["station_name"], r["rate"], r["kind"]) for r in rows.orderBy("row_no").collect()]
    assert got == [(1, "2022-03-05", 21, 'Vale, "A"', None, "-"), (3, "2022-03-06", None, 'Vale, "A"', None, "-")]
    assert [(r["file_id"], r["row_no"]) for r in rejects.collect()] == [(1, 2)]
    assert sorted((r["file_id"], len(r["missing"])) for r in failures.collect()) == [(2, 1), (3, 17)]


def test_visit_export_reads_quoted_text(spark, scratch):
    # Made-up visit export: quoted separators, quotes and a line break, and the text None.
    names = [name for _, name in exports.VISIT_EXPORT_COLUMNS]
    os.makedirs(f"{scratch}/q")
    with open(f"{scratch}/q/v.csv", "w", encoding="iso-8859-1", newline="") as fh:
        fh.write(";".join(label for label, _ in exports.VISIT_EXPORT_COLUMNS) + "\n" + '1;None; é ;"a;""b""\r\nc";;x' + "\n" + ";" * 20 + "y\n")
    row, = exports.read_visit_export(spark, f"{scratch}/q").select(*names).collect()
    assert list(row)[:6] == ["1", None, " é ", 'a;"b"\r\nc', None, "x"] and not any(list(row)[6:])


def test_workbooks(spark, scratch):
    # A made-up workbook with shared, formatted and inline texts, a number, gaps and rows without numbers.
    parts = {
        "xl/workbook.xml": '<workbook xmlns="m" xmlns:r="o"><sheets><sheet name="One &amp; two" r:id="a"/><sheet name="Last" r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<R><L Id="a" Target="worksheets/s1.xml"/><L Id="b" Target="/xl/worksheets/s2.xml"/></R>',
        "xl/sharedStrings.xml": '<sst xmlns="m"><si><t> a </t></si><si><r><t>b</t></r><rPh><t>no</t></rPh><r><t>_x000D_c</t></r></si></sst>',
        "xl/worksheets/s1.xml": '<w xmlns="m"><sheetData><row r="2"><c r="AA2" t="s"><v>1</v></c><c r="B2" t="s"><v>0</v></c><c r="AC2"/></row><row r="4"/>'
                                '<row r="7"><c r="A7"><v>1.5</v></c></row></sheetData></w>',
        "xl/worksheets/s2.xml": '<w xmlns="m"><sheetData><row><c t="inlineStr"><is><t>x</t></is></c><c/><c t="inlineStr"><is><t/></is></c></row></sheetData></w>',
    }
    with ZipFile(f"{scratch}/b.xlsx", "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    rows = {(r["workbook"], r["sheet"], r["row_no"]): r["cells"] for r in read_workbooks(spark, scratch).collect()}
    assert rows == {("b.xlsx", "One & two", 2): [None, " a ", *[None] * 24, "b\rc"], ("b.xlsx", "One & two", 7): ["1.5"],
                    ("b.xlsx", "Last", 1): ["x", None, ""]}
    assert [r["sheet"] for r in read_workbooks(spark, f"{scratch}/b.xlsx", ["Last"]).collect()] == ["Last"]
    with pytest.raises(Exception, match="no sheet named Other"):
        read_workbooks(spark, scratch, ["Last", "Other"]).collect()
    os.makedirs(f"{scratch}/none")
    assert read_workbooks(spark, f"{scratch}/none").isEmpty()
