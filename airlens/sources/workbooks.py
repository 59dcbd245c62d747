"""Read XLSX workbook files: a Spark data source with one partition for each sheet.

A workbook is a ZIP archive of XML parts. A task reads its sheet as a stream,
row by row; only the texts that the sheets of a workbook share are held.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from posixpath import join, normpath
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _tag(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _text(item: Element) -> str:
    """Text of a shared or inline string, whose runs may be formatted apart; reading aids are left out."""
    runs = (part if _tag(part) == "t" else part.find("{*}t") for part in item if _tag(part) in ("t", "r"))
    return _ESCAPED.sub(lambda code: chr(int(code[1], 16)), "".join(run.text or "" for run in runs if run is not None))


def _shared_texts(book: ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    texts = []
    with book.open("xl/sharedStrings.xml") as part:
        for _, element in iterparse(part):
            if _tag(element) == "si":
                texts.append(_text(element))
                element.clear()
    return texts


def _sheets(book: ZipFile) -> dict[str, str]:
    """Name of each worksheet and the archive member that holds it."""
    links = {link.get("Id"): link.get("Target") for link in fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    found = {}
    for sheet in fromstring(book.read("xl/workbook.xml")).iterfind("{*}sheets/{*}sheet"):
        link = next(value for name, value in sheet.items() if name.endswith("}id"))
        found[sheet.get("name")] = normpath(join("/xl", links[link])).lstrip("/")
    return found


def _value(cell: Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        text = cell.find("{*}is")
        return None if text is None else _text(text)
    value = cell.findtext("{*}v")
    return shared[int(value)] if cell.get("t") == "s" and value is not None else value


def _column(reference: str) -> int:
    """Place of a cell in its row, from 0: A1 gives 0, AA7 gives 26."""
    place = 0
    for letter in reference.rstrip("0123456789").upper():
        place = place * 26 + ord(letter) - ord("A") + 1
    return place - 1


def _rows(book: ZipFile, member: str) -> Iterator[tuple[int, list[str | None]]]:
    """Number and cells of each row with a filled cell, up to its last one."""
    shared, number, table = _shared_texts(book), 0, None
    with book.open(member) as part:
        for event, element in iterparse(part, ("start", "end")):
            if event == "start" and _tag(element) == "sheetData":
                table = element
            if event == "start" or _tag(element) != "row":
                continue
            number, cells, at = int(element.get("r", number + 1)), {}, -1
            for cell in element.iterfind("{*}c"):
                at = _column(cell.get("r")) if cell.get("r") else at + 1
                value = _value(cell, shared)
                if value is not None:
                    cells[at] = value
            if cells:
                yield number, [cells.get(i) for i in range(max(cells) + 1)]
            table.clear()


@dataclass
class _Sheet(InputPartition):
    path: str
    name: str
    member: str


class _Reader(DataSourceReader):
    def __init__(self, path: str, wanted: list[str] | None):
        self.path, self.wanted = path, wanted

    def partitions(self) -> list[_Sheet]:
        system, root = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(root)
        files = [info] if info.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        found = []
        for path in sorted(file.path for file in files if file.is_file and file.path.lower().endswith(".xlsx")):
            with system.open_input_file(path) as stream, ZipFile(stream) as book:
                sheets = _sheets(book)
            unknown = [name for name in self.wanted or () if name not in sheets]
            if unknown:
                raise ValueError(f"{path} has no sheet named {', '.join(unknown)}")
            found += [_Sheet(path, name, member) for name, member in sheets.items() if self.wanted is None or name in self.wanted]
        return found

    def read(self, partition: _Sheet | None) -> Iterator[tuple]:
        if partition is None:  # no workbook has landed
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(partition.path) as stream, ZipFile(stream) as book:
            for number, cells in _rows(book, partition.member):
                yield partition.path.rpartition("/")[2], partition.name, number, cells


class WorkbookFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "workbook_files"

    def schema(self) -> str:
        return "workbook string, sheet string, row_no int, cells array<string>"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], json.loads(self.options["sheets"]))


def read_workbooks(spark: SparkSession, path: str, sheets: list[str] | None = None) -> DataFrame:
    """One row for each workbook, sheet and row with a filled cell, from an
    XLSX file or all those below a folder.

    ``cells`` holds the texts by column, A first, up to the row's last filled
    one; a missing cell is null. Numbers and dates come as the file stores
    them. ``sheets`` names those to read, by default all; a name that a
    workbook lacks is an error. ``path`` must be one that pyarrow can open on
    the driver and on all executors.
    """
    spark.dataSource.register(WorkbookFiles)
    return spark.read.format("workbook_files").option("path", path).option("sheets", json.dumps(sheets)).load()
