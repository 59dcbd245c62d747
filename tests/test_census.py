"""Census jobs checked against a plain-Python reading of the same lines."""

import csv
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest


def _files(folder):
    table = pq.read_table(os.path.join(folder, "census_files.parquet")).to_pylist()
    files = {}
    for row in table:
        files.setdefault(row["file_name"], {})[row["line_no"]] = bytes(row["raw"])
    return files


def _encoding(lines):
    raws = [lines[k] for k in sorted(lines)]
    def ok(codec):
        try:
            for r in raws:
                r.decode(codec)
            return True
        except UnicodeDecodeError:
            return False
    if ok("utf-8"):
        return "utf-8-sig" if raws[0].startswith(b"\xef\xbb\xbf") else "utf-8"
    return "cp1252" if ok("cp1252") else "latin-1"


def _outside(text, d):
    return re.sub(r'"[^"]*"', "", text).count(d)


def _delimiter(lines):
    texts = {k: v.decode("latin-1") for k, v in lines.items()}
    sample = [texts[k] for k in sorted(texts) if 2 <= k <= 20]
    for d in ("\t", ";", ","):
        head = _outside(texts[1], d)
        if head > 0 and 2 * sum(1 for t in sample if _outside(t, d) == head) > len(sample):
            return d
    return ";"


def _decode(raw, encoding):
    codec = {"utf-8-sig": "utf-8", "utf-8": "utf-8"}.get(encoding, encoding)
    text = raw.decode(codec)
    return text[1:] if encoding == "utf-8-sig" and text.startswith("﻿") else text


def _clean(value):
    if value is None:
        return None
    value = value.strip()
    return None if value in ("", ".") else value


def _header(name):
    name = name.strip().strip("\"'").strip().lower()
    return "cd_setor" if name == "setor" else name


def csv_module_cells(folder):
    out = {}
    for name, lines in _files(folder).items():
        enc, delim = _encoding(lines), _delimiter(lines)
        parsed = {k: next(csv.reader([_decode(v, enc)], delimiter=delim)) for k, v in lines.items()}
        header = [_header(h) for h in parsed[1]]
        for k, fields in parsed.items():
            if k < 2:
                continue
            for i, col in enumerate(header):
                raw = fields[i] if i < len(fields) else None
                out[(name, k, col)] = (raw, _clean(raw))
    return out


def _slug(text):
    text = unicodedata.normalize("NFKD", text)
    text = "".join(c for c in text if not unicodedata.combining(c)).lower()
    return re.sub(r"[^a-z0-9]+", "_", text).strip("_")


def test_slugify_examples(spark):
    from pyspark.sql import functions as F
    from airlens.functions.text import slugify
    df = spark.createDataFrame([("Área (km²)",), ("Nº de óbitos",), ("--",), ("ﬁm ™",)], "value string")
    got = [r[0] for r in df.select(slugify(F.col("value"))).collect()]
    assert got == ["area_km2", "no_de_obitos", "", "fim_tm"]


def _lenient(value):
    if re.match(r"^[+-]?\d+$", value):
        return ("int", int(value), None, None)
    if re.match(r"^[+-]?\d+[.,]\d+$", value):
        return ("double", None, float(value.replace(",", ".")), None)
    return ("text", None, None, value)


def _strict(clean, sql_type):
    from decimal import ROUND_HALF_UP, Decimal
    if clean is None:
        return True, None
    if sql_type == "int":
        if not re.match(r"^[+-]?\d+$", clean) or not -2 ** 31 <= int(clean) < 2 ** 31:
            return False, None
        return True, int(clean)
    p, sc = map(int, re.findall(r"\d+", sql_type))
    text = clean.replace(".", "").replace(",", ".") if "," in clean else clean
    if not re.match(r"^[+-]?(\d+\.?\d*|\.\d+)$", text):
        return False, None
    value = Decimal(text).quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
    if len(value.as_tuple().digits) - sc > p - sc and abs(value) >= Decimal(10) ** (p - sc):
        return False, None
    return True, value
