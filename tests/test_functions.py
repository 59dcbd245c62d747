"""Edge cases of the column functions, one per rule they encode."""

import datetime as dt

from pyspark.sql import functions as F

from airlens.functions.dates import day_first_date, season_flags, year_month
from airlens.functions.numbers import leading_int, lenient_double, lenient_int, lenient_kind
from airlens.functions.text import null_tokens, pollutant_code
from airlens.operators.visits import severity_columns


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_day_first_dates(spark):
    got = _one(spark, ["05/03/2022 10:00", "5/3/2022", "31/02/2022", "2022-03-05", "", None, " 7/8/2023"],
               day_first_date)
    assert got == [dt.date(2022, 3, 5), dt.date(2022, 3, 5), None, None, None, None, dt.date(2023, 8, 7)]


def test_pollutant_codes(spark):
    got = _one(spark, ["NO2 (Dióxido de Nitrogênio)", "TEMP(Temperatura do Ar)", "NO2", " O3 (x)", None],
               pollutant_code)
    assert got == ["NO2", "TEMP", "", "O3", None]


def test_numbers(spark):
    assert _one(spark, ["21,7", "-0,5", "17", "abc", "", None], leading_int) == [21, 0, 17, None, None, None]
    values = ["007", "-3,5", "1.234,56", "X", "+4", "2.50"]
    assert _one(spark, values, lenient_kind) == ["int", "double", "text", "text", "int", "double"]
    assert _one(spark, values, lenient_int) == [7, None, None, None, 4, None]
    assert _one(spark, values, lenient_double) == [None, -3.5, None, None, None, 2.5]
    assert _one(spark, [" 1 ", ".", "\t", None], null_tokens) == ["1", None, None, None]


def test_season_boundaries(spark):
    days = [dt.date(2022, 3, 19), dt.date(2022, 3, 20), dt.date(2022, 6, 20), dt.date(2022, 6, 21),
            dt.date(2022, 9, 22), dt.date(2022, 9, 23), dt.date(2022, 12, 20), dt.date(2022, 12, 21),
            dt.date(2031, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    flags = season_flags(F.col("d"))
    rows = df.select(*[c.alias(n) for n, c in flags.items()]).collect()
    names = ["summer", "autumn", "autumn", "winter", "winter", "spring", "spring", "summer", "summer"]
    for r, want in zip(rows, names):
        assert r.asDict() == {n: int(n == want) for n in ("autumn", "winter", "spring", "summer")}
    assert df.select(year_month(F.col("d"))).first()[0] == 202203


def test_severity_rules(spark):
    df = spark.createDataFrame([("UTI 3", "J45"), ("TERAPEUTICO", "J45"), ("", "J10"), (None, "J11"), ("enf", None)],
                               "bed string, code string")
    admitted, severity, diag = severity_columns(F.col("bed"), F.col("code"))
    rows = [tuple(r) for r in df.select(admitted, severity, diag).collect()]
    assert rows == [(1, "GRAVE", "J45_GRAVE"), (1, "GRAVE", "J45_GRAVE"), (1, "MODERADO", "J10_MODERADO"),
                    (0, "LEVE", "J11_LEVE"), (1, "MODERADO", None)]
