"""Number parsing for exported text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlens.functions.text import strip_ws


def leading_int(text: Column) -> Column:
    """Integer from the text before the first comma: '21,7' gives 21,
    '-0,5' gives 0; anything else gives null."""
    head = strip_ws(F.substring_index(text, ",", 1))
    return F.when(head.rlike(r"^[+-]?\d+$"), head.try_cast("int"))


def lenient_kind(text: Column) -> Column:
    """'int' for optional sign and digits, 'double' for digits, one '.' or ','
    and digits, else 'text'. Null stays null."""
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(text.rlike(r"^[+-]?\d+$"), F.lit("int"))
            .when(text.rlike(r"^[+-]?\d+[.,]\d+$"), F.lit("double"))
            .otherwise(F.lit("text")))


def lenient_int(text: Column) -> Column:
    return F.when(lenient_kind(text) == "int", text.try_cast("bigint"))


def lenient_double(text: Column) -> Column:
    return F.when(lenient_kind(text) == "double",
                  F.replace(text, F.lit(","), F.lit(".")).try_cast("double"))


def strict_decimal_text(text: Column) -> Column:
    """Normalise a decimal: if it holds a comma, dots are thousands marks and
    the comma is the decimal point ('1.234,56' gives '1234.56')."""
    return F.when(text.contains(","),
                  F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))\
        .otherwise(text)
