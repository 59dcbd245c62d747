"""Text expressions: accent/case folding, codes, slugs and scrubbing.

All of these are native column expressions (``translate``, ``regexp_replace``,
``lower``), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# ASCII file, group, record and unit separators.
_WS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _decomposition_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """Characters whose compatibility decomposition without combining marks
    differs from themselves, generated from ``unicodedata``.

    Ranges: Latin-1 Supplement and Latin Extended-A/B, spacing modifiers,
    Latin Extended Additional, super- and subscripts, letter-like symbols,
    the Latin ligatures and the full-width forms. Single-character results
    go to a ``translate`` table, longer ones to ``replace`` calls.
    """
    ranges = [(0x00A0, 0x0250), (0x02B0, 0x0300), (0x1E00, 0x1F00), (0x2070, 0x20A0),
              (0x2100, 0x2190), (0xFB00, 0xFB07), (0xFF01, 0xFF5F)]
    src, dst, multi = [], [], []
    for lo, hi in ranges:
        for code in range(lo, hi):
            ch = chr(code)
            out = _strip_marks(ch)
            if out == ch:
                continue
            if len(out) == 1:
                src.append(ch)
                dst.append(out)
            else:
                multi.append((ch, out))
    return "".join(src), "".join(dst), multi


_DECOMP_FROM, _DECOMP_TO, _DECOMP_MULTI = _decomposition_tables()


def strip_ws(col: Column) -> Column:
    """Remove white space (tabs and newlines included) at both ends."""
    return F.btrim(col, F.lit(_WS))


def strip_accents(col: Column) -> Column:
    """Drop accents: combining marks removed and precomposed letters mapped
    to their base letter by one ``translate``. ASCII text, which has as many
    bytes as characters, has none and is returned as it is."""
    plain = F.translate(F.regexp_replace(col, r"\p{M}+", ""), _DECOMP_FROM, _DECOMP_TO)
    return F.when(F.octet_length(col) > F.char_length(col), plain).otherwise(col)


def compatibility_fold(col: Column) -> Column:
    """NFKD-style folding without marks, including the characters that
    expand to several (ligatures, fractions, letter-like symbols). The
    expansions only run on text holding a non-ASCII character."""
    out = col
    for ch, rep in _DECOMP_MULTI:
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return F.when(col.rlike(r"[^\x00-\x7F]"), strip_accents(out)).otherwise(col)


def fold_key(col: Column) -> Column:
    """Comparison key ignoring case, accents and surrounding spaces.

    Used as an equi-join key so name matching stays a hash join.
    """
    return F.lower(strip_accents(strip_ws(col)))


def pollutant_code(label: Column, delimiter: str = "(") -> Column:
    """Trimmed text before the first ``delimiter``; empty when it is absent.

    'NO2 (Dióxido de Nitrogênio)' gives 'NO2', 'TEMP(Temperatura do Ar)'
    gives 'TEMP' and a label without the delimiter gives ''.
    """
    pos = F.instr(label, delimiter)
    return strip_ws(F.when(pos > 0, label.substr(F.lit(1), pos - 1))
                    .otherwise(F.when(label.isNotNull(), F.lit(""))))


def slugify(col: Column) -> Column:
    """Field-name slug: decomposed, marks dropped, lower-case, runs of other
    characters to one '_', no leading or trailing '_'.

    'Área (km²)' gives 'area_km2'.
    """
    folded = F.lower(compatibility_fold(col))
    return F.regexp_replace(F.regexp_replace(folded, "[^a-z0-9]+", "_"), "^_+|_+$", "")


def keep_digits(col: Column) -> Column:
    """Only the ASCII digits of the text."""
    return F.regexp_replace(col, "[^0-9]", "")


def keep_ascii_words(col: Column) -> Column:
    """Only ASCII letters, digits and spaces; accented letters are deleted."""
    return F.regexp_replace(col, "[^A-Za-z0-9 ]", "")


def none_to_null(col: Column) -> Column:
    """The literal text 'None' and the empty string become null."""
    return F.when(col.isin("None", ""), F.lit(None).cast("string")).otherwise(col)


def null_tokens(col: Column) -> Column:
    """Strip white space; empty and '.' become null."""
    cleaned = strip_ws(col)
    return F.when(cleaned.isin("", "."), F.lit(None).cast("string")).otherwise(cleaned)
