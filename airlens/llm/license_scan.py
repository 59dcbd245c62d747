"""Find licence notices and identifier tags in texts, and judge their licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

# Notice phrases in lower-case words, and the label that each stands for.
NOTICE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices that the scan labels besides those above.
FURTHER_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "all rights reserved": "all-rights-reserved",
    "public domain": "public-domain",
}
IDENTIFIER_TAG = "spdx license identifier"
# How freely a text under each licence may be reused: 1 freely, 0 not at all.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "cc-by-nd": 0.2, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.1
# Names in expressions of licences that notices name differently.
SAME_LICENCE = {"apache-2.0": "apache-2"}

# Separators are the ASCII characters that are neither digits nor letters.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def freedom(licence: str) -> float:
    """Freedom of the longest known licence name that begins ``licence``."""
    names = [name for name in FREEDOM if licence.startswith(name)]
    return FREEDOM[max(names, key=len)] if names else UNKNOWN_FREEDOM


def evaluate_expression(text: str) -> tuple[list[str], float] | None:
    """Licences named by an expression and the freedom that it grants.

    ``or`` lets the reader choose the freer side, ``and`` binds to the stricter
    one, and ``with`` adds an exception that never takes freedom away. Words
    after a complete expression are ignored. Returns None if no expression
    begins the text or its parentheses don't match.
    """
    names, values, waiting = [], [], []

    def apply() -> None:
        right, left, word = values.pop(), values.pop(), waiting.pop()
        values.append({"or": max, "and": min, "with": lambda a, b: a}[word](left, right))

    operand = True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and word not in _STRENGTH and token != ")":
            if not (waiting and waiting[-1] == "with"):
                names.append(SAME_LICENCE.get(word, word))
            values.append(freedom(word))
            operand = False
        elif not operand and word in _STRENGTH:
            while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[word]:
                apply()
            waiting.append(word)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif operand:
            return None
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return names, values[0]


@lru_cache(maxsize=8)
def _automaton(base: tuple[tuple[str, str], ...], further: tuple[tuple[str, str], ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    automaton.add_word(f" {IDENTIFIER_TAG} ", (len(IDENTIFIER_TAG) + 1, None, False))
    for phrases, own in ((further, False), (base, True)):
        for phrase, label in phrases:
            automaton.add_word(f" {phrase} ", (len(phrase) + 1, label, own))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, base: dict[str, str], further: dict[str, str]) -> tuple:
    """Counts, word positions, labels and freedom of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    automaton = _automaton(tuple(base.items()), tuple(further.items()))
    found = [(end - back, label, own) for end, (back, label, own) in automaton.iter(line)]
    notices = sorted((at, label) for at, label, own in found if own)
    first, last = (line.count(" ", 0, at) for at in (notices[0][0], notices[-1][0])) if notices else (None, None)
    labels, scores = {label for _, label, _ in found if label}, [freedom(label) for _, label, _ in found if label]
    if any(label is None for _, label, _ in found):
        for match in _TAG.finditer(text):
            if judged := evaluate_expression(match[1]):
                labels.update(judged[0])
                scores.append(judged[1])
    return (len(words), len(notices), first, last, ",".join(sorted({label for _, label in notices})),
            ",".join(sorted(labels)), min(scores, default=0.0))


def scan_licenses(documents: DataFrame, base: dict[str, str] | None = None, further: dict[str, str] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence findings of every text.

    One Aho-Corasick pass over a text's lower-case words finds all phrases and
    identifier tags at once; a shunting-yard parser then judges the expression
    behind each tag. ``score`` is the freedom to reuse the text under its
    strictest finding, 0 where no licence is named. A null or empty text has no
    words, no labels and score 0. Rows are neither dropped nor merged; columns
    other than the two named are ignored.
    """
    base = NOTICE_PHRASES if base is None else base
    further = FURTHER_PHRASES if further is None else further

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [scan_text(text, base, further) for text in frame["text"]]
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            out = out.astype({"first_word": "Int64", "last_word": "Int64"})
            out.insert(0, "id", frame["id"].to_numpy())
            yield out

    rows = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"id {kind}, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double").withColumnRenamed("id", id_column)
