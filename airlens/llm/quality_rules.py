"""Judge texts by counts, and by how far their characters and common words stray from their language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
# Character classes, by the bytes that count for each; a character beyond ASCII counts by its first byte.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", SPACES, ".,;:!?'\"()-", SYMBOLS + "@/\\{}[]^_`~+=")
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members.encode())] = _i
_CLASS_OF[0x80:0xC0] = len(_CLASSES) + 2  # later bytes of a character
_CLASS_OF[0xC0:] = len(_CLASSES) + 1
N_CLASSES = len(_CLASSES) + 2
BLOCK_WORDS = 50_000


def count_text(text: str, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    lines, seen, repeated_lines = text.split("\n"), set(), 0
    if len(set(lines)) < len(lines):
        for line in lines:
            if line in seen:
                repeated_lines += bool(line.strip(SPACES))
            seen.add(line)
    windows, repeated_words = list(zip(words, words[1:], words[2:])), 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated_words += at + 3 - max(at, covered)
                covered = at + 3
    return (len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated_lines, repeated_words)


def class_counts(data: bytes) -> np.ndarray:
    return np.bincount(_CLASS_OF[np.frombuffer(data, dtype=np.uint8)], minlength=N_CLASSES + 1)[:N_CLASSES]


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance, 0 to 1, between a histogram and a reference distribution."""
    p = counts / max(counts.sum(), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(reference > 0, reference * np.log2(reference / middle), 0)
    return float(np.sqrt(max(terms.sum() / 2, 0)))


def language_references(documents: DataFrame, min_share: float = 0.002, text_column: str = "text",
                        language_column: str = "lang") -> dict[str, tuple[np.ndarray, dict[bytes, int], np.ndarray]]:
    """Per language, the distribution of character classes and of its common words over all texts.

    A word is common if it makes up at least ``min_share`` of its language's
    words, so a language has ``1 / min_share`` common words at most, however
    large the corpus. Every word is counted; a task hands on its counts when it
    holds ``BLOCK_WORDS`` different ones. Rows without a text or language don't
    count.
    """

    def rows_of(words: dict[str, Counter], classes: dict[str, np.ndarray]) -> pd.DataFrame:
        rows = [(language, "word", word, n) for language, counts in words.items() for word, n in counts.items()]
        rows += [(language, "words", b"", counts.total()) for language, counts in words.items()]
        rows += [(language, "class", bytes([i]), int(n)) for language, counts in classes.items() for i, n in enumerate(counts)]
        return pd.DataFrame(rows, columns=["lang", "kind", "item", "n"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, classes = defaultdict(Counter), defaultdict(lambda: np.zeros(N_CLASSES, dtype=np.int64))
        for frame in frames:
            for text, language in zip(frame["text"], frame["lang"]):
                data = text.encode()
                words[language].update(data.split())
                classes[language] += class_counts(data)
                if sum(map(len, words.values())) >= BLOCK_WORDS:
                    yield rows_of(words, classes)
                    words.clear()
                    classes.clear()
        yield rows_of(words, classes)

    rows = documents.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    counts = rows.mapInPandas(count, "lang string, kind string, item binary, n long").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    total = counts.where("kind = 'words'").select("lang", F.col("n").alias("total"))
    common = counts.join(total, "lang").where(F.expr("kind <> 'word'") | (F.col("n") >= min_share * F.col("total")))
    found: dict[str, tuple] = {}
    for row in common.orderBy("lang", "kind", "item").collect():
        classes, words, shares = found.setdefault(row["lang"], (np.zeros(N_CLASSES), {}, []))
        if row["kind"] == "class":
            classes[row["item"][0]] = row["n"]
        elif row["kind"] == "word":
            words[bytes(row["item"])] = len(words)
            shares.append(row["n"] / row["total"])
    return {language: (classes / max(classes.sum(), 1), words, np.array([*shares, max(0.0, 1 - sum(shares))]))
            for language, (classes, words, shares) in found.items()}


def judge_quality(documents: DataFrame, references: dict, max_distance: float = 0.32, min_words: int = 50,
                  id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Counts and verdict of every text.

    A text fails the base rules if it has fewer than ``min_words`` words or if
    over half of its words lie in three-word windows that it repeats. Others
    are kept unless ``divergence`` exceeds ``max_distance``: the larger of the
    Jensen-Shannon distances of their character classes and common words to
    their language's reference. Texts without a known language take the nearest
    reference, and with no reference at all the distance is 0. A histogram of n
    words strays from its source by chance, by about ``sqrt(bins / (6 n))``;
    this much is taken off first, so short texts aren't rejected for it.
    Prose of invented or rare words stays below 0.3; tables, code and other text
    full of marks lies above.

    A null text counts as an empty one. Rows are neither dropped nor merged;
    columns other than those named are ignored.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(references)

    def divergence(data: bytes, words: list[bytes], language: str | None) -> float:
        known, times, nearest = shipped.value, None, []
        classes = class_counts(data)
        for name in [language] if language in known else known:
            reference, common, shares = known[name]
            times = times or Counter(words)
            counts = np.array([*map(times.__getitem__, common), 0], dtype=float)
            counts[-1] = len(words) - counts.sum()
            chance = (len(shares) / (6 * len(words))) ** 0.5
            nearest.append(max(jensen_shannon(classes, reference), jensen_shannon(counts, shares) - chance))
        return max(0.0, min(nearest, default=0.0))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, language in zip(frame["text"], frame["lang"]):
                text = text or ""
                data = text.encode()
                words = data.split()
                counts = count_text(text, words)
                failed = len(words) < min_words or 100 * counts[3] > 50 * len(words)
                distance = divergence(data, words, language) if words else 0.0
                rows.append((len(words), *counts, failed, not failed and distance <= max_distance, distance))
            out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "divergence"])
            out.insert(0, "id", frame["id"].to_numpy())
            yield out

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(judge, f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                   "base_failed boolean, kept boolean, divergence double").withColumnRenamed("id", id_column)
