"""Tell the languages of texts that may mix several, by expectation-maximisation over n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.textblocks import LOWER, text_blocks, word_spans

BINS = 1 << 16
UNDETERMINED = "und"
# Letters are the ASCII ones and all bytes of characters beyond ASCII.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FOLD = np.where(_LETTER, LOWER, 32).astype(np.uint64)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bin for the three bytes around each position; all that isn't a letter counts as a space.

    A text begins and ends at a space, whatever texts lie beside it.
    """
    here = _FOLD[data]
    before, after = np.roll(here, 1), np.roll(here, -1)
    before[offsets[:-1][offsets[:-1] < len(data)]] = 32
    after[offsets[1:][offsets[1:] > 0] - 1] = 32
    codes = (before << np.uint64(16)) | (here << np.uint64(8)) | after
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def learn_languages(documents: DataFrame, max_documents: int = 4000, text_column: str = "text",
                    language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each n-gram in each of them.

    Learns from a sample of about ``max_documents`` rows per language, chosen by
    the hash of the text, so neither its size nor what the driver receives
    grows with the corpus. Rows without text or language teach nothing; without
    any others no language is learned.
    """
    rows = documents.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((BINS, 0), dtype=np.float32)
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, int(1e6 * max_documents / n) + 1)])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, end, data, offsets in text_blocks(batch.column("text")):
                bins, letters = _trigrams(data, offsets), _LETTER[data]
                for row in range(first, end):
                    part = slice(offsets[row - first], offsets[row - first + 1])
                    counts = totals.setdefault(names[row], np.zeros(BINS, dtype=np.int64))
                    counts += np.bincount(bins[part][letters[part]], minlength=BINS)
        yield pa.RecordBatch.from_pydict({"lang": list(totals), "counts": [x.astype("<i8").tobytes() for x in totals.values()]},
                                         schema=pa.schema([("lang", pa.string()), ("counts", pa.binary())]))

    names = sorted(sizes)
    totals = np.full((BINS, len(names)), 0.5)
    for row in sample.repartition(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[:, names.index(row["lang"])] += np.frombuffer(row["counts"], dtype="<i8")
    return names, np.log(totals / totals.sum(axis=0)).astype(np.float32)


def mix_languages(likelihoods: np.ndarray, bounds: np.ndarray, rounds: int = 12, penalty: float = 3.0) -> tuple[np.ndarray, np.ndarray]:
    """Main language and the shares of the chosen languages for each text, from the log-likelihood of each word in each language.

    ``bounds`` has the first word of each text and the end. Expectation-
    maximisation finds the proportions of all languages; then sets of the
    1, 2, ... most frequent ones compete, and each further language has to raise
    the log-likelihood by ``penalty`` times half the logarithm of the word count.
    """
    counts = np.diff(bounds)
    best, share = np.full(len(counts), -1), np.zeros((len(counts), likelihoods.shape[1]))
    full = np.flatnonzero(counts)
    if not len(full) or not likelihoods.shape[1]:
        return best, share
    starts, text_of = bounds[:-1][full], np.repeat(np.arange(len(full)), counts[full])
    chances = np.exp(likelihoods - likelihoods.max(axis=1, keepdims=True))
    n, languages = counts[full][:, None], likelihoods.shape[1]
    weights = np.full((len(full), languages), 1 / languages)
    for _ in range(rounds if languages > 1 else 0):
        parts = chances * weights[text_of]
        parts /= parts.sum(axis=1, keepdims=True)
        weights = np.add.reduceat(parts, starts, axis=0) / n
    order = np.argsort(-weights, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")
    top, top_share = np.full(len(full), -np.inf), np.zeros((len(full), languages))
    for size in range(1, languages + 1):
        chosen = np.where(rank < size, weights, 0)
        chosen /= chosen.sum(axis=1, keepdims=True)
        fit = np.add.reduceat(np.log(np.maximum((chances * chosen[text_of]).sum(axis=1), 1e-300)), starts)
        fit -= penalty * size * np.log(n[:, 0] + 1) / 2
        better = fit > top
        top, top_share = np.where(better, fit, top), np.where(better[:, None], chosen, top_share)
    best[full], share[full] = order[:, 0], top_share
    return best, share


def language_of(text: Column, names: list[str], likelihoods: np.ndarray) -> Column:
    """Main language of a text as ``lang_pred`` with its share of the words as ``score``,
    and all its languages with their shares as ``languages``.

    Texts that are null or have no letter get ``und``, score 0 and no languages, and so does
    every text if no language was learned.
    """
    table = np.ascontiguousarray(likelihoods.T)

    @F.arrow_udf("lang_pred string, score double, languages map<string,double>")
    def identify(texts: pa.Array) -> pa.Array:
        found, shares = np.full(len(texts), -1), np.zeros((len(texts), len(names)))
        for first, end, data, offsets in text_blocks(texts):
            starts, ends, bounds = word_spans(data, offsets, _LETTER)
            bins, fits = _trigrams(data, offsets), np.zeros((len(starts), len(table)))
            for language, column in enumerate(table):
                sums = np.concatenate([[0.0], np.cumsum(column[bins], dtype=np.float64)])
                fits[:, language] = sums[ends] - sums[starts]
            found[first:end], shares[first:end] = mix_languages(fits, bounds)
            ascii_letters = np.r_[0, np.cumsum(_LETTER[data] & (data < 128))]
            for row in np.flatnonzero((found[first:end] >= 0) & (ascii_letters[offsets[1:]] == ascii_letters[offsets[:-1]])):
                if not any(map(str.isalpha, data[offsets[row]:offsets[row + 1]].tobytes().decode())):
                    found[first + row], shares[first + row] = -1, 0.0
        row, language = np.nonzero(shares)
        mixed = pa.MapArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
                                        pa.array([names[i] for i in language], pa.string()), pa.array(shares[row, language], pa.float64()))
        return pa.StructArray.from_arrays([pa.array([names[i] if i >= 0 else UNDETERMINED for i in found], pa.string()),
                                           pa.array(shares.max(axis=1, initial=0.0)), mixed], names=["lang_pred", "score", "languages"])

    # A filter on the result would otherwise call it a second time.
    return identify.asNondeterministic()(text)


def identify_languages(documents: DataFrame, names: list[str], likelihoods: np.ndarray, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``lang_pred``, ``score`` and ``languages`` of every text, as ``language_of`` gives them.

    Rows are neither dropped nor merged; columns other than the two named play
    no part.
    """
    return documents.select(F.col(id_column), language_of(F.col(text_column), names, likelihoods).alias("found")).select(id_column, "found.*")
