"""Find stretches of text that repeat themselves with a fixed period, and write each period once.

Periods are searched by octave. An octave's tiles overlap, each tile is solved
on its own, and the pieces of a run that several tiles have found are put
together by document and period. So a run may be longer than any tile, and one
very long text is shared out over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from airlens.llm.tables import broadcast_if_small, written
from airlens.llm.textblocks import RollingHash, mix, output_batch, powers, text_blocks, word_spans

LEAST_WORDS = 12  # a run has this many words and two whole periods at least
TILE_WORDS = 1 << 15
LONG_TEXT = 10_000  # words from which a text's tiles are dealt out over tasks
_PIECES = pa.schema([("content", pa.string()), ("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
# A tile's pieces are still to be found; it has its octaves' least and greatest period and its first word instead.
_TILES = _PIECES.append(pa.field("words", pa.binary()))


class _WordSums:
    """Hashes of any span of words, from one running sum."""

    def __init__(self, words: np.ndarray):
        up, self._down = powers(len(words) + 1)
        self._sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * up[:len(words)], out=self._sums[1:])

    def equal(self, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
        span = lambda at: (self._sums[at + length] - self._sums[at]) * self._down[at]
        return span(one) == span(other)


def _reach(sums: _WordSums, at: np.ndarray, period: np.ndarray, limit: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words from a boundary on, or before it, equal those one period later, up to a limit."""
    found = np.zeros(len(at), dtype=np.int64)
    step = 1 << max(int(limit.max(initial=0)).bit_length() - 1, 0)
    while step:
        open_ = np.flatnonzero(found + step <= limit)
        start = at[open_] + found[open_] if ahead else at[open_] - found[open_] - step
        found[open_[sums.equal(start, start + period[open_], step)]] += step
        step >>= 1
    return found


def _joined(period: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches with those of the same period joined where they overlap or touch."""
    if not len(start):
        return period, start, end
    order = np.lexsort((start, period))
    period, start, end = period[order], start[order], end[order]
    apart = np.int64(end.max() + 2)
    reached = np.maximum.accumulate(period * apart + end)
    first = np.flatnonzero(np.r_[True, (period * apart + start)[1:] > reached[:-1]])
    return period[first], start[first], np.r_[reached[first[1:] - 1], reached[-1]] - period[first] * apart


def solve_tiles(words: np.ndarray, bounds: np.ndarray, least: int = 1, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of words that equal the words one period later: ``period, start, end``.

    ``words`` are hashes, ``bounds`` the first word of each text and the end.
    The octave from ``p`` has a boundary at every ``p`` words, so each long
    enough stretch has one inside. From there its tile reaches two periods to
    either side. Shorter stretches than a run needs are left out.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sums, found, octave = _WordSums(words), [], least
    top = min(int(np.diff(bounds).max(initial=0)) // 2, most or len(words))
    around = np.r_[np.uint64(0), words, np.uint64(1)]
    while octave <= top:
        later = np.flatnonzero(np.repeat(words[::octave], octave)[:len(words) - octave] == words[octave:]) + octave
        at = (later // octave - 1) * octave
        near = (text[at] == text[later]) & ((around[at + 2] == around[later + 2]) | (around[at] == around[later]))
        at, period = at[near], (later - at)[near]
        reach = max(2 * octave, 16)
        ahead = _reach(sums, at, period, np.minimum(bounds[text[at] + 1] - at - period, reach), True)
        behind = _reach(sums, at, period, np.minimum(at - bounds[text[at]], reach), False)
        enough = ahead + behind >= np.maximum(period, LEAST_WORDS - period)
        found.append(_joined(period[enough], (at - behind)[enough], (at + ahead)[enough]))
        octave *= 2
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3


def _cut(words: np.ndarray, tile_words: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Tiles of a long text: all octaves that fit into one share it, each longer octave has its own."""
    least, most = 1, max(tile_words // 8, 8)
    while least <= len(words) // 2:
        for core in range(0, len(words), 4 * most):
            first = max(core - 2 * most, 0)
            yield least, first, most, words[first:core + 8 * most].astype("<u8").tobytes()
        least = most = 2 * most


def _solve_texts(long_text: int, tile_words: int):
    """Pieces of all runs in short texts, and the tiles of long ones."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = np.array(batch.column("content").to_pylist(), dtype=object)
            for row, end_row, data, offsets in text_blocks(batch.column("text")):
                starts, ends, bounds = word_spans(data, offsets)
                words, own = mix(RollingHash(data).spans(starts, ends)), contents[row:end_row]
                for i in np.flatnonzero(np.diff(bounds) > long_text):
                    for least, first, most, part in _cut(words[bounds[i]:bounds[i + 1]], tile_words):
                        yield output_batch(_TILES, [[own[i]], [least], [first], [most], [part]])
                sizes = np.diff(bounds)
                words = words[np.repeat(sizes <= long_text, sizes)]
                bounds = np.r_[0, np.cumsum(np.where(sizes <= long_text, sizes, 0))]
                period, start, end = solve_tiles(words, bounds)
                text = np.searchsorted(bounds, start, side="right") - 1
                yield output_batch(_TILES, [own[text].tolist(), period, start - bounds[text], end - bounds[text], pa.nulls(len(text), pa.binary())])

    return solve


def _solve_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            content, least, first, most, words = (column[row].as_py() for column in batch.columns)
            words = np.frombuffer(words, dtype="<u8")
            period, start, end = solve_tiles(words, np.array([0, len(words)]), least, most)
            yield output_batch(_PIECES, [[content] * len(start), period, start + first, end + first])


def find_runs(texts: DataFrame, long_text: int = LONG_TEXT, tile_words: int = TILE_WORDS) -> DataFrame:
    """``content`` and ``runs`` of every text that has any: ``start, length, period`` in words, by start and period.

    ``texts`` has ``content``, a name that equal texts share, and ``text``. A
    run is a longest stretch of twelve words or more in which words one period
    apart are identical, two whole periods at least. Its period is the smallest.
    """
    found = written(texts.select("content", "text").mapInArrow(_solve_texts(long_text, tile_words), "content string, period long, start long, end long, words binary"))
    tiles = found.where("words IS NOT NULL").repartition("content", "period", "start")
    long = tiles.mapInArrow(_solve_cut, "content string, period long, start long, end long")
    short = found.where("words IS NULL").drop("words")
    by = Window.partitionBy("content", "period").orderBy("start", "end")
    reached = F.max("end").over(by.rowsBetween(Window.unboundedPreceding, -1))
    pieces = short.unionByName(long).distinct().withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    whole = pieces.withColumn("run", F.sum("opens").over(by)).groupBy("content", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    runs = (whole.select("content", "start", length.alias("length"), "period")
                 .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= 2 * F.col("period")))
                 .groupBy("content", "start", "length").agg(F.min("period").alias("period")))
    return runs.groupBy("content").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).select(
        "content", F.transform("runs", lambda run: F.struct(run["start"], run["length"], run["period"])).alias("runs"))


@F.arrow_udf(StringType())
def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Words joined by single spaces, without those that a run repeats."""
    found = []
    for text, own in zip(texts, runs):
        text, own = text.as_py(), own.as_py()
        if text is None:
            found.append(None)
            continue
        words = text.encode().split()  # bytes are split at the six ASCII white-space characters only
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for run in own:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        found.append(b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)).decode())
    return pa.array(found, pa.string())


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", long_text: int = LONG_TEXT,
                  tile_words: int = TILE_WORDS) -> DataFrame:
    """Every text's runs, and its words joined by single spaces with each run's first period only.

    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows
    and ids each get their own text's result. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("content", F.md5("text"))
    rows = rows.join(broadcast_if_small(written(find_runs(rows, long_text, tile_words))), "content", "left")
    plain = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    collapsed = F.coalesce(_collapsed(F.when(F.col("runs").isNotNull(), F.col("text")), F.col("runs")), plain)
    return rows.select(F.col("id").alias(id_column), F.coalesce("runs", F.expr("cast(array() as array<struct<start:bigint,length:bigint,period:bigint>>)")).alias("runs"),
                       collapsed.alias("collapsed"))


def run_digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of runs of every text, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents, id_column, text_column)
    longest = F.get(F.array_sort(F.transform("runs", lambda run: F.struct((-run["length"]).alias("less"), run["start"].alias("start"), run["period"].alias("period")))), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.select(id_column, F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        id_column, "n_runs", F.col("longest.start").alias("start"), (-F.col("longest.less")).alias("length"), "longest.period",
        F.expr("-longest.less * 1000 div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
