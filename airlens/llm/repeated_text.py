"""Remove long byte strings that occur more than once in a corpus, within or across texts.

Rolling-hash triggers cut the texts into phrases whose borders depend on nearby
bytes only, so repeated text has equal phrases wherever it stands. Most of a
corpus holds no phrase that occurs twice; only what lies among repeated phrases
is looked at byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.textblocks import RollingHash, mix, text_blocks
from airlens.llm.tables import broadcast_if_small, written

LENGTH = 400  # bytes of the least string that counts
CONTEXT = 16  # bytes that decide about a trigger
EVERY = 64  # mean distance of triggers
PHRASE = 64  # bytes that are compared behind each trigger
CHUNK_STARTS = 1_000_000  # strings that one task holds at a time


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    """Every phrase with its trigger's place and the neighbouring triggers'.

    ``sure`` rows stand for stretches without any trigger, which have to be
    looked at whatever they hold.
    """
    reach = length - PHRASE

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_numpy()
            for first, end, data, offsets in text_blocks(batch.column("text")):
                if len(data) < length:
                    continue
                rolling, at = RollingHash(data), np.arange(len(data) - PHRASE + 1)
                at = at[rolling.spans(at, at + CONTEXT) % np.uint64(EVERY) == 0]
                row = np.searchsorted(offsets, at, side="right") - 1
                inside = at + PHRASE <= offsets[row + 1]
                at, row = at[inside], row[inside]
                hashes, place = rolling.spans(at, at + PHRASE).view(np.int64), at - offsets[row]
                sizes, same = np.diff(offsets), row[1:] == row[:-1]
                before, after = np.full(len(at), -1), sizes[row] - PHRASE + 1
                before[1:][same], after[:-1][same] = place[:-1][same], place[1:][same]
                bare = np.setdiff1d(np.arange(end - first), row)
                blind_row = np.r_[row, row, bare]
                blind_from, blind_to = np.r_[before, place, np.full(len(bare), -1)], np.r_[place, after, sizes[bare] - PHRASE + 1]
                blind = (blind_to - blind_from > reach + 1) & (sizes[blind_row] >= length)
                names = contents[first:end]
                yield pa.RecordBatch.from_pydict({
                    "phrase": np.r_[hashes, mix((names[blind_row[blind]] + blind_from[blind]).view(np.uint64)).view(np.int64)],
                    "content": np.r_[names[row], names[blind_row[blind]]],
                    "at": np.r_[place, blind_from[blind]].astype(np.int32),
                    "before": np.r_[before, blind_from[blind]].astype(np.int32),
                    "after": np.r_[after, blind_to[blind]].astype(np.int32),
                    "sure": np.r_[np.zeros(len(at), bool), np.ones(int(blind.sum()), bool)]})

    return texts.mapInArrow(parse, "phrase long, content long, at int, before int, after int, sure boolean")


def _repeated(phrases: DataFrame) -> DataFrame:
    """The phrases that occur at two places or more; equal places of equal texts count as one."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            batch = table.to_batches()[0] if table.num_rows else batch
            if not batch.num_rows:
                continue
            phrase, content, at = (batch.column(i).to_numpy() for i in range(3))
            other = np.r_[True, (phrase[1:] != phrase[:-1])]
            new = other | np.r_[True, (content[1:] != content[:-1]) | (at[1:] != at[:-1])]
            group = other.cumsum() - 1
            many = np.bincount(group, weights=new)[group] > 1
            last = group == group[-1]
            # Of the last phrase, two places are enough to know that later ones repeat it.
            keep = np.flatnonzero(last & new)[:2]
            held = batch.take(pa.array(keep))
            sure = batch.column(5).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(new & (many | sure)))

    return phrases.repartition("phrase").sortWithinPartitions("phrase", "content", "at").mapInArrow(select, phrases.schema)


def _candidate_ranges(repeated: DataFrame, length: int) -> DataFrame:
    """Per text, the ranges of starts whose strings hold repeated phrases only: ``content, starts, ends``."""
    reach = length - PHRASE

    along = Window.partitionBy("content").orderBy("at")
    chains = (repeated.where("NOT sure").dropDuplicates(["content", "at"])
              .withColumn("head", F.coalesce(F.lag("after").over(along) != F.col("at"), F.lit(True)).cast("int"))
              .withColumn("chain", F.sum("head").over(along))
              .groupBy("content", "chain").agg(F.min("before").alias("before"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("after").alias("after"))
              .select("content", F.greatest(F.col("before") + 1, F.col("first") - reach).alias("start"),
                      F.least(F.col("last") + 1, F.col("after") - reach).alias("end")))
    bare = repeated.where("sure").select("content", (F.col("before") + 1).alias("start"), (F.col("after") - reach).alias("end"))
    ranges = chains.unionByName(bare).where("end > start").groupBy("content").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return ranges.select("content", F.col("ranges.start").cast("array<long>").alias("starts"), F.col("ranges.end").cast("array<long>").alias("ends"))


def _string_hashes(texts: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and start of every candidate string."""
    hashes, rows, places = [], [], []
    for row, (text, starts, ends) in enumerate(zip(texts["text"], texts["starts"], texts["ends"])):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        wanted = np.zeros(len(data) - length + 2, dtype=np.int64)
        np.add.at(wanted, np.minimum(starts, len(wanted) - 1), 1)
        np.add.at(wanted, np.minimum(ends, len(wanted) - 1), -1)
        at = np.flatnonzero(wanted.cumsum()[:-1] > 0)
        hashes.append(RollingHash(data).spans(at, at + length))
        rows.append(np.full(len(at), row))
        places.append(at)
    return np.concatenate(hashes), np.concatenate(rows), np.concatenate(places)


def _repeated_ranges(candidates: DataFrame, total_starts: int, length: int) -> DataFrame:
    """``content, starts, ends`` of the bytes that repeated strings cover.

    Candidate texts are handled in chunks. Each chunk deals the distinct hashes
    of its strings to buckets; a bucket tells each chunk which of them others
    have too.
    """
    shift = 64 - max(1, math.ceil(math.log2(total_starts / CHUNK_STARTS + 1)))

    def ask(texts: pd.DataFrame) -> pd.DataFrame:
        hashes = np.unique(_string_hashes(texts, length)[0])
        buckets = (hashes >> np.uint64(shift)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
        return pd.DataFrame({"bucket": buckets[cuts], "chunk": texts["chunk"].iloc[0],
                             "hashes": [part.tobytes() for part in np.split(hashes, cuts)[1:]]})

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(part, dtype=np.uint64) for part in bucket["hashes"]]
        _, inverse, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = np.split(times[inverse] > 1, np.cumsum([len(part) for part in parts])[:-1])
        return pd.DataFrame({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "n": [*map(len, shared)], "shared": [np.packbits(part).tobytes() for part in shared]})

    def cover(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        hashes, rows, places = _string_hashes(texts, length)
        _, inverse, times = np.unique(hashes, return_inverse=True, return_counts=True)
        answers = answers.sort_values("bucket")
        shared = np.concatenate([np.zeros(0, bool), *[np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool) for x, n in zip(answers["shared"], answers["n"])]])
        again = (shared | (times > 1))[inverse]
        rows, places, out = rows[again], places[again], []
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        for row, content in enumerate(texts["content"]):
            at = places[bounds[row]:bounds[row + 1]]
            if len(at):
                gap = np.flatnonzero(at[1:] > at[:-1] + length)
                out.append((content, at[np.r_[0, gap + 1]], at[np.r_[gap, len(at) - 1]] + length))
        return pd.DataFrame(out, columns=["content", "starts", "ends"])

    answers = (candidates.select("chunk", "content", "text", "starts", "ends")
               .groupBy("chunk").applyInPandas(ask, "bucket long, chunk long, hashes binary")
               .groupBy("bucket").applyInPandas(count, "chunk long, bucket long, n int, shared binary"))
    return candidates.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(cover, "content long, starts array<long>, ends array<long>")


def repeated_ranges(documents: DataFrame, length: int = LENGTH, text_column: str = "text") -> DataFrame:
    """Byte ranges of each distinct text that strings of ``length`` bytes cover which occur elsewhere too.

    ``content`` is the text's 64-bit hash; texts without such ranges have no row.
    """
    texts = documents.select(F.col(text_column).alias("text")).where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("content"), "text")
    ranges = written(_candidate_ranges(_repeated(_phrases(texts, length)), length))
    weight = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    total = ranges.agg(F.sum(weight)).first()[0] or 0
    chunks = max(1, -(-total // CHUNK_STARTS))
    candidates = written(texts.join(broadcast_if_small(ranges), "content").dropDuplicates(["content"])
                             .withColumn("chunk", F.pmod(F.xxhash64("content"), F.lit(chunks))))
    within = _repeated_ranges(candidates, total, length)
    copies = (texts.groupBy("content").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")).where("n > 1")
              .select("content", F.array(F.lit(0).cast("long")).alias("starts"), F.array(F.col("size").cast("long")).alias("ends")))
    return within.join(copies.select("content"), "content", "left_anti").unionByName(copies)


def remove_repeated(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every text: ``n_bytes, n_removed, n_spans, kept``.

    A byte goes if any string of ``length`` bytes around it also starts
    elsewhere, in another text or in the same one; overlapping strings count,
    and all are judged on the texts as given, so no copy stays. ``kept`` has the
    other bytes of the text's UTF-8 form, in order.

    Null texts count as empty ones. Texts under ``length`` bytes stay whole.
    Rows are neither dropped nor merged; repeated rows are copies of each other,
    so their long strings go. Other columns are ignored.
    """
    ranges = written(repeated_ranges(documents, length, text_column))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, starts, ends in zip(frame["text"], frame["starts"], frame["ends"]):
                data = text.encode()
                starts, ends = ([], []) if starts is None else (starts, ends)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
                out.append((len(data), len(data) - len(kept), len(starts), kept))
            out = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "id", frame["id"].to_numpy())
            yield out

    joined = rows.withColumn("content", F.xxhash64("text")).join(broadcast_if_small(ranges), "content", "left").select("id", "text", "starts", "ends")
    return joined.mapInPandas(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
