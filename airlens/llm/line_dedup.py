"""Remove lines that many texts repeat, up to a few changed characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.components import tile_blocks, whole_groups
from airlens.llm.ngram_join import shingle_sets
from airlens.llm.tables import broadcast_if_small, written
from airlens.llm.textblocks import RollingHash, mix, text_blocks
from airlens.operators.components import connected_components

MAX_EDITS = 2
LEAST_BYTES = 40  # shorter lines are the same only if they are equal
MIN_CONTEXTS = 5
TILE_BYTES = 2_000_000  # line text that meets in one task
FEW_LINES = 16  # lines with a key in common whose pairs are all looked at
MANY_LINES = 50_000  # lines with a key in common that are chained without a look
SKETCH = 128  # n-grams by which two texts are compared
COPY = 0.7  # similarity of copies; a little under that of ``ngram_join``, as sketches only estimate it
BROADCAST_SKETCHES = 10_000


def within_edits(a: bytes, b: bytes, most: int = MAX_EDITS) -> bool:
    """Whether ``most`` inserted, deleted or replaced bytes turn ``a`` into ``b``.

    Bit ``k`` of a state stands for having read ``k - most`` bytes more of ``a``
    than of ``b``; there is one state per number of edits. Only this band of
    ``2 * most + 1`` bits can end within ``most`` edits.
    """
    if abs(len(a) - len(b)) > most:
        return False
    band = (1 << (2 * most + 1)) - 1
    padded, other = np.full(len(b) + 2 * most + 1, -1, dtype=np.int16), np.frombuffer(b, dtype=np.uint8)
    padded[most:most + len(a)] = np.frombuffer(a, dtype=np.uint8)[:len(b) + most + 1]
    equal = np.zeros(len(b), dtype=np.int64)
    for k in range(2 * most + 1):
        equal |= (padded[k:k + len(b)] == other).astype(np.int64) << k
    states = [band & ((1 << (most + edits + 1)) - (1 << most)) for edits in range(most + 1)]
    for matches in equal.tolist():
        before, states = states, [states[0] & matches]
        for edits in range(1, most + 1):
            states.append(band & (before[edits] & matches | before[edits - 1] | before[edits - 1] >> 1 | states[-1] << 1))
        if not states[-1]:
            return False
    return bool(states[-1] >> (len(a) - len(b) + most) & 1)


def segment_keys(data: np.ndarray, offsets: np.ndarray, most: int = MAX_EDITS) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys under which lines within ``most`` edits are sure to meet.

    A line is cut into ``most + 1`` even segments. Edits can't touch them all, so
    any line close to it holds one of them unchanged, shifted by few places. Each
    line gives its own segments and the substrings that could be a segment of a
    line as long or up to ``most`` bytes shorter. A key stands for length,
    segment number and bytes.
    """
    rolling, starts, sizes = RollingHash(data), offsets[:-1], np.diff(offsets)
    rows, keys = [], []
    for shorter in range(most + 1):
        length = sizes - shorter
        for i in range(most + 1):
            at, end = length * i // (most + 1), length * (i + 1) // (most + 1)
            for move in range(max(-i, shorter - (most - i)), min(i, shorter + most - i) + 1):
                fits = np.flatnonzero((at + move >= 0) & (end + move <= sizes))
                hashes = rolling.spans((starts + at + move)[fits], (starts + end + move)[fits])
                rows.append(fits)
                keys.append(mix(hashes ^ (length[fits] * (most + 1) + i).astype(np.uint64)))
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


def line_profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """64 bits for each line, of which an inserted or deleted byte changes one and a replaced byte two.

    Bytes fall into 32 classes. Two bits tell how often a class occurs, modulo
    four, in an order in which neighbours differ by one bit.
    """
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.bincount(rows * 32 + (data & 31), minlength=32 * (len(offsets) - 1)).reshape(-1, 32)
    return np.packbits(np.concatenate([counts >> 1 & 1, counts + 1 >> 1 & 1], axis=1).astype(bool), axis=1).view(np.int64).ravel()


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= 2 * MAX_EDITS


def _spanning_links(profiles: np.ndarray) -> list[tuple[int, int]]:
    """Places of lines to link, so that all with like profiles are connected."""
    roots, links = np.arange(len(profiles)), []
    for i in range(len(profiles) - 1):
        near = roots[i + 1:][_alike(profiles[i + 1:], profiles[i:i + 1])]
        for root in np.unique(near[near != roots[i]]):
            links.append((i, root))
            roots[roots == root] = roots[i]
    return links


def likely_links(keys: np.ndarray, names: np.ndarray, profiles: np.ndarray, most: int) -> np.ndarray:
    """Pairs of names that connect all lines which may be close, from rows sorted by key and name.

    Keys with over ``most`` rows have all their lines chained.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    many = np.repeat(*[np.diff(np.r_[starts, len(keys)])] * 2) > most
    fresh = np.r_[True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])]
    keys, names, profiles, many = keys[fresh], names[fresh], profiles[fresh], many[fresh]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    counts = np.diff(np.r_[starts, len(keys)])
    left = np.repeat(starts + counts, counts) - np.arange(len(keys)) - 1
    few, found = np.repeat(counts <= FEW_LINES, counts) & ~many, []
    for step in range(1, FEW_LINES):
        i = np.flatnonzero(few & (left >= step))
        i = i[_alike(profiles[i], profiles[i + step])]
        found.append(np.stack([i, i + step], axis=1))
    i = np.flatnonzero(many & (left >= 1))
    found.append(np.stack([i, i + 1], axis=1))
    for start, count in zip(starts, counts):
        if count > FEW_LINES and not many[start]:
            found.append(start + np.array(_spanning_links(profiles[start:start + count]), dtype=np.int64).reshape(-1, 2))
    return np.unique(np.sort(names[np.concatenate(found)], axis=1), axis=0)


def link_lines(lines: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A root for each line, equal for lines that close pairs between ``left`` and ``right`` connect."""
    sizes, roots = np.array([*map(len, lines)]), np.arange(len(lines))
    counts = np.stack([np.bincount(np.frombuffer(line, dtype=np.uint8) & 63, minlength=64) for line in lines])
    for i in np.flatnonzero(left):
        others = np.flatnonzero(right & (roots != roots[i]) & (abs(sizes - sizes[i]) <= MAX_EDITS))
        others = others[abs(counts[others] - counts[i]).sum(axis=1) <= 2 * MAX_EDITS]
        for j in others:
            if roots[i] != roots[j] and within_edits(lines[i], lines[j]):
                roots[roots == roots[j]] = roots[i]
    return roots


def line_classes(lines: DataFrame) -> DataFrame:
    """``name, class`` of distinct lines that have others within two edits; ``lines`` has ``name, line``."""
    long = lines.where(F.octet_length("line") >= LEAST_BYTES).select("name", "line")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            names = batch.column("name").to_numpy()
            fresh = np.zeros(len(names), dtype=bool)
            fresh[np.unique(names, return_index=True)[1]] = True
            fresh &= ~np.isin(names, seen)
            seen, names, texts = np.union1d(seen, names), names[fresh], batch.column("line").filter(pa.array(fresh))
            for first, end, data, offsets in text_blocks(texts):
                rows, keys = segment_keys(data, offsets)
                yield pa.RecordBatch.from_pydict({"key": keys, "name": names[first:end][rows], "profile": line_profiles(data, offsets)[rows]})

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, names, profiles in whole_groups(batches, 4 * MANY_LINES, MANY_LINES + 1):
            links = likely_links(keys, names, profiles, MANY_LINES)
            yield pa.RecordBatch.from_pydict({"a": links[:, 0], "b": links[:, 1]})

    near = (long.mapInArrow(cut, "key long, name long, profile long").repartition("key")
            .sortWithinPartitions("key", "name").mapInArrow(pair, "a long, b long"))
    blocks = connected_components(near).withColumnRenamed("node", "name")
    involved = written(long.join(broadcast_if_small(blocks), "name").dropDuplicates(["name"]))
    tiles = tile_blocks(involved.select("name", F.octet_length("line").alias("size"), "component"), TILE_BYTES)

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        side, names = tile["side"].to_numpy(), tile["name"].to_numpy()
        roots = link_lines([line.encode() for line in tile["line"]], side & 1 > 0, side & 2 > 0)
        return pd.DataFrame({"a": names, "b": names[roots]})[roots != np.arange(len(roots))]

    links = tiles.join(involved.select("name", "line"), "name").groupBy("tile").applyInPandas(link, "a long, b long")
    return connected_components(links).select(F.col("node").alias("name"), F.col("component").alias("class"))


def text_sketches(texts: DataFrame) -> DataFrame:
    """``key, sketch``: the least n-gram hashes of each text, in order; ``texts`` has ``key, text``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [(shingles[:SKETCH] >> np.uint64(1)).astype(np.int64) for shingles in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "sketch": pa.array(least, pa.list_(pa.int64()))})

    return texts.select("key", "text").mapInArrow(sketch, "key long, sketch array<long>")


def unlike_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``key, other`` whose texts aren't copies of each other, up to some changed words."""
    keys = pairs.select(F.explode(F.array("key", "other")).alias("key")).distinct()
    sketches = written(text_sketches(texts.join(broadcast_if_small(written(keys)), "key", "left_semi")).dropDuplicates(["key"]))
    others = sketches.join(pairs.select(F.col("other").alias("key")).distinct(), "key", "left_semi").select(F.col("key").alias("other"), F.col("sketch").alias("b"))
    both = pairs.join(sketches.withColumnRenamed("sketch", "a"), "key").join(broadcast_if_small(written(others), BROADCAST_SKETCHES), "other")
    least = F.slice(F.array_sort(F.array_union("a", "b")), 1, SKETCH)
    shared = F.size(F.array_intersect(least, F.array_intersect("a", "b")))
    return both.where(shared < COPY * F.size(least)).select("key", "other")


def remove_repeated_lines(documents: DataFrame, min_contexts: int = MIN_CONTEXTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows with repeated lines cut from their text, and with ``n_lines`` and ``n_removed``.

    Lines count as the same if two changed bytes turn one into the other, or a
    chain of such lines does; lines under 40 bytes have to be equal. A repeated
    line stays where it comes first, by id and place, and goes from every text
    that isn't a copy of that first one. Copies of a whole document, up to some
    changed words, keep their lines, so that they can still be found as copies.
    A line that stands between at least ``min_contexts`` different pairs of
    neighbours is boilerplate and goes from copies and from its own text too.

    Null texts stay null and have no lines. Blank lines stay. No row is dropped
    or merged; repeated rows are cut alike. All other columns stay as they are.
    """
    text, own = F.col(text_column), documents.columns
    key = F.xxhash64(F.col(id_column), text)
    split = lambda value: F.split(value, "\n")
    places = documents.select(F.col(id_column).alias("id"), key.alias("key"), F.explode(_with_neighbours(split(text))).alias("l")).select("id", "key", "l.*")
    places = places.where(F.trim("line") != "")
    names = places.select("id", "key", "at", "around", F.xxhash64("line").alias("name"))
    classes = written(line_classes(places.select(F.xxhash64("line").alias("name"), "line")))
    classed = names.join(broadcast_if_small(classes), "name", "left").withColumn("class", F.coalesce("class", "name"))
    repeated = (classed.groupBy("class", "around").agg(F.min(F.struct("id", "key", "at")).alias("first"), F.min("key").alias("low"), F.max("key").alias("high"))
                .groupBy("class").agg((F.count("*") >= min_contexts).alias("common"), F.min("first").alias("first"), (F.min("low") < F.max("high")).alias("shared"))
                .where("common OR shared").select("class", "common", F.col("first.key").alias("other"), F.col("first.at").alias("first_at")))
    repeated = written(repeated)
    again = written(classed.join(broadcast_if_small(repeated), "class").where("common AND at <> first_at OR key <> other").select("key", "at", "other", "common"))
    pairs = written(again.where("NOT common").select("key", "other").distinct())
    unlike = written(unlike_pairs(pairs, documents.select(key.alias("key"), text.alias("text"))))
    gone = (again.where("common").select("key", "at").unionByName(again.where("NOT common").join(broadcast_if_small(unlike), ["key", "other"], "left_semi").select("key", "at"))
            .groupBy("key").agg(F.collect_set("at").alias("gone")))
    gone = written(gone)
    joined = documents.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), key.alias("key")).join(broadcast_if_small(gone), "key", "left")
    lines = split(F.col("row")[text_column])
    kept = F.when(F.col("gone").isNull(), F.col("row")[text_column]).otherwise(
        F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("gone", at)), "\n"))
    return joined.select(*[kept.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in own],
                         F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def _with_neighbours(lines: Column) -> Column:
    """Each line with its place and a hash of the lines around it."""
    return F.element_at(F.transform(F.array(lines), lambda all_lines: F.transform(all_lines, lambda line, at: F.struct(
        at.alias("at"), line.alias("line"), F.xxhash64(F.get(all_lines, at - 1), F.get(all_lines, at + 1)).alias("around")))), 1)
