"""Link documents whose sets of word n-grams are similar, exactly, and name the groups they form."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.components import tile_blocks, whole_groups
from airlens.llm.textblocks import LOWER, RollingHash, mix, output_batch, shingle_hashes, text_blocks, word_spans
from airlens.llm.tables import broadcast_if_small, written
from airlens.operators.components import connected_components

WORDS = 5
PERCENT = 75  # least similarity
COUNTERS = 1 << 22  # of the table that tells frequent n-grams from rare ones
TILE_SHINGLES = 1_000_000  # n-grams that meet in one task
WIDE_GROUP = 64  # documents with an n-gram in common whose pairs are looked at one by one
LONGEST_GROUP = 1_000_000  # documents with an n-gram in common that one task holds at a time
SIGNATURE_BITS = 2048  # of the bitmap that rules out most unlike pairs before their texts meet
_SLICE = 1 << 16


def shingle_sets(texts: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.

    Words are what stands between ASCII spaces, with A-Z in lower case. A text
    of fewer words has them all as its only n-gram, one without words has none.
    """
    for first, end, data, offsets in text_blocks(texts):
        starts, ends, bounds = word_spans(data, offsets)
        words = RollingHash(data, LOWER).spans(starts, ends)
        for row in range(end - first):
            own = words[bounds[row]:bounds[row + 1]]
            yield np.unique(shingle_hashes(own, min(size, len(own)))) if len(own) else own


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share; different sets share one with a chance of 2**-64."""
    return int(mix(np.array([np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(shingles))])).view(np.int64)[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of hashed n-grams, as 64-bit words."""
    bits = np.zeros(SIGNATURE_BITS, dtype=bool)
    bits[(mix(shingles) & np.uint64(SIGNATURE_BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - int(math.log2(COUNTERS)))).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    """How far each counter stands above the usual one, on a logarithmic scale of 0 to 63.

    In a large corpus every counter holds many rare n-grams. What tells a
    frequent one is the excess over these, measured by how much they scatter.
    """
    usual = np.median(counts)
    return np.minimum(3 * np.log2(1 + np.maximum(counts - usual, 0) / np.sqrt(usual + 1)), 63).astype(np.uint8)


def frequency_levels(texts: DataFrame) -> np.ndarray:
    """Levels that are higher the more texts hold an n-gram, by its counter.

    N-grams share a fixed number of counters, so the table that reaches the
    driver and the tasks has 4 MB at any corpus size. It only sets the order in
    which n-grams are tried, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(COUNTERS, dtype=np.int64), [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column("text")):
                waiting.append(_counter(shingles))
                held += len(shingles)
                if held > COUNTERS // 4:
                    total, waiting, held = total + np.bincount(np.concatenate(waiting), minlength=COUNTERS), [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
        slices = np.minimum(total, 65535).astype("<u2").reshape(-1, _SLICE)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(slices)), pa.int32()), "counts": [x.tobytes() for x in slices]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), dtype="<u2").astype(np.int64)
        levels = [_levels(x).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int32()), "counts": pa.array(levels, pa.binary())})

    schema, levels = "part int, counts binary", np.zeros((COUNTERS // _SLICE, _SLICE), dtype=np.uint8)
    for row in texts.mapInArrow(count, schema).repartition(16, "part").mapInArrow(add, schema).collect():
        levels[row["part"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return levels.ravel()


def _prefixes(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """The n-grams by which each distinct set has to be found: ``gram, name, size, place``.

    With all n-grams in one order, rare ones first, two sets that are similar
    enough share one among the first quarter of each.
    """
    shipped = texts.sparkSession.sparkContext.broadcast(levels)
    schema = pa.schema([("gram", pa.int64()), ("name", pa.int64()), ("size", pa.int32()), ("place", pa.int32())])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, seen = shipped.value, set()
        for batch in batches:
            grams, names, sizes = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                if not len(shingles) or (name := set_name(shingles)) in seen:
                    continue
                seen.add(name)
                order = np.argsort(levels[_counter(shingles)].astype(np.uint64) << np.uint64(58) | shingles >> np.uint64(6), kind="stable")
                grams.append(shingles[order[:len(shingles) - -(-PERCENT * len(shingles) // 100) + 1]])
                names.append(name)
                sizes.append(len(shingles))
                if len(names) >= 1000:
                    yield _rows(grams, names, sizes)
                    grams, names, sizes = [], [], []
            if names:
                yield _rows(grams, names, sizes)

    def _rows(grams: list, names: list, sizes: list) -> pa.RecordBatch:
        lengths = np.array([*map(len, grams)])
        return output_batch(schema, [np.concatenate(grams).view(np.int64), np.repeat(names, lengths), np.repeat(sizes, lengths),
                                     np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)])

    return texts.mapInArrow(select, "gram long, name long, size int, place int")


def _possible_links(names: np.ndarray, sizes: np.ndarray, places: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Pairs of names that may be similar, from rows sorted by n-gram and size, and whether they are chained.

    Sizes and places bound the overlap. Groups of many documents aren't spelled
    out: neighbours in size are chained, which keeps all that may be similar
    connected.
    """
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    counts = np.diff(np.r_[starts, len(grams)])
    wide, left = np.repeat(counts > WIDE_GROUP, counts), np.repeat(starts + counts, counts) - np.arange(len(grams)) - 1
    found = []
    for step in range(1, min(int(counts.max(initial=1)), WIDE_GROUP)):
        i = np.flatnonzero((left >= step) & (~wide if step > 1 else True))
        j = i + step
        close = 100 * sizes[i] >= PERCENT * sizes[j]
        most = np.minimum(sizes[i] - places[i], sizes[j] - places[j])
        close &= wide[i] | ((100 + PERCENT) * most >= PERCENT * (sizes[i] + sizes[j]))
        close &= names[i] != names[j]
        found.append(np.stack([np.minimum(names[i], names[j]), np.maximum(names[i], names[j]), wide[i]], axis=1)[close])
    return np.unique(np.concatenate([*found, np.zeros((0, 3), dtype=np.int64)]), axis=0)


def _candidates(prefixes: DataFrame) -> DataFrame:
    """Links ``a, b, chained`` that connect all sets which may be similar.

    A chained link only keeps others together; its own ends may be unlike.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in whole_groups(batches, LONGEST_GROUP, WIDE_GROUP + 1):
            yield links(columns)

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        grams, names, sizes, places = columns
        pairs = _possible_links(names, sizes, places, grams)
        return pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1], "chained": pairs[:, 2] > 0})

    return prefixes.repartition("gram").sortWithinPartitions("gram", "size", "name").mapInArrow(pair, "a long, b long, chained boolean")


def _likely(links: DataFrame, named: DataFrame) -> DataFrame:
    """The links without those whose signatures prove their sets unlike; chained ones stay.

    Common bits plus the n-grams that lost their own bit bound an overlap from
    above. ``named`` has ``name, n_shingles, signature``. Without this, chance
    links would join most of a large corpus to one block.
    """
    links = written(links.groupBy("a", "b").agg(F.max("chained").alias("chained")))
    nodes = written(links.where("NOT chained").select(F.explode(F.array("a", "b")).alias("name")).distinct())
    ones = lambda words: F.aggregate(words, F.lit(0), lambda total, word: total + F.bit_count(word))
    known = written(named.join(broadcast_if_small(nodes), "name").dropDuplicates(["name"])
                         .select("name", F.col("n_shingles").alias("n"), (F.col("n_shingles") - ones("signature")).alias("lost"), "signature"))
    end = lambda side: known.select(F.col("name").alias(side), F.struct("n", "lost", "signature").alias(f"of_{side}"))
    most = ones(F.zip_with("of_a.signature", "of_b.signature", lambda x, y: x.bitwiseAND(y))) + F.least("of_a.lost", "of_b.lost")
    close = links.where("NOT chained").join(end("a"), "a").join(end("b"), "b").where((100 + PERCENT) * most >= PERCENT * (F.col("of_a.n") + F.col("of_b.n")))
    return close.select("a", "b").unionByName(links.where("chained").select("a", "b"))


def link_tile(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A root for each set, equal for sets that links between ``left`` and ``right`` members connect.

    Each set gets a bitmap of hashed n-grams. Common bits plus the n-grams that
    lost their own bit bound an overlap from above; the sorted sets are
    intersected only where that bound suffices and no link connects them yet.
    """
    sizes = np.array([len(x) for x in sets])
    bits = 1 << max(8, min(14, int(4 * sizes.max()).bit_length()))
    maps = np.zeros((len(sets), bits), dtype=bool)
    for row, shingles in enumerate(sets):
        maps[row, (mix(shingles) & np.uint64(bits - 1)).astype(np.int64)] = True
    lost = sizes - maps.sum(axis=1)
    maps = np.packbits(maps, axis=1).view(np.uint64)
    roots = np.arange(len(sets))
    for i in np.flatnonzero(left):
        others = np.flatnonzero(right & (roots != roots[i]) & (100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i])))
        most = np.bitwise_count(maps[others] & maps[i]).sum(axis=1, dtype=np.int64) + np.minimum(lost[others], lost[i])
        for j in others[(100 + PERCENT) * most >= PERCENT * (sizes[others] + sizes[i])]:
            if roots[i] != roots[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= PERCENT * (sizes[i] + sizes[j] - common):
                    roots[roots == roots[j]] = roots[i]
    return roots


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with the size of its n-gram set and its group of similar ones.

    Two documents link when their sets of five-word n-grams have a Jaccard
    similarity of 0.75 or more. ``component_id`` is the smallest id that links
    lead to, the document's own included. Equal sets count as one throughout.

    Null, empty and blank texts have no n-grams and link with nothing. Rows are
    neither dropped nor merged; rows that share an id keep it, and a null id
    takes the smallest one of its group. Other columns are ignored.
    """
    texts = documents.select(F.col(text_column).alias("text"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(x), set_name(x), signature(x)) if len(x) else (0, None, None) for x in shingle_sets(batch.column("text"))]
            sizes, names, signatures = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))],
                                             names=["id", "n_shingles", "name", "signature"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    named = written(rows.mapInArrow(name, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, name long, signature array<long>"))
    links = _likely(_candidates(_prefixes(texts, frequency_levels(texts))), named)
    named = named.drop("signature")
    blocks = connected_components(links).withColumnRenamed("node", "name")

    def with_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(set_name(x), len(x)) if len(x) else (None, 0) for x in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in sets], pa.int64()), pa.array([n for _, n in sets], pa.int64()), batch.column("text")],
                                             names=["name", "size", "text"])

    involved = written(texts.mapInArrow(with_name, "name long, size long, text string")
                           .join(broadcast_if_small(blocks), "name").dropDuplicates(["name"]))
    tiles = tile_blocks(involved.select("name", "size", "component"), TILE_SHINGLES)

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        side = tile["side"].to_numpy()
        roots = link_tile(list(shingle_sets(pa.array(tile["text"], pa.string()))), side & 1 > 0, side & 2 > 0)
        names = tile["name"].to_numpy()
        return pd.DataFrame({"a": names, "b": names[roots]})[roots != np.arange(len(roots))]

    links = tiles.join(involved.select("name", "text"), "name").groupBy("tile").applyInPandas(link, "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("name"), "component")
    grouped = named.join(broadcast_if_small(groups), "name", "left").withColumn("component", F.coalesce("component", "name"))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"), F.count("*").alias("n")).where("n > 1").drop("n")
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("smallest", "id").alias("component_id"))
