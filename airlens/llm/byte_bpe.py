"""Byte-level BPE over padded NumPy matrices: encode texts to token ids and decode them again."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from airlens.llm.textblocks import text_blocks

# The split pattern that belongs to the rank files; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same splits for texts of ASCII characters only, which most texts are, in a form that runs faster.
ASCII_PATTERN = r" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NO_RANK = np.int64(1 << 40)
# Pieces above this many bytes hold the matrix back for long; they merge with a heap instead.
LONGEST_ROW = 256
# Characters whose pieces are encoded together.
GROUP_CHARS = 250_000
# Known pieces are forgotten beyond this count, which bounds a worker's memory.
REMEMBERED_PIECES = 100_000


class BytePairCodec:
    """Ids of byte strings under a table of token ranks."""

    def __init__(self, lines: bytes):
        import regex

        self._split, self._split_ascii = regex.compile(SPLIT_PATTERN), re.compile(ASCII_PATTERN)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}
        self._token_starts = np.zeros(max(self.ranks.values()) + 2, dtype=np.int64)
        self._token_starts[np.fromiter(self.ranks.values(), np.int64) + 1] = [len(token) for token in self.ranks]
        self._token_starts = self._token_starts.cumsum()
        self._token_bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), dtype=np.uint8)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._pairs = pairs
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._build_hash(pairs)
        self._known: dict[str, bytes] = {}

    def _build_hash(self, pairs: dict[int, int]) -> None:
        """An open-addressed table of the pairs, to look up whole matrices at once."""
        self._bits = max(4, (4 * len(pairs) + 1).bit_length())
        self._slots = np.full(1 << self._bits, -1, dtype=np.int64)
        self._values = np.full(1 << self._bits, NO_RANK, dtype=np.int64)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        at, self._probes = self._hash(keys), 1
        while len(keys):
            free = self._slots[at] < 0
            self._slots[at[free]] = keys[free]  # of several keys for a slot, the last one written stays
            placed = self._slots[at] == keys
            self._values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & ((1 << self._bits) - 1)
            self._probes += bool(len(keys))

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NO_RANK; ids below 0 stand for padding and never pair."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), left << 32 | right)
        at, ranks = self._hash(keys), np.full(keys.shape, NO_RANK, dtype=np.int64)
        for _ in range(self._probes):
            hit = self._slots[at] == keys
            ranks[hit] = self._values[at[hit]]
            at = (at + 1) & ((1 << self._bits) - 1)
        return ranks

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length, one matrix row each.

        In each round every row merges its leftmost pair of the lowest rank;
        rows without any further pair leave the matrix.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int64)
        ids[np.arange(width + 1) < lengths[:, None]] = self._byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        done, rows = np.full((len(pieces), width), -1, dtype=np.int64), np.arange(len(pieces))
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            open_rows = lowest < NO_RANK
            if not open_rows.all():
                shut = ids[~open_rows, :-1]
                done[rows[~open_rows], :shut.shape[1]] = shut
                rows, ids, ranks, best, lowest = rows[open_rows], ids[open_rows], ranks[open_rows], best[open_rows], lowest[open_rows]
                if not len(rows):
                    break
            each, column = np.arange(len(rows)), np.arange(ids.shape[1])
            ids[each, best] = lowest
            shifted = column[None, :] + (column[None, :] > best[:, None])
            ids = np.take_along_axis(np.pad(ids, ((0, 0), (0, 1)), constant_values=-1), shifted, axis=1)
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 2)), constant_values=NO_RANK), shifted[:, :-1], axis=1)
            ranks[each, best] = self._pair_ranks(ids[each, best], ids[each, best + 1])
            before = best > 0
            ranks[each[before], best[before] - 1] = self._pair_ranks(ids[each[before], best[before] - 1], ids[each[before], best[before]])
            if (ids[:, -2] < 0).all() and ids.shape[1] > 2:
                ids, ranks = ids[:, :-1], ranks[:, :-1]
        used = done >= 0
        flat, ends = done[used].astype("<u4").tobytes(), (4 * used.sum(axis=1).cumsum()).tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, from a heap of its pairs."""
        ids = self._byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        rank_of = lambda i: self._pairs.get(ids[i] << 32 | ids[after[i]]) if i >= 0 and after[i] >= 0 else None
        heap = [(rank, i) for i in range(len(ids)) if (rank := rank_of(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or rank_of(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for j in (before[i], i):
                if (rank := rank_of(j)) is not None:
                    heapq.heappush(heap, (rank, j))
        return np.array([i for i in ids if i >= 0], dtype=np.int64)

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before, in matrices of rows of similar length."""
        buckets: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8")
            if (rank := self.ranks.get(data)) is not None:
                self._known[piece] = rank.to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                self._known[piece] = self._merge_long(data).astype("<u4").tobytes()
            else:
                names, rows = buckets.setdefault((len(data) - 1) // 4, ([], []))
                names.append(piece)
                rows.append(data)
        for names, rows in buckets.values():
            for start in range(0, len(rows), 4096):
                self._known.update(zip(names[start:start + 4096], self._merge_rows(rows[start:start + 4096])))

    def forget(self) -> None:
        """Drop the known pieces, so that an idle worker doesn't hold their memory."""
        self._known = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._known) > REMEMBERED_PIECES:
            self.forget()
        split = [(self._split_ascii if text.isascii() else self._split).findall(text) for text in texts]
        new: set[str] = set()
        for pieces in split:
            new.update(filterfalse(self._known.__contains__, pieces))
        self._learn(new)
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        ids = np.frombuffer(ids, dtype="<u4").astype(np.int64)
        starts = self._token_starts[ids]
        lengths = self._token_starts[ids + 1] - starts
        at = np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(lengths.sum())
        return self._token_bytes[at].tobytes()


def _groups(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows with a few megabytes of text together, so that their new pieces share matrices."""
    group = frame["text"].str.len().fillna(0).cumsum() // GROUP_CHARS
    for _, part in frame.groupby(group, sort=False):
        yield part


@lru_cache(maxsize=2)
def _codec(lines: bytes) -> BytePairCodec:
    return BytePairCodec(lines)


def read_ranks(folder: str | None = None, file_name: str = RANK_FILE) -> bytes:
    """The rank file's lines; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, ranks: bytes, text_column: str = "text") -> DataFrame:
    """The rows with ``ids``, their text's token ids as little-endian unsigned
    32-bit integers, and ``decodes``, whether these give the text again.

    The vocabulary (about a megabyte) travels with the tasks. A null text counts
    as an empty one and has no ids. All rows and their columns stay as they are.
    """
    lines = documents.sparkSession.sparkContext.broadcast(ranks)
    schema = StructType([*documents.schema.fields, StructField("ids", BinaryType()), StructField("decodes", BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value)
        for batch in batches:
            for first, end, _, _ in text_blocks(batch.column(text_column), GROUP_CHARS):
                part = batch.slice(first, end - first)
                texts = [text or "" for text in part.column(text_column).to_pylist()]
                ids = codec.encode(texts)
                exact = [codec.decode(own) == text.encode() for own, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())],
                                                 names=[*part.schema.names, "ids", "decodes"])
        codec.forget()

    return documents.mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, ranks: bytes, ids_column: str = "ids") -> DataFrame:
    """The rows with ``decoded``, the bytes that the ids stand for; null ids decode to null."""
    lines = tokens.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(lines.value)
        for part in ids:
            yield pd.Series([None if value is None else codec.decode(value) for value in part])

    return tokens.withColumn("decoded", decoded(F.col(ids_column)))


def token_digests(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token count of every text with digests of its ids and of the bytes they decode to.

    Encodes and decodes in one pass, so that neither ids nor bytes leave the
    Python worker. Null and empty texts have 0 tokens and the digests of nothing.
    """
    lines = documents.sparkSession.sparkContext.broadcast(ranks)

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(lines.value)
        for frame in frames:
            for part in _groups(frame):
                rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest())
                        for ids in codec.encode([text or "" for text in part["text"]])]
                out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
                out.insert(0, "id", part["id"].to_numpy())
                yield out
        codec.forget()

    rows = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_column)
