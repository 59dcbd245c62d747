"""Judge page addresses by host and path rules held in a cascade of Bloom filters."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Default rules: host and path prefix, for the host and all its subdomains.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BloomLevel:
    """One Bloom filter over 64-bit key hashes."""

    def __init__(self, bits: np.ndarray, probes: int, seed: int):
        self.bits, self.probes, self.seed = bits, probes, seed

    @classmethod
    def of(cls, hashes: np.ndarray, false_share: float, seed: int) -> BloomLevel:
        """A filter of the keys that lets about ``false_share`` of other keys pass."""
        probes = max(1, round(-math.log2(false_share)))
        size = max(64, math.ceil(len(hashes) * probes / math.log(2)))
        level = cls(np.zeros(-(-size // 8) * 8, dtype=bool), probes, seed)
        for at in level._places(hashes):
            level.bits[at] = True
        level.bits = np.packbits(level.bits)
        return level

    def _places(self, hashes: np.ndarray):
        size = np.uint64(len(self.bits) * (8 if self.bits.dtype == np.uint8 else 1))
        first = hashes.astype(np.uint64) * np.uint64(2 * self.seed + 0x9E3779B97F4A7C15)
        first ^= first >> np.uint64(32)
        step = (first * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(17) | np.uint64(1)
        for i in range(self.probes):
            yield ((first + np.uint64(i) * step) % size).astype(np.int64)

    def __contains__(self, key: int) -> bool:
        return bool(self.test(np.array([key]))[0])

    def test(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for at in self._places(hashes):
            found &= (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return found


def cascade_contains(levels: list[BloomLevel], hashes: np.ndarray) -> np.ndarray:
    """Exact membership for all keys of the universe that the cascade was built over.

    A key that first fails at an odd level (counted from 1) isn't listed; one
    that first fails at an even level is; one that passes all belongs to the
    kind that the last level encodes.
    """
    listed, undecided = np.zeros(len(hashes), dtype=bool), np.arange(len(hashes))
    for number, level in enumerate(levels, 1):
        passed = level.test(hashes[undecided])
        listed[undecided[~passed]] = number % 2 == 0
        undecided = undecided[passed]
    listed[undecided] = len(levels) % 2 == 1
    return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Filters that tell listed keys from all other keys of the universe, without error.

    Both tables have a ``key`` column of 64-bit hashes. The first level encodes
    the listed keys with so few false positives that these are about as many as
    the listed ones, the second encodes those false positives, and so on until
    none is left. So the filters' size follows the list, not the universe. The
    driver receives listed keys and false positives only.
    """
    keys = np.array([row["key"] for row in listed.distinct().collect()], dtype=np.int64)
    if not len(keys):
        return [BloomLevel(np.zeros(8, dtype=np.uint8), 1, 0)]
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [BloomLevel.of(keys, min(0.5, len(keys) / max(size, 1)), 1)]
    first = universe.sparkSession.sparkContext.broadcast(levels[0])

    @F.pandas_udf("boolean")
    def passes(column: pd.Series) -> pd.Series:
        return pd.Series(first.value.test(column.to_numpy()))

    wrong = universe.where(passes("key")).distinct().join(listed.select("key"), "key", "left_anti")
    inside, outside = keys, np.array([row["key"] for row in wrong.collect()], dtype=np.int64)
    while len(outside):
        levels.append(BloomLevel.of(outside, 0.5, len(levels) + 1))
        inside, outside = outside, inside[levels[-1].test(inside)]
    return levels


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, path_lengths: list[int], longest_host: int) -> Column:
    """All rules that could fit an address, longest first.

    Each is a domain that the host equals or lies under, with as much of the
    path as some rule has. Domains longer than any rule's are left out, so a very
    long host has no more of them than a short one.
    """
    tail = F.when(F.length(host) <= longest_host, host).otherwise(F.regexp_replace(F.right(host, F.lit(longest_host + 1)), r"^[^.]*\.?", ""))
    labels = F.split(tail, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths])
    keys = F.flatten(F.transform(domains, lambda d: F.transform(F.array_compact(starts), lambda p: F.struct((-F.length(d) - F.length(p)).alias("n"), F.concat(d, p).alias("key")))))
    return F.transform(F.array_sort(keys), lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, otherwise: str = ALLOW,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, fitting rule and verdict of every address.

    A rule such as ``example.com/en/`` fits its host and all subdomains where
    the path starts with the rule's; the longest fitting rule decides, and
    ``otherwise`` holds where none fits. Pages are never joined with the rules:
    a cascade of Bloom filters, built over all keys that occur in the pages,
    finds the listed ones exactly, and a second one tells blocking rules from
    allowing ones.

    A null address or one without ``://`` has an empty host and path, which no
    rule fits. Repeated rows come back repeated; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule in rules})
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).select("id", host.alias("host"), path.alias("path"))
    longest = max((len(rule.partition("/")[0]) for rule in rules), default=0)
    keyed = rows.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths, longest) if rules else F.array().cast("array<string>"))
    universe = keyed.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("key"))
    listed = spark.createDataFrame(list(rules.items()), "rule string, verdict string").withColumn("key", F.xxhash64("rule"))
    cascades = spark.sparkContext.broadcast((build_cascade(listed.select("key"), universe),
                                             build_cascade(listed.where(F.col("verdict") == BLOCK).select("key"), listed.select("key"))))

    @F.pandas_udf("at int, blocks boolean")
    def longest_listed(hashes: pd.Series) -> pd.DataFrame:
        """Place of the first listed key in each row's list, from 1, and whether it blocks."""
        all_rules, blocking = cascades.value
        lengths = hashes.str.len().fillna(0).to_numpy(dtype=np.int64)
        flat = np.concatenate([*hashes.dropna(), np.zeros(0, dtype=np.int64)]).astype(np.int64)
        row, place = np.repeat(np.arange(len(hashes)), lengths), np.arange(len(flat)) - np.repeat(lengths.cumsum() - lengths, lengths)
        hit = np.flatnonzero(cascade_contains(all_rules, flat))[::-1]
        at, key = np.zeros(len(hashes), dtype=np.int32), np.zeros(len(hashes), dtype=np.int64)
        at[row[hit]], key[row[hit]] = place[hit] + 1, flat[hit]
        return pd.DataFrame({"at": at, "blocks": (at > 0) & cascade_contains(blocking, key)})

    judged = keyed.withColumn("found", longest_listed(F.transform("keys", lambda key: F.xxhash64(key))))
    rule = F.when(F.col("found.at") > 0, F.try_element_at("keys", F.greatest("found.at", F.lit(1))))
    verdict = F.when(F.col("found.at") == 0, otherwise).when(F.col("found.blocks"), BLOCK).otherwise(ALLOW)
    return judged.select(F.col("id").alias(id_column), "host", "path", rule.alias("rule"), verdict.alias("verdict"))
