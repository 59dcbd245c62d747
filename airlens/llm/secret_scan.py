"""Find secrets in every historical version of a text once, and report them at all its places."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_VERSION = 1
# Kinds of secrets in the order in which spans with equal starts are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "bearer")

_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# Runs shorter than the least length can't hide a longer match, so the length stands in the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
_BEARER = re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind index, end)`` in code points, in order."""
    spans = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in _WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "PRIVATE KEY-----" in text:
        spans += [(m.start(), 3, m.end()) for m in _KEY.finditer(text)]
    if "eyJ" in text:
        spans += [(m.start(), 4, m.end()) for m in _BEARER.finditer(text)]
    return sorted(spans)


def _spelled(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_blobs(blobs: DataFrame, rule_version: int = RULE_VERSION) -> DataFrame:
    """Ledger rows of texts that weren't scanned yet: ``blob, rule_version`` and the findings."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                spans = find_secrets(text or "")
                rows.append((rule_version, *(sum(kind == k for _, kind, _ in spans) for k in range(3)),
                             _spelled([s for s in spans if s[1] < len(BASE_KINDS)]), _spelled(spans)))
            out = pd.DataFrame(rows, columns=["rule_version", "n_assign", "n_access", "n_hex", "base_spans", "spans"])
            out.insert(0, "blob", frame["blob"].to_numpy())
            yield out

    return blobs.select("blob", "text").mapInPandas(
        scan, "blob binary, rule_version int, n_assign long, n_access long, n_hex long, base_spans string, spans string")


def scan_secrets(versions: DataFrame, ledger: DataFrame | None = None, rule_version: int = RULE_VERSION,
                 id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Findings at every place, and the new rows for the ledger.

    ``versions`` has one row for each place and version of a text. Equal texts
    share a content address, the SHA-256 of their bytes; each address is scanned
    once per rule version, and not at all if ``ledger`` holds it already.
    Append the second result to the ledger to keep the next run incremental.

    A null text counts as an empty one and has no findings. Repeated rows come
    back repeated. Columns other than the two named are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    places = versions.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("blob"))
    blobs = versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    if ledger is not None:
        ledger = ledger.where(F.col("rule_version") == rule_version).dropDuplicates(["blob"])
        blobs = blobs.join(ledger.select("blob"), "blob", "left_anti")
    fresh = scan_blobs(blobs.dropDuplicates(["blob"]), rule_version)
    known = fresh if ledger is None else ledger.select(fresh.columns).unionByName(fresh)
    found = known.where(F.length("spans") > 0)
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_assign", "n_access", "n_hex")]
    spelled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("base_spans", "spans")]
    return places.join(found, "blob", "left").select(F.col("id").alias(id_column), *counts, *spelled), fresh
