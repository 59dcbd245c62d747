import random

import pytest

from airlens.llm import periodic_runs


def _expected(text):
    """All runs by comparing every word with every later one."""
    words = (text or "").encode().split()
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if length >= max(12, 2 * period):
                found.setdefault((i, length), period)
            i = end + 1
    runs = sorted((start, period, length) for (start, length), period in found.items())
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return [(s, length, p) for s, p, length in runs], b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def _texts():
    """Invented words from small alphabets, with repeats of many periods."""
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "a b " * 6, "a b " * 5 + "a", "é\x1cx é\x1cx " * 9, "x\ty " * 40 + "z " * 30]
    for size in (5, 30, 80, 300, 700):
        for letters in ("ab", "abc", "abcdefgh", "abcdefghijklmnopqrstuvwxyz"):
            words = rng.choices(letters, k=size)
            texts.append(" ".join(words))
            period = rng.randint(1, size // 3 + 1)
            texts.append(" ".join(words[:period] * 4 + words + words[-period:] * 2))
    return texts + texts[20:24]


@pytest.mark.parametrize("long_text, tile_words", [(10_000, 1 << 15), (20, 64)])
def test_runs_equal_brute_force_in_one_piece_and_in_tiles(spark, long_text, tile_words):
    texts = _texts()
    rows = [(i, text, "r", 1) for i, text in enumerate(texts)] + [(None, "a " * 12, "r", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, content int").repartition(3)
    found = periodic_runs.collapse_runs(documents, long_text=long_text, tile_words=tile_words).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "a " * 12 if row.doc_id is None else texts[row.doc_id]
        assert ([tuple(run) for run in row.runs], row.collapsed) == _expected(text), text


def test_digests(spark):
    rows = [(1, "a b " * 6 + "c " * 12), (2, None)]
    one, none = sorted(periodic_runs.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert one[:6] == (1, 2, 0, 12, 2, 6000) and none[:6] == (2, 0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_table(spark, no_documents):
    assert periodic_runs.run_digests(no_documents).collect() == []
