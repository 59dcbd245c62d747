import random

import numpy as np
import pyarrow as pa

from airlens.llm import line_dedup, tables
from airlens.llm.textblocks import text_blocks


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at, kind = rng.randrange(len(line)), rng.randrange(3)
        line[at:at + (kind > 0)] = [] if kind == 2 else [rng.choice("abcé ")]
    return "".join(line)


def _lines():
    """Invented lines with up to four changed characters."""
    rng = random.Random(11)
    lines = []
    for size in (3, 41, 44, 60, 90, 300):
        base = "".join(rng.choices("abcde ", k=size))
        lines += [base, *(_edited(rng, base, edits) for edits in (1, 1, 2, 2, 3, 4))]
    return lines


def test_band_decides_like_the_full_table():
    lines = [line.encode() for line in _lines()]
    assert all(line_dedup.within_edits(a, b) == (_distance(a, b) <= 2) for a in lines for b in lines)


def test_close_lines_share_a_key():
    lines = [line for line in _lines() if len(line) > 20]
    _, _, data, offsets = next(text_blocks(pa.array(lines)))
    rows, keys = line_dedup.segment_keys(data, offsets)
    own = [set(keys[rows == i].tolist()) for i in range(len(lines))]
    close = [(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines) if _distance(a.encode(), b.encode()) <= 2]
    assert len(close) > 2 * len(lines) and all(own[i] & own[j] for i, j in close)


def test_classes_equal_brute_force(spark, monkeypatch):
    lines = sorted(set(_lines()))
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "name long, line string").repartition(3)
    for capacity in (2_000_000, 400):
        monkeypatch.setattr(line_dedup, "TILE_BYTES", capacity)
        found = {}
        for name, group in line_dedup.line_classes(table).collect():
            found.setdefault(group, set()).add(name)
        expected = {i: {i} for i, line in enumerate(lines) if len(line.encode()) >= 40}
        for i in expected:
            for j in expected:
                if expected[i] is not expected[j] and _distance(lines[i].encode(), lines[j].encode()) <= 2:
                    expected[i] |= expected[j]
                    for k in expected[j]:
                        expected[k] = expected[i]
        assert sorted(map(sorted, found.values())) == sorted({tuple(sorted(x)) for x in expected.values() if len(x) > 1}) or \
            {tuple(sorted(x)) for x in found.values()} == {tuple(sorted(x)) for x in expected.values() if len(x) > 1}


def test_boilerplate_stays_once_and_copies_stay_whole(spark):
    notice = "All articles on this invented site belong to the invented editors."
    rows = [(i, f"text {i} alpha\n{notice[:-1]}{'!' if i % 2 else '.'}\n\nother {i}", i) for i in range(8)]
    rows += [(20 + i, "one long copied line that every copy has\nand its neighbour\nend", 0) for i in range(9)]
    rows += [(40, None, None), (41, "", 1), (7, rows[7][1], 7), (None, f"a\n{notice}\nb", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, line long")
    found = line_dedup.remove_repeated_lines(table)
    assert found.columns == ["doc_id", "text", "line", "n_lines", "n_removed"]
    got = {(row["doc_id"], row["text"]): row["n_removed"] for row in found.collect()}
    assert found.count() == len(rows)
    assert got[(None, f"a\n{notice}\nb")] == 0
    assert all(got[(i, f"text {i} alpha\n\nother {i}")] == 1 for i in range(8))
    assert all(got[(20 + i, rows[8][1])] == 0 for i in range(9))
    assert got[(40, None)] == 0 and got[(41, "")] == 0


def test_passages_go_from_unlike_texts_and_stay_in_copies(spark):
    """Invented notices of three lines in seven texts and of one line in two; the last texts are near copies."""
    notice = ["This invented notice has a first line that all have.", "Its middle line always has the same neighbours.", "Its last line ends it."]
    words = lambda seed, n: " ".join(f"w{seed * 1000 + i}" for i in range(n))
    rows = [(i, "\n".join([words(i, 40), *notice, words(i + 50, 40)])) for i in range(7)]
    rows += [(10 + i, f"{words(10 + i, 30)}\nonly two texts share this\n{words(60 + i, 30)}") for i in range(2)]
    rows += [(20 + i, f"{words(20, 60)}\n{words(30, 30)} changed{i}\n{words(40, 60)}") for i in range(3)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row["doc_id"]: row["n_removed"] for row in found.collect()} == {0: 0, **dict.fromkeys(range(1, 7), 3), 10: 0, 11: 1, 20: 0, 21: 0, 22: 0}


def test_shuffled_joins_and_empty_table(spark, documents, no_documents, monkeypatch):
    few = sorted(map(str, line_dedup.remove_repeated_lines(documents, 2).collect()))
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    assert sorted(map(str, line_dedup.remove_repeated_lines(documents, 2).collect())) == few
    assert line_dedup.remove_repeated_lines(no_documents).collect() == []
    assert np.all(line_dedup.link_lines([b"a"], np.array([True]), np.array([True])) == 0)


def test_profiles_of_close_lines_differ_by_few_bits():
    lines = _lines()
    _, _, data, offsets = next(text_blocks(pa.array(lines)))
    profiles = line_dedup.line_profiles(data, offsets).view(np.uint64)
    close = [(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines) if _distance(a.encode(), b.encode()) <= 2]
    assert all((profiles[i] ^ profiles[j]).bit_count() <= 4 for i, j in close)


def test_lines_with_the_same_beginning_do_not_meet_unless_they_are_close(spark, monkeypatch):
    met, tile_blocks = [], line_dedup.tile_blocks
    monkeypatch.setattr(line_dedup, "tile_blocks", lambda blocks, capacity: (met.append(blocks.count()), tile_blocks(blocks, capacity))[1])
    rng = random.Random(3)
    # Invented lines: all begin alike, and the last one differs from the first by one letter.
    lines = ["the same beginning of all lines " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(200)]
    lines.append(lines[0][:-1] + "!")
    table = spark.createDataFrame([*enumerate(lines)], "name long, line string")
    for many in (50_000, 20):
        monkeypatch.setattr(line_dedup, "MANY_LINES", many)
        assert {row["name"] for row in line_dedup.line_classes(table).collect()} == {0, 200}
    assert met[0] < 20 and met[1] == 201
