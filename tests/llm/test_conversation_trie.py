import hashlib
import random

import pytest

from airlens.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def _expected(turns, ids=()):
    talks = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple((role, text) for *_, role, text in sorted(said)) for conv, said in talks.items()}
    members = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv)
    rows = []
    for node, own in members.items():
        under = [other for other in members if other[:len(node)] == node]
        children = {other[:-1] for other in members if other}
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode().split()) for other in under if other)
        ends = ",".join(map(str, sorted(conv for conv in own if talks[conv] == node)))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(o) == len(node) + 1 for o in under),
                     sum(other not in children for other in under), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


def _talks():
    """Made-up chat turns: many that begin alike, copies, a very long one, and odd rows."""
    rng, turns = random.Random(5), []
    for conv in range(60):
        said = [("user", rng.choice(["hello there", "hi"]))] + [(role, rng.choice(["yes", "no it is not", ""])) for role in ("bot", "user", "bot")[:conv % 4]]
        turns += [(conv * 7 % 61, turn, role, text) for turn, (role, text) in enumerate(said)]
    turns += [(100, i, "user", f"step {i % 3}") for i in range(70)] + [(101, i, "user", f"step {i % 3}") for i in range(45)]
    return turns + [(102, None, None, None), (102, 0, "", ""), (103, 5, "", None), (None, 1, "user", "hi"), (-4, 1, "user", "hi"), (100, 3, "user", "step 0")]


@pytest.mark.parametrize("ids", [(), (-9, 5, 200)])
def test_nodes_equal_brute_force(spark, ids):
    turns = _talks()
    table = spark.createDataFrame([(*row, "x", "y") for row in turns], SCHEMA).repartition(3)
    more = spark.createDataFrame([(i,) for i in ids], "conv_id int") if ids else None
    found = sorted((tuple(row) for row in conversation_trie.prefix_trie(table, more).collect()), key=lambda row: row[:2])
    assert found == _expected(turns, ids)


def test_conversations_without_a_turn_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(none).collect() == []
    ids = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert [tuple(row) for row in conversation_trie.prefix_trie(none, ids).collect()] == _expected([], (3, 12))
