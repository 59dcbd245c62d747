import numpy as np

from airlens.llm import ngram_join, tables
from airlens.operators.components import connected_components


def _set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _expected(rows):
    sets = [(row[0], _set(row[1])) for row in rows]
    root = list(range(len(sets)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for i, (id_, _) in enumerate(sets):
        smallest[find(i)] = min(id_, smallest.get(find(i), id_))
    return sorted((id_, len(s), smallest[find(i)]) for i, (id_, s) in enumerate(sets))


def test_groups_equal_brute_force(documents, corpus):
    found = sorted(map(tuple, ngram_join.similar_documents(documents).collect()))
    assert found == _expected(corpus)
    assert len({row[2] for row in found}) < len(found) - 20


def test_large_blocks_are_cut_into_tiles_without_losing_links(documents, corpus, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 150)
    monkeypatch.setattr(ngram_join, "WIDE_GROUP", 3)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 2)
    assert sorted(map(tuple, ngram_join.similar_documents(documents).collect())) == _expected(corpus)


def test_empty_table_and_repeated_rows(spark, no_documents):
    assert ngram_join.similar_documents(no_documents).collect() == []
    rows = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (3, "A b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    found = sorted((map(tuple, ngram_join.similar_documents(rows).collect())), key=str)
    assert found == sorted([(5, 1, 3), (5, 1, 3), (3, 1, 3), (None, 1, 3), (None, 0, None)], key=str)


def test_bitmap_bound_never_hides_a_link():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 4000).astype(np.uint64))
    sets = [np.sort(rng.choice(base, 3600, replace=False)) for _ in range(12)]
    every = np.ones(len(sets), dtype=bool)
    linked = {(i, j) for i in range(12) for j in range(12) if 175 * len(np.intersect1d(sets[i], sets[j])) >= 75 * 7200}
    assert len(linked) == 144 and len(set(ngram_join.link_tile(sets, every, every).tolist())) == 1


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    links = spark.createDataFrame([*chain, *[(1, i) for i in range(2, 50)], (60, 60), (71, 70), (70, 71), (None, 3)], "a long, b long")
    groups = {}
    for node, component in connected_components(links).collect():
        groups.setdefault(component, set()).add(node)
    assert sorted(map(len, groups.values())) == [1, 2, 49, 301]


def test_unlike_documents_do_not_block_together_by_chance(spark, monkeypatch):
    members, tile_blocks = [], ngram_join.tile_blocks
    monkeypatch.setattr(ngram_join, "tile_blocks", lambda blocks, capacity: (members.append(blocks.count()), tile_blocks(blocks, capacity))[1])
    monkeypatch.setattr(ngram_join, "frequency_levels", lambda texts: np.zeros(ngram_join.COUNTERS, dtype=np.uint8))
    # Made-up words: thirty texts that share half of their words, and a near copy of the first.
    texts = [" ".join([*(f"s{i}" for i in range(100)), *(f"w{n}x{i}" for i in range(100))]) for n in range(30)]
    rows = spark.createDataFrame([*enumerate(texts), (30, texts[0] + " end")], "doc_id long, text string")
    assert {row[0]: row[2] for row in ngram_join.similar_documents(rows).collect()} == {**{i: i for i in range(30)}, 30: 0}
    assert members == [2]


def test_frequent_ngrams_stand_out_in_crowded_counters():
    counts = np.random.default_rng(5).poisson(400, 10_000)
    counts[:50] += 150
    levels = ngram_join._levels(counts)
    assert levels[:50].min() > np.quantile(levels[50:], 0.99) and levels.max() < 64
