import re

from airlens.llm import decontamination, tables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def _words(text):
    return WORD.findall((text or "").translate(_LOWER))


def _expected(documents, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    rows = []
    for id_, text in documents:
        words, hit, found = _words(text), set(), set()
        for size in range(1, 11):
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        rows.append((id_, len(words), len(hit), len(found), sorted(found), bool(hit)))
    return sorted(rows)


def _items(corpus):
    texts = [row[1] for row in corpus if row[1] and len(row[1]) > 60]
    long = [" ".join(text.split()[3:3 + n]) for text, n in zip(texts[::3], (10, 11, 25, 40, 9, 16, 60, 12))]
    return [(f"i{i}", text) for i, text in enumerate([*long, "Two words", "été", None, "", "a-b-c d", long[0], "ab"])]


def test_hits_equal_brute_force(spark, documents, corpus):
    items = _items(corpus)
    found = decontamination.find_contamination(documents, spark.createDataFrame(items, "item_id string, text string"))
    found = sorted((r[0], r[1], r[2], r[3], r[4], r[5]) for r in found.collect())
    assert found == _expected([row[:2] for row in corpus], items)
    assert any(row[3] > 1 for row in found)


def test_shuffled_joins_find_the_same(spark, documents, corpus, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    items = _items(corpus)[:6]
    found = decontamination.find_contamination(documents, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, found.collect())) == _expected([row[:2] for row in corpus], items)


def test_passage_shared_by_many_items(spark):
    # Made-up passages: 3,000 items hold the same twenty words, half of them with an ending of their own.
    passage = " ".join(f"w{i}" for i in range(20))
    items = [(f"i{i}", passage + (f" only {i}" if i % 2 else "")) for i in range(3000)]
    documents = [(1, f"before {passage} after"), (2, f"{passage} only 7"), (3, " ".join(passage.split()[:9])), (4, passage), (5, passage)]
    found = decontamination.find_contamination(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, found.collect())) == _expected(documents, items)


def test_empty_tables(spark, documents, no_documents):
    items = spark.createDataFrame([("a", None)], "item_id string, text string")
    assert {row["contaminated"] for row in decontamination.find_contamination(documents, items).collect()} == {False}
    assert decontamination.find_contamination(no_documents, items).collect() == []


def test_main_path_runs_no_python(spark, documents, corpus):
    found = decontamination.find_contamination(documents, spark.createDataFrame(_items(corpus)[:3], "item_id string, text string"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
