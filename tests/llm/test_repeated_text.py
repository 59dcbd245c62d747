import random
from collections import Counter

from airlens.llm import repeated_text, tables


def _expected(rows, length):
    times = Counter()
    data = [(id_, (text or "").encode()) for id_, text in rows]
    for _, text in data:
        times.update(text[i:i + length] for i in range(len(text) - length + 1))
    found = []
    for id_, text in data:
        gone = [False] * len(text)
        covered = 0
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                for at in range(max(i, covered), i + length):
                    gone[at] = True
                covered = i + length
        spans = sum(now and not before for now, before in zip(gone, [False, *gone]))
        found.append((id_, len(text), sum(gone), spans, bytes(b for b, out in zip(text, gone) if not out)))
    return sorted(found)


def _texts():
    """Invented texts whose shared stretches lie around the least length."""
    rng = random.Random(5)
    piece = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    base, other = piece(3000), piece(900)
    texts = [base, base[:1500] + "#" + base[1500:], piece(50) + base[200:560] + piece(40), piece(7) + base[1000:1420] + piece(9),
             other, other, other[:380], piece(120) + other[100:] + other[:500], "x" * 1500, "x" * 399, "x" * 401, "ab" * 900, "abc" * 140 + piece(600),
             piece(5000), None, "", "é" * 420]
    for cut in range(395, 405):
        fresh = piece(cut)
        texts += [piece(300) + fresh, fresh + piece(3)]
    return list(enumerate(texts))


def test_cuts_equal_brute_force(spark):
    rows = _texts()
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = sorted((*row[:4], bytes(row[4])) for row in repeated_text.remove_repeated(table).collect())
    assert found == _expected(rows, 400)


def test_small_chunks_and_batches_find_the_same(spark, documents, corpus, monkeypatch):
    monkeypatch.setattr(repeated_text, "CHUNK_STARTS", 700)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = sorted((*row[:4], bytes(row[4])) for row in repeated_text.remove_repeated(documents).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == _expected([row[:2] for row in corpus], 400)


def test_empty_table(no_documents):
    assert repeated_text.remove_repeated(no_documents).collect() == []
