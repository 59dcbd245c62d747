import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, name string"


def _words(rng, count, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


@pytest.fixture(scope="session")
def corpus():
    """Invented texts: copies, near copies, shared passages, odd characters, blanks and a very long one."""
    rng = random.Random(7)
    texts = [None, "", " \t\n ", "one", "Two words", "Two  words\n", "a b c d e", "A B C D E", "été ÉTÉ ñ", "日本 語 テキスト", "\x00\x01 \x1c x\x0by", "¡ « » €", "12 34 56"]
    shared = " ".join(_words(rng, 90))
    for size in (12, 30, 60, 150, 400):
        base = _words(rng, size)
        texts += [" ".join(base), " ".join(base), " ".join(base).upper(), " ".join(base) + "\n" + shared]
        for edits in (1, 2, 3, size // 40, size // 25):
            copy = list(base)
            for at in rng.sample(range(size), min(size, edits)):
                copy[at] = rng.choice(_words(rng, 3))
            texts.append("\n".join([" ".join(copy[:size // 2]), " ".join(copy[size // 2:])]))
        for cut in (0.74, 0.76, 0.8):
            texts.append(" ".join(base[:int(size * cut)]))
    texts += [shared, "x" * 3000, "ab " * 2000, " ".join(_words(rng, 30000)), f"{shared} {shared}"]
    return [(i * 3, text, rng.choice(["en", "fr", None]), "s", 1, i, "n") for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The texts in a table that also has columns whose names operators use inside."""
    return spark.createDataFrame(corpus, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
