import hashlib
import random

import numpy as np
import tiktoken

from airlens.llm import byte_bpe


def _library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.BytePairCodec(ranks).ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_exactly(documents, corpus):
    ranks = byte_bpe.read_ranks()
    library, expected = _library(ranks), []
    for id_, text, *_ in corpus:
        ids = library.encode_ordinary(text or "")
        expected.append((id_, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, byte_bpe.token_digests(documents, ranks).collect())) == sorted(expected)


def test_odd_pieces():
    rng, ranks = random.Random(2), byte_bpe.read_ranks()
    texts = ["a" * 1000, "ab" * 3000, " \x0b\x0c", "a \x1c\x1d b", "it's 'll", "<|endoftext|>", "\n\n  \t x"]
    texts += ["".join(chr(rng.randrange(1, 0x2fff)) for _ in range(3000))]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 500))) for letters in ("aethn", "abcé ñ1") for _ in range(150)]
    codec, library = byte_bpe.BytePairCodec(ranks), _library(ranks)
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_columns_stay_and_null_decodes_to_nothing(spark, documents, no_documents):
    ranks = byte_bpe.read_ranks()
    tokens = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, ranks), ranks)
    assert tokens.columns == [*documents.columns, "ids", "decodes", "decoded"]
    assert tokens.where("NOT decodes").isEmpty()
    assert all(bytes(row["decoded"]) == (row["text"] or "").encode() for row in tokens.collect())
    assert byte_bpe.token_digests(no_documents, ranks).collect() == []
