import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.llm import jobs, language_id, quality_rules, url_filter


def _counts(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for k in range(3)}
    twice = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), twice, len(repeated), failed


def test_quality_counts_equal_brute_force(spark, corpus):
    rows = [row[:3] for row in corpus] + [(900, "a b\na b\n \n \nc\x85d # $$\na b\r", "xx"), (901, "u v w " * 30 + "x y " * 40, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality_rules.judge_quality(table, quality_rules.language_references(table)).collect()
    assert sorted(tuple(row[:7]) for row in found) == sorted((id_, *_counts(text)) for id_, text, _ in rows)
    assert not any(row["kept"] and row["base_failed"] for row in found)


def test_texts_unlike_their_language_are_not_kept(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choices(["the", "of", "and", "to", *("".join(rng.choices("aeinrst", k=5)) for _ in range(9))], k=120)).capitalize() + "."
    rows = [(i, prose(), "en") for i in range(200)] + [(999, " ".join(f"{{{i}}}|{i * 7}|" for i in range(200)), "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {row["doc_id"]: row["kept"] for row in quality_rules.judge_quality(table, quality_rules.language_references(table)).collect()}
    assert not kept.pop(999) and all(kept.values())


def test_references_count_every_word_in_any_partitioning(spark, monkeypatch):
    # "rare" makes up 1 % of all words, but nearly none of most parts.
    rows = [(i, "common " * 99 + ("rare" if i else "rare " * 5), "en") for i in range(40)] + [(99, "rare " * 3, "en"), (100, "a b c", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    times = Counter(word for _, text, language in rows if language for word in text.split())
    monkeypatch.setattr(quality_rules, "BLOCK_WORDS", 2)
    for parts in (1, 7, 41):
        (classes, words, shares), = quality_rules.language_references(table.repartition(parts), min_share=0.01).values()
        assert list(words) == [b"common", b"rare"] and classes.sum() == pytest.approx(1)
        assert list(shares) == pytest.approx([times["common"] / times.total(), times["rare"] / times.total(), 0])


def test_quality_without_rows_or_references(spark, documents, no_documents):
    assert quality_rules.language_references(no_documents) == {}
    assert {row["divergence"] for row in quality_rules.judge_quality(documents, {}).collect()} == {0.0}
    assert quality_rules.judge_quality(no_documents, {}).collect() == []


def test_languages_are_told_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.language_predictions(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("held_out AND lang IS NOT NULL")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert found.count() > 100 and right > 0.97


def test_mixed_and_odd_texts(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet")
    names, likelihoods = language_id.learn_languages(table)
    texts = {row["lang"]: row["text"] for row in table.where("length(text) BETWEEN 1500 AND 3000").collect()}
    rows = [(0, None), (1, ""), (2, "12 ½ ۳ — €"), (3, texts["de"] + " " + texts["en"][:600]), (4, "é"), (5, texts["fr"]), (5, texts["fr"])]
    found = sorted(map(tuple, language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), names, likelihoods).select("doc_id", "lang_pred", "score").collect()))
    assert found[:3] == [(0, "und", 0.0), (1, "und", 0.0), (2, "und", 0.0)]
    assert found[3][1] == "de" and 0.6 < found[3][2] < 0.95
    assert found[4][1] in names and [row[1] for row in found[5:]] == ["fr", "fr"]
    nothing, table = language_id.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), nothing, table).where("lang_pred <> 'und'").isEmpty()


def test_a_text_is_judged_by_itself_and_may_hold_many_languages():
    alone = language_id._trigrams(np.frombuffer(b"de", np.uint8), np.array([0, 2]))
    beside = language_id._trigrams(np.frombuffer(b"xdey", np.uint8), np.array([0, 1, 1, 3, 4, 4]))
    assert list(alone) == list(beside[1:3])
    fits = np.array([[0.0 if k == i % 5 else -40.0 for k in range(5)] for i in range(500)])
    best, shares = language_id.mix_languages(fits, np.array([0, 500]))
    assert best[0] >= 0 and np.allclose(shares[0], 0.2, atol=0.01)


def test_languages_column_and_clashing_names(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet")
    names, likelihoods = language_id.learn_languages(table)
    clashing = table.select("doc_id", "text", F.lit(1).alias("found"), F.lit("x").alias("lang_pred"), F.lit(2).alias("languages"))
    for row in language_id.identify_languages(clashing, names, likelihoods).collect():
        assert row.lang_pred == "und" and row.languages == {} or max(row.languages, key=row.languages.get) == row.lang_pred and abs(sum(row.languages.values()) - 1) < 1e-9
    assert language_id.identify_languages(clashing.limit(0), names, likelihoods).collect() == []


def test_a_very_long_host_is_judged_like_a_short_one(spark):
    hosts = ["a." * 500_000 + "example.com", "x" * 60 + ".www.example.com", "b.net", ".".join(["www.example.com"] * 3)]
    table = spark.createDataFrame([(i, f"https://{host}/en/") for i, host in enumerate(hosts)], "page_id long, url string")
    found = {row.page_id: row.rule for row in url_filter.judge_urls(table).collect()}
    assert found == {0: "example.com/en/", 1: "www.example.com/en/", 2: None, 3: "www.example.com/en/"}


def _judged(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S) if "://" in (url or "") else None
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [rule for rule in url_filter.RULES if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, url_filter.RULES.get(rule, "allow")


@pytest.fixture(scope="module")
def pages(spark, small):
    urls = [row["url"] for row in spark.read.parquet(f"{small}/pages.parquet").collect()]
    hosts = ["com", "a.com", "notexample.com", "www.Example.COM", "x.www.example.com", "b.net", "net", "É.net", "", ".com", "com.", "a..com"]
    urls += [f"http://{host}{path}" for host in hosts for path in ("", "/", "/en", "/en/", "/en/1?x=/", "/es/#a", "/fr/a/en/", "?q=/en/", "#/es/")]
    urls += [None, "", "no scheme/en/", "a://b://c.com/", "http://example.com/en/\n"]
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_urls_equal_plain_rules(pages):
    found = sorted(map(tuple, url_filter.judge_urls(pages).collect()))
    assert found == [(row["page_id"], *_judged(row["url"])) for row in pages.orderBy("page_id").collect()]


def test_no_rules_and_no_pages(spark, pages):
    assert {(row["rule"], row["verdict"]) for row in url_filter.judge_urls(pages, {}).collect()} == {(None, "allow")}
    assert url_filter.judge_urls(spark.createDataFrame([], pages.schema)).collect() == []


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(60000).select(F.xxhash64("id").alias("key"))
    listed = spark.range(0, 60000, 37).select(F.xxhash64("id").alias("key"))
    levels = url_filter.build_cascade(listed, universe)
    keys = universe.toPandas()["key"].to_numpy()
    assert set(keys[url_filter.cascade_contains(levels, keys)]) == {row["key"] for row in listed.collect()}
    assert len(levels) > 2 and sum(len(level.bits) for level in levels) < 6 * 1622
