"""Find documents that contain passages of a benchmark, by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.tables import broadcast_if_small, written

WINDOW_WORDS = 10  # the least shared span that counts
GRAM_WORDS = 5  # words per hashed gram
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case: digits, ASCII letters and all characters beyond ASCII."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _ahead(values: Column, steps: int) -> Column:
    return F.slice(values, steps + 1, F.size(values))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _joined(values: Column, others: Column, steps: int) -> Column:
    """Hashes of each value with the one that many steps ahead."""
    return F.zip_with(values, _ahead(others, steps), lambda a, b: F.xxhash64(a, b))


def gram_hashes(words: Column) -> Column:
    """Hashes of all grams of five words, from those of one, two and four words."""
    grams = _once(F.transform(words, lambda word: F.xxhash64(word)),
                  lambda one: _joined(_once(_joined(one, one, 1), lambda two: _joined(two, two, 2)), one, 4))
    return F.slice(grams, 1, F.greatest(F.size(words) - GRAM_WORDS + 1, F.lit(0)))


def fingerprints(grams: Column) -> Column:
    """The least hash of every six consecutive grams, each once.

    Six grams of five words span ten words, so two texts that share ten
    consecutive words share a fingerprint for certain.
    """
    for steps in (1, 2, 2):
        grams = _once(grams, lambda low, steps=steps: F.zip_with(low, _ahead(low, steps), lambda a, b: F.least(a, b)))
    return F.array_distinct(grams)


def _chained(words: Column, seed: int) -> Column:
    return F.aggregate(words, F.lit(seed).cast("long"), lambda total, word: F.xxhash64(total, word))


def _long_windows(words: Column) -> Column:
    """Two hashes of every window of ten words, in order of their first word."""
    pairs = _once(gram_hashes(words), lambda grams: F.zip_with(
        grams, _ahead(grams, GRAM_WORDS), lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    return F.slice(pairs, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))


def _short_windows(words: Column, length: Column) -> Column:
    """Two hashes of every window of ``length`` words, in order of their first word."""
    count = F.size(words) - length + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(_chained(F.slice(words, i, length), 0).alias("a"), _chained(F.slice(words, i, length), 1).alias("b")))


def _places(name: str, long: DataFrame, short: DataFrame | None) -> DataFrame:
    """Every window with its place: ``name, length, at, a, b``.

    Rows of ``long`` have ``words`` and give their windows of ten words; rows of
    ``short`` have a ``length`` too and give those of that many words.
    """
    found = long.select(name, F.lit(WINDOW_WORDS).alias("length"), F.posexplode(_long_windows(F.col("words"))).alias("at", "window"))
    if short is not None:
        found = found.unionByName(short.select(name, "length", F.posexplode(_short_windows(F.col("words"), F.col("length"))).alias("at", "window")))
    return found.select(name, "length", "at", "window.*")


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items.

    A passage is any ten consecutive words of an item, or a whole item of one to
    nine words. Documents that share a winnowed fingerprint with an item are
    the only ones whose windows are compared word for word position; for the
    short items all documents are.

    Null and empty texts have no words and no hits. Documents are matched by
    their text, so repeated rows and repeated ids each get their own text's
    result. Items without an id are ignored, repeated ones count once. Other
    columns are ignored.
    """
    items = written(benchmark.where(F.col(item_column).isNotNull())
                        .select(F.col(item_column).cast("string").alias("item_id"), text_words(F.col(item_text_column)).alias("words"))
                        .where(F.size("words") > 0))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = rows.select(F.md5(F.coalesce("text", F.lit(""))).alias("content"), "text")
    words = text_words(F.col("text")).alias("words")

    marks = items.where(F.size("words") >= WINDOW_WORDS).select(F.explode(fingerprints(gram_hashes(F.col("words")))).alias("mark")).distinct()
    marked = texts.select("content", words).where(F.size("words") >= WINDOW_WORDS).select("content", F.explode(fingerprints(gram_hashes(F.col("words")))).alias("mark"))
    suspects = written(marked.join(broadcast_if_small(marks), "mark", "left_semi").select("content").distinct())

    size, window = F.size("words"), ["length", "a", "b"]
    passages = written(_places("item_id", items.where(size >= WINDOW_WORDS), items.where(size < WINDOW_WORDS).withColumn("length", size)).select("item_id", *window).distinct())
    # Windows that the same items share have the same owners, so a place is joined once, however many items hold it.
    owners = F.struct(F.bit_xor(F.xxhash64("item_id")).alias("x"), F.bit_xor(F.xxhash64("item_id", F.lit(1))).alias("y"))
    owned = written(passages.groupBy(*window).agg(owners.alias("owners")))
    owner_items = passages.join(broadcast_if_small(owned), window).select("owners", "item_id").distinct()

    lengths = [row["length"] for row in owned.where(F.col("length") < WINDOW_WORDS).select("length").distinct().collect()]
    split = texts.select("content", words)
    short = split.select("*", F.explode(F.array(*[F.lit(n) for n in sorted(lengths)])).alias("length")) if lengths else None
    places = _places("content", texts.join(broadcast_if_small(suspects), "content", "left_semi").select("content", words), short)
    hits = places.join(broadcast_if_small(owned), window).select("content", F.struct("at", (F.col("at") + F.col("length")).alias("end")).alias("span"), "owners")

    counted = rows.select("id", F.md5(F.coalesce("text", F.lit(""))).alias("content"), F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda done, span: F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                                    (done["total"] + F.greatest(span["end"] - F.greatest(done["end"], span["at"]), F.lit(0))).alias("total")),
        lambda done: done["total"])
    per_text = written(hits.groupBy("content").agg(F.collect_set("span").alias("spans"), F.collect_set("owners").alias("owners"))
                           .select("content", covered.alias("n_hit"), "owners"))
    names = (per_text.select("content", F.explode("owners").alias("owners")).join(owner_items, "owners")
             .groupBy("content").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    found = written(per_text.select("content", "n_hit").join(names, "content").select("*", F.size("items").alias("n_items")))
    counted = counted.join(broadcast_if_small(found), "content", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return counted.select(F.col("id").alias(id_column), "n_words", count("n_hit").alias("n_hit"), count("n_items").alias("n_items"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items"), (count("n_hit") > 0).alias("contaminated"))
