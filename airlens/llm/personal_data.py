"""Find personal data, and the words that give it away, and write texts without them.

Addresses, numbers and cards follow patterns. Which other words disclose them
is learned from the corpus: a word discloses a value if knowing that a document
holds the word leaves almost no doubt that the value stands in it too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.tables import broadcast_if_small, written

BASE_KINDS = ("email", "ip", "card", "phone")
# Words that disclose a value: always beside it, or nearly always.
TERM_KINDS = ("certain", "likely")
KINDS = (*BASE_KINDS, *TERM_KINDS)

CONTEXT_WORDS = 8  # on either side of a value
CONTEXT_CHARACTERS = 160
LEAST_CONTEXTS = 3  # different pairs of neighbours, so that copies of one passage prove nothing
MOST_DOUBT = 1.0  # bits that may be left about a value once the word is known
_TERM_LETTERS = 3
_TERM_GAP = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

# A private-use character stands for an inner separator, so that no pattern needs a repeated group.
_INNER = "\ue000"
_LOCAL = rf"[A-Za-z0-9._%+\-{_INNER}]"
_EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++{_INNER}[A-Za-z0-9\-{_INNER}]++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = rf"[0-9][0-9{_INNER}]++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


# The column expressions below are written as SQL: nested functions of arrays are built much faster that way.

def _once(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for a value that is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _running(values: str, combine: str = "p + q", block: int = 256) -> str:
    """Running sums or maxima; those of whole blocks are shared, so that long arrays stay cheap."""
    fold = lambda part: f"aggregate({part}, 0, (p, q) -> {combine})"
    sums = f"transform(sequence(0, size(v) div {block}), b -> {fold(f'slice(v, int(b * {block} + 1), {block})')})"
    heads = _once(sums, "s", f"transform(s, (x, b) -> {fold('slice(s, 1, b)')})")
    here = fold(f"slice(v, int(i div {block} * {block} + 1), i % {block} + 1)")
    each = f"aggregate(array(h[int(i div {block})], {here}), 0, (p, q) -> {combine})"
    return _once(values, "v", _once(heads, "h", f"transform(v, (x, i) -> {each})"))


def _matches(text: str, pattern: str, kind: int = 0, value: str = "m") -> str:
    """Spans of all matches of a pattern, in code points, from the lengths of what lies between them.

    ``value`` makes each span's value from the match ``m``.
    """
    steps = "transform(g, (x, i) -> length(x) + if(i > 0, length(f[i - 1]), 0))"
    span = f"named_struct('start', w[i], 'kind', {kind}, 'end', w[i] + length(m), 'value', {value})"
    return _once(f"regexp_extract_all({text}, r'{pattern}', 0)", "f", _once(
        f"split({text}, r'{pattern}', -1)", "g", _once(_running(steps), "w", f"transform(f, (m, i) -> {span})")))


def base_spans(text: str) -> Column:
    """E-mail and network addresses, card and phone numbers in the column ``text``: ``start, kind, end, value`` in order.

    A kind's matches never overlap each other; one that breaks its kind's rule
    (a part over 255, a wrong number of digits or a wrong check digit) is
    dropped and not tried again from within.
    """
    joined = lambda name, between, instead: f"regexp_replace(translate({text}, '{_INNER}', '{instead}'), r'(?<={name}){between}(?={name})', '{_INNER}')"
    digits = "regexp_replace(m, '[^0-9]', '')"
    luhn = ("aggregate(transform(split(reverse(m.value), ''), (d, i) -> if(i % 2 = 0, int(d), if(d > '4', d * 2 - 9, d * 2))), 0, (p, q) -> int(p + q)) % 10 = 0")
    found = [
        f"if(contains({text}, '@'), {_matches(joined('[A-Za-z0-9-]', '[.]', ' '), _EMAIL, 0, f"translate(m, '{_INNER}', '.')")}, array())",
        f"if({text} rlike '[0-9][.][0-9]', filter({_matches(text, _IP, 1)}, m -> m.value rlike r'^{_BYTE}([.]{_BYTE}){{3}}$'), array())",
        f"if({text} rlike '[0-9]([ -]?[0-9]){{11}}', filter({_matches(joined('[0-9]', '[ -]', 'x'), _CARD, 2, digits)}, "
        f"m -> length(m.value) between 12 and 19 and {luhn}), array())",
        f"if(contains({text}, '+'), filter({_matches(text, _PHONE, 3, digits)}, m -> length(m.value) between 9 and 15), array())",
    ]
    return F.expr(f"array_sort(concat({', '.join(f'cast({spans} as {_SPAN})' for spans in found)}))")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _TERM_GAP), lambda term: F.length(term) >= _TERM_LETTERS)


def disclosing_terms(found: DataFrame, least_contexts: int = LEAST_CONTEXTS, most_doubt: float = MOST_DOUBT) -> DataFrame:
    """``term, doubt`` of all words that disclose a value, by their co-occurrence in the corpus.

    ``found`` has ``text`` and its ``base`` spans. The doubt is a value's
    self-information less its pointwise mutual information with the word, which
    is log2(documents with the word / those with the value beside the word).
    Only words that stand beside a value between ``least_contexts`` different
    pairs of neighbours are weighed.
    """
    span = F.col("span")
    before = F.substring(F.col("text"), F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARACTERS)))
    after = F.substring(F.col("text"), span["end"] + 1, F.lit(CONTEXT_CHARACTERS))
    last = lambda words: F.slice(words, -F.least(F.size(words), F.lit(CONTEXT_WORDS)), CONTEXT_WORDS)
    places = written(found.where(F.size("base") > 0).select(F.monotonically_increasing_id().alias("row"), "text", F.explode("base").alias("span"))
                          .select("row", span["kind"].alias("kind"), span["value"].alias("value"), _terms(before).alias("before"), _terms(after).alias("after"))
                          .select("row", "kind", "value", F.xxhash64(F.get("after", F.lit(0)), F.try_element_at("before", F.lit(-1))).alias("beside"),
                                  F.array_distinct(F.concat(F.when(F.size("before") > 0, last(F.col("before"))).otherwise(F.col("before")),
                                                            F.slice("after", 1, CONTEXT_WORDS))).alias("terms")))
    value = ["kind", "value"]
    known = places.select(*value, "beside").distinct().groupBy(*value).count().where(F.col("count") >= least_contexts).select(*value)
    near = places.join(broadcast_if_small(written(known)), value, "left_semi").select("row", *value, "beside", F.explode("terms").alias("term"))
    apart = near.select(*value, "term", "beside").distinct().groupBy(*value, "term").count().where(F.col("count") >= least_contexts)
    together = near.select(*value, "term", "row").distinct().groupBy(*value, "term").agg(F.count(F.lit(1)).alias("together"))
    pairs = together.join(apart, [*value, "term"], "left_semi").groupBy("term").agg(F.max("together").alias("together"))
    # Words beside too many other values can't pass; only the rest is counted in the whole corpus.
    beside = places.select("row", F.explode("terms").alias("term")).distinct().groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    pairs = written(pairs.join(beside, "term").where(F.log2(F.col("held") / F.col("together")) <= most_doubt).select("term", "together"))
    held = found.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).join(broadcast_if_small(pairs), "term", "left_semi")
    doubt = F.log2(F.col("held") / F.col("together"))
    return pairs.join(held.groupBy("term").agg(F.count(F.lit(1)).alias("held")), "term").select("term", doubt.alias("doubt")).where(F.col("doubt") <= most_doubt)


def _spelled(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def without_spans(text: str, spans: str) -> Column:
    """The text with each span generalised to its kind; a word that is certain to disclose a value is removed."""
    instead = ", ".join("''" if kind == "certain" else "'[term]'" if kind == "likely" else f"'[{kind}]'" for kind in KINDS)
    covered = "if(i > 0, e[i - 1], 0)"  # spans of different kinds may overlap
    parts = (f"transform({spans}, (s, i) -> concat(substring({text}, {covered} + 1, greatest(s.start - {covered}, 0)), "
             f"if(s.start >= {covered}, array({instead})[s.kind], '')))")
    ends = _running(f"transform({spans}, s -> s.end)", "greatest(p, q)")
    cut = _once(ends, "e", f"concat(array_join({parts}, ''), substring({text}, array_max(e) + 1))")
    return F.expr(f"if(size({spans}) = 0, {text}, {cut})")


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       least_contexts: int = LEAST_CONTEXTS, most_doubt: float = MOST_DOUBT) -> DataFrame:
    """Personal data of every text, the words that disclose it, and the text without either.

    Returns the id, the number of values of each kind, ``base_spans`` and
    ``spans`` (``kind:start:end``, in code points, joined by commas; the second
    with the disclosing words of all documents, also where the value itself is
    missing) and ``clean``, the text without what was found.

    Null and empty texts have no findings; ``clean`` is empty for both. Repeated
    rows and ids each get their own text's result. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = rows.select("id", "text", base_spans("text").alias("base"))
    terms = written(disclosing_terms(found, least_contexts, most_doubt))
    if terms.isEmpty():
        found = found.withColumn("all_spans", F.col("base"))
    else:
        kind = F.when(F.col("doubt") == 0, KINDS.index("certain")).otherwise(KINDS.index("likely"))
        holders = (rows.select(F.md5("text").alias("content"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
                       .join(broadcast_if_small(terms), "term")
                       .groupBy("content").agg(F.map_from_entries(F.collect_set(F.struct("term", kind.alias("kind")))).alias("terms")))
        found = found.withColumn("content", F.md5("text")).join(broadcast_if_small(written(holders)), "content", "left")
        told = F.expr(f"""filter(transform({_matches("text", _TERM)}, s -> named_struct('start', s.start, 'kind', try_element_at(terms, lower(s.value)), 'end', s.end, 'value', s.value)),
                                 s -> s.kind is not null and not exists(base, b -> b.start < s.end and s.start < b.end))""")
        found = found.withColumn("all_spans", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", told.cast(_SPAN)))))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == BASE_KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias(id_column), *map(count, BASE_KINDS), _spelled(F.col("base")).alias("base_spans"),
                        _spelled(F.col("all_spans")).alias("spans"), without_spans("text", "all_spans").alias("clean"))
