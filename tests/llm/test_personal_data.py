import re

from airlens.llm import personal_data

# All addresses, numbers and names here are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD = [
    None, "", "no data", "a@b.c_d@e.f x@y a@b@c.d.e. .@-.-", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.255 9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111-", "5500 0000 0000 0004 5500 0000 0000 0004", "0" * 19, "0" * 20,
    "+1 (202) 555-0143 or +12 34 or +1 202 555 0143 0143 0143 0143 +44 20 7946 0958.", "é日本 \U0001F600 jo@ex.org \U0001F600 10.0.0.1 ü +351 21 123 4567",
    " ab@c.d 41111111 1111 1111 12.3.4", "x" * 5000 + "@y.z", "1 " * 9000, "a@b" + ".c" * 9000, "1.2.3.4 " * 3000, "7" * 30000,
    "one@two.three, 1.2.3.4@five.six 1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1.1@x.y", "-a.b-@c-.d-e.-f..g", "%@%.% +1+2 +123456789 +12345678",
]


def _luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _good(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def _expected(text):
    found = [(m.start(), k, m.end()) for k, pattern in enumerate(PATTERNS.values()) for m in re.finditer(pattern, text or "") if _good(list(PATTERNS)[k], m[0])]
    return ",".join(f"{list(PATTERNS)[k]}:{start}:{end}" for start, k, end in sorted(found))


def test_values_equal_the_plain_patterns(spark):
    rows = [(i, text, 1, "b") for i, text in enumerate(ODD)] + [(None, "jo@ex.org", 2, "b"), (1, "jo@ex.org", 2, "b")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind int, base string")).collect()
    assert sorted((str(r.doc_id), r.base_spans) for r in found) == sorted((str(i), _expected(text)) for i, text, *_ in rows)
    for row in found:
        assert row.spans == row.base_spans
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [row.base_spans.count(kind + ":") for kind in PATTERNS]


def _story():
    """A person's address stands beside their name and town in many texts; other words are common."""
    common = "the of and to in that was with from this".split()
    texts = [f"{common[i % 10]} {common[i // 10 % 10]} Zebedee lives in Quorn, write zeb@ex.org {common[i % 7]} {common[i % 3]} soon" for i in range(12)]
    texts += [f"{common[i % 10]} walk in Quorn {i}" for i in range(3)] + ["Then Zebedeeİ spoke. İ saw ZEBEDEE leave"]
    return texts + [" ".join(common) + " lives write soon" for _ in range(80)]


def test_words_that_disclose_a_value_go_too(spark):
    documents = spark.createDataFrame(list(enumerate(_story())), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents, most_doubt=0.5).collect()}
    assert found[0].spans == "likely:8:15,likely:25:30,email:38:48"
    assert found[0].clean == "the the [term] lives in [term], write [email] the the soon"
    assert found[13].spans == "likely:11:16" and found[13].n_email == 0
    assert found[15].spans == "likely:27:34"  # a letter that grows in lower case shifts nothing
    assert found[50].spans == "" and found[50].clean == _story()[50]
    terms = personal_data.disclosing_terms(documents.select("text", personal_data.base_spans("text").alias("base")), most_doubt=9)
    doubts = {r.term: r.doubt for r in terms.collect()}
    assert doubts["quorn"] == 0.32192809488736235 and doubts["lives"] > 2


def test_copies_of_one_passage_disclose_nothing(spark):
    documents = spark.createDataFrame([(i, "Zebedee wrote zeb@ex.org yesterday") for i in range(9)], "doc_id long, text string")
    assert {r.spans for r in personal_data.find_personal_data(documents).collect()} == {"email:14:24"}


def test_empty_table_and_no_python(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, spans int")
    found = personal_data.find_personal_data(empty)
    assert found.collect() == []
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
