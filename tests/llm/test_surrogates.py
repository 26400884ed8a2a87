"""Personal data is replaced in type, layout and identity.  All of it is made up for these tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lumenlake.llm.surrogates import assign_surrogates, with_surrogates

TEXTS = [
    None, "", "Nothing personal in 2024, version 3.0; call 911.",
    "Write to ann.lee7@mail3.corp.org, or ANN.LEE7@MAIL3.CORP.ORG.",
    "Card 4111111111111111 or 4111 1111 1111 1111, phone +1 (974) 555-3436 and 974-555-3436.",
    "Host 10.20.30.40. key \"0123456789abcdef0123456789abcdef01234567\"",
    "Mrs. Jane Miller met Mr. Tom Miller; Mrs. Jane Miller left. Господин Иван Петров тоже.",
    "ann.lee7@mail3.corp.org", "écrire à zoé.9@poste.fr. " + "mot " * 30_000 + "zoé.9@poste.fr", "ann.lee7@mail3.corp.org",
]


def _replaced(spark, key="k"):
    docs = spark.createDataFrame([(i, t, "clash", "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, found string, pair string")
    out = with_surrogates(docs, key)
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


def test_surrogates_keep_form_and_identity(spark):
    got = _replaced(spark)
    assert len(got) == len(TEXTS) and [got[i] for i in range(3)] == TEXTS[:3]
    address = got[7]
    assert re.fullmatch(r"[a-z]{3}\.[a-z]{3}\d@mail-\w{6}\.example\.org", address) and got[9] == address
    assert got[3] == f"Write to {address}, or {address.upper()}."
    plain, spaced, phone, same = re.fullmatch(r"Card (4\d{15}) or (\d{4} \d{4} \d{4} \d{4}), phone \+1 (\(\d{3}\) \d{3}-\d{4}) and (\d{3}-\d{3}-\d{4})\.", got[4]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, plain))) % 10 == 0
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", same) != "9745553436"
    assert re.fullmatch(r'Host (\d{1,3}\.){3}\d{1,3}\. key "[0-9a-f]{40}"', got[5]) and "10.20.30.40" not in got[5]
    names = re.fullmatch(r"Mrs\. (\w+na) (\w+) met Mr\. (\w+ro) (\w+); Mrs\. (\w+) (\w+) left\. Господин ([А-я]+) ([А-я]+) тоже\.", got[6]).groups()
    assert names[:2] == names[4:6] and names[1] == names[3] and not set(names) & {"Jane", "Tom", "Miller", "Иван", "Петров"}
    assert "poste" not in got[8] and got[8].count("mot ") == 30_000 and len(set(re.findall(r"\S+@\S+\w", got[8]))) == 1


def test_numbers_of_other_countries(spark):
    numbers = ["+33 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "+49 30 12345678", "+49 (0)30 12345678", "030 12345678", "(030) 12345678", "0171/1234567", "+34 612 345 678", "612 345 678",
               "91 234 56 78", "+44 20 7946 0958", "020 7946 0958", "0033612345678", "3782 822463 10005", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606"]
    plain = ["on 01.02.2024 12:30", "ISBN 0306406157", "2024-01-02", "1 612 345 678 people", "612 000 000 euros"]
    docs = spark.createDataFrame([(i, f"Use {n}, please") for i, n in enumerate(numbers + plain)], "doc_id long, text string")
    got = [r.text[4:-8] for r in with_surrogates(docs, "k").orderBy("doc_id").collect()]
    assert got[len(numbers):] == plain
    for old, new in zip(numbers, got):
        assert re.sub(r"\d", "0", re.sub("[A-Z]", "A", old)) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", new)), (old, new)
        assert sum(a != b for a, b in zip(old, new)) > 3 and old[-5:] != new[-5:], (old, new)
    assert got[0][4:] == got[1][1:] and got[3][4:] == got[5][1:]
    for iban in got[-len(plain) - 3:-len(plain)]:
        joined = iban.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1


def test_names_without_title_and_versions(spark):
    rows = [(1, "Mrs. Jane Miller spoke first. Later Jane Miller left, and Miller agreed; Miller's hat. Millers stay. Version 10.0.1.22"), (None, "Mr. Tom Oak and Oak"), (None, "Oak and Jane, by 10.0.1.23"), (2, "Jane Miller")]
    got = [r.text for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()]
    text = next(t for t in got if "spoke" in t)
    given, surname = re.match(r"Mrs\. (\w+) (\w+) spoke", text).groups()
    assert text.endswith(f"Later {given} {surname} left, and {surname} agreed; {surname}'s hat. Millers stay. Version 10.0.1.22")
    assert "Jane Miller" in got and any(t.startswith("Oak and Jane, by ") and "10.0.1.23" not in t for t in got)
    assert any(re.fullmatch(r"Mr\. \w+ (\w+) and \1", t) for t in got)


def test_very_long_entities(spark):
    docs = spark.createDataFrame([(1, "a@" + "b." * 100_000 + "c"), (2, "Mr. A" + "-B" * 100_000), (3, "1." * 100_000)], "doc_id long, text string")
    assert with_surrogates(docs, "k").where("doc_id = 1 and not contains(text, 'b.b.b.b')").count() == 1


def test_keys_matter(spark):
    assert _replaced(spark)[7] == _replaced(spark)[7] != _replaced(spark, "other")[7]


def test_distinct_entities_stay_distinct(spark):
    entities = spark.range(60_000).select(F.lit("name").alias("kind"), F.concat(F.lit("p"), F.col("id").cast("string")).alias("entity"), F.lit("1").alias("gender"))
    numbers = spark.range(3_000).select(F.lit("number").alias("kind"), F.format_string("55%05d", "id").alias("entity"), F.lit("1").alias("gender"))
    made = assign_surrogates(entities.union(numbers), "k")
    assert made.count() == made.select("kind", "surrogate").distinct().count() == 63_000
    assert made.join(numbers.select(F.col("entity").alias("surrogate")), "surrogate").count() == 0


def test_empty_table(spark):
    assert with_surrogates(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0
