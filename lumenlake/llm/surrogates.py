"""Replace personal data by surrogates of the same type and format.

E-mail addresses, IP addresses, phone, card and other identity numbers, access
keys and names after a title are found by patterns.  Each distinct entity gets
one surrogate, made from a keyed hash, so that texts still refer to the same
person or account wherever they did before.  Numbers keep their layout and pass
a card checksum if the original did; IBANs keep their country; names keep title, gender, script and number
of parts; addresses lead to reserved domains.  Surrogates that two entities
share, or that occur in the corpus as a real entity, are made anew.

Everything runs as DataFrame expressions.  Only texts with an entity are joined
with their surrogates; all others pass through without a shuffle.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm.common import stored
from lumenlake.session import read_table, spread

KEY_SETTING = "spark.lumenlake.surrogateKey"
#: Titles that announce a name, by the gender that they tell.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Госпожа|госпожа"
MALE_TITLES = "Mr|Herrn?|Monsieur|Señor|Sr|Господин|господин"
OTHER_TITLES = "Dr|Prof"
TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.? "
#: Letters and digits of an IBAN after country and check digits, with the countries.
IBAN_SIZES = {
    11: "NO", 12: "BE", 14: "DK|FO|FI|FK|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|XK|LT|LU|MN", 17: "HR|LV|LI|CH", 18: "BH|BG|CR|GE|DE|IE|ME|RS|GB|VA",
    19: "TL|GI|IQ|IL|OM|SO|AE", 20: "AD|CZ|MD|PK|RO|SA|SK|ES|SE|TN|VG", 21: "LY|PT|ST", 22: "IS|TR", 23: "BI|DJ|FR|GR|IT|MR|MC|SM",
    24: "AL|AZ|BY|CY|DO|SV|GT|HU|LB|NI|PL", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU",
}
IBAN = (r"(?<![\p{L}\p{N}])(?=[A-Za-z]{2}\d{2}(?:[A-Za-z -]{0,9}\d){8})(?i:"
        + "|".join(rf"(?:{countries})\d\d(?:[ -]?[a-z0-9]){{{size}}}" for size, countries in IBAN_SIZES.items()) + r")(?![\p{L}\p{N}])")
#: International dialling codes, and what may stand between the digits of a phone number.
CODES = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
GAP = r"[ .()/\x{A0}\x{202F}-]{0,2}"
TRUNK = r"(?:[ .-]?\(0\))?"
PHONES = (
    rf"(?<![\p{{N}}+])(?:\+|00(?=[34]))(?:(?:3[34]|41){TRUNK}(?:{GAP}\d){{9}}|(?:1|7|44){TRUNK}(?:{GAP}\d){{10}}|{CODES}{TRUNK}(?:{GAP}\d){{7,11}})(?!\d)",
    r"(?<![\p{L}\p{N}.,+-])0[1-9](?:(?:[ \x{A0}\x{202F}]\d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?!\d)",
    r"(?<![\p{L}\p{N}.,+-])(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))(?:\d{2,3}(?:[ -]\d{2,3}){2,3}|\d{3,4}[ -]\d{3,5}|\d{5,8})(?!\d)",
    r"(?<![\p{L}\p{N}.,+-])(?<!ISBN[-: 10]{0,6})0[1-9]\d{8,10}(?!\d)",
    r"(?<![\p{L}\p{N}.,+-])(?<!\d )(?:[6-9]\d\d(?: \d{3} (?!000)\d{3}|-\d{3}-\d{3}|(?: \d\d){3})|[89]\d \d{3} \d\d \d\d)(?! ?[\d€$£%])",
)
SOCIAL, LONG_CARD = r"\d{3}-\d{2}-\d{4}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
#: Dialling code or leading zero of a phone number; the same number may be written without.
PREFIX = rf"^(?!{SOCIAL}$|{LONG_CARD}$|(?:\d{{4}}[ -]?){{3}}\d)(?:(?:\+|00(?=[34])){CODES}{TRUNK}|\(?0(?=[1-9]))"
PATTERNS = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    r"(?<![\p{N}.])(?<!(?i:version|release|build|firmware|\bv)[ .:]{0,2})(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    r"(?<![\p{L}\p{N}])(?=[a-fA-F]*+[0-9])[0-9a-fA-F]{32,}(?![\p{L}\p{N}])",
    IBAN,
    r"(?<![\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    rf"(?<!\d){SOCIAL}(?!\d)",
    rf"(?<!\d){LONG_CARD}(?!\d)",
    rf"(?=[+(0-9])(?:{'|'.join(PHONES)})",
    r"(?<!\d)(?:\d{4}[ -]?){3}\d{1,7}(?!\d)",
    rf"(?<!\p{{L}}){TITLE}\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
)
ENTITY = "|".join(PATTERNS)
#: A capitalized word, which may be part of a name given elsewhere with a title.
NAME_PART = r"(?<!\p{L})\p{Lu}\p{L}*+(?:['-]\p{Lu}\p{L}*+)*+"
#: What every entity contains, found much faster: a digit, an at sign or a title and a capital.
HINT = rf"[0-9@]|(?=[MFSHDPГг])(?<!\p{{L}}){TITLE}\p{{Lu}}"


def holds_entity() -> Column:
    """Whether ``text`` has an entity; false if it is null."""
    return F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))


def mentions(docs: DataFrame) -> DataFrame:
    """Distinct entities as written in each document, with what identifies them.

    Returns doc_id, found, kind, entity (without layout, case and title) and
    gender (``1`` female, ``2`` male, ``3`` unknown).
    """
    found = docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("found"))
    text = F.col("found")
    kind = (F.when(text.contains("@"), "email").when(text.rlike(r"^\d+(\.\d+){3}$"), "ip").when(text.rlike("^[0-9a-fA-F]{32,}$"), "key").when(text.rlike(r"^[A-Za-z]{2}\d\d"), "iban")
            .when(text.rlike(r"^[+(\d]"), "number").otherwise("name"))
    number = F.regexp_replace(F.regexp_replace(text, PREFIX, ""), r"\D", "")
    entity = F.when(kind == "number", number).when(kind == "iban", F.lower(F.regexp_replace(text, "[ -]", ""))).when(kind == "name", F.lower(F.regexp_replace(text, f"^{TITLE}", ""))).otherwise(F.lower(text))
    gender = F.when(text.rlike(rf"^(?:{FEMALE_TITLES})\b"), "1").when(text.rlike(rf"^(?:{OTHER_TITLES})\b"), "3").otherwise("2")
    return found.select("doc_id", "found", kind.alias("kind"), entity.alias("entity"), gender.alias("gender"))


def _made_name(key: str, attempt: Column, gender: Column, cyrillic: Column) -> Column:
    """A name for each part of ``entity``; equal parts give equal names."""
    def made(part: Column, at: Column) -> Column:
        digest = F.sha2(F.concat(F.lit(key), F.lit("name"), part), 256)
        consonants, vowels = F.translate(digest, "0123456789abcdef", "bdfgklmnprstvzhm"), F.translate(digest, "0123456789abcdef", "aeiouaeiouaeioua")
        syllables = F.transform(F.sequence(F.lit(1), 3 + attempt), lambda i: F.concat(F.substr(consonants, i, F.lit(1)), F.substr(vowels, i + 30, F.lit(1))))
        given = (at == 0) & F.col("entity").contains(" ")
        ending = F.when(~given, "n").when(gender == "1", "na").when(gender == "2", "ro").otherwise("")
        return F.initcap(F.concat(F.array_join(syllables, ""), ending))

    latin = F.array_join(F.transform(F.split("entity", " "), made), " ")
    return F.when(cyrillic, F.translate(latin, "abdefghiklmnoprstuvzABDEFGHIKLMNOPRSTUVZ", "абдефгхиклмнопрстувзАБДЕФГХИКЛМНОПРСТУВЗ")).otherwise(latin)


def _surrogate(key: str) -> Column:
    """The surrogate of (kind, entity, gender) at a given attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", "attempt"), 256)
    size = F.length("entity")
    digits = F.translate(digest, "abcdef", "246813")
    body = F.concat(F.substr("entity", F.lit(1), F.lit(1)), F.substr(digits, F.lit(2), size - 2))
    number = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), lambda n: F.call_function("luhn_check", n) == F.call_function("luhn_check", F.col("entity")))
    octets = [1 + F.conv(F.substr(digest, F.lit(i), F.lit(4)), 16, 10).cast("int") % 254 for i in (1, 5, 9, 13)]
    local, domain = F.split_part("entity", F.lit("@"), F.lit(1)), F.split_part("entity", F.lit("@"), F.lit(2))

    def like(char: Column, at: Column) -> Column:
        drawn = F.conv(F.substr(digest, at % 60 + 1, F.lit(4)), 16, 10).cast("int")
        letter = F.when(char.rlike(r"\p{IsCyrillic}"), F.substr(F.lit("абвгдежзиклмнопрстуфхцчш"), drawn % 24 + 1, F.lit(1))).otherwise(F.substr(F.lit("abcdefghijklmnopqrstuvwxyz"), drawn % 26 + 1, F.lit(1)))
        return F.when(char.rlike(r"\p{L}"), letter).when(char.rlike(r"\p{N}"), (drawn % 10).cast("string")).otherwise(char)

    longer = F.when(F.col("attempt") > 2, F.concat(F.lit("."), F.substr(digest, F.lit(1), F.least(F.lit(64), 4 * F.col("attempt"))))).otherwise("")
    host = F.concat(F.lit("mail-"), F.substr(F.sha2(F.concat_ws("|", F.lit(key), domain), 256), F.lit(1), F.lit(6)), F.lit(".example."), F.when(domain.endswith(".org"), "org").when(domain.endswith(".net"), "net").otherwise("com"))
    email = F.concat(F.array_join(F.transform(F.split(local, ""), like), ""), longer, F.lit("@"), host)
    country, account = F.substr("entity", F.lit(1), F.lit(2)), F.array_join(F.transform(F.split(F.substr("entity", F.lit(5)), ""), like), "")
    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), lambda r, c: F.when(c.rlike("[a-z]"), (r * 100 + F.ascii(c) - 87) % 97).otherwise((r * 10 + F.ascii(c) - 48) % 97))
    iban = F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)
    return (F.when(F.col("kind") == "email", email).when(F.col("kind") == "iban", iban).when(F.col("kind") == "ip", F.concat_ws(".", *octets))
            .when(F.col("kind") == "key", F.substr(F.repeat(digest, F.ceil(size / 64).cast("int")), F.lit(1), size))
            .when(F.col("kind") == "number", number[0]).otherwise(_made_name(key, F.col("attempt"), F.col("gender"), F.col("entity").rlike(r"\p{IsCyrillic}"))))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give distinct surrogates to distinct rows (kind, entity, gender).

    Entities whose surrogate is taken, by an earlier owner or by a real entity
    of the corpus, try again until no two are alike.
    """
    trial = entities.withColumn("attempt", F.lit(0))
    while True:
        made = stored(trial.withColumn("surrogate", _surrogate(key)), "surrogates")
        owners = made.groupBy("kind", F.lower("surrogate").alias("taken")).agg(F.count("*").alias("n"), F.min(F.struct("attempt", "entity"))["entity"].alias("owner")).where("n > 1")
        real = made.select("kind", F.col("entity").alias("taken"), F.lit(1).cast("long").alias("n"), F.lit(None).cast("string").alias("owner"))
        used = made.select("kind", F.lower("surrogate").alias("taken")).distinct()
        blocked = owners.select("kind", "taken", "n", "owner").union(real.join(used, ["kind", "taken"], "left_semi"))
        losers = made.withColumn("taken", F.lower("surrogate")).join(blocked, ["kind", "taken"]).where(~F.col("entity").eqNullSafe(F.col("owner"))).select("kind", "entity").distinct()
        losers = stored(losers.withColumn("again", F.lit(1)), "surrogates_taken")
        if losers.isEmpty():
            return made.select("kind", "entity", "surrogate")
        trial = made.join(losers, ["kind", "entity"], "left").select("kind", "entity", "gender", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def _written() -> Column:
    """The surrogate in the layout, case and with the title of ``found``."""
    found, surrogate = F.col("found"), F.col("surrogate")
    prefix = F.when(F.col("kind") == "number", F.regexp_extract(found, PREFIX, 0)).otherwise("")
    body = F.substr(found, F.length(prefix) + 1)
    cased = F.when((F.upper(found) == found) & F.col("kind").isin("email", "key", "iban"), F.upper(surrogate)).otherwise(surrogate)
    places = F.transform(F.split(body, ""), lambda c, i: F.when(c.rlike("[A-Za-z0-9]"), F.substr(cased, F.length(F.regexp_replace(F.substr(body, F.lit(1), i + 1), "[^A-Za-z0-9]", "")), F.lit(1))).otherwise(c))
    return F.when(F.col("kind").isin("number", "iban"), F.concat(prefix, F.array_join(places, ""))).when(F.col("kind") == "name", F.concat(F.regexp_extract(found, f"^{TITLE}", 0), surrogate)).otherwise(cased)


def _name_parts() -> Column:
    """Each part of a name in ``found``, with the part of ``written`` that replaces it."""
    old, new = (F.split(F.regexp_replace(c, f"^{TITLE}", ""), " ") for c in ("found", "written"))
    plain = F.transform(old, lambda part: F.regexp_replace(part, "'s?$", ""))
    return F.zip_with(plain, new, lambda a, b: F.struct(a.alias("found"), b.alias("written"), F.lit(True).alias("part")))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all entities in ``text`` replaced; columns and other rows are unchanged.

    Equal keys give equal surrogates for the same corpus.  Null texts stay null.
    A person named with a title is also replaced where the same document gives
    the name, or a part of it, without one.  Rows that share a doc_id are each
    replaced in full; those without one are told apart by their text.
    """
    columns, docs = docs.columns, spread(docs)

    def owner(doc_id: Column, text: Column) -> Column:
        return F.coalesce(doc_id.cast("string"), F.concat(F.lit("text "), F.md5(text)))

    listed = stored(mentions(docs.where(holds_entity()).select(owner(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")), "mentions")
    entities = listed.groupBy("kind", "entity").agg(F.min("gender").alias("gender"))
    written = listed.join(assign_surrogates(entities, key), ["kind", "entity"]).select("doc_id", "kind", "found", _written().alias("written"))
    written = written.select("doc_id", F.inline(F.concat(F.array(F.struct("found", "written", F.lit(False).alias("part"))), F.when(F.col("kind") == "name", _name_parts()).otherwise(F.array()))))
    written = written.groupBy("doc_id", "found").agg(F.min("written").alias("written"), F.bool_or("part").alias("part"))
    pairs = written.groupBy(F.col("doc_id").alias("in_doc")).agg(F.map_from_entries(F.collect_list(F.struct("found", "written"))).alias("in_place"), F.bool_or("part").alias("named"))
    marked = docs.where(holds_entity()).select(F.struct(*[docs[c] for c in columns]).alias("row"))
    joined = marked.join(pairs, owner(F.col("row.doc_id"), F.col("row.text")) == F.col("in_doc"))
    between, found = F.split("row.text", ENTITY, -1), F.regexp_extract_all("row.text", F.lit(ENTITY), F.lit(0))

    def without_names(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(NAME_PART), F.lit(0))
        renamed = F.zip_with(F.split(text, NAME_PART, -1), words, lambda a, b: F.concat(a, F.coalesce(F.element_at("in_place", b), b, F.lit(""))))
        return F.when(F.col("named"), F.array_join(renamed, "")).otherwise(text)

    text = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(without_names(a), F.coalesce(F.element_at("in_place", b), F.lit("")))), "")
    return docs.where(~holds_entity()).union(joined.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in columns]))


def surrogate_key(spark: SparkSession) -> str:
    """The secret in ``spark.lumenlake.surrogateKey``, or a new one for this run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def document_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents without personal data."""
    return with_surrogates(read_table(spark, tables_dir, "documents"), surrogate_key(spark))
