"""Find personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by patterns. A word can reveal such an entity
without being one, for example a name that stands in the same texts as an address again and again. How strongly it does
is estimated from the corpus: the information that a text with the word carries about the entity. Words over
the disclosure threshold are found in every document and removed like the entities. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import with_table
from demandflow.sources.tables import materialize

KINDS = ("email", "ip", "card", "phone", "term")
# Possessive repeats: what follows never matches a character given back, so results are the same and no text is slow.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Only whole numbers of 12 to 19 digits: others never count, and a text can hold very many of them.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this holds no match that counts.
SIGNS = {"email": "@", "ip": PATTERNS["ip"], "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
WORD = r"\p{L}++"
BLOCK = 256


def _block_spans(parts: Column) -> Column:
    """Spans of a few matches, counted from the first part's beginning, and the length ``at`` of all parts."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin: int, end: int, value: string>>").alias("spans"))

    def step(done, part):
        begin = done["at"] + part["gap"]
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("begin"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span)).alias("spans"))

    return F.aggregate(parts, start, step)


def located(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern`` from left to right: begin, end and value.

    The pieces between the matches give the positions. They are added up in blocks and the blocks then moved to their
    places, because an array that grows by one element is copied each time.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value")))
    # A one-element array gives the parts a name, so that they are computed once and not for every block.
    blocks = F.flatten(F.transform(F.array(parts), lambda all_parts: F.transform(
        F.sequence(F.lit(1), F.size(all_parts), F.lit(BLOCK)), lambda first: _block_spans(F.slice(all_parts, first, BLOCK)))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<begin: int, end: int, value: string>>>").alias("blocks"))

    def place(done, block):
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["begin"] + done["at"]).alias("begin"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.array_append(done["blocks"], moved).alias("blocks"))

    return F.aggregate(blocks, start, place, lambda done: F.flatten(done["blocks"]))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(short(p)) <= 3) & (F.left(short(p), F.lit(3)).cast("int") <= 255))
    if kind == "card":
        reverse = F.reverse(digits)
        double = lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
        number = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), lambda i: double(F.substring(reverse, i + 1, F.lit(1)).cast("int"), i))
        return (F.aggregate(number, F.lit(0), lambda a, b: a + b) % 10) == 0
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _may_hold(text: Column, kind: str) -> Column:
    return F.contains(text, F.lit("@")) if kind == "email" else text.rlike(SIGNS[kind])


def entity_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers of a text, ordered by begin and kind."""
    def of(kind: str) -> Column:
        number = F.lit(KINDS.index(kind))
        found = F.filter(located(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))
        found = F.transform(found, lambda s: F.struct(
            s["begin"].alias("begin"), number.alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
        return F.when(_may_hold(text, kind), found).otherwise(F.array())

    return F.array_sort(F.concat(*map(of, KINDS[:4])))


def _words(text: Column) -> Column:
    """The distinct words of a text in small letters, without those inside e-mail addresses; other entities have no letters."""
    outside = F.when(_may_hold(text, "email"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(outside), F.lit(WORD), F.lit(0)))


def revealing_terms(found: DataFrame, docs: DataFrame, contexts: int, share: float, bits: float) -> tuple[DataFrame, DataFrame]:
    """Terms over the disclosure threshold, and the texts that hold them.

    A term reveals an entity if at least ``contexts`` different texts hold both, if these are at least ``share`` of the
    texts with the term, and if that says at least ``bits`` more about the entity than chance. Copies of a text count
    once everywhere, and a word inside an entity does not count as a term.
    """
    total = docs.select("row").distinct().count()
    entities = found.select("row", F.explode("spans").alias("s")).select("row", F.xxhash64("s.kind", F.lower("s.value")).alias("entity")).distinct()
    # An entity in fewer or in more texts than this has no term over the thresholds.
    size = entities.groupBy("entity").agg(F.count("*").alias("n_entity"))
    size = materialize(size.where((F.col("n_entity") >= contexts) & (F.log2(F.lit(total) / F.col("n_entity")) >= bits)))
    near = found.select("row", F.explode("words").alias("term"))
    pairs = near.join(with_table(entities, size, ["entity"]), "row").groupBy("entity", "term").agg(
        F.count("*").alias("n_both"), F.first("n_entity").alias("n_entity")).where(F.col("n_both") >= contexts)
    # The texts with any entity are some of those with the term: a word too common among them is too common in all.
    pairs = pairs.join(near.groupBy("term").agg(F.count("*").alias("n_found")), "term")
    pairs = materialize(pairs.where(F.col("n_both") / F.col("n_found") >= share).drop("n_found"))
    terms = materialize(pairs.select("term").distinct())
    held = docs.select("row", F.explode(_words(F.col("text"))).alias("term"))
    held = materialize(with_table(held, terms, ["term"]).distinct())
    known = pairs.join(held.groupBy("term").agg(F.count("*").alias("n_term")), "term")
    given = F.col("n_both") / F.col("n_term")
    telling = known.where((given >= share) & (F.log2(given * F.lit(total) / F.col("n_entity")) >= bits)).select("term").distinct()
    telling = materialize(telling)
    inside = found.select("row", F.explode("spans.value").alias("value")).select(
        "row", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(WORD), F.lit(0))).alias("term"))
    return telling, with_table(held.unionByName(inside), telling, ["term"]).groupBy("row").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, contexts: int = 3, share: float = 0.5, bits: float = 3.0, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Personal data in every whole text and the terms that reveal it.

    Returns one row per input row: the id, ``entities`` and ``terms``, arrays of begin, kind (index into ``KINDS``), end and
    value, ordered by begin; positions count code points, the end is exclusive. A null or empty text has none. See ``revealing_terms`` for the thresholds and ``sanitised`` for
    texts without the spans.
    """
    given = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    given = given.withColumn("row", F.xxhash64("text"))
    signs = reduce(Column.__or__, (_may_hold(F.col("text"), kind) for kind in KINDS[:4]))
    found = materialize(given.where(signs).select("row", entity_spans(F.col("text")).alias("spans"), _words(F.col("text")).alias("words")))
    found = materialize(found.where(F.size("spans") > 0).dropDuplicates(["row"]))
    _, texts = revealing_terms(found, given, contexts, share, bits)
    texts = materialize(texts)
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    term = F.transform(located(F.col("text"), pattern), lambda s: F.struct(
        s["begin"].alias("begin"), F.lit(4).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    terms = materialize(with_table(given, texts, ["row"]).select("row", term.alias("terms")).dropDuplicates(["row"]))
    found = found.select("row", F.col("spans").alias("entities"))
    none = F.array().cast("array<struct<begin: int, kind: int, end: int, value: string>>")
    # Both tables are written, so a text with very many copies can be split in these joins.
    out = given.select("id", "row").join(found, "row", "left").join(terms, "row", "left")
    return out.select(F.col("id").alias(doc_id), F.coalesce("entities", none).alias("entities"), F.coalesce("terms", none).alias("terms"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with entities generalised to their kind, such as ``<email>``, and revealing terms removed.

    ``spans`` are the joined entity and term spans of the text; of overlapping spans the first one counts.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    name = lambda s: F.when(s["kind"] < 4, F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit(">"))).otherwise("")
    step = lambda done, s: F.when(s["begin"] < done["at"], done).otherwise(F.struct(
        F.concat(done["out"], F.substring(text, done["at"] + 1, s["begin"] - done["at"]), name(s)).alias("out"), s["end"].alias("at")))
    return F.aggregate(F.array_sort(spans), start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.greatest(F.length(text) - done["at"], F.lit(0)))))
