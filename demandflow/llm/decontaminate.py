"""Find benchmark items that documents contain.

Every document window as long as an item is a candidate if it shares a single five-word shingle with one; a window that shares
none has a similarity of zero. Candidates get a SimHash fingerprint. An index over blocks of bits finds the items whose
fingerprint lies within a radius: of two such fingerprints one block differs in few bits, and the items are stored
under all values that differ that little. The exact weighted similarity of the shingles then decides. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import with_table
from demandflow.sources.tables import materialize

SHINGLE = 5
SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Lower-cased runs of characters other than white space."""
    return F.split(F.trim(F.lower(text), F.lit(SPACE)), r"[ \t-\r]+")


def shingle_hashes(df: DataFrame, column: str = "words") -> DataFrame:
    """One row per five-word shingle: the other columns, its position ``pos`` and hash ``h``."""
    others = [c for c in df.columns if c != column]
    shifted = [F.col(column), *[F.slice(column, k, F.size(column) + 1) for k in range(2, SHINGLE + 1)]]
    rows = df.select(*others, F.posexplode_outer(F.arrays_zip(*[s.alias(f"w{k}") for k, s in enumerate(shifted)])))
    return rows.where(F.col(f"col.w{SHINGLE - 1}").isNotNull()).select(*others, "pos", F.xxhash64("col.*").alias("h"))


def _hash_array(words: Column) -> Column:
    """The hashes of ``shingle_hashes`` of one text, in order."""
    shifted = [words, *[F.slice(words, k, F.size(words) + 1) for k in range(2, SHINGLE + 1)]]
    every = F.transform(F.arrays_zip(*[s.alias(f"w{k}") for k, s in enumerate(shifted)]), lambda z: F.xxhash64(*[z[f"w{k}"] for k in range(SHINGLE)]))
    return F.slice(every, F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(0)))


def _fingerprints(shingles: DataFrame, key: list[str], scale: Column) -> DataFrame:
    """SimHash ``f`` of the weighted shingles of each ``key``.

    Four votes are counted in one number, sixteen bits each; ``scale`` turns weights into integers whose sums fit.
    """
    weight = F.greatest(F.round(F.col("weight") * scale), F.lit(1)).cast("long")
    fourth = lambda k: F.shiftrightunsigned("h", k).bitwiseAND(F.lit(0x0001000100010001))
    votes = shingles.groupBy(*key).agg(F.sum(weight).alias("all"), *[F.sum(fourth(k) * weight).alias(f"v{k}") for k in range(16)])
    fingerprint = F.lit(0).cast("long")
    for bit in range(64):
        vote = F.shiftrightunsigned(f"v{bit % 16}", bit // 16 * 16).bitwiseAND(F.lit(0xFFFF))
        fingerprint = fingerprint.bitwiseOR(F.when(2 * vote > F.col("all"), F.lit((1 << bit) - (1 << 64 if bit == 63 else 0))).otherwise(F.lit(0)).cast("long"))
    return votes.select(*key, fingerprint.alias("f"))


def _blocks(values: list[int]) -> Column:
    """Each of the four 16-bit blocks of a fingerprint, changed by every one of ``values``."""
    def changed(k: int) -> Column:
        bits = F.shiftrightunsigned("f", 16 * k).bitwiseAND(F.lit(0xFFFF)).cast("int")
        return F.transform(F.array(*map(F.lit, values)), lambda v: F.struct(F.lit(k).alias("block"), bits.bitwiseXOR(v).alias("bits")))

    return F.flatten(F.array(*map(changed, range(4))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 15, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Documents that hold a passage like a benchmark item.

    Returns one row per document row and item: the id, ``item_id``, ``similarity`` (weighted Jaccard of the five-word
    shingles, each weighted by its rarity among the items), ``begin`` and ``words`` of the best window, in words, and ``text_hash``,
    the ``xxhash64`` of the text. Null and empty texts and items of fewer than five words match nothing. For two
    passages at a similarity of 0.8 the fingerprints differ by about 10 bits, in one of fifty cases by more than the default
    radius; a leak is lost only if that holds for all windows around it.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    given = given.withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(F.col(item_id).alias("item"), words(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("words"))
    items = items.select("item", F.size("words").alias("size"), "words").distinct()
    item_shingles = materialize(shingle_hashes(items))
    count, longest = items.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(1))).first()
    weights = materialize(item_shingles.groupBy("h").agg(F.log1p(F.lit(count) / F.count_distinct("item")).alias("weight")))
    rare = F.log1p(F.lit(float(count)))
    scale = F.lit(min(255, 0xFFFF // longest)) / F.greatest(rare, F.lit(1.0))
    item_bags = materialize(item_shingles.groupBy("item", "size", "h").agg(F.count("*").alias("n")).join(weights, "h"))

    # Every window that holds a shingle of some item, at the size of that item.
    sizes = materialize(item_shingles.select("h", "size").distinct())
    hits = with_table(shingle_hashes(given.select("text_hash", words(F.col("text")).alias("words"))), sizes, ["h"])
    hits = materialize(hits.select("text_hash", "pos", "size").distinct())
    key = ["text_hash", "begin", "size"]
    first = F.greatest(F.col("pos") - F.col("size") + SHINGLE, F.lit(0))
    windows = hits.select("text_hash", F.explode(F.sequence(first, F.col("pos"))).alias("begin"), "size").distinct()
    held = with_table(given.select("text_hash", "text"), materialize(hits.select("text_hash").distinct()), ["text_hash"])
    held = materialize(held.dropDuplicates(["text_hash"]).select("text_hash", _hash_array(words(F.col("text"))).alias("hashes")))

    def shingles(windows: DataFrame) -> DataFrame:
        inside = F.slice("hashes", F.col("begin") + 1, F.col("size") - SHINGLE + 1)
        rows = windows.join(held, "text_hash").select(*windows.columns, F.explode(inside).alias("h"))
        return with_table(rows, weights, ["h"], "left").withColumn("weight", F.coalesce("weight", rare))

    near_values = [v for v in range(1 << 16) if v.bit_count() <= radius // 4]
    ours = _fingerprints(shingles(windows), key, scale).select("*", F.explode(_blocks([0])).alias("b")).select(*key, "f", "b.*")
    theirs = _fingerprints(item_shingles.join(weights, "h"), ["item", "size"], scale)
    theirs = theirs.select("item", "size", F.col("f").alias("g"), F.explode(_blocks(near_values)).alias("b")).select("item", "size", "g", "b.*")
    near = with_table(ours, materialize(theirs), ["size", "block", "bits"], rows=2_000_000)
    near = materialize(near.where(F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= radius).select(*key, "item").distinct())

    bags = shingles(near).groupBy(*key, "item", "h", "weight").agg(F.count("*").alias("n"))
    both = bags.join(F.broadcast(item_bags.select("item", "h", F.col("n").alias("m"))) if item_bags.count() <= 200_000 else
                     item_bags.select("item", "h", F.col("n").alias("m")), ["item", "h"], "left")
    sums = both.groupBy(*key, "item").agg(F.sum(F.col("weight") * F.col("n")).alias("total"),
                                          F.sum(F.col("weight") * F.least("n", F.coalesce("m", F.lit(0)))).alias("both"))
    item_totals = item_bags.groupBy("item").agg(F.sum(F.col("weight") * F.col("n")).alias("item_total"))
    alike = F.col("both") / (F.col("total") + F.col("item_total") - F.col("both"))
    found = sums.join(item_totals, "item").withColumn("similarity", alike).where(F.col("similarity") >= similarity - 1e-9)
    best = found.groupBy("text_hash", "item").agg(F.max(F.struct("similarity", (-F.col("begin")).alias("b"), "size")).alias("best"))
    best = materialize(best.select("text_hash", F.col("item").alias(item_id), "best.similarity", (-F.col("best.b")).alias("begin"), F.col("best.size").alias("words")))
    out = with_table(given.select("doc_id", "text_hash"), best, ["text_hash"])
    return out.select(F.col("doc_id").alias(doc_id), item_id, "similarity", "begin", "words", "text_hash")
