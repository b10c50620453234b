"""Corpus queries over a folder of tables: each applies one operator to the whole of its table.

Texts and spans are reduced to digests and counts, so that results can be compared and stored cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm import (
    byte_bpe, context_model, decontaminate, line_dedup, merkle_manifest, personal_data, quality, secret_scan, simhash_dedup,
    substring_dedup, token_alignment, toxicity, vector_search,
)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    decoded = byte_bpe.encode_and_decode(_read(spark, root, "documents").select("doc_id", "text"), vocabulary())
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _listed(spans: Column, kind) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["begin"], s["end"])), ",")


def _ordered(spans: Column, number) -> Column:
    return F.array_sort(F.transform(spans, lambda s: F.struct(s["begin"].alias("begin"), number(s).alias("kind"), s["end"].alias("end"))))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = secret_scan.find_secrets(_read(spark, root, "documents"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    every = _ordered(F.concat("base", "learned"), lambda s: F.array_position(kinds, s["kind"]))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("base"), lambda s: s["kind"]), 256).alias("base_sha256"),
                        _listed(every, lambda s: F.element_at(kinds, s["kind"].cast("int"))).alias("spans"))


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document because a 20-word window around them occurs earlier in the corpus."""
    out = substring_dedup.remove_repeated_passages(_read(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities, and all spans with revealing terms."""
    found = personal_data.find_personal_data(_read(spark, root, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    name = lambda s: F.element_at(kinds, s["kind"] + 1)
    count = lambda k: F.size(F.filter("entities", lambda s: s["kind"] == personal_data.KINDS.index(k))).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *map(count, personal_data.KINDS[:4]), F.sha2(_listed(F.col("entities"), name), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("entities", "terms")), name).alias("spans"))


def quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """The documents worth keeping, by their own shape and the record of their source and its language section."""
    return quality.good_documents(_read(spark, root, "documents"), _read(spark, root, "labels"), F.col("source"), F.col("lang"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(_read(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four fifths of the labels; the others can judge it."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, _read(spark, root, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("offending").alias("n_offending"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, over all other vectors."""
    vectors = vector_search.quantised(_read(spark, root, "embeddings"))
    return vector_search.top_products(vectors.where("id % 100 = 0"), vectors)


def common_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from every document because ten documents or more share them."""
    out = line_dedup.drop_common_lines(_read(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and similarity of the passage."""
    return decontaminate.find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark")).drop("text_hash")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every text by word frequencies and by a byte model, both learned from six sevenths of the texts."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = context_model.score_texts(_read(spark, root, "documents"), learn=~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def token_alignment_digests(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary overlap in every document."""
    found = token_alignment.Alignment(_read(spark, root, "documents"), vocabulary(name="byte_bpe_50k.json"), vocabulary(name="piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    groups = found.groups().withColumn("groups_sha256", digest).drop("groups")
    total = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return groups.join(found.link_strength(found.pair_counts()), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best"), total("count_sum"), "groups_sha256")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle digests and proofs of all documents, and whether the root still fits once some texts lose their capitals."""
    docs = _read(spark, root, "documents")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    out = merkle_manifest.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": small}, tampered)
    folded = F.coalesce(F.try_element_at("copies", F.lit(-1)), "changed", "leaf")
    return out.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), folded.alias("folded_root"),
                      (folded == F.col("root")).alias("verified"))
