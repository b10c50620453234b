"""Prepare a document table for language-model training, one written stage after another.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with the columns of ``documents``; the last
one adds the token ids.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm import byte_bpe, decontaminate, line_dedup, simhash_dedup, toxicity
from demandflow.llm.queries import vocabulary
from demandflow.sources.tables import checkpoint_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that none clashes with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"))


def _columns(names: list[str]) -> list[Column]:
    """The columns that ``_packed`` joined."""
    return [F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in names]


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are toxic by a model fitted on the labels of ``docs``."""
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.score(_packed(docs), model).where("score < 0.5").select(_columns(docs.columns))


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that ten documents or more share; every document stays, with its new length."""
    out = line_dedup.drop_common_lines(_packed(docs)).select(_columns(docs.columns))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, once; without any id, that of the smallest text hash."""
    text_hash = F.when(F.col("doc_id").isNull(), F.xxhash64(F.coalesce("text", F.lit(""))))
    key = F.struct(F.col("doc_id").isNull().alias("without"), F.col("doc_id").alias("id"), text_hash.alias("text_hash"))
    keyed = _packed(docs).withColumn("key", key)
    groups = simhash_dedup.near_duplicate_groups(keyed, doc_id="key")
    first = groups.where("key = component_id").select("key").distinct()
    return keyed.dropDuplicates(["key"]).join(first, "key").select(_columns(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("text_hash").distinct()
    kept = _packed(docs).join(leaks, F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("text_hash"), "left_anti")
    return kept.select(_columns(docs.columns))


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the packed token ids and their number, and whether they decode to the text again.

    Existing columns named ``ids``, ``n_tokens`` or ``round_trip`` are replaced.
    """
    out = byte_bpe.encode_and_decode(_packed(docs), vocabulary())
    same = F.coalesce("text", F.lit("")).cast("binary") == F.col("decoded")
    names = [c for c in docs.columns if c not in ("ids", "n_tokens", "round_trip")]
    return out.select(*_columns(names), "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
