"""Ready jobs: each reads a landed table under ``root`` and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklift.llm.decontamination import find_leaks
from tracklift.llm.filter_audit import audit_filters
from tracklift.llm.hard_negatives import mine_hard_negatives
from tracklift.llm.language_id import identify_languages, train_language_models
from tracklift.llm.lm_scoring import fit_attention_model, score_texts
from tracklift.llm.mixing import WORD, mix_documents
from tracklift.llm.near_duplicates import group_near_duplicates
from tracklift.llm.personal_data import find_personal_data, train_contact_model
from tracklift.llm.quality import measure_quality
from tracklift.llm.quality_model import score_quality, train_quality_model
from tracklift.llm.ranks import stored
from tracklift.llm.secret_scan import find_secrets
from tracklift.llm.sharding import shard_documents
from tracklift.llm.token_counts import count_tokens


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def _fold(parts: int) -> Column:
    """Fold of a document by its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that never saw the held-out fold."""
    docs = documents(spark, root)
    training = _fold(7) != 2
    model = fit_attention_model(docs.where(training), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    scores = score_texts(docs, training, model)
    return scores.withColumn("held_out", _fold(7) == 2)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and key material in every document."""
    return find_secrets(documents(spark, root))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document and whether it is worth keeping."""
    return measure_quality(documents(spark, root))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by models that never saw the held-out fold."""
    docs = documents(spark, root)
    models = train_language_models(docs.where(_fold(5) != 0))
    return identify_languages(docs, models, keep={"held_out": _fold(5) == 0})


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = documents(spark, root)
    return find_personal_data(docs, train_contact_model(docs))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    docs = documents(spark, root)
    rows = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n"),
                              F.crc32("text").alias("crc")))
    return mix_documents(rows, F.col("source"), F.col("n"), [F.col("doc_id"), F.col("crc")]).select(
        "doc_id", "size", "source_size", "target", "taken", "slot")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return group_near_duplicates(documents(spark, root))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact token count of every document under the vocabulary named by ``TOKENIZER_DIR``."""
    return count_tokens(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in a document, for every document that has one."""
    return find_leaks(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards that all match the mixture of sources."""
    docs = documents(spark, root)
    rows = stored(docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                              F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")))
    return shard_documents(rows, F.col("source"), [F.col("doc_id"), F.col("text_crc32")]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of another label that score nearly as high as an anchor's own neighbours.

    Every 50th vector is an anchor. Every 7th label is moved on by one, which makes some
    neighbours wrong on purpose, as labels in practice are.
    """
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five common filters remove from each source, in every order."""
    return audit_filters(documents(spark, root), labels(spark, root))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality of every document, by a model that never saw the held-out fold's labels."""
    docs = documents(spark, root)
    model = train_quality_model(docs, labels(spark, root).where(_fold(5) != 0))
    scores = score_quality(docs, model, keep={"held_out": _fold(5) == 0})
    return scores.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
