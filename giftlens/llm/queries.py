"""The text operators applied to the tables of a data folder, each over all its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm import (
    decontamination,
    language_model,
    lines,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    text_quality,
    toxicity,
    web_pages,
)
from giftlens.llm.common import text_session


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return text_session(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack_documents(_table(spark, sf_dir, "documents")).drop("ids")


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document, of 40 shards."""
    return sharding.shard_documents(_table(spark, sf_dir, "documents"), 40)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of every document that repeats benchmark passages."""
    return decontamination.benchmark_hits(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(F.col("base")[kind]).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("base"), F.col("added")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality.judge_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return web_pages.extract_main_text(_table(spark, sf_dir, "pages"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies and near copies of every line of every document."""
    return lines.line_classes(_table(spark, sf_dir, "documents")).drop("text_hash", "n_texts", "short", "origin_doc_id")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus."""
    return language_model.score_documents(_table(spark, sf_dir, "documents"))


def text_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from good examples and unlabelled documents."""
    return text_quality.quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
