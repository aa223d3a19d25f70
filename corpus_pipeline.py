"""From raw documents to training tokens in five stages.

Low-quality documents go, then exact copies and near copies; the rest is mixed
by source and encoded. Every stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsight.llm import exact_duplicates, mixing, near_duplicates, quality_ranker, word_bpe
from reelsight.llm.queries import vocabulary
from reelsight.llm.words import fold
from reelsight.session import scratch_path
from reelsight.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranker accepts. It learns from two thirds of the labels."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1)
    model = quality_ranker.train_ranker(docs, labels)
    return docs.where(quality_ranker.quality_score(model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.remove_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.remove_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source has its share of the words."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text decoded from them."""
    return word_bpe.encode_documents(docs.select("doc_id", "source", "text"), vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
