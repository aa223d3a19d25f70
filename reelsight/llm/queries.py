"""The corpus operators applied to stored tables: one job per operator.

Each job takes the session and the folder that holds the tables and returns
one row per document or conversation, with digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.llm import (collocations, exact_duplicates, line_rules, mixing, near_duplicates, periodic_runs,
                           quality_ranker, secret_scan, token_files, toxicity, url_filter, word_bpe)
from reelsight.llm.words import fold
from reelsight.session import scratch_path
from reelsight.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _scored(documents: DataFrame, held_out, score) -> DataFrame:
    return (documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 3) == 1
    model = quality_ranker.train_ranker(documents, labels.where(~held_out))
    return _scored(documents, held_out, quality_ranker.quality_score(model))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    return _scored(documents, held_out, toxicity.toxicity_score(model))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the word-end vocabulary; token count and digests."""
    digest = word_bpe.encoding_digest(vocabulary("word_bpe_49k.json"))
    return read_table(spark, root, "documents").select("doc_id", digest.alias("_")).select("doc_id", "_.*")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's byte-level ids to token files and read back where each lies."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), path, end_id=2)
    index_path = scratch_path(spark, "token-index")
    token_files.read_token_index(spark, path).write.parquet(index_path)
    index = token_files.with_global_start(spark.read.parquet(index_path))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    path = scratch_path(spark, "document-sizes")
    mixing.document_sizes(read_table(spark, root, "documents")).write.parquet(path)
    sizes = spark.read.parquet(path)
    mixed = mixing.with_copies(sizes, mixing.plan_mix(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts: which document stays, and the digest of the compared text."""
    groups = exact_duplicates.duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word and line measures of every document, whether the quality rules keep it, and a digest of the text they leave."""
    rules = line_rules.apply_line_rules(read_table(spark, root, "documents"))
    return rules.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "share_left", F.sha2("text_left", 256).alias("left_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans with the random strings found."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    counts = [secret_scan.count_kind(F.col("spans"), name).alias(f"n_{name}") for name in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(F.col("spans")), 256).alias("base_sha256"),
                        secret_scan.span_list(F.concat("spans", "random")).alias("spans"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 % or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), words=4, percent=80)


def run_digest(documents: DataFrame) -> DataFrame:
    """Periodic runs of every text: how many, the longest, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shortest period. Texts without runs have nulls there.
    """
    found = documents.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("_")).select("doc_id", "_.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
                    F.col("_longest.length").alias("length"), (-F.col("_longest.shorter")).alias("period"),
                    F.expr("1000 * _longest.length div -_longest.shorter").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language of the documents."""
    return collocations.collocations(read_table(spark, root, "documents"))


URL_RULES = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"),
             url_filter.Rule("example.com/de/", "block"), url_filter.Rule("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their URL: by rule where one fits, else by the words in host and path."""
    judged = url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score", "words")
