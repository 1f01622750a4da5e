"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.llm.documents import split_words
from wardsift.llm.embeddings import find_embedding_duplicates
from wardsift.llm.fertility import apply_fertility_rules
from wardsift.llm.lines import remove_repeated_lines
from wardsift.llm.mixing import MixtureConfig, with_copy_counts
from wardsift.llm.near_duplicates import cluster_near_duplicates
from wardsift.llm.packing import pack, tokenize_and_split
from wardsift.llm.quality import score_quality, train_quality_model
from wardsift.llm.sharding import text_bytes, write_shards
from wardsift.llm.substrings import remove_repeated_substrings
from wardsift.llm.topics import classify_topic
from wardsift.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from wardsift.llm.training import in_fold
from wardsift.sources.scratch import materialize, new_scratch_path
from wardsift.sources.tables import read_table

# Sample 50% of all words, weighting sources equally and mildly rebalancing languages and topics.
TRAINING_MIXTURE = MixtureConfig({"source": 0.0, "lang": 0.7, "topic": 0.9}, budget=0.5)
SHARD_BYTES = 16 << 20


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word spans and return word counts and a hash of each cleaned text."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=35
    )
    words_df = deduped_df.select(
        "doc_id", "n_removed", split_words("text").alias("words")
    )
    return words_df.select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence of each."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "n_removed_lines", "text")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "class_size", "kept")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98 and find the connected components."""
    components_df = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return components_df.select(
        "vec_id", "n_links", "component_id", "kept", "beam", "audited_recall"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return their positions."""
    chunks_df = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling rate and whether it is in the training mixture."""
    profiles_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        classify_topic("text").alias("topic"),
        word_count().alias("n_tokens"),
    )
    sampled_df = with_copy_counts(
        materialize(profiles_df), TRAINING_MIXTURE, F.col("n_tokens")
    )
    return sampled_df.withColumn("kept", F.col("copies") > 0).drop("copies")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _build_score_report(score_quality(docs, model), is_held_out)


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and token metrics and whether it passes the quality rules."""
    metrics_df = apply_fertility_rules(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return metrics_df.select(
        *leading_cols,
        *(name for name in metrics_df.columns if name not in leading_cols),
    )


def hash_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text and return their shard assignments."""
    output_path = output_dir or new_scratch_path(spark, "shards")
    sharded_df = write_shards(
        read_table(spark, data_dir, "documents"), output_path, SHARD_BYTES
    )
    return sharded_df.select(
        "doc_id",
        "shard_id",
        "shard_depth",
        text_bytes().alias("n_bytes"),
        "shard_bytes",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return _build_score_report(
        score_toxicity(docs, toxicity_model(spark, data_dir)), in_fold(0, 5)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, holding out one of five folds."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def word_count() -> Column:
    """Return a document's word count, used as its token count for mixture weighting."""
    return F.size(split_words("text")).cast("long")


def _build_score_report(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
