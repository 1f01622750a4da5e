"""From raw documents to packed training sequences.

Each stage consumes the output of the previous one, processes texts without truncation, and returns
an empty DataFrame for empty input. All stages except the last preserve the input columns. Extra
columns pass through unchanged regardless of their names, as do nulls in any column.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift import Store, build_session
from wardsift.llm import jobs
from wardsift.llm.documents import WORD
from wardsift.llm.lines import remove_repeated_lines
from wardsift.llm.mixing import sample_mixture
from wardsift.llm.near_duplicates import drop_near_duplicates
from wardsift.llm.packing import pack, tokenize_and_split
from wardsift.llm.topics import classify_topic
from wardsift.llm.toxicity import score_toxicity
from wardsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same prediction and ids may be null.
    A score of exactly 0.5 counts as toxic. Null and empty texts are scored using only the model's
    bias term. If there are no labels, all rows are kept.
    """
    scored = score_toxicity(
        _pack_rows(docs, "text"), jobs.toxicity_model(spark, sf_dir)
    )
    return _unpack_rows(scored.filter(F.col("predicted") == 0))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left empty as a result, and update ``n_chars``.

    Each line is kept in the document with the smallest id (nulls first), with ties broken by text
    hash. Duplicate rows are treated as one document and all get the same result. Texts that were
    already null, empty or blank are kept. ``n_chars`` is recomputed only when the text changes.
    """
    cleaned = remove_repeated_lines(_pack_rows(docs, "doc_id", "text"))
    is_changed = F.col("n_removed_lines") > 0
    if "n_chars" in docs.columns:
        length = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        cleaned = cleaned.withColumn("row", F.col("row").withField("n_chars", length))
    return _unpack_rows(cleaned.filter(~is_changed | F.col("text").rlike(WORD)))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates.

    The document with the smallest id (nulls last) is kept, with ties broken by text hash. The 0.8
    similarity threshold is inclusive. Duplicate rows are reduced to one, and all null, empty and
    blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    A null source or language forms its own group. Sampling is based on a hash of the id, even when
    it is null, so duplicate rows are kept or dropped together. Null and empty texts have zero
    weight and are sampled at the rate for their source and language in the general topic.
    """
    packed = _pack_rows(docs, "doc_id", "text", "source", "lang")
    with_topic = packed.withColumn("topic", classify_topic("text"))
    return _unpack_rows(
        sample_mixture(with_topic, jobs.TRAINING_MIXTURE, jobs.word_count())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk an offset in a 2,048-token sequence.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields
    only the EOS token, and long texts are split. Chunks of equal length are placed in hash order.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack(
        tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output under its stage name."""
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def _pack_rows(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` plus a ``row`` struct holding the input row with its text cleared.

    Nesting the input columns prevents output columns with the same names from overwriting them.
    """
    return docs.select(
        *required_cols, F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
