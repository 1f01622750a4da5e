"""Helpers for sampling labelled training data and applying text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.documents import sanitized_text, uniform_hash
from wardsift.llm.kernels.words import iter_text_slices
from wardsift.operators.joins import MAX_BROADCAST_ROWS
from wardsift.sources.scratch import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a hash sample of at most ``max_rows`` ids.

    Labels other than 0 and 1, null ids and ids with conflicting labels are excluded.
    """
    if not 0 < max_rows <= MAX_BROADCAST_ROWS:
        raise ValueError(f"max_rows must lie between 1 and {MAX_BROADCAST_ROWS}")
    label = F.col(column).cast("int")
    valid_labels = (
        labels.filter(F.isnotnull("doc_id") & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .select("doc_id", "label")
    )
    # Prefilter to about twice the sample size so the final sort stays small for any label count.
    sample_hash = uniform_hash("doc_id")
    candidates = valid_labels.filter(
        sample_hash * valid_labels.count() <= 2 * max_rows + 100
    )
    sample = materialize(candidates.orderBy(sample_hash, "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.withColumn("text", sanitized_text())


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray | pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in size-bounded chunks."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[chunk])) for chunk in iter_text_slices(texts)]
        )

    return apply_in_chunks(sanitized_text())


def with_scores(
    docs: DataFrame, score_func: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add each text's ``score`` and a ``predicted`` label that is 1 for scores of 0.5 or more."""
    scored = docs.withColumn("score", apply_text_udf(score_func, "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
