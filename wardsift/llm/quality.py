"""Quality classifier using histogram gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardsift.llm.kernels.arrays import matrix_to_list_array
from wardsift.llm.kernels.boosting import Forest, fit_forest
from wardsift.llm.kernels.statistics import FEATURES, build_feature_matrix
from wardsift.llm.kernels.words import Words
from wardsift.llm.training import sample_labelled_texts, apply_text_udf, with_scores


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_rows: int = 50_000,
    trees: int = 60,
    depth: int = 4,
) -> Forest:
    """Train a text-only classifier on the 0/1 labels in ``labels[column]``, joined on ``doc_id``.

    Executors compute features for a hash sample of at most ``max_rows`` labelled documents, and the
    trees are fitted to that small matrix on the driver. Null and conflicting labels are ignored.
    With a single class, the model always predicts that class; with no examples, every score is 0.5.
    """
    examples = sample_labelled_texts(docs, labels, column, max_rows)
    features = apply_text_udf(
        lambda texts: matrix_to_list_array(_compute_text_features(texts)),
        "array<float>",
    )
    features_df = examples.select("doc_id", "label", features.alias("statistics"))
    # Reapply the limit in case of duplicate ids, and sort so that training is deterministic.
    sample = (
        features_df.distinct().orderBy("doc_id", "statistics").limit(max_rows).toArrow()
    )
    matrix = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(matrix, sample["label"].to_numpy(), trees, depth)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add ``score``, the probability of good quality, and a 0/1 ``predicted`` label to each row.

    The score depends only on the text, which is never truncated. Ids may therefore be null,
    duplicate rows get identical scores, and null, empty and blank texts all score the same. Empty
    input produces empty output. Extra columns are preserved, unless an output column of the same
    name overwrites them.
    """
    return with_scores(
        docs, lambda texts: model.probabilities(_compute_text_features(texts))
    )


def _compute_text_features(texts: pa.Array) -> np.ndarray:
    return build_feature_matrix(Words(texts))
