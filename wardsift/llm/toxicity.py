"""Toxicity classifier using character n-grams scaled by their naive Bayes log-count ratios.

Follows Wang and Manning (ACL 2012). Each feature is an n-gram's sublinear term frequency multiplied
by the log ratio of its frequency in toxic and non-toxic texts. A regularised logistic regression is
fitted to these features, so naive Bayes acts as a prior that the training data can override.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardsift.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from wardsift.llm.kernels.boosting import logistic, prior_log_odds
from wardsift.llm.kernels.words import iter_text_chunks
from wardsift.llm.training import sample_labelled_texts, with_scores
from wardsift.sources.scratch import held

NGRAM_SIZES = range(4, 7)

_HASH_BITS = 22
_NO_NGRAM = 0
# Feature selection thresholds: an n-gram needs a large absolute log ratio and a significant G-test.
_MIN_RATIO = 0.5
_MIN_G_STATISTIC = 18.0
_CHUNK_BYTES = 1 << 17


class ToxicityModel(NamedTuple):
    """Sorted hashes of the selected n-grams, with their log-count ratios and weights."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx, values = _extract_features(
            texts, self.grams, self.ratios
        )
        return logistic(
            self.bias
            + np.bincount(text_idx, values * self.weights[feature_idx], len(texts))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_rows: int = 50_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train a text-only classifier on the 0/1 labels in ``labels[column]``, joined on ``doc_id``.

    Counting and fitting run on the cluster, over a hash sample of at most ``max_rows`` labelled
    ids. ``penalty`` is the L2 regularisation strength: the factor on half the squared weights,
    relative to the summed loss. Null and conflicting labels are ignored. If no n-gram is
    discriminative, every score is the smoothed toxic class prior, just below 0.5 with no examples.
    """
    # Sampling scans the whole corpus, so materialize the result to avoid recomputing it.
    with held(
        sample_labelled_texts(docs, labels, column, max_rows).drop("doc_id")
    ) as examples:
        return _fit_model(examples, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of toxicity, and a 0/1 ``predicted`` label to each row.

    The score depends only on the text, which is never truncated. Ids may therefore be null,
    duplicate rows get identical scores, and null and empty texts are scored from the bias alone.
    Empty input produces empty output. Extra columns are preserved, unless an output column of the
    same name overwrites them.
    """
    # Safe to broadcast: the hash space caps the model at about four million features.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return with_scores(
        docs, lambda texts: ToxicityModel(*broadcast_model.value).probabilities(texts)
    )


def _fit_model(examples: DataFrame, penalty: float) -> ToxicityModel:
    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    ngrams, ratios = _log_count_ratios(examples, num_examples - num_toxic, num_toxic)
    if not len(ngrams):
        return ToxicityModel(
            ngrams, ratios, ratios, prior_log_odds(num_toxic, num_examples + 0.01)
        )

    sc = examples.sparkSession.sparkContext
    broadcast_features = sc.broadcast((ngrams, ratios))
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    # Standardising the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=penalty / num_examples, standardization=False, maxIter=40
    )
    with held(
        examples.mapInArrow(partial(_vectorise, chosen=broadcast_features), schema)
    ) as vectors:
        lr_model = estimator.fit(vectors.coalesce(sc.defaultParallelism))
    return ToxicityModel(
        ngrams, ratios, lr_model.coefficients.toArray(), lr_model.intercept
    )


def _log_count_ratios(
    examples: DataFrame, *class_sizes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative n-grams and their toxic to non-toxic log-count ratios."""
    if not all(class_sizes):
        return np.zeros(0, np.int64), np.zeros(0)
    size_by_class = dict(zip(("harmless", "toxic"), class_sizes))
    counts = (
        examples.mapInArrow(_count_ngrams, "gram long, harmless int, toxic int")
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in size_by_class))
    )

    # Smoothing in proportion to the class sizes shrinks the log ratio of rare n-grams towards 0.
    smoothing = 2 / sum(class_sizes)
    harmless_rate, toxic_rate = (
        F.col(name) / size + smoothing for name, size in size_by_class.items()
    )
    pooled_rate = (F.col("harmless") + F.col("toxic")) / sum(class_sizes)
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / (size * expected_rate))
        ).otherwise(0)
        for name, size in size_by_class.items()
        for observed, expected_rate in (
            (F.col(name), pooled_rate),
            (size - F.col(name), 1 - pooled_rate),
        )
    )
    selected_ngrams = (
        counts.where(g_statistic >= _MIN_G_STATISTIC)
        .select("gram", F.log(toxic_rate / harmless_rate).alias("ratio"))
        .where(F.abs("ratio") >= _MIN_RATIO)
        .toArrow()
        .sort_by("gram")
    )
    return selected_ngrams["gram"].to_numpy(), selected_ngrams["ratio"].to_numpy()


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency per class within one partition."""
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in iter_text_chunks(batches, _CHUNK_BYTES):
        hashes, offsets = _hash_ngrams(batch["text"])
        text_idx, ngram_hashes, _ = _count_text_ngram_pairs(
            lengths_to_parent_indices(np.diff(offsets)), hashes
        )
        np.add.at(
            counts, 2 * ngram_hashes + batch["label"].to_numpy()[text_idx], np.int32(1)
        )
    harmless_counts = counts[0::2]
    toxic_counts = counts[1::2]
    ngrams = np.setdiff1d(
        np.flatnonzero(harmless_counts | toxic_counts), _NO_NGRAM, assume_unique=True
    )
    yield pa.record_batch(
        {
            "gram": ngrams,
            "harmless": harmless_counts[ngrams],
            "toxic": toxic_counts[ngrams],
        }
    )


def _vectorise(
    batches: Iterable[pa.RecordBatch], chosen: Broadcast[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    ngrams, ratios = chosen.value
    vector_type = to_arrow_type(VectorUDT.sqlType())
    for batch in iter_text_chunks(batches, _CHUNK_BYTES):
        text_idx, feature_idx, values = _extract_features(batch["text"], ngrams, ratios)
        lengths = np.bincount(text_idx, minlength=len(batch))
        sparse_vectors = pa.record_batch(
            {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(ngrams)),
                "indices": to_list_array(feature_idx, lengths),
                "values": to_list_array(values, lengths),
            }
        )
        features = sparse_vectors.to_struct_array().cast(vector_type)
        yield pa.record_batch({"label": batch["label"], "features": features})


def _extract_features(
    texts: pa.Array, ngrams: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse features as sorted COO arrays: text indices, ``ngrams`` indices and values."""
    in_vocab = np.zeros(1 << _HASH_BITS, bool)
    in_vocab[ngrams] = True
    hashes, offsets = _hash_ngrams(texts)
    match_positions = np.flatnonzero(in_vocab.take(hashes))
    text_idx = np.searchsorted(offsets, match_positions % offsets[-1], "right") - 1
    text_idx, ngram_hashes, counts = _count_text_ngram_pairs(
        text_idx, hashes.take(match_positions)
    )
    feature_idx = np.searchsorted(ngrams, ngram_hashes)
    return text_idx, feature_idx, (1 + np.log(counts)) * ratios[feature_idx]


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes indexed by size and start position, and the offsets of each text.

    Texts are lowercased and padded with spaces so that n-grams capture word boundaries.
    """
    padded = [f" {text.lower()} ".replace("\n", " ") for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(lengths)

    rolling_hash = np.ones(len(code_points), np.uint64)
    hashes = np.empty((len(NGRAM_SIZES), len(code_points)), np.uint64)
    for size in range(1, NGRAM_SIZES.stop):
        next_chars = code_points[size - 1 :]
        rolling_hash[: len(next_chars)] += next_chars
        rolling_hash *= GOLDEN_GAMMA
        if size in NGRAM_SIZES:
            size_hashes = hashes[size - NGRAM_SIZES.start]
            num_incomplete = np.minimum(lengths, size - 1)
            np.right_shift(rolling_hash, 64 - _HASH_BITS, out=size_hashes)
            size_hashes[concat_ranges(offsets[1:] - num_incomplete, num_incomplete)] = (
                _NO_NGRAM
            )
    return hashes.view(np.int64), offsets


def _count_text_ngram_pairs(
    text_idx: np.ndarray, ngram_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (text index, n-gram hash) pairs and their counts."""
    pairs = np.sort(text_idx << _HASH_BITS | ngram_hashes, axis=None)
    run_starts, counts = find_runs(pairs)
    return *np.divmod(pairs[run_starts], 1 << _HASH_BITS), counts
