"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013). Per-feature
learning rates let rare words converge quickly, and L1 regularization drives most weights to exactly
zero. Only the non-zero weights are stored and broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.llm.arrays import RaggedArray, run_start_mask
from newsieve.llm.sampling import SampleLimits, select_row_metadata, fit_on_sample
from newsieve.llm.texts import broadcast_model, map_texts, iter_slices
from newsieve.llm.words import WordSpans, combine_hashes, mix64

# A word is paired with the next one (a bigram) and with the two after that (skip-grams).
PAIR_DISTANCES = (1, 2, 3)

_PREFILTER_BITS = 20
_PRIOR_DOCUMENTS = 16
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for FTRL-proximal training.

    The per-feature learning rate is `alpha` / (`beta` + sqrt(sum of squared gradients)). Features
    that occur in fewer than `min_documents` sampled documents get no weight. Each step drops a
    `dropout` fraction of the example's features, so that a rare insult gets its own weight even if
    it always co-occurs with a common one.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.0
    epochs: int = 8
    min_documents: int = 3
    dropout: float = 0.3
    sample: SampleLimits = SampleLimits(documents=20_000, text_bytes=2**25)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 32-bit feature hashes, their non-zero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Repeated features count once."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.features >> (32 - _PREFILTER_BITS)] = True
        features = hashed_features(texts)
        candidates = features.where(
            prefilter[features.values >> (32 - _PREFILTER_BITS)]
        )
        indices = _lookup_feature_indices(
            _deduplicate_features(candidates), self.features
        )
        logits = (
            np.bincount(indices.owners, self.weights[indices.values], len(texts))
            + self.bias
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` in `labels` is 0 or 1, joined on ``doc_id``.

    The training sample is capped by `config.sample`, with half of the limit for each class. Other
    labels and null ids are ignored, and duplicate rows count once. With no training examples,
    every text scores 0.5.
    """
    labels_df = labels.select("doc_id", F.col("toxic").try_cast("int").alias("label"))
    labelled_df = select_row_metadata(docs, "doc_id").join(
        labels_df.where(F.col("label").isin(0, 1)), "doc_id"
    )

    def fit(texts: pa.Array, classes: list[str]) -> ToxicityModel:
        return train(texts, [int(label) for label in classes], config)

    return fit_on_sample(docs, labelled_df, config.sample, fit, ToxicityModel)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed only from the full ``text``.

    Null, empty and word-free texts are scored from the bias alone. Identical texts, including
    duplicate rows, get identical scores, and empty input gives empty output. Other columns of any
    type are preserved, except that an existing ``score`` is overwritten. No shuffle is required,
    and a task needs up to 16 times the size of its longest text in memory.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    score = map_texts(
        lambda texts: pa.array(get_model().probabilities(texts)), "double"
    )
    return docs.withColumn("score", score)


def hashed_features(texts: pa.Array) -> RaggedArray:
    """Return 32-bit hashes of each text's lowercased unigrams, bigrams and skip-grams."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    utf8 = RaggedArray.from_bytes(normalized)
    cleaned = np.frombuffer(
        utf8.values.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), np.uint8
    )
    words = WordSpans.of(RaggedArray(cleaned, utf8.bounds)).hashes()
    text_indices = words.owners

    # Prefill with the unigram hash, which remains wherever a pair would cross the end of the text.
    features = np.repeat(
        mix64(words.values).astype(np.uint32)[:, None], 1 + len(PAIR_DISTANCES), 1
    )
    for column, distance in enumerate(PAIR_DISTANCES, 1):
        pairs = combine_hashes(
            words.values[:-distance] + np.uint64(distance), words.values[distance:]
        )
        in_same_text = text_indices[:-distance] == text_indices[distance:]
        np.copyto(features[:-distance, column], pairs, where=in_same_text)
    return RaggedArray(features.ravel(), words.bounds * features.shape[1])


def train(texts: pa.Array, labels: list[int], config: FtrlConfig) -> ToxicityModel:
    """Train on in-memory examples with FTRL-proximal, updating after each example."""
    if not labels:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0, np.float32), 0.0)
    batches = [
        _deduplicate_features(hashed_features(batch)) for batch in iter_slices(texts)
    ]
    features = _select_frequent_features(batches, config.min_documents)
    examples = [
        indices
        for batch in batches
        for indices in _lookup_feature_indices(batch, features)
    ]
    scales = _log_count_ratios(examples, labels, len(features) + 1)
    z = np.zeros(len(scales))
    sqrt_n = np.zeros(len(scales))

    def compute_weights(indices) -> np.ndarray:
        """Solve the proximal step in closed form. The last index is the bias, exempt from L1."""
        numerator = -z[indices]
        numerator[:-1] -= numerator[:-1].clip(-config.l1, config.l1)
        return numerator / ((config.beta + sqrt_n[indices]) / config.alpha + config.l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for example_idx in rng.permutation(len(examples)):
            active_indices = _apply_dropout(
                examples[example_idx], scales, config.dropout, rng
            )
            indices = np.append(active_indices, len(features))
            weights = compute_weights(indices)
            inputs = scales[indices]
            old_sqrt_n = sqrt_n[indices]
            gradient = (
                0.5 + 0.5 * math.tanh(weights @ inputs / 2) - labels[example_idx]
            ) * inputs
            sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[indices] += gradient - (new_sqrt_n - old_sqrt_n) / config.alpha * weights

    weights = compute_weights(slice(None)) * scales
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero], weights[nonzero].astype(np.float32), float(weights[-1])
    )


def _log_count_ratios(
    examples: list[np.ndarray], labels: list[int], n_weights: int
) -> np.ndarray:
    """Return each feature's input scale: its absolute log-count ratio between the classes.

    A text has thousands of features, of which only a few are informative. With this scaling, L1
    zeroes out the rest before they can overfit (Wang and Manning, "Baselines and Bigrams").
    """
    counts = np.zeros((2, n_weights))
    for indices, label in zip(examples, labels):
        counts[label, indices] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_fractions + _PRIOR_DOCUMENTS)
    scales = np.abs(log_toxic - log_clean)
    scales[-1] = 1
    return scales


def _apply_dropout(
    indices: np.ndarray, scales: np.ndarray, dropout: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly drop features, unless that would cut the example's largest scale by over half."""
    retained = indices[rng.random(len(indices), np.float32) >= dropout]
    return (
        retained
        if 2 * scales[retained].max(initial=0) >= scales[indices].max(initial=0)
        else indices
    )


def _deduplicate_features(features: RaggedArray) -> RaggedArray:
    for row in features:
        row.sort()
    return features.where(
        run_start_mask(features.values) | run_start_mask(features.owners)
    )


def _select_frequent_features(
    batches: list[RaggedArray], min_documents: int
) -> np.ndarray:
    hashes = np.concatenate([batch.values for batch in batches])
    hashes.sort()
    shifted = hashes[min_documents - 1 :]
    frequent = shifted[shifted == hashes[: len(shifted)]]
    return frequent[run_start_mask(frequent)]


def _lookup_feature_indices(rows: RaggedArray, features: np.ndarray) -> RaggedArray:
    """Map each row's hashes to indices into the sorted `features`, dropping unknown hashes."""
    indices = np.searchsorted(features, rows.values).astype(np.int32)
    is_known = indices < len(features)
    is_known[is_known] = features[indices[is_known]] == rows.values[is_known]
    return RaggedArray(indices, rows.bounds).where(is_known)
