"""Language identification using averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Its
probabilities are calibrated on held-out passages, so that a text can be rejected when the
confidence of its top prediction is too low.
"""

from __future__ import annotations

import hashlib
import io
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.llm.arrays import RaggedArray, lengths_to_bounds
from newsieve.llm.sampling import SampleLimits, select_row_metadata, fit_on_sample
from newsieve.llm.texts import (
    broadcast_model,
    map_texts,
    iter_slices,
    unpack_struct,
    text_or_empty,
)
from newsieve.sources import files
from newsieve.sources.store import get_latest_version_path, new_version

UNDETERMINED = "und"

# The top language must be as likely as all others combined. Texts quoting another one still pass.
MIN_CONFIDENCE = 0.5

MAX_SUBWORD_LENGTH = 4

# The embedding table has 2**18 rows of 16 floats (16 MiB), regardless of the training data.
BUCKET_BITS = 18
EMBEDDING_DIM = 16

_PREDICTION_FIELDS = ("lang_pred", "score", "rejected")
_MODEL_FILE = "language_model.npz"
_WORD_BOUNDARY = 0
_PASSAGE_SUBWORDS = (16, 2048)
_MAX_CALIBRATION_PASSAGES = 4000
_ROW_BATCH_SIZE = 2**13
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class SgdConfig:
    """SGD settings: `steps` one-passage updates, with the learning `rate` decaying linearly to 0."""

    steps: int = 40_000
    rate: float = 0.5
    sample: SampleLimits = SampleLimits(documents=8_000, text_bytes=2**22)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with length-dependent calibration.

    For a text of n subwords, the logits are scaled by `sharpness` * n / (n + `half_trust`).
    """

    languages: list[str]
    alphabet: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 1.0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the latest model version from `folder`."""
        arrays = np.load(
            io.BytesIO(
                files.read_bytes(
                    spark, f"{get_latest_version_path(spark, folder)}/{_MODEL_FILE}"
                )
            )
        )
        native_fields = {
            name: arrays[name].tolist()
            for name in ("languages", "sharpness", "half_trust")
        }
        return cls(**{**arrays, **native_fields})

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the latest version in `folder`, for use on unlabelled corpora."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        with new_version(spark, folder) as path:
            files.write_bytes(spark, f"{path}/{_MODEL_FILE}", buffer.getvalue())

    def digest(self) -> str:
        """Return the SHA-256 hex digest of all model fields."""
        fields = (np.array(value).tobytes() for value in vars(self).values())
        return hashlib.sha256(b"".join(fields)).hexdigest()

    def evidence(self, texts: RaggedArray) -> np.ndarray:
        """Return raw logits: the linear layer applied to each text's summed subword embeddings."""
        sums = np.zeros((len(texts), EMBEDDING_DIM))
        ones = np.ones(_ROW_BATCH_SIZE, np.float32)
        for total, buckets in zip(sums, texts):
            for start in range(0, len(buckets), _ROW_BATCH_SIZE):
                rows = self.embeddings.take(
                    buckets[start : start + _ROW_BATCH_SIZE], axis=0
                )
                total += ones[: len(rows)] @ rows
        return np.einsum("td,dl->tl", sums, self.output)

    def calibrated(self, raw_logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return each text's calibrated language probabilities, averaging logits over subwords."""
        return _softmax(
            raw_logits * (self.sharpness / (n_subwords + self.half_trust))[:, None]
        )

    def predict(self, texts: pa.Array, min_confidence: float) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for each text."""
        normalized = normalize_letters(texts)
        n_letters = _count_per_row(normalized, normalized.values != _WORD_BOUNDARY)
        label_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            raw_logits = 0
            n_subwords = 0
            has_letters = n_letters > 0
            for start in range(0, len(normalized.values), _SLICE_BYTES):
                buckets = hash_subwords(normalized, start, start + _SLICE_BYTES)
                raw_logits += self.evidence(buckets)
                n_subwords += buckets.lengths
            probs = self.calibrated(raw_logits, n_subwords)[has_letters]
            label_ids[has_letters], score[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        n_in_alphabet = _count_per_row(
            normalized, np.isin(normalized.values, self.alphabet, kind="table")
        )
        rejected = (score < min_confidence) | (2 * n_in_alphabet <= n_letters)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays([labels, score, rejected], _PREDICTION_FIELDS)


def fit_language_model(
    docs: DataFrame, config: SgdConfig = SgdConfig()
) -> LanguageModel:
    """Fit a model predicting ``lang`` from ``text`` on a class-balanced sample.

    The sample is capped by `config.sample`. Rows with a null ``lang`` or no letters do not
    contribute to training, and duplicate rows count once.
    """

    def fit(texts: pa.Array, labels: list[str]) -> LanguageModel:
        return train(texts, labels, config)

    labelled = select_row_metadata(docs, F.col("lang").alias("label"))
    return fit_on_sample(docs, labelled, config.sample, fit, LanguageModel)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, using full texts.

    A text is rejected if its score is below `min_confidence`, or if at least half of its letters
    were unseen in training; ``lang_pred`` still holds the top prediction. A null text or one with
    no letters is labelled ``und``, scores 0 and is rejected, as is every text if the model had no
    training data. Ties are broken alphabetically, duplicate rows get the same prediction, and empty
    input gives empty output. Only ``text`` is read; existing columns are preserved unless they
    share a name with an output column. A task needs up to 16 times the size of its longest text in
    memory.
    """
    prediction = _predict_language(docs, model, min_confidence)
    return docs.withColumns(unpack_struct(prediction, *_PREDICTION_FIELDS))


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the rest unchanged.

    A model with no training data cannot classify languages, so in that case only texts that are
    null or have no letters are dropped.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    return docs.where(~_predict_language(docs, model, min_confidence)["rejected"])


def normalize_letters(texts: pa.Array) -> RaggedArray:
    """Return lowercase code points, with a word boundary for each non-letter and at both ends."""
    utf32 = RaggedArray.from_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32, "<u4")
    lengths = pc.utf8_length(texts).to_numpy()
    charset = np.union1d(code_points[code_points > 127], np.arange(128))
    characters = pa.array(map(chr, charset), pa.string())
    lookup = np.zeros(charset[-1] + 1, np.uint32)
    lower = pc.if_else(
        pc.utf8_is_alpha(characters), pc.utf8_lower(characters), chr(_WORD_BOUNDARY)
    )
    lookup[charset] = [ord(character[0]) for character in lower.to_pylist()]
    pad_indices = np.repeat(lengths_to_bounds(lengths), 2)[1:-1]
    return RaggedArray(
        np.insert(lookup.take(code_points), pad_indices, _WORD_BOUNDARY),
        lengths_to_bounds(lengths + 2),
    )


def hash_subwords(
    normalized: RaggedArray, start: int = 0, end: int | None = None
) -> RaggedArray:
    """Return the hash bucket of each character 1- to 4-gram within a word and its boundaries.

    With `start` and `end`, only n-grams that begin in that range of code points are returned.
    """
    n = len(normalized.values[start:end])
    code_points = np.pad(
        normalized.values[start : start + n + MAX_SUBWORD_LENGTH],
        (0, MAX_SUBWORD_LENGTH),
    )
    is_letter = code_points != _WORD_BOUNDARY
    buckets = np.empty((n, MAX_SUBWORD_LENGTH), np.uint32)
    valid = np.empty((n, MAX_SUBWORD_LENGTH), bool)
    hashes = np.ones(n, np.uint32)
    within_word = np.ones(n, bool)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : offset + n]
        ) * np.uint32(0x9E3779B1)
        buckets[:, offset] = hashes >> (32 - BUCKET_BITS)
        if offset < 2:
            valid[:, offset] = is_letter[:n] | is_letter[offset : offset + n]
        else:
            valid[:, offset] = within_word = (
                within_word & is_letter[offset - 1 : offset - 1 + n]
            )
    valid_by_text = RaggedArray(
        valid.ravel(), (normalized.bounds - start).clip(0, n) * MAX_SUBWORD_LENGTH
    )
    return RaggedArray(
        buckets[valid],
        lengths_to_bounds(_count_per_row(valid_by_text, valid_by_text.values)),
    )


def train(texts: pa.Array, labels: list[str], config: SgdConfig) -> LanguageModel:
    """Train a model in memory with stochastic gradient descent, then calibrate it.

    Texts are split into passages ranging from a word to a paragraph in length, so that the model is
    also trained on short inputs. Up to a tenth of the passages are held out for calibration.
    """
    rng = np.random.default_rng(0)
    normalized = [
        normalize_letters(batch) for batch in iter_slices(texts, _SLICE_BYTES)
    ]
    documents = (buckets for batch in normalized for buckets in hash_subwords(batch))
    examples = [
        (passage, label)
        for buckets, label in zip(documents, labels)
        for passage in _split_passages(buckets, rng)
    ]
    rng.shuffle(examples)
    languages = sorted({label for _, label in examples})
    examples = [(passage, languages.index(label)) for passage, label in examples]
    n_holdout = min(len(examples) // 10, _MAX_CALIBRATION_PASSAGES)
    holdout = examples[:n_holdout]
    train_set = examples[n_holdout:]

    # Embeddings are zero-initialized, so subwords unseen in training add nothing to the logits.
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output = rng.standard_normal((EMBEDDING_DIM, len(languages)), np.float32)
    for step in range(config.steps if train_set else 0):
        passage, label_id = train_set[step % len(train_set)]
        buckets, counts = np.unique(passage, return_counts=True)
        weights = counts.astype(np.float32) / len(passage)
        rows = embeddings.take(buckets, axis=0)
        mean = weights @ rows
        error = _softmax(mean @ output)
        error[label_id] -= 1
        error *= config.rate * (1 - step / config.steps)
        embeddings[buckets] = rows - weights[:, None] * (output @ error)
        output -= mean[:, None] * error

    alphabet = {
        code_point for batch in normalized for code_point in np.unique(batch.values)
    } - {_WORD_BOUNDARY}
    model = LanguageModel(
        languages, np.array(sorted(alphabet), int), embeddings, output
    )
    return _calibrate(model, holdout) if holdout else model


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float
) -> Column:
    get_model = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double, rejected boolean"
    return map_texts(
        lambda texts: get_model().predict(texts, min_confidence), schema, _SLICE_BYTES
    )


def _calibrate(
    model: LanguageModel, holdout: list[tuple[np.ndarray, int]]
) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss on the held-out passages.

    Label smoothing keeps the optimal scale finite when every prediction is correct.
    """
    passages = RaggedArray.of([passage for passage, _ in holdout])
    raw_logits = model.evidence(passages)
    smoothing = 1 / (len(holdout) + 2)
    one_hot = np.eye(len(model.languages))[[label_id for _, label_id in holdout]]
    targets = one_hot * (1 - smoothing) + smoothing / len(model.languages)

    def log_loss(candidate: LanguageModel) -> float:
        return -(
            targets
            * np.log(candidate.calibrated(raw_logits, passages.lengths) + 1e-300)
        ).sum()

    grid = product(np.geomspace(1 / 4, 32, 22), np.geomspace(1, 1024, 11))
    return min(
        (replace(model, sharpness=a, half_trust=b) for a, b in grid), key=log_loss
    )


def _split_passages(buckets: np.ndarray, rng: np.random.Generator):
    min_size, max_size = _PASSAGE_SUBWORDS
    while len(buckets):
        size = int(min_size * (max_size / min_size) ** rng.random())
        yield buckets[:size]
        buckets = buckets[size:]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_per_row(rows: RaggedArray, mask: np.ndarray) -> np.ndarray:
    return np.array(
        [np.count_nonzero(row) for row in RaggedArray(mask, rows.bounds)], np.int64
    )
