"""Word-count model: logistic regression with one weight per vocabulary term and a bias."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import BIAS_TERM, COUNT_VECTOR_SIZE
from newsieve.functions.vectors import dot
from newsieve.models.description import WORD_FEATURES, ModelMetadata, ModelError
from newsieve.models.saved import read_model_table, save_model_tables
from newsieve.models.training_split import TrainingSplit
from newsieve.operators.scoring import with_predictions
from newsieve.operators.word_counts import with_counts
from newsieve.sources.store import get_latest_version_path
from newsieve.sources.tables import collect_at_most, create_small_df

# Capped because the terms are serialized with every task and each article's count vector is dense.
MAX_TERMS = 4_096

# Externally trained models may lack `idx` and `n_terms`, and may have single-precision weights.
_SCHEMA = "term string, idx int, weight double"


@dataclass(frozen=True)
class WordCountModel:
    """A linear model on term counts. `parameters` holds the weights of `terms`, then the bias."""

    terms: tuple[str, ...]
    parameters: np.ndarray

    description = ModelMetadata("logistic", WORD_FEATURES)

    @classmethod
    def from_fit(
        cls, terms: Sequence[str], fitted_params: np.ndarray
    ) -> WordCountModel:
        """Build a model from parameters fitted on full-width features, dropping unused weights."""
        return cls(
            tuple(terms), np.append(fitted_params[: len(terms)], fitted_params[-1])
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WordCountModel:
        """Load the weights and vocabulary from the latest model version, without refitting."""
        path = get_latest_version_path(spark, folder)
        weights_df = read_model_table(
            spark, path, "term_weights", f"{_SCHEMA}, n_terms int"
        )
        table = collect_at_most(weights_df, MAX_TERMS + 1, "term_weights")
        names, indices, values, n_terms = table.to_pydict().values()
        weights = dict(zip(names, values))
        if BIAS_TERM not in weights:
            raise ModelError(f"no complete model in {path}: {BIAS_TERM} is missing")
        if None in weights or len(weights) < len(names):
            raise ModelError(f"term_weights in {path} holds null or repeated terms")
        if None in values or not all(map(math.isfinite, values)):
            raise ModelError(f"term_weights in {path} holds weights that aren't finite")

        terms = sorted(weights.keys() - {BIAS_TERM})
        model = cls(
            tuple(terms), np.array([weights[term] for term in (*terms, BIAS_TERM)])
        )
        if None not in indices and sorted(indices) != model.indices:
            raise ModelError(
                f"no complete model in {path}: the terms' numbers have gaps"
            )
        if n_terms[0] not in (None, len(terms)):
            raise ModelError(
                f"the model in {path} has {len(terms)} of its {n_terms[0]} terms"
            )
        return model

    def save(
        self,
        spark: SparkSession,
        folder: str,
        split: TrainingSplit | None = None,
        number: int | None = None,
    ) -> None:
        """Save the model as the latest version in `folder`, with the term count on every row."""
        weights_df = self.table(spark).withColumn("n_terms", F.lit(len(self.terms)))
        save_model_tables(
            {"term_weights": weights_df}, folder, self.description, split, number
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term and one for the bias, each with its `idx` and `weight`."""
        return create_small_df(
            spark, _SCHEMA, [*self.terms, BIAS_TERM], self.indices, self.parameters
        )

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return max(COUNT_VECTOR_SIZE, len(self.terms))

    @property
    def indices(self) -> list[int]:
        """The feature index of each parameter. The bias comes after the last feature."""
        return [*range(len(self.terms)), self.width]

    def score_features(self, examples: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` columns to rows with term counts in `features`."""
        logit = dot("features", self.parameters[:-1]) + float(self.parameters[-1])
        return with_predictions(examples, logit)

    def with_features(self, articles: DataFrame) -> DataFrame:
        """Add a `features` column with the counts of this model's terms in `combined`."""
        return with_counts(articles, self.terms, self.width)

    def score(self, articles: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` columns, which are null where `combined` is null."""
        return self.score_features(self.with_features(articles)).drop("features")
