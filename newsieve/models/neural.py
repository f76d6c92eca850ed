"""Neural models: convolutional and recurrent networks over subword ids, and the encoder head."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import EMBEDDING_DIM, ENCODER_DIM
from newsieve.functions.text import padded_sequence
from newsieve.models import saved
from newsieve.models.description import (
    SEQUENCE_FEATURES,
    VECTOR_FEATURES,
    ModelMetadata,
)
from newsieve.models.training_split import TrainingSplit
from newsieve.networks.base import Network, Weights
from newsieve.networks.dense import EncoderHead, Logistic
from newsieve.operators.encoder_vectors import checked, usable_vector, vector_key
from newsieve.operators.scoring import network_logits, with_predictions
from newsieve.operators.subwords import subword_ids
from newsieve.sources.store import get_latest_version_path

LINEAR_PROBE = Logistic(ENCODER_DIM)


def with_subword_features(articles: DataFrame, vocab: Mapping[str, int]) -> DataFrame:
    """Add the padded subword ids of `combined` as `features`, or null if `combined` is null."""
    ids = subword_ids(articles.sparkSession, vocab)
    return articles.withColumn("features", padded_sequence(ids))


def load_token_vectors(spark: SparkSession, path: str, network: Network) -> np.ndarray:
    """Load the network's embedding matrix from a model's `token_vectors` table."""
    column = f"{network.name}_vector"
    return saved.load_embedding(
        saved.read_token_vectors(spark, path, column), column, EMBEDDING_DIM
    )


@dataclass(frozen=True)
class SequenceModel:
    """A network over token ids, with its embedding matrix and subword vocabulary."""

    network: Network
    weights: Weights
    pieces: Mapping[str, int]

    @property
    def description(self) -> ModelMetadata:
        """The model metadata, with the network's name as the kind."""
        return ModelMetadata(self.network.name, SEQUENCE_FEATURES)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, network: Network) -> SequenceModel:
        """Load the network's tensors, raising an error if any is missing or has the wrong shape."""
        path = get_latest_version_path(spark, folder)
        weights = saved.load_layers(
            saved.read_layer_weights(spark, path), network.layer_shapes
        )
        weights[network.embedding] = load_token_vectors(spark, path, network)
        return cls(network, weights, saved.load_subword_vocab(spark, path))

    def save(
        self, spark: SparkSession, folder: str, split: TrainingSplit | None = None
    ) -> None:
        """Save the model to `folder`, replacing any existing model."""
        layers = {name: self.weights[name] for name in self.network.layer_shapes}
        embedding = self.weights[self.network.embedding]
        tables = {
            "layer_weights": saved.weights_to_df(spark, layers),
            "token_vectors": saved.embedding_to_df(
                spark, embedding, f"{self.network.name}_vector"
            ),
            "word_pieces": saved.subword_vocab_to_df(spark, self.pieces),
        }
        saved.save_model_tables(tables, folder, self.description, split)

    def score_features(self, examples: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` from the padded token ids in `features`."""
        z = network_logits(examples.sparkSession, self.network, self.weights)
        return with_predictions(examples, z)

    def with_features(self, articles: DataFrame) -> DataFrame:
        """Tokenize `combined` with this model's vocabulary and add the padded ids as `features`."""
        return with_subword_features(articles, self.pieces)

    def score(self, articles: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` from `combined`; null input gives null outputs."""
        return self.score_features(self.with_features(articles)).drop("features")


@dataclass(frozen=True)
class HeadModel:
    """A classifier over frozen encoder embeddings: the two-layer head or a linear probe."""

    weights: Weights
    network: Network = EncoderHead()

    @property
    def description(self) -> ModelMetadata:
        """The model metadata, with 'head' or 'probe' as the kind."""
        kind = "head" if isinstance(self.network, EncoderHead) else "probe"
        return ModelMetadata(kind, VECTOR_FEATURES)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, network: Network = EncoderHead()
    ) -> HeadModel:
        """Load the network's tensors, raising an error if any is missing or has the wrong shape."""
        layers = saved.read_layer_weights(spark, get_latest_version_path(spark, folder))
        return cls(saved.load_layers(layers, network.layer_shapes), network)

    def save(
        self, spark: SparkSession, folder: str, split: TrainingSplit | None = None
    ) -> None:
        """Save the model to `folder`, replacing any existing model."""
        tables = {"layer_weights": saved.weights_to_df(spark, self.weights)}
        saved.save_model_tables(tables, folder, self.description, split)

    def score_features(self, examples: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` to rows that have a valid vector in `features`."""
        z = network_logits(examples.sparkSession, self.network, self.weights)
        return with_predictions(examples, z)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` from `embedding`; invalid vectors give null outputs."""
        return self.score_features(df.withColumn("features", usable_vector())).drop(
            "features"
        )

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        """Return one row per article in `vectors`, with its `status` and, if 'ok', its score.

        Rows are deduplicated after scoring, so only the logit is shuffled, not the whole vector.
        """
        scored_df = self.score_features(checked(vectors))
        deduplicated_df = scored_df.groupBy(*vector_key(vectors), "status").agg(
            F.min("z").alias("z")
        )
        return with_predictions(deduplicated_df, F.col("z"))
