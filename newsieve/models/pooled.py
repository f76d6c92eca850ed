"""Pooled model: a linear classifier over max-pooled learned word embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import EMBEDDING_DIM, SEP, VOCAB_SIZE
from newsieve.functions.vectors import dot, to_matrix
from newsieve.models import saved
from newsieve.models.description import SEQUENCE_FEATURES, WORD_FEATURES, ModelMetadata
from newsieve.models.training_split import TrainingSplit
from newsieve.networks.base import flatten, tensor_views
from newsieve.networks.dense import Logistic
from newsieve.operators.newton import fit_logistic
from newsieve.operators.scoring import with_predictions
from newsieve.operators.sequences import max_pool_embeddings, with_sequence, word_ids
from newsieve.operators.terms import fit_sequence_vocabulary
from newsieve.operators.word_vectors import learn_vectors
from newsieve.sources.files import checkpoint
from newsieve.sources.store import get_latest_version_path
from newsieve.sources.tables import collect_at_most

_SHAPES = Logistic(EMBEDDING_DIM).shapes


@dataclass(frozen=True)
class PooledModel:
    """A word-level vocabulary, an embedding matrix, and the classifier's weights and bias."""

    vocabulary: DataFrame
    embedding: np.ndarray
    parameters: np.ndarray

    description = ModelMetadata("pooled", WORD_FEATURES | SEQUENCE_FEATURES)

    @classmethod
    def fit(cls, train_df: DataFrame) -> PooledModel:
        """Fit the vocabulary, embedding and classifier on `label` and non-null `combined`."""
        spark = train_df.sparkSession
        vocabulary = checkpoint(fit_sequence_vocabulary(train_df))
        sequences = with_sequence(train_df, word_ids(vocabulary))
        encoded = checkpoint(sequences.select("label", "input_ids"))
        embedding = _learn_embedding(encoded)
        examples = encoded.withColumn("features", max_pool_embeddings(spark, embedding))
        (fit_result,) = fit_logistic(examples, EMBEDDING_DIM)
        return cls(vocabulary, embedding, fit_result.parameters.astype(np.float32))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PooledModel:
        """Load the vocabulary, embedding and classifier from the latest model version."""
        path = get_latest_version_path(spark, folder)
        vocabulary = saved.read_model_table(
            spark, path, "vocabulary", "term string, token_id bigint"
        )
        vectors_df = saved.read_token_vectors(spark, path, "vector")
        layers_df = saved.read_layer_weights(spark, path)
        embedding = saved.load_embedding(vectors_df, "vector", EMBEDDING_DIM)
        return cls(
            vocabulary,
            embedding,
            flatten(_SHAPES, saved.load_layers(layers_df, _SHAPES)),
        )

    def save(
        self, spark: SparkSession, folder: str, split: TrainingSplit | None = None
    ) -> None:
        """Save the model as the latest version in `folder`."""
        tables = {
            "vocabulary": self.vocabulary,
            "token_vectors": saved.embedding_to_df(spark, self.embedding, "vector"),
            "layer_weights": saved.weights_to_df(
                spark, tensor_views(_SHAPES, self.parameters)
            ),
        }
        saved.save_model_tables(tables, folder, self.description, split)

    def score(self, articles: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` columns. Requires non-null `combined` text."""
        encoded = with_sequence(articles, word_ids(self.vocabulary))
        pooled = encoded.withColumn(
            "features", max_pool_embeddings(articles.sparkSession, self.embedding)
        )
        logit = dot("features", self.parameters[:-1]) + float(self.parameters[-1])
        return with_predictions(
            pooled.select(*articles.columns, logit.alias("z")), F.col("z")
        )


def _learn_embedding(encoded: DataFrame) -> np.ndarray:
    """Learn the embedding matrix. Padding, start and end tokens and unused ids get zero vectors."""
    token_ids = F.slice(
        "input_ids", 2, F.array_position("input_ids", SEP).cast("int") - 2
    )
    vectors_df = learn_vectors(encoded.select(token_ids.alias("tokens")))
    table = collect_at_most(vectors_df, VOCAB_SIZE, "the embedding")
    embedding = np.zeros((VOCAB_SIZE, EMBEDDING_DIM), np.float32)
    embedding[table["term"].to_numpy()] = to_matrix(table["vector"], EMBEDDING_DIM)
    return embedding
