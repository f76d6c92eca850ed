"""Read and write saved model tables, rejecting missing or malformed data."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import SPECIAL_TOKENS, VOCAB_SIZE
from newsieve.functions.vectors import to_lists, to_matrix
from newsieve.models.description import ModelMetadata, ModelError, new_model
from newsieve.models.training_split import TrainingSplit
from newsieve.networks.base import Weights
from newsieve.sources import files
from newsieve.sources.store import get_latest_version_path
from newsieve.sources.tables import (
    SCHEMAS,
    collect_at_most,
    create_small_df,
    table_path,
)

MAX_VOCAB_FILE_BYTES = 2**22


def save_model_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    metadata: ModelMetadata | None = None,
    split: TrainingSplit | None = None,
    number: int | None = None,
) -> None:
    """Write a model's tables, metadata and training split as a single new version in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    with new_model(spark, folder, metadata, split, number) as path:
        for name, df in tables.items():
            df.write.parquet(table_path(path, name))


def read_model_table(
    spark: SparkSession, path: str, name: str, schema: str
) -> DataFrame:
    """Read a table from the model version at `path`, raising `ModelError` if it is missing."""
    if not files.exists(spark, table_path(path, name)):
        raise ModelError(f"no complete model in {path}: {name} is missing")
    return spark.read.schema(schema).parquet(table_path(path, name))


def read_layer_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read a model's `layer_weights` table."""
    return read_model_table(spark, path, "layer_weights", SCHEMAS["layer_weights"])


def read_token_vectors(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read `token_id` and one vector column from a model's `token_vectors` table."""
    return read_model_table(
        spark, path, "token_vectors", f"token_id bigint, {column} array<float>"
    )


def weights_to_df(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert weights to a DataFrame with one row per tensor, flattened in row-major order."""
    shapes = [tensor.shape for tensor in weights.values()]
    entries = [tensor.astype(np.float32).ravel() for tensor in weights.values()]
    return create_small_df(
        spark, SCHEMAS["layer_weights"], list(weights), shapes, entries
    )


def load_layers(layers_df: DataFrame, shapes: Mapping[str, tuple[int, ...]]) -> Weights:
    """Load the named tensors, checking that each appears once, matches its shape and is finite."""
    required_df = layers_df.where(F.col("tensor").isin(*shapes))
    table = collect_at_most(required_df, len(shapes), "layer_weights")
    rows = dict(
        zip(
            table["tensor"].to_pylist(),
            zip(table["dims"].to_pylist(), table["entries"]),
        )
    )
    weights = {}
    for name, shape in shapes.items():
        if name not in rows:
            raise ModelError(f"tensor {name} is missing")
        dims, entries = rows[name]
        if (
            dims != list(shape)
            or not entries.is_valid
            or len(entries) != math.prod(shape)
        ):
            raise ModelError(f"tensor {name} doesn't have the shape {shape}")
        weights[name] = _require_finite(
            entries.values.to_numpy(zero_copy_only=False), name
        ).reshape(shape)
    return weights


def embedding_to_df(
    spark: SparkSession, embedding: np.ndarray, column: str
) -> DataFrame:
    """Convert an embedding matrix to one row per token id, with its vector in `column`."""
    vectors = to_lists(embedding.astype(np.float32))
    schema = f"token_id bigint, {column} array<float>"
    return create_small_df(spark, schema, np.arange(len(embedding)), vectors)


def load_embedding(
    vectors_df: DataFrame, column: str, embedding_dim: int
) -> np.ndarray:
    """Collect and validate the token vectors, returning a matrix indexed by token id."""
    table = collect_at_most(
        vectors_df.select("token_id", column), VOCAB_SIZE, "token_vectors"
    )
    table = table.sort_by("token_id")
    if table["token_id"].to_pylist() != list(range(VOCAB_SIZE)):
        raise ModelError(
            f"token_vectors doesn't hold each of the {VOCAB_SIZE} ids once"
        )
    if pc.list_value_length(table[column]).unique().to_pylist() != [embedding_dim]:
        raise ModelError(f"{column} doesn't have {embedding_dim} values for every id")
    return _require_finite(to_matrix(table[column], embedding_dim), column)


def subword_vocab_to_df(spark: SparkSession, vocab: Mapping[str, int]) -> DataFrame:
    """Convert a subword vocabulary to a DataFrame with one row per token."""
    return create_small_df(
        spark, SCHEMAS["word_pieces"], list(vocab.values()), list(vocab)
    )


def load_subword_vocab(spark: SparkSession, path: str) -> dict[str, int]:
    """Load a subword vocabulary as a mapping from token to token id.

    `path` is a data or model folder with `word_pieces`, or a ``.txt`` file with one token per line.
    """
    if path.endswith(".txt"):
        if files.size(spark, path) > MAX_VOCAB_FILE_BYTES:
            raise ModelError(f"{path} is too large for a vocabulary")
        lines = files.read_bytes(spark, path).splitlines()
        vocab = {line.decode(): token_id for token_id, line in enumerate(lines)}
    else:
        vocab_df = read_model_table(
            spark,
            get_latest_version_path(spark, path),
            "word_pieces",
            SCHEMAS["word_pieces"],
        )
        table = collect_at_most(vocab_df, VOCAB_SIZE, "word_pieces")
        vocab = dict(zip(table["piece"].to_pylist(), table["token_id"].to_pylist()))
    if not SPECIAL_TOKENS.items() <= vocab.items():
        raise ModelError(f"word_pieces doesn't hold the markers {SPECIAL_TOKENS}")
    if not set(vocab.values()) <= set(range(VOCAB_SIZE)):
        raise ModelError(f"word_pieces has ids outside 0 to {VOCAB_SIZE - 1}")
    return vocab


def _require_finite(values: np.ndarray, name: str) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ModelError(f"{name} holds values that are null, NaN or infinite")
    return values
