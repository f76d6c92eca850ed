"""Metadata stored with a saved model, so that it can be loaded without knowing its kind."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from newsieve.constants import ENCODER_DIM, SPECIAL_TOKENS, SEQUENCE_LENGTH
from newsieve.functions.text import TOKEN_PATTERN
from newsieve.models.training_split import TrainingSplit
from newsieve.sources import files
from newsieve.sources.store import get_latest_version_path, new_version

FILE_NAME = "model.json"

# Building blocks for feature definitions. `input` is the column that a model reads.
WORD_FEATURES = {"input": "combined", "lower_case_tokens": TOKEN_PATTERN}
SEQUENCE_FEATURES = {
    "input": "combined",
    "positions": SEQUENCE_LENGTH,
    "markers": SPECIAL_TOKENS,
}
VECTOR_FEATURES = {"input": "embedding", "width": ENCODER_DIM}


class ModelError(ValueError):
    """Raised when a saved model is incomplete or doesn't have the expected shape."""


class ModelMetadata(NamedTuple):
    """A model's kind and the feature extraction settings that aren't stored in its tables."""

    kind: str
    features: dict

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelMetadata:
        """Load the metadata, raising `ModelError` if a model file is missing or changed size."""
        path = get_latest_version_path(spark, folder)
        if not files.exists(spark, f"{path}/{FILE_NAME}"):
            raise ModelError(f"no complete model in {path}: {FILE_NAME} is missing")
        metadata = json.loads(files.read_bytes(spark, f"{path}/{FILE_NAME}"))
        if mismatched := dict(
            metadata["files"].items() - files.list_file_sizes(spark, path).items()
        ):
            raise ModelError(
                f"no complete model in {path}: {min(mismatched)} is missing or changed"
            )
        return cls(metadata["kind"], metadata["features"])


@contextmanager
def new_model(
    spark: SparkSession,
    folder: str,
    description: ModelMetadata | None,
    split: TrainingSplit | None = None,
    number: int | None = None,
) -> Iterator[str]:
    """Yield a new version's path for model files, then write the split and metadata and commit."""
    with new_version(spark, folder, number) as path:
        yield path
        if split:
            split.write(spark, path)
        if description:
            metadata = {
                **description._asdict(),
                "files": files.list_file_sizes(spark, path),
            }
            files.write_bytes(
                spark, f"{path}/{FILE_NAME}", json.dumps(metadata, indent=1).encode()
            )
