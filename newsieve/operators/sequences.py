"""Encode text as fixed-length token sequences and pool their embeddings.

Vocabularies and embeddings have at most one entry per token id, so they are broadcast and rows are
encoded without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import (
    BATCH_SIZE,
    CONTENT_LENGTH,
    SEQUENCE_LENGTH,
    VOCAB_SIZE,
    UNK,
)
from newsieve.functions.text import attention_mask, padded_sequence, tokenize
from newsieve.functions.vectors import to_lists, to_matrix
from newsieve.sources.tables import collect_at_most


def with_sequence(articles_df: DataFrame, token_ids: Column) -> DataFrame:
    """Add `input_ids` and `attention_mask` for `token_ids`, padded to the full sequence length."""
    sequence_cols = {
        "input_ids": padded_sequence("_ids").cast("array<bigint>"),
        "attention_mask": attention_mask("_ids"),
    }
    return (
        articles_df.withColumn("_ids", token_ids)
        .withColumns(sequence_cols)
        .drop("_ids")
    )


def word_ids(vocabulary_df: DataFrame, text_col: str = "combined") -> Column:
    """Return the whole-word token ids of a non-null text column, truncated to fit a sequence."""
    vocabulary = collect_at_most(
        vocabulary_df.select("term", "token_id"), VOCAB_SIZE, "the vocabulary"
    )
    vocabulary_bc = vocabulary_df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<bigint>")
    def look_up_ids(tokens: pa.Array) -> pa.Array:
        terms, term_ids = (
            column.combine_chunks() for column in vocabulary_bc.value.columns
        )
        token_ids = term_ids.take(pc.index_in(tokens.values, terms)).fill_null(UNK)
        return pa.ListArray.from_arrays(tokens.offsets, token_ids)

    return look_up_ids(F.slice(tokenize(text_col), 1, CONTENT_LENGTH))


def max_pool_embeddings(
    spark: SparkSession, embedding: np.ndarray, ids_col: str = "input_ids"
) -> Column:
    """Return the element-wise max of a sequence's embeddings, including special tokens and padding."""
    embedding_bc = spark.sparkContext.broadcast(np.asarray(embedding, np.float32))

    @F.arrow_udf("array<float>")
    def max_pool(sequences: pa.Array) -> pa.Array:
        token_ids = to_matrix(sequences, SEQUENCE_LENGTH)
        batches = np.array_split(token_ids, len(token_ids) // BATCH_SIZE + 1)
        return to_lists(
            np.vstack([embedding_bc.value[batch.T].max(axis=0) for batch in batches])
        )

    return max_pool(ids_col)
