"""Term-count features for a fixed vocabulary, computed row by row without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.constants import COUNT_VECTOR_SIZE
from newsieve.functions.text import tokenize


def with_counts(
    articles: DataFrame, terms: Sequence[str], vector_size: int = COUNT_VECTOR_SIZE
) -> DataFrame:
    """Add `features`: the count of each term in `combined`, zero-padded to `vector_size`.

    An article with null text gets null features.
    """
    # Tokens never contain spaces, so the padding terms never match.
    padding_terms = [f" {index}" for index in range(len(terms), vector_size)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        [*terms, *padding_terms], "_tokens", "_counts"
    )
    tokenized_df = articles.withColumn(
        "_tokens", tokenize(F.coalesce("combined", F.lit("")))
    )
    features = F.when(
        F.col("combined").isNotNull(), vector_to_array(F.col("_counts"), "float32")
    )
    return (
        vectorizer.transform(tokenized_df)
        .withColumn("features", features)
        .drop("_tokens", "_counts")
    )


def sparse_counts(features_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Explode `features` into one row per non-zero entry, with its `idx`, `term` and count `n`."""
    entries = features_df.select("*", F.posexplode_outer("features").alias("idx", "n"))
    term = F.lit(np.array(terms, dtype=str))[F.col("idx")]
    nonzero_entries = entries.where(F.col("n") > 0).drop("features")
    return nonzero_entries.withColumns({"term": term, "n": F.col("n").cast("bigint")})
