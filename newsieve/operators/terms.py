"""Term counting and vocabulary fitting. Inputs are articles with a non-null `combined`.

All counts are plain sums, which Spark partially aggregates before the shuffle, so frequent terms
do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsieve.constants import (
    COUNT_VECTOR_SIZE,
    FIRST_WORD_ID,
    SPECIAL_TOKENS,
    VOCAB_SIZE,
    TRAIN,
)
from newsieve.functions.decisions import is_positive
from newsieve.functions.text import tokenize
from newsieve.sources.tables import collect_at_most, create_small_df


def count_occurrences(articles: DataFrame, *group_cols: str) -> DataFrame:
    """Return each `term` with its occurrence count `n`. Also supports streaming DataFrames."""
    terms = articles.select(*group_cols, F.explode(tokenize()).alias("term"))
    return terms.groupBy(*group_cols, "term").agg(F.count("*").alias("n"))


def count_terms_by_class(articles: DataFrame) -> DataFrame:
    """Return each term's overall count, per-class counts and document frequency.

    Each article's distinct terms are prepended to its tokens, so document frequency is just
    another sum instead of a distinct count over (term, article) pairs.
    """
    tokenized_df = articles.withColumn("tokens", tokenize()).withColumn(
        "once", F.array_distinct("tokens")
    )
    terms = tokenized_df.withColumn("n_distinct", F.size("once")).select(
        "label",
        "n_distinct",
        F.posexplode(F.concat("once", "tokens")).alias("place", "term"),
    )
    is_occurrence = F.col("place") >= F.col("n_distinct")
    return terms.groupBy("term").agg(
        F.count_if(is_occurrence).alias("n"),
        F.count_if(is_occurrence & is_positive()).alias("n_genuine"),
        F.count_if(is_occurrence & ~is_positive()).alias("n_fake"),
        F.count_if(~is_occurrence).alias("n_articles"),
    )


def get_top_terms(counts: DataFrame, size: int) -> DataFrame:
    """Return the top `size` terms by `n`, with their 1-based rank in `place`.

    Ties are broken in code-point order. Each task computes a local top-k, so only `size` rows per
    task are merged and ranked.
    """
    order = [F.desc("n"), "term"]
    top_terms = counts.orderBy(*order).limit(size)
    return top_terms.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def fit_count_vocabulary(train: DataFrame, size: int = COUNT_VECTOR_SIZE) -> DataFrame:
    """Select the most frequent terms and assign a 0-based `idx` in code-point order."""
    top_terms = get_top_terms(count_occurrences(train), size)
    return top_terms.select(
        "term", "n", (F.row_number().over(Window.orderBy("term")) - 1).alias("idx")
    )


def vocabulary_terms(vocabulary: DataFrame, size: int = COUNT_VECTOR_SIZE) -> list[str]:
    """Collect the terms of a count vocabulary in `idx` order."""
    return sorted(
        collect_at_most(vocabulary.select("term"), size, "the vocabulary")[
            0
        ].to_pylist()
    )


def fit_sequence_vocabulary(train: DataFrame, id_count: int = VOCAB_SIZE) -> DataFrame:
    """Assign up to `id_count` word-level ids: four special tokens, then terms by descending count."""
    words = get_top_terms(count_occurrences(train), id_count - FIRST_WORD_ID).select(
        "term",
        (F.col("place") + (FIRST_WORD_ID - 1)).cast("bigint").alias("token_id"),
        "n",
    )
    special_tokens = create_small_df(
        train.sparkSession,
        "term string, token_id bigint, n bigint",
        list(SPECIAL_TOKENS),
        list(SPECIAL_TOKENS.values()),
        [0] * len(SPECIAL_TOKENS),
    )
    return special_tokens.unionByName(words)


def vocabulary_coverage(articles: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Count in-vocabulary tokens and tokens unseen in train, per split and label.

    Token and article counts come from a single pass: each article is counted on its first token,
    or on a null placeholder term if it has no tokens.
    """
    tokenized_df = articles.withColumn("tokens", tokenize())
    has_no_known_tokens = ~F.exists("tokens", lambda token: token.isin(*vocabulary))
    tokens = tokenized_df.withColumn("blind", has_no_known_tokens).select(
        "split", "label", "blind", F.posexplode_outer("tokens").alias("place", "term")
    )
    is_first_token = F.coalesce("place", F.lit(0)) == 0
    term_counts = tokens.groupBy("term", "split", "label").agg(
        F.count("term").alias("n"),
        F.count_if(is_first_token).alias("n_articles"),
        F.count_if(is_first_token & F.col("blind")).alias("n_blind"),
    )
    # Window partitions stay small: a term has at most one row per split and label.
    seen_in_train = F.bool_or(F.col("split") == TRAIN).over(Window.partitionBy("term"))
    in_vocabulary = F.col("term").isin(*vocabulary)
    return (
        term_counts.withColumn("seen", seen_in_train)
        .groupBy("split", "label")
        .agg(
            F.sum("n_articles").alias("n_articles"),
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(in_vocabulary, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.when(~F.col("seen"), F.col("n")).otherwise(0)).alias("n_unseen"),
            F.sum("n_blind").alias("n_blind"),
        )
        .withColumn("known_share", F.try_divide("n_known", "n_tokens"))
    )
