"""Jobs for word tokenization, term statistics and count features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import ARTICLE_KEY
from newsieve.functions.text import tokenize
from newsieve.operators import sketches, terms
from newsieve.operators.corpus import filter_with_text
from newsieve.operators.trigrams import get_known_trigrams
from newsieve.operators.word_counts import sparse_counts, with_counts
from newsieve.plans.inputs import read_split, read_texts, train_texts
from newsieve.sources.files import resolve_output_dir
from newsieve.sources.store import replace_table


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article into lowercase Unicode words of two or more characters."""
    tokens_df = read_texts(spark, data_dir).select(
        *ARTICLE_KEY, tokenize().alias("tokens")
    )
    return tokens_df.withColumn("n_tokens", F.size("tokens"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's total count, per-class counts and document frequency."""
    return terms.count_terms_by_class(read_texts(spark, data_dir))


def vocab_top100(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the 100 most frequent training terms and write them to `vocabulary`."""
    vocabulary_df = terms.fit_count_vocabulary(train_texts(read_split(spark, data_dir)))
    return replace_table(
        vocabulary_df, f"{resolve_output_dir(spark, out_dir)}/vocabulary"
    )


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse per-article counts of the training vocabulary terms for all three splits."""
    articles_df = filter_with_text(read_split(spark, data_dir))
    vocabulary = train_vocabulary(articles_df)
    counts_df = sparse_counts(with_counts(articles_df, vocabulary), vocabulary)
    return counts_df.select(*ARTICLE_KEY, "idx", "split", "term", "n")


def dense_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each article's 100 term counts and numeric target to `features`, partitioned by split."""
    articles_df = filter_with_text(read_split(spark, data_dir))
    features_df = with_counts(articles_df, train_vocabulary(articles_df)).select(
        *ARTICLE_KEY, "split", "features", F.col("label").cast("double").alias("target")
    )
    return replace_table(
        features_df,
        f"{resolve_output_dir(spark, out_dir)}/features",
        partition_by=["split"],
    )


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each split's text is covered by the 100-term training vocabulary."""
    articles_df = filter_with_text(read_split(spark, data_dir))
    return terms.vocabulary_coverage(articles_df, train_vocabulary(articles_df))


def trigram_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's distinct word trigrams that also occur in the train split."""
    return get_known_trigrams(filter_with_text(read_split(spark, data_dir)))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most frequent terms per class without shuffling all distinct terms."""
    return sketches.estimate_top_terms(read_texts(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term and trigram counts, for sizing vocabularies and feature vectors."""
    return sketches.estimate_distinct_terms(read_texts(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate article length quantiles per class, for choosing a sequence length."""
    return sketches.length_quantiles(read_texts(spark, data_dir))


def train_vocabulary(articles_df: DataFrame) -> list[str]:
    """Fit the count vocabulary on the train split only and return its terms in feature order."""
    return terms.vocabulary_terms(terms.fit_count_vocabulary(train_texts(articles_df)))
