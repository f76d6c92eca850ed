"""Build the labelled corpus, report missing text, and compute upserts from the edit feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.constants import ARTICLE_KEY, FAKE, GENUINE
from newsieve.functions.decisions import is_positive
from newsieve.functions.text import TOKEN_PATTERN, concat_title_and_text

VERSIONED_SCHEMA = "label int, article_id bigint, combined string, event_id bigint, edited_at timestamp"


def label_classes(genuine_df: DataFrame, fake_df: DataFrame) -> DataFrame:
    """Union both classes, adding `label` and the `combined` text. No rows are dropped."""
    labelled = genuine_df.withColumn("label", F.lit(GENUINE)).unionByName(
        fake_df.withColumn("label", F.lit(FAKE))
    )
    return labelled.withColumn("combined", concat_title_and_text())


def filter_with_text(articles: DataFrame) -> DataFrame:
    """Keep articles with non-null `combined` text, which feature extraction requires."""
    return articles.where(F.col("combined").isNotNull())


def missing_text_reason() -> Column:
    """Return a reason code for a null title or body, or null if both are present."""
    no_title = F.col("title").isNull()
    no_text = F.col("text").isNull()
    return (
        F.when(no_title & no_text, "null_title_and_text")
        .when(no_title, "null_title")
        .when(no_text, "null_text")
    )


def articles_missing_text(articles: DataFrame) -> DataFrame:
    """Return articles with a null title or body, along with the `reason`."""
    reasons = articles.select(
        *ARTICLE_KEY, "title", "text", missing_text_reason().alias("reason")
    )
    return reasons.where(F.col("title").isNull() | F.col("text").isNull())


def count_missing_text(articles: DataFrame) -> DataFrame:
    """Count null titles and bodies, dropped and kept rows, and rows with no tokens, per label."""
    return articles.groupBy("label").agg(
        F.count("*").alias("n_articles"),
        F.count_if(F.col("title").isNull()).alias("n_null_title"),
        F.count_if(F.col("text").isNull()).alias("n_null_text"),
        F.count_if(F.col("combined").isNull()).alias("n_dropped"),
        F.count("combined").alias("n_kept"),
        F.count_if(~F.lower("combined").rlike(TOKEN_PATTERN)).alias("n_no_tokens"),
    )


def with_null_version(corpus: DataFrame) -> DataFrame:
    """Add null `event_id` and `edited_at` version columns, meaning no edit has been applied."""
    return corpus.selectExpr(
        "*", "bigint(null) as event_id", "timestamp(null) as edited_at"
    )


def version_struct(*payload: Column | str) -> Column:
    """Build a struct that orders article versions by `edited_at` (nulls first), then `event_id`."""
    return F.struct("edited_at", "event_id", *payload)


def corpus_changes(corpus: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each article's latest labelled version in `feed`, if new or newer than in `corpus`.

    Versions are aggregated map-side first, so a frequently edited article shuffles only one row
    per task. Only the ids and timestamps of previously applied edits are read from the corpus.
    """
    version = version_struct(
        is_positive().cast("int").alias("label"),
        concat_title_and_text().alias("combined"),
    )
    latest_df = (
        feed.where(F.col("label").isNotNull())
        .groupBy("article_id")
        .agg(F.max(version).alias("version"))
        .select("article_id", "version.*")
    )
    applied_df = corpus.where(F.col("event_id").isNotNull()).select(
        "article_id", version_struct().alias("applied")
    )
    return (
        latest_df.join(applied_df, "article_id", "left")
        .where(F.col("applied").isNull() | (version_struct() > F.col("applied")))
        .select(*corpus.columns)
    )
