"""Streaming jobs that apply the saved models to the article feed.

Article versions are scored map-side, before any shuffle. State and shuffles then hold a few numeric
columns instead of text, and a frequently edited article doesn't cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import COUNT_VECTOR_SIZE
from newsieve.functions.decisions import is_positive, is_predicted_positive
from newsieve.functions.text import concat_title_and_text
from newsieve.models.neural import SequenceModel
from newsieve.models.word_count import WordCountModel
from newsieve.networks.convolutional import Convolutional
from newsieve.operators.comparisons import outlet_or_unknown
from newsieve.operators.corpus import (
    missing_text_reason,
    version_struct,
    filter_with_text,
)
from newsieve.operators.terms import get_top_terms, count_occurrences
from newsieve.session import cached
from newsieve.sources.files import resolve_output_dir
from newsieve.sources.store import AppendTable, UpsertTable
from newsieve.streaming.copies import deduplicate_by_id
from newsieve.streaming.runner import FEED_SOURCE, StreamJob

SCORES_SCHEMA = "event_id bigint, article_id bigint, score double, predicted int"
QUARANTINE_SCHEMA = "event_id bigint, article_id bigint, reason string"
VERDICTS_SCHEMA = (
    "article_id bigint, event_id bigint, n_versions bigint, score double, predicted int"
)
DAILY_SCHEMA = "day date, outlet string, n bigint, n_flagged bigint, mean_score double"
OUTCOMES_SCHEMA = (
    "article_id bigint, scored_event_id bigint, label_event_id bigint, predicted int, label int, "
    "outcome string"
)
TERMS_SCHEMA = "term string, n bigint"

_SECONDS_PER_DAY = 86_400


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each article version with the word-count model and append it to `scores` exactly once.

    Versions missing a title or body are written to `quarantine` with the reason.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model = WordCountModel.load(spark, model_dir or data_dir)
    scores_table = AppendTable(spark, f"{out_dir}/scores", SCORES_SCHEMA)
    quarantine_table = AppendTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)

    def score_versions(feed: DataFrame) -> DataFrame:
        return _deduplicate_and_score(
            feed, model, "article_id", missing_text_reason().alias("reason")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scores_table.append(batch_df.where(F.col("reason").isNull()), batch_id)
            quarantine_table.append(
                batch_df.where(F.col("reason").isNotNull()), batch_id
            )

    StreamJob(FEED_SOURCE, score_versions, write_batch).run(
        spark, data_dir, out_dir, inbox
    )
    return scores_table.read()


def stream_latest_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert the convolutional model's prediction for each article's latest version into `verdicts`.

    A late-arriving older version increments `n_versions` but never replaces a newer prediction.
    The score is null if the latest version is missing a title or body.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model = SequenceModel.load(spark, model_dir or data_dir, Convolutional())
    verdicts_table = UpsertTable(
        spark, f"{out_dir}/verdicts", VERDICTS_SCHEMA, ["article_id"]
    )

    def get_latest_verdicts(feed: DataFrame) -> DataFrame:
        by_article = _deduplicate_and_score(
            feed, model, "article_id", "edited_at"
        ).groupBy("article_id")
        return by_article.agg(
            F.count("*").alias("n_versions"),
            F.max(version_struct("score", "predicted")).alias("newest"),
        ).select("article_id", "n_versions", "newest.*")

    StreamJob(FEED_SOURCE, get_latest_verdicts, verdicts_table.upsert).run(
        spark, data_dir, out_dir, inbox
    )
    return verdicts_table.read()


def stream_daily_flags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain counts of versions flagged as fake per UTC edit date and outlet in `daily_flags`.

    A late-arriving version updates the row for the date on which it was edited.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model = WordCountModel.load(spark, model_dir or data_dir)
    daily_table = UpsertTable(
        spark, f"{out_dir}/daily_flags", DAILY_SCHEMA, ["day", "outlet"]
    )

    def count_flags(feed: DataFrame) -> DataFrame:
        valid_df = feed.dropna(subset=["title", "text", "edited_at"])
        scored_df = _deduplicate_and_score(
            valid_df, model, _to_utc_date("edited_at"), outlet_or_unknown()
        )
        return scored_df.groupBy("day", "outlet").agg(
            F.count("*").alias("n"),
            F.count_if(~is_predicted_positive()).alias("n_flagged"),
            F.avg("score").alias("mean_score"),
        )

    StreamJob(FEED_SOURCE, count_flags, daily_table.upsert).run(
        spark, data_dir, out_dir, inbox
    )
    return daily_table.read()


def stream_verdict_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the prediction for each article's first complete version with its latest label.

    The label may arrive at any time before or after that version; `outcomes` has a row once both
    are known. Duplicates don't affect the min and max aggregates, so no deduplication is needed.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model = WordCountModel.load(spark, model_dir or data_dir)
    outcomes_table = UpsertTable(
        spark, f"{out_dir}/outcomes", OUTCOMES_SCHEMA, ["article_id"]
    )

    def compute_outcomes(feed: DataFrame) -> DataFrame:
        scored_df = model.score(feed.withColumn("combined", concat_title_and_text()))
        prediction_struct = F.when(
            F.col("predicted").isNotNull(), version_struct("predicted")
        )
        label_struct = F.when(F.col("label").isNotNull(), version_struct("label"))
        articles_df = scored_df.groupBy("article_id").agg(
            F.min(prediction_struct).alias("verdict"),
            F.max(label_struct).alias("review"),
        )
        matched_df = articles_df.dropna(subset=["verdict", "review"]).select(
            "article_id",
            F.col("verdict.event_id").alias("scored_event_id"),
            F.col("review.event_id").alias("label_event_id"),
            "verdict.predicted",
            is_positive("review.label").cast("int").alias("label"),
        )
        correctness_code = F.when(F.col("predicted") == F.col("label"), "t").otherwise(
            "f"
        )
        prediction_code = F.when(F.col("predicted") == 1, "p").otherwise("n")
        return matched_df.withColumn(
            "outcome", F.concat(correctness_code, prediction_code)
        )

    StreamJob(FEED_SOURCE, compute_outcomes, outcomes_table.upsert).run(
        spark, data_dir, out_dir, inbox
    )
    return outcomes_table.read()


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain `term_counts` and return the top 100 terms, flagging those in the saved model."""
    out_dir = resolve_output_dir(spark, out_dir)
    model = WordCountModel.load(spark, model_dir or data_dir)
    counts_table = UpsertTable(spark, f"{out_dir}/term_counts", TERMS_SCHEMA, ["term"])

    def count_terms(feed: DataFrame) -> DataFrame:
        versions_df = filter_with_text(
            feed.select("event_id", concat_title_and_text().alias("combined"))
        )
        return count_occurrences(deduplicate_by_id(versions_df, "event_id"))

    StreamJob(FEED_SOURCE, count_terms, counts_table.upsert).run(
        spark, data_dir, out_dir, inbox
    )
    top_terms_df = get_top_terms(counts_table.read(), COUNT_VECTOR_SIZE)
    return top_terms_df.withColumn("in_saved_model", F.col("term").isin(*model.terms))


def _deduplicate_and_score(
    feed: DataFrame, model: WordCountModel | SequenceModel, *extra_cols: Column | str
) -> DataFrame:
    """Score the feed and return one row per `event_id` with `extra_cols`, `score` and `predicted`."""
    scored_df = model.score(feed.withColumn("combined", concat_title_and_text()))
    return deduplicate_by_id(
        scored_df.select("event_id", *extra_cols, "score", "predicted"), "event_id"
    )


def _to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int")).alias("day")
