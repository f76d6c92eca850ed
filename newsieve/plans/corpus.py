"""Jobs that build and maintain the labelled corpus."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsieve.operators import corpus
from newsieve.plans.inputs import merged_corpus, read_articles, read_corpus
from newsieve.sources.files import resolve_output_dir
from newsieve.sources.store import replace_table
from newsieve.sources.tables import split_by_arrival_time, read_input


def labelled_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label both classes, concatenate title and body, and write `corpus` partitioned by label.

    Rows are not deduplicated. Articles missing a title or body are kept with null text.
    """
    table_dir = f"{resolve_output_dir(spark, out_dir)}/corpus"
    return replace_table(
        read_corpus(spark, data_dir), table_dir, partition_by=["label"]
    )


def missing_text_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count articles missing a title or body per class, and write them to `quarantine`."""
    articles = read_articles(spark, data_dir)
    quarantine_dir = f"{resolve_output_dir(spark, out_dir)}/quarantine"
    replace_table(corpus.articles_missing_text(articles), quarantine_dir)
    return corpus.count_missing_text(articles)


def merge_feed_into_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, instalments: int = 2
) -> DataFrame:
    """Upsert the feed's reviewed articles, edits and label corrections into `merged_corpus`.

    The table is initialised from the class tables if it does not exist. An article's latest
    reviewed version, identified by `event_id`, replaces its rows in either class. Only changed
    articles are written, so a batch never rewrites the whole corpus. Merges can run concurrently.
    """
    table = merged_corpus(spark, resolve_output_dir(spark, out_dir))
    if not table.exists():
        table.create(corpus.with_null_version(read_corpus(spark, data_dir)))
    feed = read_input(spark, data_dir, "article_feed")
    for batch in split_by_arrival_time(feed, "received_at", instalments):
        table.merge(partial(corpus.corpus_changes, feed=batch))
    return table.read().drop("edited_at")
