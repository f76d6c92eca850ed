"""Input readers shared by most jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import ARTICLE_KEY, TRAIN, UNUSED
from newsieve.models.saved import ModelError
from newsieve.models.training_split import TrainingSplit
from newsieve.operators.corpus import VERSIONED_SCHEMA, label_classes, filter_with_text
from newsieve.operators.splits import SplitSizes, with_split
from newsieve.session import spread
from newsieve.sources import buckets, files, processed_corpus
from newsieve.sources.store import UpsertTable, read_table, list_versions
from newsieve.sources.tables import read_input, table_path

CLASS_TABLES = ("genuine_articles", "fake_articles")
CORPUS_SCHEMA = "article_id bigint, combined string, label int"


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both class tables, adding the `label` and `combined` columns."""
    return label_classes(
        *(read_input(spark, data_dir, table) for table in CLASS_TABLES)
    )


def merged_corpus(spark: SparkSession, directory: str) -> UpsertTable:
    """Return the upsert table that `merge_feed_into_corpus` maintains in its output directory."""
    return UpsertTable(
        spark, f"{directory}/merged_corpus", VERSIONED_SCHEMA, ["article_id"]
    )


def read_corpus(
    spark: SparkSession, data_dir: str, sizes: SplitSizes | None = None
) -> DataFrame:
    """Read the `label`, `article_id` and `combined` columns of every article.

    `data_dir` contains the two class tables, or is the output directory of a job that wrote
    `processed`, `merged_corpus` or `corpus`. A processed corpus may contain duplicate ids and has
    a `position` column. If `sizes` is given, positions beyond those splits are not read.
    """
    columns = [*ARTICLE_KEY, "combined"]
    if processed_dir := _find_processed_dir(spark, data_dir):
        read_kwargs = {} if sizes is None else {"last": sum(sizes)}
        return processed_corpus.read_processed(
            spark, processed_dir, **read_kwargs
        ).select(*columns, "position")
    if not files.exists(spark, table_path(data_dir, CLASS_TABLES[0])):
        if (merged := merged_corpus(spark, data_dir)).exists():
            return merged.read().select(*columns)
        if list_versions(spark, f"{data_dir}/corpus"):
            return read_table(spark, f"{data_dir}/corpus", CORPUS_SCHEMA).select(
                *columns
            )
    return read_articles(spark, data_dir).select(*columns)


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles that have text, partitioned for per-row processing."""
    return spread(filter_with_text(read_corpus(spark, data_dir)), "article_id")


def read_split(
    spark: SparkSession, data_dir: str, sizes: SplitSizes | None = None
) -> DataFrame:
    """Read the train, dev and test articles with their `split`, including those without text.

    For a processed corpus, only the positions in these splits are read, and the result is
    checkpointed so that reusing it does not parse the files again.
    """
    if processed_dir := _find_processed_dir(spark, data_dir):
        sizes = sizes or SplitSizes.proportional(
            processed_corpus.count_articles_by_label(spark, processed_dir)
        )
        selected = processed_corpus.read_processed(
            spark, processed_dir, last=sum(sizes)
        )
        return files.checkpoint(with_split(selected, sizes))
    articles = with_split(read_corpus(spark, data_dir), sizes)
    return spread(articles.where(F.col("split") != UNUSED), "article_id")


def read_training_split(
    spark: SparkSession,
    data_dir: str,
    model_dirs: Collection[str],
    sizes: SplitSizes | None = None,
) -> DataFrame:
    """Reproduce the `read_split` result these models were trained on, or raise `ModelError`.

    `sizes` is the fallback for externally trained models, which have no training split metadata.
    """
    training_splits = {TrainingSplit.load(spark, model_dir) for model_dir in model_dirs}
    if len(training_splits) > 1:
        raise ModelError("the models were trained on different splits")
    (split,) = training_splits
    if split is None:
        return read_split(spark, data_dir, sizes)
    if sizes not in (None, split.sizes):
        raise ModelError(f"the model was trained with {split.sizes}")
    articles = read_split(spark, data_dir, split.sizes)
    if TrainingSplit.of(articles, split.sizes) != split:
        raise ModelError(f"the model's training split can't be rebuilt from {data_dir}")
    return articles


def train_texts(articles: DataFrame) -> DataFrame:
    """Filter to train articles with text, the only rows a vocabulary or model may be fitted on."""
    return filter_with_text(articles).where(F.col("split") == TRAIN)


def read_vectors(
    spark: SparkSession, data_dir: str, vectors_dir: str | None = None
) -> DataFrame:
    """Read encoder vectors from the plain or bucketed table at `vectors_dir`, else `data_dir`."""
    if vectors_dir is None:
        return read_input(spark, data_dir, "encoder_vectors")
    if buckets.bucket_count(spark, vectors_dir):
        return buckets.read_bucketed(spark, vectors_dir)
    return read_table(spark, vectors_dir)


def _find_processed_dir(spark: SparkSession, data_dir: str) -> str | None:
    """Return the latest processed corpus path, or None if there is none or class tables exist."""
    if files.exists(spark, table_path(data_dir, CLASS_TABLES[0])):
        return None
    versions = list_versions(spark, f"{data_dir}/processed")
    return versions[max(versions)] if versions else None
