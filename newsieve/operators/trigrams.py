"""Word trigrams per article and their document frequency in the train split."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsieve.constants import ARTICLE_KEY, TRAIN
from newsieve.functions.text import distinct_trigrams, tokenize
from newsieve.session import get_shuffle_partitions
from newsieve.sources.files import checkpoint

# Sample about this many articles to detect frequent trigrams and estimate the total trigram count.
PROBED_ARTICLES = 2_048
COMMON_TRIGRAMS = 4_096

# Target number of trigrams per task, small enough to sort in memory.
TRIGRAMS_PER_TASK = 2**20


def get_known_trigrams(articles: DataFrame) -> DataFrame:
    """Return each article's distinct trigrams that occur in train, with `n_train_articles`.

    Trigrams are shuffled once and counted with a window function. Boilerplate phrases can occur in
    a large share of articles and cause skew, so these hot keys are pre-aggregated and salted by
    article id. They are detected from a sample, which affects load balancing but not the results.
    """
    stride = max(articles.count() // PROBED_ARTICLES, 1)
    sample_df = checkpoint(
        _explode_distinct_trigrams(
            articles.where(F.xxhash64(*ARTICLE_KEY) % stride == 0)
        )
    )
    n_tasks = math.ceil(stride * sample_df.count() / TRIGRAMS_PER_TASK)
    sample_counts = (
        sample_df.groupBy("trigram").count().sort(F.desc("count"), "trigram")
    )

    trigrams = _explode_distinct_trigrams(articles)
    train_count = F.count_if(F.col("split") == TRAIN)
    hot_trigrams = trigrams.join(
        F.broadcast(sample_counts.limit(COMMON_TRIGRAMS)), "trigram", "semi"
    )
    hot_counts = checkpoint(
        hot_trigrams.groupBy("trigram").agg(train_count.alias("counted"))
    )
    salted_df = (
        trigrams.join(F.broadcast(hot_counts), "trigram", "left")
        .withColumn("salt", F.when(F.col("counted").isNotNull(), F.col("article_id")))
        .repartition(
            max(n_tasks, get_shuffle_partitions(articles.sparkSession)),
            "trigram",
            "salt",
        )
    )
    n_train = F.coalesce(
        "counted", train_count.over(Window.partitionBy("trigram", "salt"))
    )
    counted_df = salted_df.select(
        *ARTICLE_KEY, "trigram", "split", n_train.alias("n_train_articles")
    )
    return counted_df.where(F.col("n_train_articles") > 0)


def _explode_distinct_trigrams(articles: DataFrame) -> DataFrame:
    trigram = F.explode(distinct_trigrams("tokens")).alias("trigram")
    return articles.withColumn("tokens", tokenize()).select(
        *ARTICLE_KEY, trigram, "split"
    )
