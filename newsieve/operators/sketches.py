"""Compute corpus statistics from sketches, for when exact counts would need a large shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsieve.constants import CLASS_LABELS, COUNT_VECTOR_SIZE
from newsieve.functions.text import tokenize, with_next_tokens

# With this many tracked terms, the error in any count is below 1/20,000 of all occurrences.
MAX_TRACKED_TERMS = 20_000

# HyperLogLog with 2**14 registers has a standard error of 0.8 percent.
REGISTER_BITS = 14

LENGTH_PERCENTILES = (25, 50, 75, 90, 95, 99)

# Pre-aggregate sketches into this many shards so that no task merges one from every input partition.
MERGE_SHARDS = 512


def estimate_top_terms(
    articles_df: DataFrame,
    size: int = COUNT_VECTOR_SIZE,
    tracked: int = MAX_TRACKED_TERMS,
) -> DataFrame:
    """Return the `size` most frequent terms per label, with estimated counts.

    Each task keeps a Misra-Gries sketch of `tracked` terms per label, and sketches are merged by
    summing counts (Agarwal et al., 2012). Terms whose count drops to zero stay in the sketch, so the
    result has as many terms as possible even when term frequencies are nearly uniform.
    """

    def compact_sketch(counts: pa.Table) -> pa.Table:
        counts = (
            counts.group_by("term")
            .aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
        )
        if len(counts) <= tracked:
            return counts
        counts = counts.sort_by([("n", "descending"), ("term", "ascending")])
        top_terms = counts[:tracked]
        max_evicted_count = counts["n"][tracked]
        return pa.table(
            {
                "term": top_terms["term"],
                "n": pc.subtract(top_terms["n"], max_evicted_count),
            }
        )

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = {}
        for batch in batches:
            for label in batch["label"].unique():
                tokens = (
                    batch["tokens"].filter(pc.equal(batch["label"], label)).flatten()
                )
                counts = pa.table(tokens.value_counts().flatten(), ["term", "n"])
                sketch = sketches.get(label, counts[:0])
                sketches[label] = compact_sketch(pa.concat_tables([sketch, counts]))
        for label, counts in sketches.items():
            yield from counts.append_column(
                "label", pa.repeat(label, len(counts))
            ).to_batches()

    tokens_df = articles_df.select("label", tokenize().alias("tokens"))
    sketches_df = tokens_df.mapInArrow(
        build_sketches, "term string, n bigint, label int"
    )
    merged_df = sketches_df.groupBy("label", "term").agg(F.sum("n").alias("n_estimate"))
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("n_estimate"), "term")
    )
    return (
        merged_df.withColumn("place", rank).where(F.col("place") <= size).drop("place")
    )


def estimate_distinct_terms(articles_df: DataFrame) -> DataFrame:
    """Count tokens exactly and estimate distinct terms and trigrams, per class and overall."""
    ngrams_df = articles_df.withColumn("tokens", tokenize()).select(
        "label", _lane(), F.inline(with_next_tokens("tokens"))
    )
    trigram_hash = F.when(
        F.col("third").isNotNull(), F.xxhash64("first", "second", "third")
    )
    sketches_df = ngrams_df.groupBy("label", "lane").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64("first"), REGISTER_BITS).alias("terms"),
        F.hll_sketch_agg(trigram_hash, REGISTER_BITS).alias("trigrams"),
    )

    def aggregate_scope(scope: str, labels: Sequence[int]) -> Column:
        def when_in_scope(column: str) -> Column:
            return F.when(F.col("label").isin(*labels), F.col(column))

        return F.struct(
            F.lit(scope).alias("scope"),
            F.coalesce(F.sum(when_in_scope("n")), F.lit(0)).alias("n_tokens"),
            F.hll_sketch_estimate(F.hll_union_agg(when_in_scope("terms"))).alias(
                "n_terms"
            ),
            F.hll_sketch_estimate(F.hll_union_agg(when_in_scope("trigrams"))).alias(
                "n_trigrams"
            ),
        )

    scope_aggs = [
        aggregate_scope(name, [label]) for name, label in CLASS_LABELS.items()
    ]
    scope_aggs.append(aggregate_scope("all", list(CLASS_LABELS.values())))
    return sketches_df.agg(F.array(*scope_aggs).alias("scopes")).select(
        F.inline("scopes")
    )


def length_quantiles(
    articles_df: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTILES
) -> DataFrame:
    """Compute the given percentiles of article length, in tokens, for each label.

    There are few distinct lengths, so a histogram is smaller than per-task quantile sketches would
    be, and it gives exact results.
    """
    histogram_df = articles_df.groupBy(
        "label", F.size(tokenize()).alias("length")
    ).count()
    label_window = Window.partitionBy("label")
    cumulative_df = histogram_df.withColumns(
        {
            "rank": F.sum("count").over(label_window.orderBy("length")),
            "n_articles": F.sum("count").over(label_window),
        }
    )
    return (
        cumulative_df.withColumn("percent", F.explode(F.lit(list(percentiles))))
        .where("100 * rank >= percent * n_articles")
        .groupBy("label", "percent", "n_articles")
        .agg(F.min("length").cast("bigint").alias("n_tokens"))
    )


def _lane() -> Column:
    return (F.spark_partition_id() % MERGE_SHARDS).alias("lane")
