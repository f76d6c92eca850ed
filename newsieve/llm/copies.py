"""Helpers that prevent partition skew caused by large groups of duplicate rows.

Operators partition rows by a hash of id and content, so rows that match on both end up in the same
task. Because such rows are interchangeable, they are aggregated to a count before the shuffle and
then expanded again, either with a copy number or up to a limit. Results are deterministic across
task retries. Rows with a unique id aren't shuffled, and identifying them reads only the id column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.llm.staging import staged
from newsieve.session import get_shuffle_partitions

_COPIES_PER_TASK = 2**14


def split_by_id_uniqueness(
    df: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique id and rows with a duplicate id. Null ids compare as equal."""
    id_counts_df = df.groupBy(F.col(id_column).alias("shared_id")).count()
    duplicate_ids_df = id_counts_df.where(F.col("count") > 1).select("shared_id")
    if duplicate_ids_df.isEmpty():
        return df, df.where(F.lit(False))
    # Joining against a materialized table lets Spark split partitions skewed by a hot id.
    duplicate_ids_df = staged(duplicate_ids_df)
    same_id = F.col(id_column).eqNullSafe(F.col("shared_id"))
    return df.join(duplicate_ids_df, same_id, "left_anti"), df.join(
        duplicate_ids_df, same_id, "left_semi"
    )


def number_duplicates(
    df: DataFrame, id_column: str, batch_size: int = _COPIES_PER_TASK
) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of identical rows.

    Large groups are expanded across multiple tasks, in batches of `batch_size` rows.
    """
    unique_df, counts_df = _count_duplicates(df, id_column)
    first_copy = F.col("first_copy")
    last_copy = F.col("n_copies") - 1
    batches_df = counts_df.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), last_copy, F.lit(batch_size)))
    )
    repartitioned_df = batches_df.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns, "first_copy"
    )
    copy_index = F.explode(
        F.sequence(first_copy, F.least(first_copy + batch_size - 1, last_copy))
    ).alias("copy")
    numbered_unique_df = unique_df.withColumn("copy", F.lit(0).cast("long"))
    return numbered_unique_df.union(repartitioned_df.select(*df.columns, copy_index))


def limit_duplicates(df: DataFrame, id_column: str, max_copies: int) -> DataFrame:
    """Keep at most `max_copies` occurrences of each distinct row."""
    unique_df, counts_df = _count_duplicates(df, id_column)
    copy_index = F.explode(F.sequence(F.lit(1), F.least("n_copies", F.lit(max_copies))))
    return unique_df.union(
        counts_df.withColumn("n_copies", copy_index).drop("n_copies")
    )


def _count_duplicates(df: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    unique_df, non_unique_df = split_by_id_uniqueness(df, id_column)
    return unique_df, non_unique_df.groupBy(*df.columns).agg(
        F.count("*").alias("n_copies")
    )
