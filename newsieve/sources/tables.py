"""Input table schemas and readers, and helpers for moving small tables to and from the driver."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ARTICLES_SCHEMA = (
    "article_id bigint, title string, text string, subject string, outlet string, "
    "published_at timestamp"
)

SCHEMAS = {
    "genuine_articles": _ARTICLES_SCHEMA,
    "fake_articles": _ARTICLES_SCHEMA,
    "csv_uploads": "file_id bigint, class_name string, uploaded_at timestamp, csv_text string",
    "class_exports": "chunk_id bigint, class_name string, file_name string, content string",
    "article_feed": (
        "event_id bigint, article_id bigint, title string, text string, outlet string, "
        "label int, edited_at timestamp, received_at timestamp"
    ),
    "encoder_vectors": "article_id bigint, embedding array<float>",
    "score_log": (
        "score_id bigint, run_id bigint, model string, split string, article_id bigint, "
        "label int, score double, logged_at timestamp"
    ),
    "batch_log": (
        "batch_id bigint, run_id bigint, model string, epoch int, split string, n_rows int, "
        "mean_loss double, n_correct int, logged_at timestamp"
    ),
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "term_weights": "term string, weight float",
    "word_pieces": "token_id bigint, piece string",
    "token_vectors": "token_id bigint, cnn_vector array<float>, rnn_vector array<float>",
    "layer_weights": "tensor string, dims array<int>, entries array<float>",
}


class SchemaError(ValueError):
    """Raised when an input table has a missing column or a column type mismatch."""


def table_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder within a data or model folder."""
    return f"{folder}/{table}.parquet"


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def validate_input_schema(
    spark: SparkSession, folder: str, table: str, columns: Sequence[str]
) -> None:
    """Raise `SchemaError` if any of `columns` is missing or differs from its declared type."""
    expected_types = dict(read_input(spark, folder, table).dtypes)
    actual_types = dict(spark.read.parquet(table_path(folder, table)).dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_types[column]}"
        for column in columns
        if actual_types.get(column) != expected_types[column]
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into up to `num_batches` batches of similar size by a non-null timestamp column."""
    return split_at_boundaries(
        df, arrival_col, compute_arrival_boundaries(df, arrival_col, num_batches)
    )


def compute_arrival_boundaries(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[float]:
    """Return the epoch seconds that split `df` into up to `num_batches` batches of similar size."""
    if num_batches == 1:
        return []
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = df.select(F.unix_seconds(arrival_col).alias("s")).approxQuantile(
        "s", probabilities, 0.01
    )
    return sorted(set(quantiles))


def split_at_boundaries(
    df: DataFrame, arrival_col: str, boundaries: Sequence[float]
) -> list[DataFrame]:
    """Split `df` at ascending `boundaries` (epoch seconds), each an inclusive upper bound."""
    # Compare the column directly so that predicate pushdown can skip files outside a batch's range.
    after_boundary = [
        F.col(arrival_col) > F.timestamp_seconds(F.lit(boundary))
        for boundary in boundaries
    ]
    intervals = pairwise([F.lit(True), *after_boundary, F.lit(False)])
    return [df.where(after_start & ~after_end) for after_start, after_end in intervals]


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a table whose size is bounded by a model's shape, raising if it exceeds `limit` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"{description} has more than {limit} rows")
    return table


def create_small_df(spark: SparkSession, schema: str, *columns) -> DataFrame:
    """Create a single-partition DataFrame from in-memory columns, such as model weights."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    table = (
        pa.table(list(columns), schema=arrow_schema)
        if columns
        else arrow_schema.empty_table()
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)
