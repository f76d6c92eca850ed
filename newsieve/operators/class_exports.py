"""Parse records from per-class CSV exports, which have no ids, into articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.constants import CLASS_LABELS
from newsieve.functions.csv_grammar import (
    has_unclosed_quote,
    split_fields,
    unless_missing,
    strip_carriage_return,
)
from newsieve.operators.csv_records import TOO_LONG, TOO_WIDE, TORN, WRONG_HEADER
from newsieve.sources.files import stored

UNKNOWN_CLASS = "unknown_class"
REPEATED_HEADER = "repeated_header"

LINEAGE_COLUMNS = ("class_name", "file_name", "record_number")

_REQUIRED_COLUMNS = ("title", "text")
_BYTE_ORDER_MARK = "\ufeff"


def validate_records(records: DataFrame) -> DataFrame:
    """Return valid articles and rejected rows, each with its lineage columns and `part`.

    Valid rows have `article_id`, `title` and `text`. The id is a hash of the lineage columns, so it
    is deterministic and unaffected by adding or removing other files. Rejected rows have a `reason`
    and their `raw` text. Concatenating `raw` by record number and part reconstructs a rejected
    record without its line terminator, or a rejected file in full. Empty lines in accepted files
    are dropped.
    """
    record = F.col("record")
    fields = F.col("fields")
    too_long = F.col("too_long")
    file_rejected = F.col("refusal").isNotNull()
    record_number = F.col("record_number")
    line_feed = F.when((record_number > 0) & (F.col("part") == 0), "\n").otherwise("")
    text = (
        F.when(file_rejected, F.concat(line_feed, record))
        .when(too_long, record)
        .otherwise(strip_carriage_return(record))
    )
    # Materialize the small header table so Spark can pick a broadcast or shuffle join by its size.
    df = records.join(stored(_parse_headers(records)), "file")
    df = df.withColumns({"untrimmed": record, "record": text})
    df = df.where(file_rejected | too_long | ((record_number > 0) & (record != "")))
    df = df.withColumn(
        "fields", F.when(~file_rejected & ~too_long, split_fields(record))
    )

    matches_header = F.xxhash64(fields) == F.col("names_hash")
    reason = (
        F.when(file_rejected, F.col("refusal"))
        .when(too_long, TOO_LONG)
        .when(has_unclosed_quote(record), TORN)
        .when(F.size(fields) > F.col("n_names"), TOO_WIDE)
        .when(
            matches_header | (F.xxhash64(record) == F.col("marked_hash")),
            REPEATED_HEADER,
        )
    )
    is_valid = F.col("reason").isNull()
    values = {
        name: unless_missing(F.get(fields, F.col(f"{name}_at")))
        for name in _REQUIRED_COLUMNS
    }
    return df.select("*", "file.*", reason.alias("reason")).select(
        *LINEAGE_COLUMNS,
        "part",
        F.xxhash64(*LINEAGE_COLUMNS).alias("article_id"),
        *(F.when(is_valid, value).alias(name) for name, value in values.items()),
        "reason",
        F.when(F.col("reason") == TORN, F.col("untrimmed"))
        .when(~is_valid, record)
        .alias("raw"),
    )


def _parse_headers(records: DataFrame) -> DataFrame:
    """Return fixed-size header metadata per file, with any rejection reason in `refusal`."""
    headers_df = records.where((F.col("record_number") == 0) & (F.col("part") == 0))
    line = F.when(~F.col("too_long"), strip_carriage_return(F.col("record")))
    header, names = F.col("header"), F.col("names")
    headers_df = headers_df.withColumn(
        "header", F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")
    )

    def column_index(name: str) -> Column:
        return (F.array_position(names, name) - 1).cast("int")

    rejection_reason = (
        F.when(~F.col("file.class_name").isin(*CLASS_LABELS), UNKNOWN_CLASS)
        .when(F.col("too_long"), TOO_LONG)
        .when(
            (F.least(*map(column_index, _REQUIRED_COLUMNS)) < 0)
            | has_unclosed_quote(header),
            WRONG_HEADER,
        )
    )
    return headers_df.withColumn("names", split_fields(header)).select(
        "file",
        rejection_reason.alias("refusal"),
        F.size(names).alias("n_names"),
        *(column_index(name).alias(f"{name}_at") for name in _REQUIRED_COLUMNS),
        F.xxhash64(names).alias("names_hash"),
        F.xxhash64(F.concat(F.lit(_BYTE_ORDER_MARK), header)).alias("marked_hash"),
    )
