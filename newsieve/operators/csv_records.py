"""Parse uploaded CSV files (one per row) into typed records, with a reason for each rejection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.constants import CLASS_LABELS
from newsieve.functions import csv_grammar
from newsieve.functions.text import concat_title_and_text

# Expected file schema: the header must list exactly these fields, in this order.
FIELDS = {
    "article_id": "bigint",
    "title": "string",
    "text": "string",
    "subject": "string",
}
HEADER_LINE = ",".join(FIELDS)

# Line statuses. A file's first line is its header, valid or not; all other lines are records.
HEADER, WRONG_HEADER = "header", "wrong_header"
TOO_WIDE = "too_wide"
BAD_ID = "bad_id"
MISSING_TEXT = "missing_text"
USABLE = "usable"
RECORD_STATUSES = (TOO_WIDE, BAD_ID, MISSING_TEXT, USABLE)
TORN, TOO_LONG = "torn", "too_long"
REJECTION_REASONS = (WRONG_HEADER, TOO_LONG, TORN, TOO_WIDE, BAD_ID)

LABELLED_SCHEMA = "file_id bigint, label int, article_id bigint, combined string, record_number bigint"
QUARANTINE_SCHEMA = (
    "file_id bigint, class_name string, record_number bigint, part bigint, reason string, "
    "raw string"
)

_HEADER_PATTERN = rf"\A{HEADER_LINE}(?:\r?\n|\z)"
_ID_PATTERN = r"\A[0-9]{1,18}\z"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into a header row and, if the header is valid, one row per record.

    Replaces `csv_text` with `record_number`, `part`, the typed fields, a `status`, and the `raw`
    text of rejected rows. Empty lines consume a record number but produce no row. A malformed file
    does not affect the other files.
    """
    text = F.col("csv_text")
    records = F.when(F.col("accepted"), csv_grammar.split_records(text)).otherwise(
        F.array(text)
    )
    exploded_df = files.withColumn("accepted", has_header("csv_text")).select(
        "*", F.posexplode(records).alias("record_number", "record")
    )
    record_metadata = {
        "record_number": F.col("record_number").cast("bigint"),
        "part": F.lit(0).cast("bigint"),
        "too_long": F.lit(False),
    }
    return validate_records(exploded_df.withColumns(record_metadata).drop("csv_text"))


def has_header(text: str) -> Column:
    """Return whether the text column starts with the expected header line."""
    return F.col(text).rlike(_HEADER_PATTERN)


def validate_records(records_df: DataFrame) -> DataFrame:
    """Parse and validate already split records, as the second stage of `parse_files`.

    The input must have `record_number`, `accepted`, `record` and `too_long` columns.
    """
    raw = F.col("raw")
    fields = F.col("fields")
    accepted = F.col("accepted")
    is_parsable = accepted & ~F.col("too_long")
    record = F.col("record")
    trimmed = F.when(is_parsable, csv_grammar.strip_carriage_return(record)).otherwise(
        record
    )
    parsed_fields = F.transform(
        csv_grammar.split_fields(raw), csv_grammar.unless_missing
    )
    lines_df = (
        records_df.withColumn("raw", trimmed)
        .where(~is_parsable | (raw != ""))
        .withColumn("fields", F.when(is_parsable, parsed_fields))
    )

    values = {name: F.get(fields, index) for index, name in enumerate(FIELDS)}
    status = (
        F.when(~accepted, WRONG_HEADER)
        .when(F.col("record_number") == 0, HEADER)
        .when(F.col("too_long"), TOO_LONG)
        .when(csv_grammar.has_unclosed_quote(raw), TORN)
        .when(F.size(fields) > len(FIELDS), TOO_WIDE)
        .when(
            values["article_id"].isNull() | ~values["article_id"].rlike(_ID_PATTERN),
            BAD_ID,
        )
        .when(values["title"].isNull() | values["text"].isNull(), MISSING_TEXT)
        .otherwise(USABLE)
    )
    typed_cols = {name: values[name].try_cast(dtype) for name, dtype in FIELDS.items()}
    validated_df = lines_df.withColumns({**typed_cols, "status": status}).drop(
        "accepted", "too_long", "fields"
    )
    # A record with an unclosed quote has no line terminator, so a trailing carriage return is data.
    rejected_text = F.when(F.col("status") == TORN, record).when(
        F.col("status").isin(*REJECTION_REASONS), raw
    )
    return validated_df.withColumn("raw", rejected_text).drop("record")


def filter_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return valid records of accepted files, including duplicates and those with missing text."""
    return lines_df.where(F.col("status").isin(MISSING_TEXT, USABLE)).drop(
        "raw", "status"
    )


def labelled_records(lines_df: DataFrame) -> DataFrame:
    """Return valid records of the two known classes, adding `label` and the `combined` text."""
    label_map = F.create_map(
        *(F.lit(item) for pair in CLASS_LABELS.items() for item in pair)
    )
    valid_df = filter_valid_records(lines_df).where(
        F.col("class_name").isin(*CLASS_LABELS)
    )
    return valid_df.withColumns(
        {"label": label_map[F.col("class_name")], "combined": concat_title_and_text()}
    )


def quarantined(lines_df: DataFrame) -> DataFrame:
    """Return rejected files and records with their reason and full raw text, one row per `part`."""
    rejected_df = lines_df.where(F.col("status").isin(*REJECTION_REASONS))
    metadata_cols = rejected_df.drop(*FIELDS, "status", "raw").columns
    return rejected_df.select(*metadata_cols, F.col("status").alias("reason"), "raw")


def count_records_by_status(lines_df: DataFrame) -> DataFrame:
    """Count each file's records by status and report whether the file was accepted."""
    status = F.col("status")
    return lines_df.groupBy("file_id").agg(
        F.bool_or(status == HEADER).alias("accepted"),
        F.count_if(status.isin(*RECORD_STATUSES)).alias("n_records"),
        *(F.count_if(status == name).alias(f"n_{name}") for name in RECORD_STATUSES),
    )
