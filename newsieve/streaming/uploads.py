"""Streaming ingestion of raw CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsieve.operators import csv_records
from newsieve.operators.csv_blocks import CsvLimits
from newsieve.operators.upload_files import parse_listed_files
from newsieve.session import cached
from newsieve.sources.files import resolve_output_dir
from newsieve.sources.store import AppendTable
from newsieve.streaming.runner import UPLOADS_SOURCE, StreamJob


def stream_prepare_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    limits: CsvLimits = CsvLimits(),
) -> DataFrame:
    """Label and combine each incoming CSV file and append it to `records` exactly once.

    Files arrive in the inbox as ``<class>/<file id>.csv``. Rejected files and records are appended
    to `quarantine`. Files are deduplicated by class and id: a redelivered file is skipped without
    being opened, while the same content under a new id is kept. Files may be of any size, as they
    are read in byte ranges.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    records_table = AppendTable(
        spark, f"{out_dir}/records", csv_records.LABELLED_SCHEMA
    )
    quarantine_table = AppendTable(
        spark, f"{out_dir}/quarantine", csv_records.QUARANTINE_SCHEMA
    )

    def deduplicate_files(listing_df: DataFrame) -> DataFrame:
        return listing_df.dropDuplicates(["class_name", "file_id"])

    def write_batch(listing_df: DataFrame, batch_number: int) -> None:
        with cached(listing_df), cached(
            parse_listed_files(listing_df, limits)
        ) as parsed_df:
            records_table.append(csv_records.labelled_records(parsed_df), batch_number)
            quarantine_table.append(csv_records.quarantined(parsed_df), batch_number)

    StreamJob(UPLOADS_SOURCE, deduplicate_files, write_batch).run(
        spark, data_dir, out_dir, inbox
    )
    return records_table.read().drop("record_number")
