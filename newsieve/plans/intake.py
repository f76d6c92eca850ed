"""Ingestion jobs for raw CSV files.

Rejected input is written to the job's `quarantine` table with its full text. Text too large for
one row is split across several; concatenate them by `record_number` and `part` to reconstruct it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import CLASS_LABELS
from newsieve.functions.shuffling import shuffle_key
from newsieve.operators import class_exports, csv_blocks, csv_records
from newsieve.operators.corpus import label_classes
from newsieve.operators.csv_blocks import Blocks, CsvLimits
from newsieve.operators.ranking import with_sorted_position
from newsieve.operators.upload_files import parse_listed_files
from newsieve.plans.inputs import CLASS_TABLES, read_corpus
from newsieve.session import spread
from newsieve.sources import csv_files
from newsieve.sources.byte_ranges import get_task_count
from newsieve.sources.files import checkpoint, exists, resolve_output_dir
from newsieve.sources.processed_corpus import read_processed, write_processed
from newsieve.sources.store import (
    AppendTable,
    get_latest_version_path,
    new_version,
    replace_table,
)
from newsieve.sources.tables import read_input, table_path


def read_class_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded CSV files into typed rows and write them to `records`.

    Handles quoted line breaks, doubled quotes and null markers. Files with an invalid header
    and records with too many fields or no numeric id are dropped.
    """
    records = csv_records.filter_valid_records(_read_parsed_uploads(spark, data_dir))
    typed = records.select("file_id", "class_name", *csv_records.FIELDS)
    return replace_table(typed, f"{resolve_output_dir(spark, out_dir)}/records")


def csv_intake_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each upload's records by validation status, as a data quality check before training.

    Rejected files and records are written to `quarantine` with their source file and the reason.
    """
    lines = checkpoint(_read_parsed_uploads(spark, data_dir).drop(*csv_records.FIELDS))
    replace_table(
        csv_records.quarantined(lines),
        f"{resolve_output_dir(spark, out_dir)}/quarantine",
    )
    return csv_records.count_records_by_status(lines)


def land_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every upload as ``<class>/<file id>.csv`` under `landed`, and return the manifest.

    Executors write the files in place and list them, so driver load does not grow with the
    number of uploads. `path` is relative to the versioned landing directory.
    """
    uploads = spread(read_input(spark, data_dir, "csv_uploads"), "file_id")
    with new_version(
        spark, f"{resolve_output_dir(spark, out_dir)}/landed"
    ) as landing_dir:
        manifest = csv_files.write_uploads(uploads, landing_dir)
    return manifest.withColumn("path", F.substring_index("path", "/", -2))


def prepare_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CsvLimits = CsvLimits(),
) -> DataFrame:
    """Write the uploads as CSV files under `landed`, then run `prepare_raw_files` on them."""
    out_dir = resolve_output_dir(spark, out_dir)
    land_uploads(spark, data_dir, out_dir)
    return prepare_raw_files(
        spark, get_latest_version_path(spark, f"{out_dir}/landed"), out_dir, limits
    )


def prepare_raw_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CsvLimits = CsvLimits(),
) -> DataFrame:
    """Convert raw CSV files of any size into labelled, combined and shuffled CSV output.

    `data_dir` contains the directories `genuine` and `fake`. Each class is written to `processed`
    in a deterministic pseudorandom order, numbered by `position`. Duplicates and records without
    text are kept. Invalid input is written to `quarantine`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lines = checkpoint(
        parse_listed_files(csv_files.list_uploads(spark, data_dir), limits)
    )
    replace_table(csv_records.quarantined(lines), f"{out_dir}/quarantine")
    return _write_shuffled(csv_records.labelled_records(lines), out_dir)


def shuffle_streamed_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `stream_prepare_uploads` records in `data_dir` in the `prepare_corpus` format."""
    records = AppendTable(
        spark, f"{data_dir}/records", csv_records.LABELLED_SCHEMA
    ).read()
    return _write_shuffled(records, resolve_output_dir(spark, out_dir))


def import_class_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CsvLimits = CsvLimits(),
) -> DataFrame:
    """Import per-class CSV exports, stored in chunks in `class_exports`, into the two class tables.

    An export can be any size and have any columns that include `title` and `text`. Article ids are
    derived from class, file name and record number, so ids and splits are stable across runs.
    Rejected files, repeated headers and records that are truncated, too long or have too many
    fields go to `quarantine`. `out_dir` can then be passed to the CLI as the input of any job.
    """
    chunks = read_input(spark, data_dir, "class_exports")
    chunks = chunks.withColumn("file", F.struct("class_name", "file_name"))
    return _import_blocks(csv_blocks.blocks_from_chunks(chunks), limits, out_dir)


def import_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CsvLimits = CsvLimits(),
) -> DataFrame:
    """Import `genuine.csv` and `fake.csv` (files or directories) as `import_class_exports` does."""
    listing = csv_files.list_exports(spark, data_dir)
    n_tasks = get_task_count(
        spark, *listing.select(F.count("*"), F.sum("size")).first()
    )
    blocks = csv_blocks.blocks_from_files(listing, limits.block_bytes, n_tasks)
    return _import_blocks(blocks, limits, out_dir)


def prepare_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CsvLimits = CsvLimits(),
) -> DataFrame:
    """Convert per-class exports, from a table or from files, into shuffled CSV under `processed`.

    Articles are ordered within each class by a hash of file name and record number. The `origins`
    lineage table, which is also returned, maps each position to those two values. `imported`
    contains the two class tables and the quarantine table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    has_exports_table = exists(spark, table_path(data_dir, "class_exports"))
    import_fn = import_class_exports if has_exports_table else import_export_files
    import_fn(spark, data_dir, f"{out_dir}/imported", limits)

    tables_dir = get_latest_version_path(spark, f"{out_dir}/imported")
    articles = label_classes(
        *(spark.read.parquet(table_path(tables_dir, t)) for t in CLASS_TABLES)
    )
    lineage_cols = ["file_name", "record_no"]
    keyed = articles.withColumnRenamed("record_number", "record_no").select(
        "label",
        shuffle_key(*lineage_cols).alias("key"),
        *lineage_cols,
        "article_id",
        "combined",
    )
    shuffled = with_sorted_position(keyed, "label", ["key", *lineage_cols])
    write_processed(shuffled, f"{out_dir}/processed")
    return replace_table(
        shuffled.select("label", "position", *lineage_cols), f"{out_dir}/origins"
    )


def _write_shuffled(records: DataFrame, out_dir: str) -> DataFrame:
    # File id and record number only break ties, so that even duplicate rows can span partitions.
    sort_cols = ["key", "article_id", "combined", "file_id", "record_number"]
    keyed = records.withColumn("key", shuffle_key("article_id")).select(
        "label", *sort_cols
    )
    write_processed(
        with_sorted_position(keyed, "label", sort_cols), f"{out_dir}/processed"
    )
    return read_processed(records.sparkSession, f"{out_dir}/processed")


def _import_blocks(blocks: Blocks, limits: CsvLimits, out_dir: str | None) -> DataFrame:
    spark = blocks.rows.sparkSession
    out_dir = resolve_output_dir(spark, out_dir)
    records = csv_blocks.records_from_blocks(blocks, limits.max_record_bytes)
    validated = checkpoint(class_exports.validate_records(records))
    is_rejected = F.col("reason").isNotNull()
    quarantine = validated.where(is_rejected).select(
        *class_exports.LINEAGE_COLUMNS, "part", "reason", "raw"
    )
    replace_table(quarantine, f"{out_dir}/quarantine")
    with new_version(spark, out_dir) as tables_dir:
        for class_name in CLASS_LABELS:
            articles = validated.where(
                ~is_rejected & (F.col("class_name") == class_name)
            )
            path = table_path(tables_dir, f"{class_name}_articles")
            articles.drop("class_name", "part", "reason", "raw").write.parquet(path)
    return read_corpus(spark, tables_dir)


def _read_parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.parse_files(
        spread(read_input(spark, data_dir, "csv_uploads"), "file_id")
    )
