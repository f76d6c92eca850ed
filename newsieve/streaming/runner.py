"""Run a streaming job over an inbox directory, or backfill it incrementally from a stored table."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from newsieve.session import core_count, spread, unless_configured
from newsieve.sources import csv_files, files
from newsieve.sources.store import get_latest_version_path, new_version, list_versions
from newsieve.sources.tables import (
    SCHEMAS,
    compute_arrival_boundaries,
    split_at_boundaries,
    read_input,
    table_path,
)

BACKFILL_INCREMENTS = 3

# Cap the micro-batch size so that a backlog is processed in batches that fit in memory per core.
BATCH_BYTES_PER_CORE = 256 * 2**20

# By default, Spark skips files modified more than a week before the newest file it has seen.
MAX_FILE_AGE = "36500d"

# Deduplication state grows without bound, so keep it on disk and checkpoint only the changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TableSource:
    """An append-only input table and its arrival timestamp column."""

    table: str
    arrived_at: str

    def read_inbox(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Stream the Parquet files that external producers write, using the table's schema."""
        return self.read_deliveries(reader, input_dir)

    def read_deliveries(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Stream the files written by `deliver`, with the same columns as `read_inbox`."""
        return reader.schema(SCHEMAS[self.table]).parquet(input_dir)

    def as_delivered(self, increment_df: DataFrame, increment_dir: str) -> DataFrame:
        """Return the rows for `deliver` to write. Overrides may add files to `increment_dir`."""
        return increment_df

    def deliver(
        self, spark: SparkSession, data_dir: str, inbox: str, progress_dir: str
    ) -> Iterator[int]:
        """Copy the stored table to `inbox` in increments, yielding after each.

        `progress_dir` records the increment boundaries for the table's current files and which
        increments are complete, so a restart copies only the remaining ones.
        """
        source_df = read_input(spark, data_dir, self.table)
        progress_dir = f"{progress_dir}/{files.fingerprint(spark, table_path(data_dir, self.table))}"
        if not list_versions(spark, f"{progress_dir}/cuts"):
            boundaries = compute_arrival_boundaries(
                source_df, self.arrived_at, BACKFILL_INCREMENTS
            )
            with new_version(spark, f"{progress_dir}/cuts") as path:
                files.write_bytes(
                    spark, f"{path}/cuts.json", json.dumps(boundaries).encode()
                )
        path = get_latest_version_path(spark, f"{progress_dir}/cuts")
        boundaries = json.loads(files.read_bytes(spark, f"{path}/cuts.json"))

        completed = list_versions(spark, progress_dir)
        for version, increment_df in enumerate(
            split_at_boundaries(source_df, self.arrived_at, boundaries), 1
        ):
            if version not in completed:
                with new_version(spark, progress_dir, version) as path:
                    self.as_delivered(spread(increment_df), path).write.mode(
                        "append"
                    ).parquet(inbox)
            yield version


class UploadFileSource(TableSource):
    """A source of uploaded CSV files. It streams a file listing, not the file contents."""

    def read_inbox(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Stream a listing of new files under `input_dir`."""
        return csv_files.discover_uploads(reader, input_dir)

    def read_deliveries(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Stream the file listings written for the backfill increments."""
        return reader.schema(csv_files.UPLOAD_LISTING_SCHEMA).parquet(input_dir)

    def as_delivered(self, increment_df: DataFrame, increment_dir: str) -> DataFrame:
        """Write an increment as CSV files and return their listing."""
        return csv_files.write_uploads(increment_df, increment_dir)


UPLOADS_SOURCE = UploadFileSource("csv_uploads", "uploaded_at")
FEED_SOURCE = TableSource("article_feed", "received_at")
SCORE_LOG_SOURCE = TableSource("score_log", "logged_at")
BATCH_LOG_SOURCE = TableSource("batch_log", "logged_at")


@dataclass(frozen=True)
class StreamJob:
    """The source, transformation and sink of a streaming job.

    `sink` receives the new or updated rows of each micro-batch and the 1-based batch number. The
    last batch may be replayed after a restart.
    """

    arrivals: TableSource
    transform: Callable[[DataFrame], DataFrame]
    sink: Callable[[DataFrame, int], None]

    def run(
        self, spark: SparkSession, data_dir: str, out_dir: str, inbox: str | None
    ) -> None:
        """Process new files in `inbox` if given, otherwise backfill from the table in `data_dir`."""
        max_batch_bytes = BATCH_BYTES_PER_CORE * core_count(spark)
        reader = spark.readStream.options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        if inbox is not None:
            self._catch_up(
                self.transform(self.arrivals.read_inbox(reader, inbox)), out_dir
            )
            return

        inbox = f"{out_dir}/inbox"
        files.ensure_dir(spark, inbox)
        stream_df = self.transform(self.arrivals.read_deliveries(reader, inbox))
        for _ in self.arrivals.deliver(spark, data_dir, inbox, f"{out_dir}/deliveries"):
            self._catch_up(stream_df, out_dir)

    def _catch_up(self, stream_df: DataFrame, out_dir: str) -> None:
        """Resume from the checkpoint, process all new files, and stop."""
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .foreachBatch(lambda batch_df, batch_id: self.sink(batch_df, batch_id + 1))
            .trigger(availableNow=True)
        )
        with unless_configured(stream_df.sparkSession, STATE_STORE_CONFIG):
            query = writer.start()
        query.awaitTermination()
