"""Versioned table storage with atomic commits, so failed or retried jobs never corrupt a table.

Nothing is overwritten or deleted. Each write goes to a new versioned subfolder such as
``v00000003-9f2c41aa`` and becomes visible only once its ``_COMMITTED`` marker exists. Readers use
the latest committed version, so a rerun replaces the whole table and partial writes are ignored.

Incrementally updated tables use a `commit_log` so that concurrent writers do not lose updates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsieve.sources import files
from newsieve.sources.commit_log import CommitLog, TableState

COMMIT_MARKER = "_COMMITTED"


def list_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map committed version numbers to paths. A version written twice is listed once."""
    markers = files.glob_paths(spark, f"{folder}/v[0-9]*-*/{COMMIT_MARKER}")
    paths = [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]
    return {int(path.rpartition("/v")[2].partition("-")[0]): path for path in paths}


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or `folder` itself if it has no versions."""
    versions = list_versions(spark, folder)
    return versions[max(versions)] if versions else folder


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Iterator[str]:
    """Yield the path of a new version, and commit it if the block exits without an error."""
    if number is None:
        number = max(list_versions(spark, folder), default=0) + 1
    path = f"{folder}/v{number:08d}-{uuid.uuid4().hex[:8]}"
    yield path
    files.write_bytes(spark, f"{path}/{COMMIT_MARKER}", b"")


def replace_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    number: int | None = None,
) -> DataFrame:
    """Write `df` as a new table version and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with new_version(spark, folder, number) as path:
        df.write.partitionBy(*partition_by).parquet(path)
    written_df = spark.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def read_table(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read the latest table version. Pass `schema` for a partitioned table that may be empty."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(get_latest_version_path(spark, folder))


@dataclass(frozen=True)
class _CommitLogTable:
    """A table of Parquet folders sharing one schema, with a commit log tracking the active ones."""

    spark: SparkSession
    folder: str
    schema: str

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.head().number > 0

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def _add(
        self, df: DataFrame, batch_id: int | None, only_after: TableState | None = None
    ) -> TableState | None:
        """Write `df` and commit it as a pending change.

        The commit is skipped if `batch_id` is already committed, or if `only_after` is given and
        no longer matches the table state.
        """
        change_path = f"changes/{uuid.uuid4().hex}"
        self._write(df, f"{self.folder}/{change_path}")

        def add_change(state: TableState) -> TableState | None:
            if (
                batch_id is not None and batch_id <= state.last_batch
            ) or only_after not in (None, state):
                return None
            last_batch = batch_id or state.last_batch
            return replace(
                state, pending=[*state.pending, change_path], last_batch=last_batch
            )

        return self._log.commit(add_change)

    def _fold(self, base_state: TableState, compacted_paths: list[str]) -> None:
        """Commit `compacted_paths` in place of `base_state`. Concurrent changes stay pending."""

        def apply_compaction(state: TableState) -> TableState | None:
            if state.folded != base_state.folded:
                return None
            return replace(
                state,
                folded=compacted_paths,
                pending=state.pending[len(base_state.pending) :],
            )

        self._log.commit(apply_compaction)

    def _compacted(self, df: DataFrame, subfolder: str) -> str:
        with new_version(self.spark, f"{self.folder}/{subfolder}") as path:
            self._write(df, path)
        return path.removeprefix(f"{self.folder}/")

    def _write(self, df: DataFrame, path: str) -> None:
        df.select(*StructType.fromDDL(self.schema).names).write.parquet(path)

    def _read(self, relative_paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{p}" for p in relative_paths)
        )


@dataclass(frozen=True)
class AppendTable(_CommitLogTable):
    """An append-only table that supports concurrent writers.

    Every `max_pending` appends are compacted into one segment to avoid accumulating small files.
    """

    max_pending: int = 100

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append `df`. Streams pass a 1-based batch `number`; replayed batches are ignored."""
        state = self._add(df, number)
        if state and len(state.pending) >= self.max_pending:
            segment = self._compacted(self._read(state.pending), "segments")
            self._fold(state, [*state.folded, segment])

    def read(self) -> DataFrame:
        """Read all committed rows."""
        state = self._log.head()
        return self._read([*state.folded, *state.pending])


@dataclass(frozen=True)
class UpsertTable(_CommitLogTable):
    """A merge-on-read table in which new rows replace all existing rows with the same key.

    An upsert writes only the changed rows, so its cost doesn't depend on the size of the table.
    Reads merge pending changes into the latest snapshot; after `max_pending` changes, they are
    compacted into a new snapshot. Keys must be non-null and are expected to have few rows each.
    Changes from concurrent writers are all applied, in commit order.
    """

    key: Sequence[str]
    max_pending: int = 24

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with `df`."""
        snapshot = self._compacted(df, "snapshots")
        self._log.commit(lambda state: replace(state, folded=[snapshot], pending=[]))

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`, unless it exists or a concurrent writer creates it first."""
        if not self.exists():
            snapshot = self._compacted(df, "snapshots")
            self._log.commit(
                lambda state: None if state.number else TableState(folded=[snapshot])
            )

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert `df`. Streams pass a 1-based batch `number`; replayed batches are ignored."""
        self._fold_if_due(self._add(df, number))

    def merge(self, compute_changes: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert rows computed from the current table, recomputing them on a commit conflict."""
        state = None
        while state is None:
            base_state = self._log.head()
            state = self._add(
                compute_changes(self._as_of(base_state)), None, only_after=base_state
            )
        self._fold_if_due(state)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._as_of(self._log.head())

    def _as_of(self, state: TableState) -> DataFrame:
        snapshot_df = self._read(state.folded)
        if not state.pending:
            return snapshot_df
        changes_df = self._read(state.pending)
        change_path = F.regexp_extract(
            "_metadata.file_path", "(changes/[^/]+)/[^/]+$", 1
        )
        changes_df = changes_df.withColumn(
            "_version", F.array_position(F.lit(state.pending), change_path)
        )
        latest_first = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        latest_df = changes_df.withColumn("_age", F.rank().over(latest_first)).where(
            "_age = 1"
        )
        unchanged_df = snapshot_df.join(changes_df, list(self.key), "left_anti")
        return unchanged_df.select(*snapshot_df.columns).union(
            latest_df.select(*snapshot_df.columns)
        )

    def _fold_if_due(self, state: TableState | None) -> None:
        if state and len(state.pending) >= self.max_pending:
            self._fold(state, [self._compacted(self._as_of(state), "snapshots")])
