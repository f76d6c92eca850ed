"""A commit log with optimistic concurrency control, so several jobs can write to one table.

A table's state is defined by the latest of its numbered log entries, each of which lists all live
data directories. A writer first stages its data, invisible to readers, then tries to create the
next entry. Only one writer can create a given entry; the others read it and retry against the new
state. The protocol uses no locks, so writers never block and a failed job leaves no stale lock.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from newsieve.sources import files


@dataclass(frozen=True)
class TableState:
    """A table snapshot as of log entry `number`; 0 is the state before the first commit.

    `folded` lists the compacted data and `pending` the small deltas written since compaction, both
    as subdirectories of the table, oldest first. `last_batch` is the latest ingested streaming
    micro-batch.
    """

    number: int = 0
    folded: list[str] = field(default_factory=list)
    pending: list[str] = field(default_factory=list)
    last_batch: int = 0


@dataclass(frozen=True)
class CommitLog:
    """The commit log stored under ``_log`` in a table's directory."""

    spark: SparkSession
    folder: str

    def head(self) -> TableState:
        """Return the latest table state.

        Entry numbers are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = 0, 1
        while files.exists(self.spark, self._entry(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * files.exists(self.spark, self._entry(version + step))
        if not version:
            return TableState()
        return TableState(
            **json.loads(files.read_bytes(self.spark, self._entry(version)))
        )

    def commit(
        self, update_fn: Callable[[TableState], TableState | None]
    ) -> TableState | None:
        """Apply `update_fn` to the latest state and commit the result, retrying on write conflicts.

        Returns the committed state, or None if `update_fn` aborts the commit by returning None.
        """
        while (new_state := update_fn(head := self.head())) is not None:
            new_state = replace(new_state, number=head.number + 1)
            payload = json.dumps(asdict(new_state)).encode()
            if files.create_if_absent(
                self.spark, self._entry(new_state.number), payload
            ):
                return new_state
        return None

    def _entry(self, version: int) -> str:
        return f"{self.folder}/_log/{version:012d}.json"
