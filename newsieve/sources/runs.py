"""Resumable multi-stage pipeline runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsieve.sources import files
from newsieve.sources.store import new_version, read_table, replace_table, list_versions


@dataclass(frozen=True)
class Run:
    """A pipeline run. Stages commit under the run number, which changes only when the inputs do."""

    spark: SparkSession
    out_dir: str
    number: int

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str, inputs: Mapping[str, str]) -> Run:
        """Resume the latest run in `out_dir` if its recorded `inputs` match, or start a new run."""
        manifest = json.dumps(inputs).encode()
        run_paths = list_versions(spark, f"{out_dir}/runs")
        run_number = max(run_paths, default=0)
        if (
            not run_paths
            or files.read_bytes(spark, f"{run_paths[run_number]}/inputs.json")
            != manifest
        ):
            run_number += 1
            with new_version(spark, f"{out_dir}/runs", run_number) as path:
                files.write_bytes(spark, f"{path}/inputs.json", manifest)
        return cls(spark, out_dir, run_number)

    def has_finished(self, stage: str) -> bool:
        """Return whether this run has committed the stage."""
        return self.number in list_versions(self.spark, f"{self.out_dir}/{stage}")

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return a stage's output table, building and writing it first if not yet committed."""
        if not self.has_finished(name):
            replace_table(build(), f"{self.out_dir}/{name}", partition_by, self.number)
        return read_table(self.spark, f"{self.out_dir}/{name}", schema)
