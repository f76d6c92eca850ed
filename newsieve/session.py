"""Spark session creation and helpers for configuration, caching and parallelism."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without this, iterative jobs retain every iteration's shuffle files until garbage collection.
EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Arrow batches of wide rows reach 64 MB by default, and each Python worker holds several copies.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI. The library itself works with any session."""
    builder = SparkSession.builder.appName("newsieve").config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if needed to use every core."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(frame: DataFrame, *key: str) -> DataFrame:
    """Repartition a small scan across all cores, by unique key or round-robin, before per-row work.

    A few files with one row group each would use only a few cores. A scan that already has at
    least three partitions per core is returned unchanged to avoid shuffling large inputs.
    """
    n_cores = core_count(frame.sparkSession)
    if frame.rdd.getNumPartitions() >= 3 * n_cores:
        return frame
    return frame.repartition(n_cores, *key)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk until exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def as_active(spark: SparkSession) -> Iterator[None]:
    """Temporarily set this thread's active session, which Spark uses to resolve data sources."""
    jvm_session_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = jvm_session_cls.getActiveSession()
    jvm_session_cls.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        if previous_session.isDefined():
            jvm_session_cls.setActiveSession(previous_session.get())
        else:
            jvm_session_cls.clearActiveSession()


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run independent jobs concurrently so that each can use the cores the others leave idle.

    Jobs run in the caller's job group. A failure is raised only after all jobs have finished.
    """

    def run_job(job: Callable[[], object]) -> None:
        with as_active(spark):
            job()

    # The jobs share the session config. Set these up front so that one job cannot unset a value
    # that another still relies on.
    settings = SMALL_ARROW_BATCH_CONF | EAGER_SHUFFLE_CLEANUP_CONF
    with unless_configured(spark, settings), ThreadPoolExecutor(len(jobs)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(run_job), job) for job in jobs
        ]:
            future.result()
