"""Tests that concurrent writes to the same table do not lose updates."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newsieve.plans import run_reports, run_reports_sql
from newsieve.sources import files
from newsieve.sources.commit_log import CommitLog, TableState
from newsieve.sources.store import AppendTable, UpsertTable
from newsieve.sources.tables import create_small_df
from tests.support import assert_matches_sql, assert_rows, run_sql

SCHEMA = "key bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, SCHEMA, *zip(*pairs))


@pytest.fixture
def overtaken_by(monkeypatch):
    """Inject a concurrent write just before a commit, leaving the first `skip` commits alone."""

    def inject_write(concurrent_write, skip=0):
        commit = files.create_if_absent
        pre_commit_hooks = [lambda: None] * skip + [concurrent_write]

        def commit_with_hook(*args):
            if pre_commit_hooks:
                pre_commit_hooks.pop(0)()
            return commit(*args)

        monkeypatch.setattr(files, "create_if_absent", commit_with_hook)

    return inject_write


def test_concurrent_publishers_preserve_all_runs(spark, tiny, out, overtaken_by):
    _, runs = run_sql(
        f"SELECT DISTINCT run_id FROM ({run_reports_sql.RUN_METRICS})", tiny
    )
    first_id, *other_ids = [run_id for (run_id,) in runs]
    assert other_ids
    overtaken_by(lambda: run_reports.publish_runs(spark, tiny, out, other_ids))
    published_df = run_reports.publish_runs(spark, tiny, out, [first_id])
    assert_matches_sql(published_df, run_reports_sql.RUN_METRICS, tiny)


def test_last_write_wins_on_upsert_key_conflict(spark, rows, out, overtaken_by):
    table = UpsertTable(spark, out, SCHEMA, ["key"])
    overtaken_by(lambda: table.upsert(rows((1, "rival"), (2, "rival"))))
    table.upsert(rows((1, "slow")))
    assert_rows(table.read(), [(1, "slow"), (2, "rival")])


@pytest.mark.parametrize("rival_folds_at", [2, 99])
def test_append_during_compaction_is_preserved(
    spark, rows, out, overtaken_by, rival_folds_at
):
    table, other_writer = (
        AppendTable(spark, out, SCHEMA, limit) for limit in (2, rival_folds_at)
    )
    table.append(rows((1, "a")))
    overtaken_by(lambda: other_writer.append(rows((3, "c"))), skip=1)
    table.append(rows((2, "b")))
    assert_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_merge_is_retried_when_base_version_changes(spark, rows, out, overtaken_by):
    def append_suffix(suffix):
        return lambda current_df: current_df.withColumn(
            "value", F.concat("value", F.lit(suffix))
        )

    table = UpsertTable(spark, out, SCHEMA, ["key"])
    overtaken_by(lambda: table.create(rows((1, "a"))))
    table.create(rows((1, "too late")))
    overtaken_by(lambda: table.merge(append_suffix("b")))
    table.merge(append_suffix("c"))
    assert_rows(table.read(), [(1, "abc")])


def test_concurrent_threads_do_not_lose_commits(spark, out):
    log = CommitLog(spark, out)
    names = [str(number) for number in range(24)]

    def commit_entry(name):
        return log.commit(
            lambda state: TableState(pending=[*state.pending, name])
        ).number

    with ThreadPoolExecutor(8) as pool:
        assert sorted(pool.map(commit_entry, names)) == list(range(1, 25))
    assert sorted(log.head().pending) == sorted(names)
    assert not list(Path(out).glob("_log/*.draft"))
