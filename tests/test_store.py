"""Test that table writes are atomic and idempotent."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from newsieve.sources import files
from newsieve.sources.store import (
    AppendTable,
    UpsertTable,
    get_latest_version_path,
    read_table,
    replace_table,
    list_versions,
)
from newsieve.sources.tables import collect_at_most, create_small_df
from tests.support import assert_rows

SCHEMA = "key bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, SCHEMA, *zip(*pairs))


@pytest.fixture
def failing(spark):
    value = F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise("new")
    return spark.range(0, 4, 1, 4).select(
        F.col("id").alias("key"), value.alias("value")
    )


def test_rerun_overwrites_table(spark, rows, out):
    replace_table(rows((1, "old"), (2, "old")), out, ["key"])
    assert_rows(replace_table(rows((2, "new")), out, ["key"]), [(2, "new")])
    assert_rows(read_table(spark, out).select("key", "value"), [(2, "new")])


def test_failed_write_preserves_previous_version(spark, rows, failing, out):
    replace_table(rows((1, "old")), out)
    with pytest.raises(PySparkException):
        replace_table(failing, out)
    assert_rows(read_table(spark, out), [(1, "old")])


def test_overwrite_preserves_unrelated_files_in_output_dir(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        replace_table(rows((1, "a")), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert (
        get_latest_version_path(spark, str(tmp_path))
        == list_versions(spark, str(tmp_path))[2]
    )


@pytest.mark.parametrize("max_pending", [2, 99])
def test_append_is_idempotent_per_batch_id(spark, rows, out, max_pending):
    table = AppendTable(spark, out, SCHEMA, max_pending)
    assert_rows(table.read(), [])
    for batch_id, row in [(1, (1, "a")), (2, (1, "a")), (2, (1, "a")), (3, (2, "b"))]:
        table.append(rows(row), batch_id)
    assert_rows(table.read(), [(1, "a"), (1, "a"), (2, "b")])
    assert len(list_versions(spark, f"{out}/segments")) == (max_pending == 2)


@pytest.mark.parametrize("max_pending", [2, 99])
def test_upsert_replaces_all_rows_for_key(spark, rows, failing, out, max_pending):
    table = UpsertTable(spark, out, SCHEMA, ["key"], max_pending)
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(rows((1, "e"), (4, "f"), (4, "g")))
    table.upsert(rows((2, "h"), (2, "i")))
    with pytest.raises(PySparkException):
        table.upsert(failing)
    table.upsert(rows((4, "j")))
    assert_rows(table.read(), [(1, "e"), (2, "h"), (2, "i"), (3, "d"), (4, "j")])
    assert len(list_versions(spark, f"{out}/snapshots")) == (
        2 if max_pending == 2 else 1
    )
    table.replace(rows((9, "k")))
    assert_rows(table.read(), [(9, "k")])


def test_collect_at_most_raises_above_row_limit(spark):
    assert collect_at_most(spark.range(3), 3, "ids").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "ids")


def _make_stub_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_dir_is_read_from_session_conf():
    session = _make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert files.new_shared_path(session).startswith("hdfs:///shared/newsieve-")


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(files.get_shared_dir(_make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_dir(_make_stub_session("yarn", {}))
