"""Test the tables that the split and feature jobs write for downstream jobs."""

import pytest

from newsieve.plans import sequences, splits, words
from newsieve.sources.store import get_latest_version_path, read_table
from tests.support import assert_rows, collect_rows


@pytest.mark.parametrize(
    "job, table", [(splits.class_split, "splits"), (words.dense_features, "features")]
)
def test_output_is_partitioned_by_split(spark, awkward, out, job, table):
    dev_df = job(spark, awkward, out).where("split = 'dev'").drop("split")
    version_path = get_latest_version_path(spark, f"{out}/{table}")
    assert_rows(spark.read.parquet(f"{version_path}/split=dev"), collect_rows(dev_df))


def test_valid_embeddings_and_articles_to_reencode_are_stored_separately(
    spark, awkward, out
):
    result_df = sequences.encoder_features(spark, awkward, out)
    version_path = get_latest_version_path(spark, f"{out}/features")
    valid_df = result_df.where("status = 'ok' and split = 'train'").drop(
        "status", "split"
    )
    assert_rows(
        spark.read.parquet(f"{version_path}/status=ok/split=train"),
        collect_rows(valid_df),
    )
    invalid_rows = collect_rows(result_df.where("features is null").drop("features"))
    assert {row[3] for row in invalid_rows} == {
        "no_row",
        "null",
        "wrong_length",
        "not_finite",
    }
    assert_rows(read_table(spark, f"{out}/to_encode"), invalid_rows)
