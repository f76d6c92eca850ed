"""Tests for the loader and evaluation shared by all saved model types."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from newsieve.models.classifier import NewsClassifier
from newsieve.operators.splits import SplitSizes
from newsieve.plans import workflows
from newsieve.plans.inputs import read_articles
from newsieve.sources.store import read_table
from tests import by_hand
from tests.support import assert_rows

MODEL_KINDS = ("trigram", "pooled", "probe")


@pytest.fixture(scope="module")
def fitted(spark, tiny, tmp_path_factory):
    """Fit the three convex models and return their output folder and evaluation report."""
    folder = tmp_path_factory.mktemp("fitted")
    return folder, workflows.evaluate_any_saved_model(spark, tiny, str(folder))


def copy_model(fitted, kind, tmp_path):
    (version_dir,) = fitted[0].glob(f"{kind}/model/v*")
    return Path(shutil.copytree(version_dir, tmp_path / "model" / version_dir.name))


def rewrite_metadata(path, **overrides):
    """Update a JSON metadata file and delete its stale CRC file to avoid a checksum error."""
    path.write_text(json.dumps(json.loads(path.read_text()) | overrides))
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_reloaded_model_metrics_match_original_scores(spark, tiny, fitted):
    folder, report_df = fitted
    vectors = by_hand.load_valid_vectors(tiny)
    expected = []
    articles = [
        article for article in by_hand.load_articles(tiny) if article.split != "unused"
    ]
    for kind in MODEL_KINDS:
        scores = read_table(spark, f"{folder}/{kind}/scores").collect()
        scorable = [
            a
            for a in articles
            if (a[1] in vectors if kind == "probe" else a.text is not None)
        ]
        assert sorted(row[:3] for row in scores) == sorted(
            (*a[:2], a.split) for a in scorable
        )
        rows = by_hand.compute_metrics(
            [(row.split, row.label, row.z) for row in scores]
        )
        expected += [
            (kind, split, n, rest[2] + rest[5], *rest) for split, n, *rest in rows
        ]

        saved_metrics = read_table(
            spark, f"{folder}/{kind}/evaluation/metrics"
        ).collect()
        assert sum(row.n_unscored for row in saved_metrics) == len(articles) - len(
            scorable
        )
        assert (
            read_table(spark, f"{folder}/{kind}/evaluation/confusion_matrix").count()
            == 2
        )
    assert_rows(report_df, expected, 1e-6)


@pytest.mark.parametrize("kind", ["trigram", "pooled"])
def test_model_round_trips_as_pipeline_stage(spark, tiny, fitted, out, kind):
    folder = f"{fitted[0]}/{kind}"
    stage = NewsClassifier.from_folder(
        spark, f"{folder}/model", inputCol="tokens", threshold=0.6
    )
    concat_stage = SQLTransformer(
        statement="SELECT *, title || ' ' || text AS tokens FROM __THIS__"
    )
    PipelineModel([concat_stage, stage]).save(out)
    pipeline = PipelineModel.load(out)
    assert (pipeline.stages[1].uid, pipeline.stages[1].split) == (
        stage.uid,
        stage.split,
    )

    articles_df = read_articles(spark, tiny).select(
        "label", "article_id", "title", "text"
    )
    scored_df = pipeline.transform(
        articles_df.union(spark.sql("SELECT 0, -1, 'no body', NULL"))
    )
    assert scored_df.columns == [
        *articles_df.columns,
        "tokens",
        "z",
        "score",
        "predicted",
    ]
    predictions = {row[:2]: (row.score, row.predicted) for row in scored_df.collect()}
    assert predictions[0, -1] == (None, None)
    for row in read_table(spark, f"{folder}/scores").collect():
        assert predictions[row[:2]] == (pytest.approx(row.score), int(row.score >= 0.6))


def test_invalid_embeddings_get_null_score(spark, fitted):
    rows = list(enumerate([[0.5] * 768, None, [0.5], [float("nan")] * 768]))
    stage = NewsClassifier.from_folder(spark, f"{fitted[0]}/probe/model")
    scored_df = stage.transform(
        spark.createDataFrame(rows, "features int, embedding array<float>")
    )
    assert_rows(
        scored_df.selectExpr("features", "score IS NULL"), [(n, n > 0) for n, _ in rows]
    )
