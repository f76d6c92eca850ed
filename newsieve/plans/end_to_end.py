"""Restartable end-to-end pipeline from the class tables to a saved model and evaluation report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import COUNT_VECTOR_SIZE, TRAIN, UNUSED
from newsieve.models.training_split import TrainingSplit
from newsieve.models.word_count import WordCountModel
from newsieve.operators.corpus import filter_with_text
from newsieve.operators.metrics import evaluate_splits, report_columns
from newsieve.operators.newton import fit_logistic
from newsieve.operators.splits import with_split
from newsieve.operators.terms import fit_count_vocabulary, vocabulary_terms
from newsieve.operators.word_counts import with_counts
from newsieve.plans.inputs import CLASS_TABLES, CORPUS_SCHEMA, read_corpus, train_texts
from newsieve.session import spread
from newsieve.sources import files
from newsieve.sources.runs import Run
from newsieve.sources.tables import validate_input_schema, table_path

_STAGE_SCHEMAS = {
    "corpus": CORPUS_SCHEMA,
    "splits": "label int, article_id bigint, combined string, split string",
    "vocabulary": "term string, n bigint, idx int",
    "features": "label int, article_id bigint, features array<float>, split string",
    "report": (
        "split string, n bigint, n_genuine bigint, loss double, accuracy double, "
        "tp bigint, fp bigint, tn bigint, fn bigint"
    ),
}


def corpus_to_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare and split the corpus, then fit and evaluate the word-count classifier.

    The stages `corpus`, `splits`, `vocabulary`, `features`, `model` and `report` are committed
    individually. A restart on the same input reuses completed stages and recomputes a partially
    written one. If the input has changed, the run starts from scratch.
    """
    for table in CLASS_TABLES:
        validate_input_schema(spark, data_dir, table, ["article_id", "title", "text"])
    fingerprint = files.fingerprint(
        spark, *(table_path(data_dir, table) for table in CLASS_TABLES)
    )
    run = Run.open(
        spark, files.resolve_output_dir(spark, out_dir), {"fingerprint": fingerprint}
    )

    def run_stage(
        name: str, build: Callable[[], DataFrame], *partition_by: str
    ) -> DataFrame:
        return run.stage(name, build, _STAGE_SCHEMAS[name], partition_by)

    corpus = run_stage("corpus", lambda: read_corpus(spark, data_dir), "label")
    is_used = F.col("split") != UNUSED
    splits = run_stage("splits", lambda: with_split(corpus).where(is_used), "split")
    texts = spread(filter_with_text(splits), "article_id")
    vocabulary = run_stage(
        "vocabulary", lambda: fit_count_vocabulary(train_texts(texts))
    )
    terms = vocabulary_terms(vocabulary)
    features = run_stage(
        "features", lambda: with_counts(texts, terms).drop("combined"), "split"
    )

    model_dir = f"{run.out_dir}/model"
    if not run.has_finished("model"):
        (fit,) = fit_logistic(
            features.where(F.col("split") == TRAIN), COUNT_VECTOR_SIZE
        )
        model = WordCountModel.from_fit(terms, fit.parameters)
        model.save(spark, model_dir, TrainingSplit.of(splits), run.number)
    return run_stage(
        "report", lambda: _build_report(WordCountModel.load(spark, model_dir), features)
    )


def _build_report(model: WordCountModel, features: DataFrame) -> DataFrame:
    return evaluate_splits(model.score_features(features)).select(
        "split", *report_columns()
    )
