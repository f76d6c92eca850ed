"""Jobs that fit classifiers with convex objectives to convergence."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import (
    ARTICLE_KEY,
    COUNT_VECTOR_SIZE,
    DEV,
    ENCODER_DIM,
    TRAIN,
    WEIGHT_DECAY,
)
from newsieve.functions.decisions import is_positive, loss_from_logit
from newsieve.models.neural import LINEAR_PROBE, HeadModel
from newsieve.models.pooled import PooledModel
from newsieve.models.training_split import TrainingSplit, with_row_hash
from newsieve.models.trigram import TrigramModel
from newsieve.models.word_count import WordCountModel
from newsieve.networks.base import tensor_views
from newsieve.operators.corpus import filter_with_text
from newsieve.operators.encoder_vectors import OK, with_vectors
from newsieve.operators.metrics import evaluate_splits
from newsieve.operators.newton import FitResult, fit_logistic
from newsieve.operators.terms import fit_count_vocabulary, vocabulary_terms
from newsieve.operators.word_counts import with_counts
from newsieve.plans.inputs import read_split, read_vectors, train_texts
from newsieve.plans.training import score_columns
from newsieve.session import SMALL_ARROW_BATCH_CONF, cached, spread, unless_configured
from newsieve.sources.files import checkpoint, resolve_output_dir
from newsieve.sources.store import replace_table
from newsieve.sources.tables import read_input, create_small_df

CANDIDATE_DECAYS = (0.0005, 0.005, 0.05, 0.5)


def logistic_optimum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the regularised word-count classifier to convergence and return its weights.

    Writes `model` and a `convergence` table with the final objective and maximum gradient.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    articles = read_split(spark, data_dir)
    ((model, fit),) = _fit_word_counts(train_texts(articles))
    model.save(spark, f"{out_dir}/model", TrainingSplit.of(articles))
    replace_table(_convergence_table(spark, fit), f"{out_dir}/convergence")
    return model.table(spark)


def model_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the word-count model, then score dev and test with both copies."""
    model_dir = f"{resolve_output_dir(spark, out_dir)}/model"
    articles = read_split(spark, data_dir)
    ((fitted_model, _),) = _fit_word_counts(train_texts(articles))
    fitted_model.save(spark, model_dir, TrainingSplit.of(articles))
    reloaded_model = WordCountModel.load(spark, model_dir)

    scored_df = filter_with_text(articles).where(F.col("split") != TRAIN)
    for column, model in {
        "score_fitted": fitted_model,
        "score_reloaded": reloaded_model,
    }.items():
        scored_df = model.score(scored_df).withColumnRenamed("score", column)
    return scored_df.select(*ARTICLE_KEY, "split", "score_fitted", "score_reloaded")


def weight_decay_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    decays: Sequence[float] = CANDIDATE_DECAYS,
) -> DataFrame:
    """Fit a word-count classifier per weight decay and save the best by dev loss as `model`.

    All candidates share the same passes over train and a single pass over dev. The largest decay
    is chosen on a tie or when the dev split is empty.
    """
    schema = (
        "candidate int, decay double, objective double, dev_loss double, chosen boolean"
    )
    articles = read_split(spark, data_dir)
    models, fits = zip(*_fit_word_counts(train_texts(articles), decays))
    if not fits[0].n_rows:
        return create_small_df(spark, schema)

    dev = models[0].with_features(
        filter_with_text(articles).where(F.col("split") == DEV)
    )
    for index, model in enumerate(models):
        dev = model.score_features(dev).withColumn(f"loss_{index}", loss_from_logit())
    losses = dev.agg(*(F.avg(f"loss_{index}") for index in range(len(models)))).first()

    best_index = min(
        range(len(fits)), key=lambda index: (losses[index] or 0.0, -decays[index])
    )
    models[best_index].save(
        spark, f"{resolve_output_dir(spark, out_dir)}/model", TrainingSplit.of(articles)
    )
    rows = [
        (index + 1, fit.decay, fit.objective, losses[index], index == best_index)
        for index, fit in enumerate(fits)
    ]
    return create_small_df(spark, schema, *zip(*rows))


def score_unlabelled_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the word-count classifier on documents with a quality label and score the rest.

    Writes `model` and `scores`. If no documents are labelled, no model is saved and `scores` is
    empty.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    texts = read_input(spark, data_dir, "documents").withColumnRenamed(
        "text", "combined"
    )
    labels = read_input(spark, data_dir, "labels").where(F.col("quality").isNotNull())
    labels = labels.select("doc_id", is_positive("quality").cast("int").alias("label"))
    documents = checkpoint(
        spread(filter_with_text(texts), "doc_id").join(labels, "doc_id", "left")
    )

    ((model, fit),) = _fit_word_counts(documents.where(F.col("label").isNotNull()))
    unlabelled_df = documents.where(F.col("label").isNull() & F.lit(fit.n_rows > 0))
    if fit.n_rows:
        model.save(spark, f"{out_dir}/model")
    scores = model.score(unlabelled_df).select("doc_id", "score", "predicted")
    return replace_table(scores, f"{out_dir}/scores")


def linear_probe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Fit a linear classifier on the frozen encoder's vectors and score all three splits."""
    out_dir = resolve_output_dir(spark, out_dir)
    articles = with_row_hash(read_split(spark, data_dir))
    articles = checkpoint(
        with_vectors(articles, read_vectors(spark, data_dir, vectors_dir))
    )
    examples = articles.where(F.col("status") == OK)
    (fit,) = fit_logistic(examples.where(F.col("split") == TRAIN), ENCODER_DIM)
    model = HeadModel(
        tensor_views(LINEAR_PROBE.shapes, fit.parameters.astype(np.float32)),
        LINEAR_PROBE,
    )
    model.save(spark, f"{out_dir}/model", TrainingSplit.of(articles))
    return _write_scores_and_metrics(model.score_features(examples), out_dir)


def trigram_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a classifier on binary word-trigram features and score all splits.

    Writes `model`, `scores`, `metrics` and a `convergence` table showing whether the fit converged.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    articles = read_split(spark, data_dir)
    with cached(
        TrigramModel.with_features(filter_with_text(articles)).drop("combined")
    ) as examples:
        model = TrigramModel.fit_features(examples.where(F.col("split") == TRAIN))
        replace_table(model.convergence(spark), f"{out_dir}/convergence")
        model.save(spark, f"{out_dir}/model", TrainingSplit.of(articles))
        return _write_scores_and_metrics(model.score_features(examples), out_dir)


def pooled_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn word vectors, fit a classifier on the max-pooled vectors and score all splits."""
    out_dir = resolve_output_dir(spark, out_dir)
    articles = read_split(spark, data_dir)
    model = PooledModel.fit(train_texts(articles))
    model.save(spark, f"{out_dir}/model", TrainingSplit.of(articles))
    return _write_scores_and_metrics(model.score(filter_with_text(articles)), out_dir)


def _fit_word_counts(
    train: DataFrame, decays: Sequence[float] = (WEIGHT_DECAY,)
) -> list[tuple[WordCountModel, FitResult]]:
    """Fit a vocabulary on labelled texts and return a (model, fit result) pair per weight decay."""
    terms = vocabulary_terms(fit_count_vocabulary(train))
    fits = fit_logistic(with_counts(train, terms), COUNT_VECTOR_SIZE, decays)
    return [(WordCountModel.from_fit(terms, fit.parameters), fit) for fit in fits]


def _convergence_table(spark: SparkSession, fit: FitResult) -> DataFrame:
    """Return a single-row DataFrame of convergence diagnostics for a fit."""
    schema = (
        "converged boolean, passes int, n bigint, objective double, max_gradient double"
    )
    values = (fit.converged, fit.passes, fit.n_rows, fit.objective, fit.max_gradient)
    return create_small_df(spark, schema, *([value] for value in values))


def _write_scores_and_metrics(scored_df: DataFrame, out_dir: str) -> DataFrame:
    with unless_configured(scored_df.sparkSession, SMALL_ARROW_BATCH_CONF):
        scores = replace_table(
            scored_df.select(*score_columns(scored_df), "z"), f"{out_dir}/scores"
        )
    replace_table(evaluate_splits(scores), f"{out_dir}/metrics")
    return scores.drop("z")
