"""Multi-job workflows in which jobs exchange data only through the files they write."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import UNUSED
from newsieve.functions.text import padded_sequence
from newsieve.models.classifier import NewsClassifier
from newsieve.models.word_count import WordCountModel
from newsieve.operators import metrics
from newsieve.operators.corpus import filter_with_text
from newsieve.operators.splits import FIXED_SIZES, SplitSizes, with_split
from newsieve.operators.subwords import subword_ids
from newsieve.operators.training import Recipe
from newsieve.plans import corpus, fitting, intake, scoring, sequences, training
from newsieve.plans.inputs import merged_corpus, read_split
from newsieve.session import run_concurrently
from newsieve.sources.files import resolve_output_dir
from newsieve.sources.store import replace_table


def uploads_to_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preprocess the uploads into `prepared`, train on them, and return each article's score.

    The outputs of `train_on_positions` are written to `training`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    intake.prepare_corpus(spark, data_dir, f"{out_dir}/prepared")
    return training.train_on_positions(
        spark, f"{out_dir}/prepared", f"{out_dir}/training"
    )


def uploads_to_fixed_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: SplitSizes = FIXED_SIZES,
) -> DataFrame:
    """Preprocess the uploads into `prepared` and sample fixed-size splits from them.

    Sampling uses the prepared files' index, so its cost scales with `sizes` rather than the corpus
    size. The result is written to `splits`, partitioned by split so that each can be read
    independently.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    intake.prepare_corpus(spark, data_dir, f"{out_dir}/prepared")
    splits_df = read_split(spark, f"{out_dir}/prepared", sizes)
    return replace_table(splits_df, f"{out_dir}/splits", partition_by=["split"])


def exports_to_sequence_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Learn a subword vocabulary and train a CNN classifier using only per-class CSV exports.

    Writes the outputs of `prepare_exports` to `prepared`, the subwords learned from the train split
    to `vocabulary`, and the outputs of `train_cnn` to `training`. The result, also written to
    `scores`, contains each split article's source file and record number, its subword count before
    truncation, and the score the reloaded model gives its raw text.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    prepared_dir = f"{out_dir}/prepared"
    training_dir = f"{out_dir}/training"
    lineage_df = intake.prepare_exports(spark, data_dir, prepared_dir)
    sequences.learn_subword_vocab(spark, prepared_dir, out_dir)
    training.train_cnn(
        spark,
        prepared_dir,
        training_dir,
        recipe=recipe,
        pieces_path=f"{out_dir}/vocabulary",
    )

    classifier = NewsClassifier.from_folder(spark, f"{training_dir}/model")
    articles_df = filter_with_text(
        read_split(spark, prepared_dir, classifier.split.sizes)
    )
    encoded_df = articles_df.withColumn(
        "ids", subword_ids(spark, classifier.model.pieces)
    ).withColumns(
        {"n_pieces": F.size("ids").cast("bigint"), "features": padded_sequence("ids")}
    )
    scored_df = classifier.model.score_features(encoded_df).join(
        lineage_df, ["label", "position"]
    )
    columns = [
        "label",
        "file_name",
        "record_no",
        "split",
        "n_pieces",
        "score",
        "predicted",
    ]
    return replace_table(scored_df.select(columns), f"{out_dir}/scores")


def train_on_stored_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Write the encoder vectors to a bucketed table once, then fit the head and the probe on it.

    The two jobs write their outputs to `head` and `probe`. Returns the scores of both, identified
    by the `model` column.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    sequences.store_encoder_vectors(spark, data_dir, out_dir)
    vector_kwargs = {"vectors_dir": f"{out_dir}/vectors"}
    head_df = training.train_encoder_head(
        spark, data_dir, f"{out_dir}/head", recipe=recipe, **vector_kwargs
    )
    probe_df = fitting.linear_probe(
        spark, data_dir, f"{out_dir}/probe", **vector_kwargs
    )
    return _union_by_model({"head": head_df, "probe": probe_df})


def evaluate_any_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the trigram, pooled and probe models, then reload and evaluate each one.

    Each model gets a directory named after it, with the outputs of `evaluate_model` under
    `evaluation`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fit_jobs = {
        "trigram": fitting.trigram_classifier,
        "pooled": fitting.pooled_classifier,
        "probe": fitting.linear_probe,
    }
    reports = {}
    for name, fit in fit_jobs.items():
        run_dir = f"{out_dir}/{name}"
        fit(spark, data_dir, run_dir)
        report_df = scoring.evaluate_model(
            spark, data_dir, f"{run_dir}/evaluation", f"{run_dir}/model"
        )
        reports[name] = report_df.select("split", *metrics.report_columns())
    return _union_by_model(reports)


def evaluate_on_training_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train with proportional and fixed split sizes, then evaluate each model on its own split.

    Evaluation reads the split sizes from the saved model, so they are not passed in.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    sizes_by_name = {"proportional": None, "fixed": FIXED_SIZES}
    for name, sizes in sizes_by_name.items():
        training.train_on_positions(spark, data_dir, f"{out_dir}/{name}", sizes)

    def evaluate_run(name: str) -> DataFrame:
        run_dir = f"{out_dir}/{name}"
        report_df = scoring.evaluate_logistic(
            spark, data_dir, f"{run_dir}/evaluation", f"{run_dir}/model"
        )
        return report_df.select(
            F.lit(name).alias("sizes"), "split", *metrics.report_columns()
        )

    return reduce(DataFrame.union, map(evaluate_run, sizes_by_name))


def compare_trained_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Train all four classifiers into directories named after them, then reload and rank them.

    The jobs run concurrently so that the other three can use the cores the RNN job leaves idle.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    trainers = {
        "logistic": training.train_logistic,
        "cnn": training.train_cnn,
        "rnn": training.train_rnn,
        "head": training.train_encoder_head,
    }
    jobs = [
        partial(train, spark, data_dir, f"{out_dir}/{name}", recipe=recipe)
        for name, train in trainers.items()
    ]
    run_concurrently(spark, jobs)
    model_dirs = [f"{out_dir}/{name}/model" for name in scoring.MODELS]
    return scoring.compare_models(spark, data_dir, out_dir, model_dirs)


def retrain_on_merged_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Merge the reviewed feed into the corpus, retrain, and compare with the saved model.

    Both models are evaluated on the merged corpus's splits. The new model is written to `retrained`
    and the result to `comparison`, where `n_from_feed` counts the articles that the feed inserted
    or updated.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    corpus.merge_feed_into_corpus(spark, data_dir, out_dir)
    fitting.logistic_optimum(spark, out_dir, f"{out_dir}/retrained")

    articles_df = with_split(merged_corpus(spark, out_dir).read()).where(
        F.col("split") != UNUSED
    )
    logits_df = filter_with_text(articles_df)
    model_paths = {
        "saved": model_dir or data_dir,
        "retrained": f"{out_dir}/retrained/model",
    }
    for name, path in model_paths.items():
        logits_df = (
            WordCountModel.load(spark, path)
            .score(logits_df)
            .withColumnRenamed("z", name)
        )
    summary_df = scoring.summarise_models(
        logits_df, list(model_paths), n_from_feed=F.count("event_id")
    )
    report_df = summary_df.select(
        "model", "split", *metrics.report_columns("n_from_feed")
    )
    return replace_table(report_df, f"{out_dir}/comparison")


def _union_by_model(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("model"), "*") for name, df in dfs_by_model.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
