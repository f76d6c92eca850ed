"""Jobs that train classifiers with mini-batch Adam.

The `train_*` jobs write the same set of outputs:

==================  ==========================================================
`left_out`          total and excluded (no usable input) articles per split
`history`           running train and end-of-epoch dev loss and accuracy
`model`             the final model with its vocabulary and training split
`scores`            the final score of every article used (also returned)
`metrics`           loss, accuracy and confusion counts of each split
`threshold_curve`   dev accuracy at 100 thresholds
`confusion_matrix`  test counts at threshold 0.5
==================  ==========================================================
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import COUNT_VECTOR_SIZE, DEV, EPOCHS, TEST
from newsieve.models.neural import HeadModel, SequenceModel, with_subword_features
from newsieve.models.progress import load_progress, train_to_end
from newsieve.models.saved import load_subword_vocab
from newsieve.models.training_split import ROW_HASH, TrainingSplit, with_row_hash
from newsieve.models.word_count import WordCountModel
from newsieve.networks.base import Network
from newsieve.networks.convolutional import Convolutional
from newsieve.networks.dense import EncoderHead, Logistic
from newsieve.networks.recurrent import Recurrent
from newsieve.operators import metrics
from newsieve.operators.encoder_vectors import vector_key, with_vectors
from newsieve.operators.shards import (
    Shards,
    shards_by_bucket,
    shards_by_hash,
    shards_by_position,
)
from newsieve.operators.splits import SplitSizes, get_key_columns, with_position
from newsieve.operators.subword_learning import learn_pieces
from newsieve.operators.subwords import count_words
from newsieve.operators.thresholds import accuracy_curve
from newsieve.operators.training import HISTORY_SCHEMA, Recipe, TrainingState
from newsieve.operators.word_counts import with_counts
from newsieve.plans.inputs import read_split, read_vectors, train_texts
from newsieve.plans.words import train_vocabulary
from newsieve.session import SMALL_ARROW_BATCH_CONF, unless_configured
from newsieve.sources.buckets import bucket_count
from newsieve.sources.files import checkpoint, exists, resolve_output_dir
from newsieve.sources.store import read_table, replace_table
from newsieve.sources.tables import create_small_df, table_path


def score_columns(scored_df: DataFrame) -> list[str]:
    """Return the per-article output columns shared by all classifiers."""
    return [*get_key_columns(scored_df), "split", "score", "predicted"]


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: SplitSizes | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Train the logistic classifier on counts of the 100 most frequent training terms."""
    articles_df = read_split(spark, data_dir, sizes)
    terms = train_vocabulary(articles_df)

    def build_model(state: TrainingState) -> WordCountModel:
        return WordCountModel.from_fit(terms, state.adam[0])

    examples_df = _materialize_features(with_counts(with_row_hash(articles_df), terms))
    return _train(
        examples_df,
        sizes,
        Logistic(COUNT_VECTOR_SIZE),
        recipe,
        build_model,
        out_dir,
        terms,
    )


def train_cnn(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: SplitSizes | None = None,
    recipe: Recipe = Recipe(),
    pieces_path: str | None = None,
) -> DataFrame:
    """Train the convolutional classifier and its embedding layer on subword IDs.

    Without `pieces_path` or a `word_pieces` table, the subword vocabulary is first learned from
    the train split.
    """
    return _train_on_subwords(
        spark, data_dir, out_dir, sizes, recipe, pieces_path, Convolutional()
    )


def train_rnn(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: SplitSizes | None = None,
    recipe: Recipe = Recipe(),
    pieces_path: str | None = None,
) -> DataFrame:
    """Train the bidirectional recurrent classifier and its embedding layer on subword IDs.

    Without `pieces_path` or a `word_pieces` table, the subword vocabulary is first learned from
    the train split.
    """
    return _train_on_subwords(
        spark, data_dir, out_dir, sizes, recipe, pieces_path, Recurrent()
    )


def train_encoder_head(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: SplitSizes | None = None,
    recipe: Recipe = Recipe(),
    vectors_dir: str | None = None,
) -> DataFrame:
    """Train the two-layer head on the frozen encoder's vectors.

    The shard count is rounded up to a power of two, so bucketed vectors written by
    `store_encoder_vectors` map to shards without a shuffle or a copy and produce the same model.
    """
    network = EncoderHead()
    vectors_df = read_vectors(spark, data_dir, vectors_dir)
    n_buckets = vectors_dir and bucket_count(spark, vectors_dir)
    joined_df = with_vectors(
        with_row_hash(read_split(spark, data_dir, sizes)), vectors_df
    )
    examples_df = joined_df if n_buckets else _materialize_features(joined_df)
    shard_fn = partial(
        shards_by_bucket, key=vector_key(vectors_df), n_buckets=n_buckets
    )

    def build_model(state: TrainingState) -> HeadModel:
        return HeadModel(state.weights(network))

    return _train(
        examples_df, sizes, network, recipe, build_model, out_dir, deal=shard_fn
    )


def epoch_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the word-count model on fixed shards and batches, and return its learning curves.

    Shards and batches are assigned by shuffled position and shards are combined by simple
    averaging, so the results are exactly reproducible elsewhere. Writes `history` and `model`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    terms, examples_df = _build_counts_with_position(spark, data_dir)
    examples_df = _materialize_features(examples_df)
    _fit_by_position(examples_df, TrainingSplit.of(examples_df), terms, out_dir)
    return read_table(spark, f"{out_dir}/history", HISTORY_SCHEMA)


def train_on_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: SplitSizes | None = None,
) -> DataFrame:
    """Train as in `epoch_history`, then reload the saved model to write scores and reports."""
    out_dir = resolve_output_dir(spark, out_dir)
    terms, examples_df = _build_counts_with_position(spark, data_dir, sizes)
    examples_df, split = _filter_usable_examples(
        _materialize_features(examples_df), sizes, out_dir
    )
    _fit_by_position(examples_df, split, terms, out_dir)
    model = WordCountModel.load(spark, f"{out_dir}/model")
    return _write_reports(model.score_features(examples_df), out_dir)


def continue_training(
    spark: SparkSession, data_dir: str, out_dir: str, until_epoch: int = EPOCHS
) -> DataFrame:
    """Start or resume `epoch_history` training in `out_dir` and return the model weights.

    The vocabulary, parameters, optimiser state and history are checkpointed to `progress` after
    every epoch. Incomplete checkpoints are ignored, and training stops at `until_epoch`. A resumed
    run reuses its stored `examples` table instead of reading `data_dir` again.
    """
    progress = load_progress(spark, f"{out_dir}/progress")
    if progress:
        terms, split = progress.terms, progress.split
    else:
        terms, examples_df = _build_counts_with_position(spark, data_dir)
        split = TrainingSplit.of(replace_table(examples_df, f"{out_dir}/examples"))

    examples_df = read_table(spark, f"{out_dir}/examples")
    model = _fit_by_position(
        examples_df, split, terms, out_dir, epochs=until_epoch, resumable=True
    )
    return model.table(spark).drop("idx")


def resume_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train for half the epochs, resume from the checkpoint, and return the final weights."""
    out_dir = resolve_output_dir(spark, out_dir)
    continue_training(spark, data_dir, out_dir, until_epoch=EPOCHS // 2)
    return continue_training(spark, data_dir, out_dir)


def _train_on_subwords(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    sizes: SplitSizes | None,
    recipe: Recipe,
    pieces_path: str | None,
    network: Network,
) -> DataFrame:
    articles_df = read_split(spark, data_dir, sizes)
    if pieces_path or exists(spark, table_path(data_dir, "word_pieces")):
        subword_vocab = load_subword_vocab(spark, pieces_path or data_dir)
    else:
        vocab_df = learn_pieces(count_words(train_texts(articles_df)))
        subword_vocab = dict(vocab_df.select("piece", "token_id").collect())
    examples_df = _materialize_features(
        with_subword_features(with_row_hash(articles_df), subword_vocab)
    )

    def build_model(state: TrainingState) -> SequenceModel:
        return SequenceModel(network, state.weights(network), subword_vocab)

    return _train(examples_df, sizes, network, recipe, build_model, out_dir)


def _train(
    examples_df: DataFrame,
    sizes: SplitSizes | None,
    network: Network,
    recipe: Recipe,
    build_model: Callable[[TrainingState], WordCountModel | SequenceModel | HeadModel],
    out_dir: str | None,
    terms: Sequence[str] = (),
    deal: Callable[[DataFrame, Network, int, int], Shards] = shards_by_hash,
) -> DataFrame:
    """Train on articles with assigned splits, excluding rows with null `features`."""
    spark = examples_df.sparkSession
    out_dir = resolve_output_dir(spark, out_dir)
    examples_df, split = _filter_usable_examples(examples_df, sizes, out_dir)
    shards = deal(examples_df, network, recipe.shard_rows, recipe.min_shards)
    state = train_to_end(shards, network, recipe, f"{out_dir}/progress", split, terms)
    _write_history(spark, state, out_dir)
    model = build_model(state)
    model.save(spark, f"{out_dir}/model", split)
    return _write_reports(model.score_features(examples_df), out_dir)


def _fit_by_position(
    examples_df: DataFrame,
    split: TrainingSplit,
    terms: Sequence[str],
    out_dir: str,
    **recipe_kwargs,
) -> WordCountModel:
    """Train the word-count model with simple shard averaging and write `history` and `model`."""
    spark = examples_df.sparkSession
    network = Logistic(COUNT_VECTOR_SIZE)
    shards = shards_by_position(
        examples_df.where(F.col("features").isNotNull()), network
    )
    recipe = Recipe(block_momentum=0.0, **recipe_kwargs)
    state = train_to_end(shards, network, recipe, f"{out_dir}/progress", split, terms)
    _write_history(spark, state, out_dir)
    model = WordCountModel.from_fit(terms, state.adam[0])
    model.save(spark, f"{out_dir}/model", split)
    return model


def _build_counts_with_position(
    spark: SparkSession, data_dir: str, sizes: SplitSizes | None = None
) -> tuple[list[str], DataFrame]:
    """Return the training vocabulary and each article's term counts and shuffled `position`."""
    articles_df = read_split(spark, data_dir, sizes)
    terms = train_vocabulary(articles_df)
    return terms, with_position(
        with_counts(with_row_hash(articles_df), terms).drop("combined")
    )


def _materialize_features(examples_df: DataFrame) -> DataFrame:
    """Checkpoint features and row hashes in a single pass over the text, then discard the text."""
    return checkpoint(
        examples_df.select(*get_key_columns(examples_df), "split", ROW_HASH, "features")
    )


def _filter_usable_examples(
    examples_df: DataFrame, sizes: SplitSizes | None, out_dir: str
) -> tuple[DataFrame, TrainingSplit]:
    """Write `left_out` and return the rows with features and the unfiltered `TrainingSplit`."""
    has_features = F.col("features").isNotNull()
    replace_table(
        metrics.count_excluded(examples_df, has_features), f"{out_dir}/left_out"
    )
    return examples_df.where(has_features), TrainingSplit.of(examples_df, sizes)


def _write_reports(scored_df: DataFrame, out_dir: str) -> DataFrame:
    with unless_configured(scored_df.sparkSession, SMALL_ARROW_BATCH_CONF):
        scores_df = replace_table(
            scored_df.select(*score_columns(scored_df), "z"), f"{out_dir}/scores"
        )
    metrics_df = replace_table(metrics.evaluate_splits(scores_df), f"{out_dir}/metrics")
    confusion_df = metrics.to_confusion_matrix(
        metrics_df.where(F.col("split") == TEST), []
    )
    replace_table(confusion_df, f"{out_dir}/confusion_matrix")
    curve_df = accuracy_curve(scores_df.where(F.col("split") == DEV), ["split"])
    replace_table(curve_df.drop("split"), f"{out_dir}/threshold_curve")
    return scores_df.drop("z")


def _write_history(spark: SparkSession, state: TrainingState, out_dir: str) -> None:
    history_df = create_small_df(spark, HISTORY_SCHEMA, *zip(*state.history))
    replace_table(history_df, f"{out_dir}/history")
