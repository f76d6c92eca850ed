"""A Spark ML pipeline stage that wraps a saved model of any kind."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasThreshold
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import THRESHOLD
from newsieve.models.description import ModelMetadata, ModelError
from newsieve.models.neural import LINEAR_PROBE, HeadModel, SequenceModel
from newsieve.models.pooled import PooledModel
from newsieve.models.training_split import TrainingSplit
from newsieve.models.trigram import TrigramModel
from newsieve.models.word_count import WordCountModel
from newsieve.networks.convolutional import Convolutional
from newsieve.networks.recurrent import Recurrent
from newsieve.sources.store import get_latest_version_path

Model = WordCountModel | SequenceModel | HeadModel | TrigramModel | PooledModel

LOADERS = {
    "logistic": WordCountModel.load,
    "cnn": partial(SequenceModel.load, network=Convolutional()),
    "rnn": partial(SequenceModel.load, network=Recurrent()),
    "head": HeadModel.load,
    "probe": partial(HeadModel.load, network=LINEAR_PROBE),
    "trigram": TrigramModel.load,
    "pooled": PooledModel.load,
}

_OUTPUT_COLUMNS = ("z", "score", "predicted")


class NewsClassifier(Transformer, HasInputCol, HasThreshold, MLReadable, MLWritable):
    """Adds `z`, `score` and `predicted` to a batch or streaming DataFrame using a newsieve model.

    `inputCol` holds raw text, or encoder vectors for the 'head' and 'probe' kinds. The outputs are
    null where the input is null or an invalid vector. All other columns are preserved. The stage
    supports standard Spark ML persistence, on its own or in a `PipelineModel`.
    """

    def __init__(self, model: Model, split: TrainingSplit | None = None, **params):
        super().__init__()
        self.model, self.split = model, split
        self._setDefault(
            inputCol=model.description.features["input"], threshold=THRESHOLD
        )
        self._set(**params)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **params) -> NewsClassifier:
        """Load a model saved by any training or fitting job, without refitting.

        Raises `ModelError` if the model is incomplete, if its kind is unknown, or if it was fitted
        with feature definitions that differ from this library's.
        """
        path = get_latest_version_path(spark, folder)
        metadata = ModelMetadata.load(spark, path)
        if metadata.kind not in LOADERS:
            raise ModelError(
                f"the model in {path} is of the unknown kind {metadata.kind!r}"
            )
        model = LOADERS[metadata.kind](spark, path)
        if model.description != metadata:
            raise ModelError(
                f"the model in {path} needs other features: {metadata.features}"
            )
        return cls(model, TrainingSplit.load(spark, path), **params)

    @classmethod
    def read(cls) -> MLReader:
        """Return the `MLReader` used by `load`."""
        return _NewsClassifierReader()

    def write(self) -> MLWriter:
        """Return the `MLWriter` used by `save`."""
        return _NewsClassifierWriter(self)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = F.col(self.getInputCol())
        input_name = self.model.description.features["input"]
        model_input = (
            input_col
            if isinstance(self.model, HeadModel)
            else F.coalesce(input_col, F.lit(""))
        )
        input_df = dataset.drop(*_OUTPUT_COLUMNS).select(
            F.struct("*").alias("row"),
            input_col.isNotNull().alias("has_input"),
            model_input.alias(input_name),
        )
        z, score = (F.when(F.col("has_input"), F.col(name)) for name in ("z", "score"))
        predicted = (score >= self.getThreshold()).cast("int")
        output_cols = (
            column.alias(name)
            for column, name in zip((z, score, predicted), _OUTPUT_COLUMNS)
        )
        return self.model.score(input_df).select("row.*", *output_cols)


class _NewsClassifierWriter(MLWriter):
    def __init__(self, stage: NewsClassifier):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        self._stage.model.save(self.sparkSession, f"{path}/model", self._stage.split)


class _NewsClassifierReader(MLReader):
    def load(self, path: str) -> NewsClassifier:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = NewsClassifier.from_folder(self.sparkSession, f"{path}/model")
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
