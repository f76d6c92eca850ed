"""Trigram model: logistic regression on binary word-trigram features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import WEIGHT_DECAY
from newsieve.functions.text import tokenize
from newsieve.models.description import WORD_FEATURES, ModelMetadata, new_model
from newsieve.models.training_split import TrainingSplit
from newsieve.operators.scoring import with_predictions
from newsieve.session import cached
from newsieve.sources.store import get_latest_version_path
from newsieve.sources.tables import create_small_df

NUM_FEATURES = 2**18

# Training stops when the objective converges. The iteration cap only guards against non-convergence.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class TrigramModel:
    """A fitted MLlib pipeline that maps word tokens to logits.

    Trigrams are hashed into a fixed number of features, so there is no vocabulary to fit or store.
    """

    stages: PipelineModel

    description = ModelMetadata("trigram", WORD_FEATURES)

    @staticmethod
    def with_features(articles: DataFrame) -> DataFrame:
        """Add hashed trigrams as a `features` column. Requires non-null `combined` text."""
        hashed = PipelineModel(_build_feature_stages()).transform(
            articles.withColumn("tokens", tokenize())
        )
        return hashed.select(*articles.columns, "features")

    @classmethod
    def fit(cls, train_df: DataFrame) -> TrigramModel:
        """Fit on `label` and non-null `combined`. If the input is empty, all scores are 0.5."""
        with cached(
            cls.with_features(train_df).select("label", "features")
        ) as examples:
            return cls.fit_features(examples)

    @classmethod
    def fit_features(cls, train_df: DataFrame) -> TrigramModel:
        """Fit on the output of `with_features`. Cache the input, as it is read several times."""
        estimator = LogisticRegression(
            regParam=WEIGHT_DECAY,
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        fitted_stages = [] if train_df.isEmpty() else [estimator.fit(train_df)]
        return cls(PipelineModel([*_build_feature_stages(), *fitted_stages]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        """Load the feature stages and weights from the latest model version."""
        return cls(
            PipelineModel.load(f"{get_latest_version_path(spark, folder)}/stages")
        )

    def save(
        self, spark: SparkSession, folder: str, split: TrainingSplit | None = None
    ) -> None:
        """Save the model as the latest version in `folder`."""
        with new_model(spark, folder, self.description, split) as path:
            self.stages.save(f"{path}/stages")

    def convergence(self, spark: SparkSession) -> DataFrame:
        """Return `converged`, `passes` and `objective`. Only available on a newly fitted model."""
        schema = "converged boolean, passes int, objective double"
        if not self._has_weights:
            return create_small_df(spark, schema)
        summary = self.stages.stages[-1].summary
        iterations = summary.totalIterations
        objective = summary.objectiveHistory[-1]
        return create_small_df(
            spark, schema, [iterations < MAX_ITERATIONS], [iterations], [objective]
        )

    def score(self, articles: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` columns. Requires non-null `combined` text."""
        scored = self.stages.transform(articles.withColumn("tokens", tokenize()))
        return self._with_decision(scored, articles.columns)

    def score_features(self, examples: DataFrame) -> DataFrame:
        """Add `z`, `score` and `predicted` columns to the output of `with_features`."""
        scored = (
            self.stages.stages[-1].transform(examples)
            if self._has_weights
            else examples
        )
        return self._with_decision(scored, examples.columns)

    def _with_decision(self, scored: DataFrame, columns: list[str]) -> DataFrame:
        logit = (
            vector_to_array(F.col("rawPrediction"))[1]
            if self._has_weights
            else F.lit(0.0)
        )
        return with_predictions(scored.select(*columns, logit.alias("z")), F.col("z"))

    @property
    def _has_weights(self) -> bool:
        return isinstance(self.stages.stages[-1], LogisticRegressionModel)


def _build_feature_stages() -> list[Transformer]:
    return [
        NGram(n=3, inputCol="tokens", outputCol="trigrams"),
        HashingTF(
            numFeatures=NUM_FEATURES,
            binary=True,
            inputCol="trigrams",
            outputCol="features",
        ),
    ]
