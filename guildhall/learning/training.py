"""Shared training, persistence, scoring and evaluation workflow for the ML models."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.codes import case_when
from guildhall.functions.times import timestamp
from guildhall.operators.frames import create_literal_df, union_all
from guildhall.storage.commits import CommitFolder
from guildhall.storage.scratch import materialize
from guildhall.storage.target import Target

log = logging.getLogger(__name__)

# Labelled rows created at or after this time are held out for evaluation.
HOLDOUT_START = datetime(2024, 10, 1)
# Feature vector size. Hashing handles unseen and missing values without a vocabulary.
NUM_HASHED_FEATURES = 512
# Weight of a prior pseudo-example relative to a real example.
PRIOR_WEIGHT = 0.001

_ID = "row_id"
_SPLIT = "data_split"
_LABEL = "label"


def build_examples(
    rows: DataFrame, id_column: str, label: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Select ``row_id``, ``data_split``, ``label`` and features, splitting on ``created_ts``.

    String and boolean features are treated as categorical, and numeric features as continuous.
    """
    created_ts = F.col("created_ts")
    cutoff = timestamp(HOLDOUT_START)
    split = case_when(
        [
            (label.isNull() | created_ts.isNull(), "unlabelled"),
            (created_ts < cutoff, "train"),
        ],
        "test",
    )
    return rows.select(
        F.col(id_column).alias(_ID),
        split.alias(_SPLIT),
        label.cast("double").alias(_LABEL),
        *(expr.alias(name) for name, expr in features.items()),
    )


@dataclass(frozen=True)
class Learner:
    """Trains, applies and evaluates one ML model.

    ``estimator`` creates the estimator, which must use ``weight`` as its weight column. ``score``
    extracts the final score from the model output. ``quality`` computes metrics from a DataFrame of
    ``data_split``, ``label`` and ``score``. ``priors`` are the labels of low-weight pseudo-examples
    with no features; they determine the score when there is no training data.
    """

    name: str
    estimator: Callable[[], Estimator]
    score: Callable[[], Column]
    quality: Callable[[DataFrame], Mapping[str, float | None]]
    priors: tuple[float, ...]

    def train(self, rows: DataFrame, target: Target) -> PipelineModel:
        """Fit a model on the training split and save it as the latest version in the target."""
        feature_cols = [
            column for column in rows.columns if column not in (_ID, _SPLIT, _LABEL)
        ]
        prior_rows = [(label, PRIOR_WEIGHT) for label in self.priors]
        train_df = union_all(
            [
                rows.where(F.col(_SPLIT) == "train").withColumn("weight", F.lit(1.0)),
                create_literal_df(
                    target.spark, prior_rows, f"{_LABEL} double, weight double"
                ),
            ]
        )
        hasher = FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        model = Pipeline(stages=[hasher, self.estimator()]).fit(train_df)
        versions = self._versions(target)
        commit = versions.begin("model")
        model.save(commit.path)
        versions.finish(commit)
        return model

    def load(self, target: Target) -> PipelineModel:
        """Load the latest saved model from the target."""
        versions = self._versions(target)
        if not (commits := versions.commits()):
            raise FileNotFoundError(f"no trained model at {versions.path}")
        return PipelineModel.load(commits[-1].path)

    def run(self, rows: DataFrame, target: Target, retrain: bool) -> DataFrame:
        """Score the examples with a retrained or saved model and publish the scores.

        Holdout metrics are logged and published as the view ``<name>_quality``.
        """
        if retrain:
            rows = materialize(rows, "examples")
        model = self.train(rows, target) if retrain else self.load(target)
        scored_df = model.transform(rows).select(
            _ID, _SPLIT, _LABEL, self.score().alias("score")
        )
        scored_df = target.publish_table(f"{self.name}_scores", scored_df)
        metrics = self.quality(scored_df)
        log.info("%s on held-out rows: %s", self.name, metrics)
        metrics_df = create_literal_df(
            target.spark, metrics.items(), "metric string, value double"
        )
        target.publish_view(f"{self.name}_quality", metrics_df)
        return scored_df

    def _versions(self, target: Target) -> CommitFolder:
        return CommitFolder(target.spark, target.path(f"trained/{self.name}"))
