"""Surrogates for the two upstream models, used to score the openings they missed."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.numbers import parse_amount
from guildhall.learning.metrics import label_quality, regression_quality
from guildhall.learning.training import Learner, build_examples
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

LOWEST_LABEL, HIGHEST_LABEL = 1, 4

_CATEGORICAL_COLUMNS = (
    "job_type",
    "contractor_tier",
    "engagement_type",
    "site_source",
    "group_uid",
)
_FLAG_COLUMNS = ("is_premium", "is_fjp")
_BUDGET_COLUMNS = ("amount", "max_amount")


def _feature_columns() -> dict[str, Column]:
    """Build features from the fields a client provides when posting. Budgets are log-scaled."""
    features = {name: F.upper(F.trim(name)) for name in _CATEGORICAL_COLUMNS}
    features |= {name: F.col(name) for name in _FLAG_COLUMNS}
    for name in _BUDGET_COLUMNS:
        log_amount = F.log1p(F.abs(parse_amount(F.col(name))))
        features |= {f"log_{name}": log_amount, f"has_{name}": log_amount.isNotNull()}
    return features


def _build_labelled_openings(
    sources: Sources, scores_df: DataFrame, label: Column
) -> DataFrame:
    """Build an example for every opening, labelled from its score row with the highest id."""
    labels_df = scores_df.groupBy(F.col("opening_uid").alias("uid")).agg(
        F.max_by(label, "id").alias("label")
    )
    openings_df = sources["openings"].join(labels_df, "uid", "left")
    return build_examples(openings_df, "uid", F.col("label"), _feature_columns())


def _ridge_regression() -> LinearRegression:
    # The normal equation solver needs only one pass over the data.
    return LinearRegression(solver="normal", regParam=0.01, weightCol="weight")


def _nearest_label() -> Column:
    """Clamp and round the prediction. Labels are ordinal bins, so they are fit by regression."""
    clamped = F.least(
        F.greatest("prediction", F.lit(LOWEST_LABEL)), F.lit(HIGHEST_LABEL)
    )
    return F.round(clamped).cast("int")


CLIENT_VALUE = Learner(
    "client_value_model",
    _ridge_regression,
    score=lambda: F.col("prediction"),
    quality=regression_quality,
    priors=(0.0, 1.0),
)
QUALITY_LABEL = Learner(
    "quality_label_model",
    _ridge_regression,
    score=_nearest_label,
    quality=label_quality,
    priors=(LOWEST_LABEL, HIGHEST_LABEL),
)


def client_value_model(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict every opening's value as ln(1 + dollars); ``retrain=False`` uses the saved model."""
    sources = Sources(spark, source_dir)
    scores_df = sources["value_score"].where(F.col("dollar_amount") >= 0)
    examples_df = _build_labelled_openings(sources, scores_df, F.log1p("dollar_amount"))
    predictions_df = CLIENT_VALUE.run(
        examples_df, target or Target.scratch(spark), retrain
    )
    return predictions_df.withColumnsRenamed({"row_id": "uid", "score": "prediction"})


def quality_label_model(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the quality label of every opening; ``retrain=False`` uses the saved model."""
    sources = Sources(spark, source_dir)
    scores_df = sources["match_score"].where(
        F.col("pred_label").between(LOWEST_LABEL, HIGHEST_LABEL)
    )
    examples_df = _build_labelled_openings(sources, scores_df, F.col("pred_label"))
    return QUALITY_LABEL.run(
        examples_df, target or Target.scratch(spark), retrain
    ).select(
        F.col("row_id").alias("uid"),
        "data_split",
        F.col("label").cast("int"),
        F.col("score").alias("predicted_label"),
    )
