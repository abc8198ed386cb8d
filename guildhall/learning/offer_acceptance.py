"""Predict offer acceptance probability from features available when the offer is sent."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.learning.metrics import ranking_quality
from guildhall.learning.training import Learner, build_examples
from guildhall.models.offers import with_parsed_terms
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# Terminal offer states. A revised offer has no outcome of its own.
ACCEPTED_STATE = "ACCEPTED"
REFUSED_STATES = ["DECLINED", "WITHDRAWN", "EXPIRED", "CANCELED"]


def _feature_columns() -> dict[str, Column]:
    """Build features only from columns fixed at send time, to avoid target leakage."""
    amount = F.coalesce("hourly_rate", "bid_amount", "weekly_payment_amount")
    return {
        **{
            name: F.upper(name)
            for name in ("source_type", "vendor_type", "delivery_model")
        },
        "job_type": F.col("job_type_name"),
        "is_revision": F.isnotnull("previous_instance_id"),
        "log_amount": F.log1p(F.abs(amount)),
    }


OFFER_ACCEPTANCE = Learner(
    "offer_acceptance_model",
    lambda: LogisticRegression(regParam=0.01, tol=1e-4, weightCol="weight"),
    score=lambda: vector_to_array(F.col("probability"))[1],
    quality=ranking_quality,
    priors=(0.0, 1.0),
)


def offer_acceptance_model(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict each offer's acceptance probability; ``retrain=False`` uses the saved model."""
    sources = Sources(spark, source_dir)
    outcomes_df = (
        sources["offer_events"]
        .where(F.col("state").isin(ACCEPTED_STATE, *REFUSED_STATES))
        .groupBy(F.col("offer_instance_id").alias("instance_id"))
        .agg(F.bool_or(F.col("state") == ACCEPTED_STATE).alias("accepted"))
    )
    offers_df = with_parsed_terms(sources["offers"]).join(
        outcomes_df, "instance_id", "left"
    )
    examples_df = build_examples(
        offers_df, "instance_id", F.col("accepted"), _feature_columns()
    )
    return OFFER_ACCEPTANCE.run(
        examples_df, target or Target.scratch(spark), retrain
    ).select(
        F.col("row_id").alias("offer_id"),
        "data_split",
        F.col("label").cast("boolean").alias("accepted"),
        F.col("score").alias("probability"),
    )
