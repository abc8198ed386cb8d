"""Business rules that span offers, their events and their terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.models.offers import RESPONSE_STATES, VISIBLE_STATE
from guildhall.operators.frames import stack
from guildhall.quality.checks import report_violations
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target


def _enrich_offers(sources: Sources) -> DataFrame:
    """Add each offer's event summary, and flag if its term exists and its successor links back."""
    event_summary = (
        sources["offer_events"]
        .groupBy(F.col("offer_instance_id").alias("instance_id"))
        .agg(
            F.min("ts").alias("first_event_ts"),
            F.bool_or(F.col("state").isin(RESPONSE_STATES)).alias("was_answered"),
        )
    )
    terms = sources["term"].select(
        F.col("id").alias("term_id"), F.lit(True).alias("has_term")
    )
    back_references = sources["offers"].select(
        F.col("previous_instance_id").alias("instance_id"),
        F.col("instance_id").alias("next_instance_id"),
        F.lit(True).alias("is_mirrored"),
    )
    return (
        sources["offers"]
        .join(event_summary, "instance_id", "left")
        .join(back_references, ["instance_id", "next_instance_id"], "left")
        .join(terms, "term_id", "left")
    )


def _violation_conditions() -> dict[str, Column]:
    state = F.upper("state")
    created_ts = F.col("created_ts")
    return {
        "modified_before_created": F.col("modified_ts") < created_ts,
        "event_before_created": F.col("first_event_ts") < created_ts,
        "accepted_without_terms": (state == "ACCEPTED") & F.isnull("has_term"),
        "state_behind_events": (state == VISIBLE_STATE) & F.col("was_answered"),
        "next_not_mirrored": F.isnotnull("next_instance_id") & F.isnull("is_mirrored"),
    }


def check_offer_rules(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Report business rule violations, with one row per offer and violated rule."""
    rules = {
        name: {"is_broken": condition}
        for name, condition in _violation_conditions().items()
    }
    violations = (
        _enrich_offers(Sources(spark, source_dir))
        .select(F.col("instance_id").alias("offer_id"), stack("rule_name", rules))
        .where("is_broken")
        .drop("is_broken")
    )
    target = target or Target.scratch(spark)
    return report_violations(target, "check_offer_rules", violations, rules)
