"""Staging model for vendors invited to the marketplace by a client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.times import from_epoch_millis
from guildhall.models.model import Model
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# LIKE patterns for relationship types. The underscore also matches the hyphen in older records.
BRING_YOUR_OWN = "legacy_byo"
MANAGE_AND_PAY = "manage_and_pay"

_RELATIONSHIP_KEY = (
    "invitee_type",
    "client_company_uid",
    "agency_uid",
    "freelancer_uid",
)


def get_sending_teams(sources: Sources) -> DataFrame:
    """Map each organization's legacy id (the sender id on invitations) to its client company."""
    return sources["organizations"].select(
        F.col("legacy_ref").alias("company_rid"),
        F.col("top_level_org_uid").alias("client_company_uid"),
    )


def build_invited_relationships(sources: Sources) -> DataFrame:
    """Build one row per client company and invited vendor, with a flag per invitation type."""
    invitee_type = F.lower("invitee_type")
    relationship_type = F.col("relationship_type")
    is_byo = relationship_type.ilike(BRING_YOUR_OWN)
    sender_aggregates = (
        sources["invitation"]
        .dropna(how="all", subset=["person_uid", "org_uid"])
        .groupBy(
            "company_rid",
            "invitee_type",
            F.when(invitee_type == "agency", F.col("org_uid")).alias("agency_uid"),
            F.when(invitee_type == "freelancer", F.col("person_uid")).alias(
                "freelancer_uid"
            ),
        )
        .agg(
            F.bool_or(is_byo).alias("is_byo"),
            F.bool_or(relationship_type.ilike(MANAGE_AND_PAY)).alias(
                "is_manage_and_pay"
            ),
            F.min(F.when(is_byo, from_epoch_millis(F.col("offer_created_ms")))).alias(
                "byo_ts"
            ),
        )
    )
    return (
        sender_aggregates.join(get_sending_teams(sources).distinct(), "company_rid")
        .groupBy(*_RELATIONSHIP_KEY)
        .agg(
            F.bool_or("is_byo").alias("is_byo"),
            F.bool_or("is_manage_and_pay").alias("is_manage_and_pay"),
            F.min("byo_ts").alias("byo_ts"),
        )
    )


INVITED_RELATIONSHIPS = Model(
    "invited_relationships", build_invited_relationships, key=_RELATIONSHIP_KEY
)


def invited_relationships(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Summarise bring-your-own and manage-and-pay invitations per client company and vendor."""
    return INVITED_RELATIONSHIPS.run(spark, source_dir, target)
