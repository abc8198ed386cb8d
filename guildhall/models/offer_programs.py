"""Offer enrichment from other systems: invitations, scheduled rate increases, billing entities."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.codes import map_codes, case_when
from guildhall.models.billing import get_latest_owners
from guildhall.models.contracts import (
    get_contract_terms,
    get_active_rate_increase_plans,
)
from guildhall.models.invitations import BRING_YOUR_OWN, get_sending_teams
from guildhall.models.offers import build_offer_fact
from guildhall.operators.frames import stack
from guildhall.operators.joins import join_shared_partners, join_summary
from guildhall.sources.reader import Sources
from guildhall.sources.schemas import PERCENT
from guildhall.storage.target import Target


class VendorIdColumns(NamedTuple):
    """Names of the invitation and offer ID columns for one vendor type."""

    invited: str
    offered: str


VENDOR_ID_COLUMNS = {
    "freelancer": VendorIdColumns("person_uid", "vendor_person_id"),
    "agency": VendorIdColumns("org_uid", "vendor_team_id"),
}


def _get_offers(sources: Sources) -> DataFrame:
    return sources["offers"].withColumnRenamed("instance_id", "offer_id")


def _count_invitations_by_client(sources: Sources) -> DataFrame:
    """Count bring-your-own invitations per sender, vendor and sender's client company.

    A legacy ID can map to many companies, so the result is limited to companies that made the
    vendor an offer.
    """
    invitations = sources["invitation"].where(
        F.col("relationship_type").ilike(BRING_YOUR_OWN)
    )
    vendor_type = F.lower("invitee_type")
    invitee_id = case_when(
        (vendor_type == name, F.col(id_cols.invited))
        for name, id_cols in VENDOR_ID_COLUMNS.items()
    )
    counts = invitations.groupBy(
        "company_rid", vendor_type.alias("kind"), invitee_id.alias("vendor")
    ).count()
    teams = (
        get_sending_teams(sources)
        .withColumnRenamed("client_company_uid", "client_org_id")
        .dropna()
    )
    vendors = {
        name: {"vendor": F.col(id_cols.offered)}
        for name, id_cols in VENDOR_ID_COLUMNS.items()
    }
    offer_pairs = (
        sources["offers"].select("client_org_id", stack("kind", vendors)).dropna()
    )
    return join_shared_partners(
        counts, teams.distinct(), offer_pairs.distinct(), "client_org_id"
    )


def _get_invitation_flags(sources: Sources) -> DataFrame:
    """Flag and count bring-your-own invitations from each offer's client company to its vendor."""
    offers = _get_offers(sources)
    invitations = _count_invitations_by_client(sources)
    for vendor_type, id_cols in VENDOR_ID_COLUMNS.items():
        counts = (
            invitations.where(F.col("kind") == vendor_type)
            .groupBy("client_org_id", F.col("vendor").alias(id_cols.offered))
            .agg(F.sum("count").alias(vendor_type))
        )
        offers = join_summary(offers, counts, ["client_org_id", id_cols.offered])
    total = sum(map(F.zeroifnull, VENDOR_ID_COLUMNS))
    return offers.select(
        "offer_id", (total > 0).alias("is_byo"), total.alias("invitation_count")
    )


def _get_rate_increases(sources: Sources) -> DataFrame:
    """Return each offer's highest-ID plan across its offer-level and contract-level plans."""

    def get_latest_plans(domain: str, join_key: str) -> DataFrame:
        return (
            get_active_rate_increase_plans(sources)
            .where(F.col("plan_domain") == domain)
            .groupBy(F.col("domain_id").alias(join_key))
            .agg(
                F.max(F.struct("id", "rate", "cadence_months")).alias(
                    f"_plan_by_{join_key}"
                )
            )
        )

    plan = F.greatest("_plan_by_offer_id", "_plan_by_contract_id")
    columns = {
        "is_sri_enabled": plan.isNotNull(),
        "plan_id": plan["id"],
        "sri_rate_increase_percent": F.zeroifnull(plan["rate"]).cast(PERCENT),
        "sri_cadence_months": F.zeroifnull(plan["cadence_months"]),
    }
    offers = (
        _get_offers(sources)
        .join(get_latest_plans("OFFER", "offer_id"), "offer_id", "left")
        .join(get_contract_terms(sources), "term_id", "left")
    )
    offers = join_summary(
        offers, get_latest_plans("CONTRACT", "contract_id"), ["contract_id"]
    )
    return offers.withColumns(columns).select("offer_id", *columns)


def with_billing_entities(offers: DataFrame, sources: Sources) -> DataFrame:
    """Add the current accounting entities for each offer's client team and vendor."""
    is_freelancer = F.col("subtype") == "Freelancer"
    entities = get_latest_owners(sources).select(
        F.col("subtype").alias("_subtype"),
        F.when(is_freelancer, F.col("person_uid"))
        .otherwise(F.col("org_uid"))
        .alias("_owner"),
        "entity_id",
    )
    vendor_ids = {
        "FREELANCER": F.col("vendor_person_id"),
        "AGENCY": F.col("vendor_team_id"),
    }
    entity_join_keys = {
        "client_entity_id": {
            "_subtype": F.lit("Client"),
            "_owner": F.col("client_team_id"),
        },
        "vendor_entity_id": {
            "_subtype": map_codes(
                "vendor_type", {"FREELANCER": "Freelancer", "AGENCY": "Agency"}
            ),
            "_owner": map_codes("vendor_type", vendor_ids),
        },
    }
    for output_col, join_keys in entity_join_keys.items():
        joined = join_summary(offers.withColumns(join_keys), entities, list(join_keys))
        offers = joined.withColumnRenamed("entity_id", output_col).drop(*join_keys)
    is_billable = (
        F.col("client_entity_id").isNotNull() & F.col("vendor_entity_id").isNotNull()
    )
    return offers.withColumn("is_billable", is_billable)


def offer_invitation_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag offers made to vendors that the client invited to the marketplace."""
    return _get_invitation_flags(Sources(spark, source_dir))


def offer_rate_increases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the scheduled rate increase that applies to each offer."""
    return _get_rate_increases(Sources(spark, source_dir))


def offer_billing_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current client and vendor accounting entities for each offer."""
    sources = Sources(spark, source_dir)
    return with_billing_entities(_get_offers(sources), sources).select(
        "offer_id", "client_entity_id", "vendor_entity_id", "is_billable"
    )


def offer_fact_with_programs(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish offer facts enriched with invitations and rate increases for program reporting."""
    sources = Sources(spark, source_dir)
    enriched = (
        build_offer_fact(sources)
        .join(_get_invitation_flags(sources), "offer_id", "left")
        .join(_get_rate_increases(sources), "offer_id", "left")
    )
    published = (target or Target.scratch(spark)).publish_table(
        "offer_fact_with_programs", enriched
    )
    return published.select(
        "offer_id",
        "offer_status_name",
        "hourly_rate",
        "is_byo",
        "is_manage_and_pay",
        "is_sri_enabled",
        "sri_rate_increase_percent",
        "sri_cadence_months",
    )
