"""Freelancer dimension, which combines the staging models into one row per freelancer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.codes import is_true
from guildhall.models import billing, directory, logins, memberships, verifications
from guildhall.models.model import Model
from guildhall.operators.frames import union_all
from guildhall.operators.joins import join_summary
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# Aggregate function per column, applied across accounts that share a username (case-insensitive).
_USERNAME_AGGREGATES = {
    "first_login_ts": F.min,
    "last_login_ts": F.max,
    "email_verified_ts": F.min,
    "id_badge_ts": F.max,
    "has_membership": F.bool_or,
    "is_internal": F.bool_or,
}


def build_freelancer_dimension(
    _sources: Sources,
    people: DataFrame,
    login_dates: DataFrame,
    email_times: DataFrame,
    verification_times: DataFrame,
    active_memberships: DataFrame,
    internal_accounts: DataFrame,
    entity_owners: DataFrame,
    invoice_addresses: DataFrame,
) -> DataFrame:
    """Build one row per provider. The five username-keyed models are unioned and joined once."""
    account_attributes = union_all(
        [
            login_dates,
            email_times,
            verification_times,
            active_memberships.withColumn("has_membership", F.lit(True)),
            internal_accounts.withColumn("is_internal", F.lit(True)),
        ]
    )
    accounts = account_attributes.groupBy(F.lower("username").alias("username")).agg(
        *(agg_func(name).alias(name) for name, agg_func in _USERNAME_AGGREGATES.items())
    )
    entities = entity_owners.where("subtype = 'Freelancer' AND rn_fl = 1").select(
        F.col("person_uid").alias("person_id"), "entity_id"
    )
    countries = (
        invoice_addresses.where(F.isnull("client_id"))
        .groupBy(F.col("freelancer_id").alias("legacy_ref"))
        .agg(F.min("country_code").alias("invoice_country_code"))
    )
    id_columns = ["person_id", "username", "company_uid"]
    providers = people.where("is_provider").select(*id_columns, "legacy_ref").distinct()
    providers = join_summary(
        providers.join(entities, "person_id", "left"), accounts, ["username"]
    )
    return (
        join_summary(providers, countries, ["legacy_ref"])
        .withColumns(
            {flag: is_true(flag) for flag in ("has_membership", "is_internal")}
        )
        .select(*id_columns, *_USERNAME_AGGREGATES, "entity_id", "invoice_country_code")
    )


FREELANCER_DIMENSION = Model(
    "freelancer_dimension",
    build_freelancer_dimension,
    key=("person_id",),
    parents=(
        directory.PERSON_DIRECTORY,
        logins.USER_LOGIN_DATES,
        verifications.EMAIL_VERIFIED_TIMES,
        verifications.VERIFICATION_TIMES,
        memberships.ACTIVE_MEMBERSHIPS,
        billing.INTERNAL_ACCOUNTS,
        billing.ENTITY_OWNER_FLAGS,
        billing.INVOICE_GEOGRAPHY,
    ),
    layer="marts",
    materialized="table",
)


def freelancer_dimension(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Overwrite the dimension with freelancer login, verification, membership and billing data."""
    return FREELANCER_DIMENSION.run(spark, source_dir, target, as_of=as_of)
