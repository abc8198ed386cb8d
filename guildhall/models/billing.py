"""Staging models for accounting entities, their owners and their invoice addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.codes import address_hash, case_when
from guildhall.functions.ordering import desc_integer, desc_timestamp
from guildhall.models.model import Model
from guildhall.operators.frames import union_all
from guildhall.operators.ranking import get_first_per_key
from guildhall.operators.sequences import rank_within
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# ae_type codes, the internal entity flag, and the sentinel end date for current ownership records.
VENDOR, CLIENT = "V", "C"
INTERNAL_FLAG = "I"
NOT_REMOVED_DATE = "9999-12-31"

# Entity subtypes owned by a team. Freelancer entities are owned by a person.
TEAM_SUBTYPES = ["Client", "Agency"]
ADDRESS_HOLDER_KEY = ("company_rid", "developer_rid")


def _classify_owners(sources: Sources) -> DataFrame:
    is_vendor = F.col("ae_type") == VENDOR
    subtype = case_when(
        [
            (is_vendor & F.col("developer_rid").isNotNull(), "Freelancer"),
            (is_vendor & F.col("company_rid").isNotNull(), "Agency"),
            (F.col("ae_type") == CLIENT, "Client"),
        ]
    )
    entities = sources["entity"].select(
        F.col("id").alias("entity_id"), "ae_cost_center", subtype.alias("subtype")
    )
    owners = sources.with_undeclared_columns("entity_owner").withColumnRenamed(
        "id", "owner_id"
    )
    return owners.join(entities, "entity_id", "left").fillna({"subtype": "Unknown"})


def _latest_owner_order() -> list[Column]:
    valid_to = F.coalesce("removed_ts", F.lit(NOT_REMOVED_DATE).cast("timestamp_ntz"))
    return [desc_timestamp(valid_to), desc_integer("owner_id")]


def build_entity_owner_flags(sources: Sources) -> DataFrame:
    """Rank the owner records per person and per team, and flag the latest."""
    classified = _classify_owners(sources)
    order_by = _latest_owner_order()
    owners = rank_within(classified, ["person_uid", "subtype"], order_by, "rn_fl")
    raw_owners = sources["entity_owner"].withColumnRenamed("id", "owner_id")
    owners = rank_within(owners, ["org_uid"], order_by, "rn_team", sized_by=raw_owners)
    is_latest = case_when(
        [
            (F.col("subtype") == "Freelancer", F.col("rn_fl") == 1),
            (F.col("subtype").isin(TEAM_SUBTYPES), F.col("rn_team") == 1),
        ],
        otherwise=False,
    )
    return owners.withColumn("is_latest", is_latest)


def get_latest_owners(sources: Sources) -> DataFrame:
    """Return only the ``is_latest`` owner records, without computing a full ranking."""
    owners = _classify_owners(sources)
    order_by = _latest_owner_order()
    freelancers = owners.where(F.col("subtype") == "Freelancer")
    return union_all(
        [
            get_first_per_key(freelancers, ["person_uid"], order_by),
            get_first_per_key(owners, ["org_uid"], order_by).where(
                F.col("subtype").isin(TEAM_SUBTYPES)
            ),
        ]
    )


def get_internal_entities(sources: Sources) -> DataFrame:
    """Return the accounting entities that belong to the marketplace itself."""
    internal_ids = (
        sources["entity_flag"]
        .where(F.col("entity_type_flag") == INTERNAL_FLAG)
        .select(F.col("entity_id").alias("id"))
    )
    return sources["entity"].join(internal_ids.distinct(), "id", "left_semi")


def build_internal_accounts(sources: Sources) -> DataFrame:
    """Return the distinct company ids and usernames of internal entities, each at its own grain."""
    grain = F.col("grain_name")
    return (
        get_internal_entities(sources)
        .dropna(how="all", subset=["company_rid", "username"])
        .withColumn("grain_name", F.explode(F.lit(["company", "user"])))
        .select(
            grain,
            F.when(grain == "company", F.col("company_rid")).alias("client_id"),
            F.when(grain == "user", F.col("username")).alias("username"),
        )
        .distinct()
    )


def latest_address_order() -> list[Column]:
    """Return the latest-first sort order for invoice addresses. Null timestamps sort first."""
    return [F.desc_nulls_first("created_ts"), F.desc("id")]


def get_current_invoice_addresses(sources: Sources) -> DataFrame:
    """Return the latest address per company and freelancer, excluding soft-deleted addresses."""
    active_addresses = sources["invoice_address"].where(F.col("removed_ts").isNull())
    return get_first_per_key(
        active_addresses, ADDRESS_HOLDER_KEY, latest_address_order()
    )


def build_invoice_geography(sources: Sources) -> DataFrame:
    """Build one row per current invoice address and matching ``geo_map`` entry."""
    return (
        get_current_invoice_addresses(sources)
        .join(sources["geo_map"], address_hash() == F.col("lookup_code"), "left")
        .select(
            F.col("company_rid").alias("client_id"),
            F.col("developer_rid").alias("freelancer_id"),
            "region_name",
            "country_code",
            "country_name",
            "state_code",
            "state_name",
            F.coalesce("city_name", "city").alias("city_name"),
            "postal_code",
            "street",
        )
    )


ENTITY_OWNER_FLAGS = Model(
    "entity_owner_flags",
    build_entity_owner_flags,
    key=("owner_id",),
    returned=(
        "owner_id",
        "entity_id",
        "person_uid",
        "org_uid",
        "ae_cost_center",
        "subtype",
        "rn_fl",
        "rn_team",
        "is_latest",
    ),
)
INTERNAL_ACCOUNTS = Model(
    "internal_accounts",
    build_internal_accounts,
    key=("grain_name", "client_id", "username"),
)
INVOICE_GEOGRAPHY = Model("invoice_geography", build_invoice_geography)


def entity_owner_flags(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Classify the owner records of accounting entities and flag the latest per owner."""
    return ENTITY_OWNER_FLAGS.run(spark, source_dir, target)


def internal_accounts(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """List the marketplace's internal companies and usernames so that reports can exclude them."""
    return INTERNAL_ACCOUNTS.run(spark, source_dir, target)


def invoice_geography(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Standardise the current invoice address of each company and freelancer."""
    return INVOICE_GEOGRAPHY.run(spark, source_dir, target)
