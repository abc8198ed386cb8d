"""Organization and person directories, which cross-reference the three id schemes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.codes import address_hash, map_codes, is_true, case_when
from guildhall.models.model import Model
from guildhall.operators.joins import salted_left_join
from guildhall.operators.ranking import get_first_per_key, flag_first
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# Account types by (org_type, legacy_type).
ACCOUNT_TYPES = {(1, 1): "Client", (1, 2): "Agency", (2, 2): "Freelancer"}
# act_status codes for the link between a person and an organization.
LINK_ACTIVE, LINK_INACTIVE = 1, 2
# Published city and zip values are truncated to this length. The address hash uses the full values.
ADDRESS_FIELD_LENGTH = 255

_ADDRESS_COLUMNS = ("timezone_name", "country", "state", "city", "zip")
_ORG_DETAILS = (
    "legacy_id",
    "parent_uid",
    "top_level_org_uid",
    "updated_on",
    "org_name",
    "description",
    "website",
    *_ADDRESS_COLUMNS,
)


def _account_type() -> Column:
    return case_when(
        ((F.col("org_type") == org_type) & (F.col("legacy_type") == legacy_type), label)
        for (org_type, legacy_type), label in ACCOUNT_TYPES.items()
    )


def _with_published_address(df: DataFrame, hash_column: str) -> DataFrame:
    """Hash the address and truncate city and zip. Apply last to avoid shuffling the hash."""
    truncated = {
        name: F.substring(name, 1, ADDRESS_FIELD_LENGTH) for name in ("city", "zip")
    }
    return df.withColumns({hash_column: address_hash(), **truncated})


def get_login_accounts(sources: Sources) -> DataFrame:
    """Return each login account's ``user_id`` and lowercased ``username``."""
    return sources["user"].select(
        F.col("id").alias("user_id"), F.lower("username").alias("username")
    )


def _get_org_owners(sources: Sources) -> DataFrame:
    """Return one owner per owned organization, preferring active links, then the latest."""
    owner_links = get_first_per_key(
        sources["person_orgs"].where(F.col("is_owner") == 1),
        ["org_uid"],
        [
            F.asc_nulls_last("act_status"),
            F.desc_nulls_last("created_on"),
            F.asc("prs_uid"),
        ],
    )
    return owner_links.join(
        sources["persons"], F.col("prs_uid") == F.col("uid"), "left"
    ).select(
        "org_uid",
        F.col("uid").alias("person_id"),
        F.col("legacy_id").alias("owner_legacy_id"),
        F.col("legacy_ref").alias("owner_legacy_ref"),
        map_codes("act_status", {LINK_ACTIVE: True, LINK_INACTIVE: False}).alias(
            "is_owner_active"
        ),
    )


def build_org_directory(sources: Sources) -> DataFrame:
    """Build one row per organization, owner login account and legacy agency record.

    Ids and ``is_latest_org`` are resolved on narrow rows; the descriptive columns are joined last.
    """
    eligible_orgs = sources["organizations"].where(~F.col("legacy_ref").eqNullSafe(0))
    org_uid = F.col("uid").alias("org_uid")
    organizations = eligible_orgs.select(
        org_uid,
        "legacy_ref",
        "created_on",
        _account_type().alias("account_type"),
        (~F.col("is_active")).alias("is_account_closed"),
    )
    # Grouping tells Spark the key is unique, so it eliminates the join if these columns are unused.
    details = eligible_orgs.groupBy(org_uid).agg(
        *(F.first(name).alias(name) for name in _ORG_DETAILS)
    )
    # Only the account side of the join key is lowercased, so owner ids with uppercase never match.
    accounts = get_login_accounts(sources).withColumnRenamed(
        "username", "owner_legacy_id"
    )
    agencies = sources["agency"].select(
        F.col("id").alias("agency_id"), F.col("company_rid").alias("legacy_ref")
    )
    df = organizations.join(_get_org_owners(sources), "org_uid", "left")
    df = salted_left_join(df, accounts, "owner_legacy_id", "user_id")
    df = salted_left_join(df, agencies, "legacy_ref", "agency_id")
    df = flag_first(
        df,
        keys=["person_id", "account_type"],
        order=[F.desc_nulls_last("is_owner_active"), F.desc_nulls_last("created_on")],
        row_id=["org_uid", "user_id", "agency_id"],
        name="is_latest_org",
    ).withColumn("username", F.lower("owner_legacy_id"))
    return _with_published_address(df.join(details, "org_uid", "left"), "org_geo_hash")


def _get_default_agencies(sources: Sources) -> DataFrame:
    """Return each person's default agency, based on their latest active default agency link."""
    # Deduplicate first: duplicate rows compress so well that Spark may not detect the key skew.
    default_links = (
        sources["person_orgs"]
        .where((F.col("act_status") == LINK_ACTIVE) & F.col("is_default"))
        .select("prs_uid", "org_uid", "created_on")
        .distinct()
    )
    agencies = (
        sources["organizations"]
        .where(_account_type() == "Agency")
        .select(F.col("uid").alias("org_uid"), "legacy_ref", "org_name")
    )
    order_by = [F.desc_nulls_last("created_on"), F.asc("org_uid")]
    return get_first_per_key(
        default_links.join(agencies, "org_uid"), ["prs_uid"], order_by
    ).select(
        F.col("prs_uid").alias("person_id"),
        F.col("legacy_ref").alias("default_agency_team_id"),
        F.col("org_name").alias("default_team_name"),
    )


def build_person_directory(sources: Sources, organizations: DataFrame) -> DataFrame:
    """Build one row per person and login account. ``organizations`` is the org directory."""
    people = sources["persons"].select(
        F.col("uid").alias("person_id"),
        F.lower("legacy_id").alias("username"),
        "legacy_ref",
        "first_name",
        "last_name",
        "email",
        "created_on",
        "last_updated_on",
        *_ADDRESS_COLUMNS,
        (~F.col("is_active")).alias("is_account_closed"),
    )
    freelancer_accounts = organizations.where(
        (F.col("account_type") == "Freelancer") & F.col("is_latest_org")
    ).select(
        "person_id",
        F.col("org_uid").alias("company_uid"),
        F.col("is_account_closed").alias("is_company_account_closed"),
        F.col("created_on").alias("company_created_on"),
        F.col("created_on").cast("date").alias("company_created_date"),
        "is_owner_active",
    )
    is_active_owner = is_true("is_owner_active")
    df = (
        people.join(freelancer_accounts, "person_id", "left")
        .join(_get_default_agencies(sources), "person_id", "left")
        .withColumns(
            {"is_provider": is_active_owner, "is_owner_active": is_active_owner}
        )
    )
    df = salted_left_join(df, get_login_accounts(sources), "username", "user_id")
    return _with_published_address(df, "profile_geo_hash")


_ORG_KEY = ("org_uid", "user_id", "agency_id")
_PERSON_KEY = ("person_id", "user_id")

ORG_DIRECTORY = Model(
    "org_directory",
    build_org_directory,
    key=_ORG_KEY,
    returned=(
        *_ORG_KEY,
        "person_id",
        "username",
        "account_type",
        "is_owner_active",
        "is_account_closed",
        "org_geo_hash",
        "is_latest_org",
    ),
)
PERSON_DIRECTORY = Model(
    "person_directory",
    build_person_directory,
    key=_PERSON_KEY,
    returned=(
        *_PERSON_KEY,
        "username",
        "is_account_closed",
        "city",
        "zip",
        "profile_geo_hash",
        "default_agency_team_id",
        "default_team_name",
        "company_uid",
        "is_company_account_closed",
        "is_provider",
        "is_owner_active",
    ),
    parents=(ORG_DIRECTORY,),
)


def org_directory(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Map each organization to its owner, ids and account type, and flag each owner's latest."""
    return ORG_DIRECTORY.run(spark, source_dir, target)


def person_directory(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """List every person with their login account, default agency and freelancer account."""
    return PERSON_DIRECTORY.run(spark, source_dir, target)
