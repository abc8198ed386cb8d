"""Identity resolution: legacy id mapping for people and organizations, and linked accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.ordering import desc_integer
from guildhall.models.directory import LINK_ACTIVE
from guildhall.operators.components import connected_components
from guildhall.operators.frames import stack, union_tagged
from guildhall.operators.joins import join_summary
from guildhall.sources.reader import Sources
from guildhall.storage.scratch import materialize


def id_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every legacy id to the current uid, preferring the newest entity when an id is shared."""
    sources = Sources(spark, source_dir)
    entities = {"person": sources["persons"], "organization": sources["organizations"]}
    id_kinds = {
        "rid": {"id_text": F.nullifzero("legacy_ref").cast("string")},
        "nid": {"id_text": F.lower("legacy_id")},
    }
    legacy_ids = (
        union_tagged(entities, "holder")
        .select("holder", "uid", stack("id_kind", id_kinds), "created_on")
        .where(F.col("id_text") != "")
    )
    key_cols = ["holder", "id_kind", "id_text"]
    newest_then_lowest_uid = F.struct("created_on", desc_integer("uid"))
    duplicate_ids = (
        legacy_ids.groupBy(*key_cols)
        .agg(
            F.count("*").alias("holders"),
            F.max_by("uid", newest_then_lowest_uid).alias("best"),
        )
        .where(F.col("holders") > 1)
    )
    return join_summary(legacy_ids, duplicate_ids, key_cols).select(
        "holder",
        "uid",
        "id_kind",
        "id_text",
        F.coalesce("holders", F.lit(1)).alias("shared_by"),
        (F.coalesce("best", "uid") == F.col("uid")).alias("is_preferred"),
    )


def linked_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group people who are connected through shared organizations, directly or transitively.

    Each organization is represented by its member with the lowest uid, so the graph needs one edge
    per member instead of one per pair.
    """
    memberships = (
        Sources(spark, source_dir)["person_orgs"]
        .where(F.col("act_status") == LINK_ACTIVE)
        .select(F.col("prs_uid").alias("person_uid"), "org_uid")
        .distinct()
    )
    representatives = memberships.groupBy("org_uid").agg(
        F.min("person_uid").alias("stand_in")
    )
    edges = materialize(
        join_summary(memberships, representatives, ["org_uid"]).drop("org_uid"),
        "account-links",
    )
    components = connected_components(edges, "person_uid", "stand_in")
    people = (
        edges.groupBy("person_uid")
        .agg(F.count_if(F.col("person_uid") == F.col("stand_in")).alias("orgs"))
        .join(components, F.col("person_uid") == F.col("node"), "left")
        .select(
            "person_uid",
            F.coalesce("component", "person_uid").alias("group_id"),
            "orgs",
        )
    )
    group_sizes = people.groupBy("group_id").agg(
        F.count("*").alias("group_people"), F.sum("orgs").alias("group_orgs")
    )
    return join_summary(people.drop("orgs"), group_sizes, ["group_id"])
