"""Reports that traverse hierarchies of any depth: offer revisions and the team tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.operators.hierarchy import find_ancestors, find_roots, roll_up
from guildhall.operators.joins import join_summary
from guildhall.sources.reader import Sources


def _get_team_nodes(sources: Sources) -> DataFrame:
    return sources["organizations"].select(
        F.col("uid").alias("node"), F.col("parent_uid").alias("parent")
    )


def offer_revision_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every offer back through its revisions to the original offer."""
    revisions = Sources(spark, source_dir)["offers"].select(
        F.col("instance_id").alias("node"),
        F.col("previous_instance_id").alias("parent"),
    )
    offer_roots = find_roots(revisions)
    family_sizes = offer_roots.groupBy("root").agg(F.count("*").alias("family_size"))
    return join_summary(offer_roots, family_sizes, ["root"]).select(
        F.col("node").alias("offer_id"),
        F.col("root").alias("root_offer_id"),
        F.col("depth").alias("revision_number"),
        "family_size",
        F.isnull("root").alias("in_loop"),
    )


def team_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand the organization hierarchy into all ancestors of each team, and flag the roots."""
    ancestors = find_ancestors(_get_team_nodes(Sources(spark, source_dir)))
    return ancestors.withColumnsRenamed({"node": "org_uid", "ancestor": "ancestor_uid"})


def team_tree_openings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up team and opening counts to every level of the organization hierarchy."""
    sources = Sources(spark, source_dir)
    opening_stats = (
        sources["openings"]
        .groupBy(F.col("organization_uid").alias("node"))
        .agg(F.count("*").alias("openings"), F.max("created_ts").alias("last_post_ts"))
    )
    teams = (
        _get_team_nodes(sources)
        .join(opening_stats, "node", "left")
        .withColumns(
            {
                "team_count": F.lit(1).cast("bigint"),
                "openings": F.zeroifnull("openings"),
            }
        )
    )
    rollups = roll_up(teams, sums=["team_count", "openings"], maxima=["last_post_ts"])
    return rollups.join(
        opening_stats.select("node", F.col("openings").alias("own")), "node", "left"
    ).select(
        F.col("node").alias("org_uid"),
        "team_count",
        F.zeroifnull("own").alias("own_openings"),
        F.col("openings").alias("tree_openings"),
        "last_post_ts",
    )
